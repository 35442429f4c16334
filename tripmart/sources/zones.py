"""The zone lookup file."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Texts that mean a missing value in the zone file; the match is exact, so
# case and surrounding spaces matter.
MISSING_TEXT_TOKENS = [
    "", "N/A", "NA", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "#N/A", "#N/A N/A", "#NA", "<NA>", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN",
]


class ZoneLoadRefused(ValueError):
    """The zone file has a missing or repeated zone id, so nothing was written."""


def _find(df: DataFrame, name: str) -> str:
    for field in df.schema.fields:
        if field.name.lower() == name.lower():
            return field.name
    raise KeyError(name)


def _text(df: DataFrame, name: str):
    c = F.col(f"`{_find(df, name)}`").cast("string")
    return F.when(c.isin(MISSING_TEXT_TOKENS), F.lit(None).cast("string")).otherwise(c)


def read_zone_file(spark, path: str) -> DataFrame:
    """Read a landed zone file: CSV with a header (every value as text) or Parquet."""
    if path.lower().endswith(".csv"):
        return spark.read.option("header", True).option("inferSchema", False).csv(path)
    return spark.read.parquet(path)


def conform_zones(landed: DataFrame) -> DataFrame:
    """Zone file rows as raw zone rows, missing-value tokens turned into NULL."""
    return landed.select(
        F.col(f"`{_find(landed, 'LocationID')}`").try_cast("int").alias("location_id"),
        _text(landed, "Borough").alias("borough"),
        _text(landed, "Zone").alias("zone"),
        _text(landed, "service_zone").alias("service_zone"),
    )


def zone_gate_failures(raw_zones: DataFrame) -> tuple[int, int]:
    """Number of NULL ids and of ids that occur more than once.

    One aggregation: a per-id count (partial aggregate, one shuffle of at most
    one row per id per task) summed up to the two figures.
    """
    per_id = raw_zones.groupBy("location_id").agg(F.count(F.lit(1)).alias("n"))
    row = per_id.agg(
        F.coalesce(F.sum(F.when(F.col("location_id").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count_if(F.col("location_id").isNotNull() & (F.col("n") > 1)).alias("repeats"),
    ).first()
    return int(row["nulls"]), int(row["repeats"])


def loadable_zones(raw_zones: DataFrame) -> DataFrame:
    """The zone rows if the load gate accepts them, else none; a lazy form of the gate."""
    refused = (raw_zones.groupBy("location_id").count()
               .where(F.col("location_id").isNull() | (F.col("count") > 1)).select(F.lit(1).alias("_refused")).limit(1))
    return raw_zones.join(refused, F.lit(True), "left_anti")
