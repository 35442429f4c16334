"""Hourly weather payloads: one row per fetch of a month, holding parallel arrays.

A payload is accepted only when ``hourly`` and its five arrays are present and
equally long; otherwise it is quarantined and loads nothing. Accepted payloads
become one row per array position with ``inline(arrays_zip(...))``, a
generator that runs inside the scan's task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType, TimestampType


# Array fields under ``hourly`` and the raw column each becomes.
HOURLY_ARRAYS = [
    ("time", "obs_time"),
    ("temperature_2m", "temperature_c"),
    ("precipitation", "precipitation_mm"),
    ("snowfall", "snowfall_cm"),
    ("wind_speed_10m", "wind_speed_kmh"),
]
LENGTH_COLUMNS = ["n_time", "n_temperature", "n_precipitation", "n_snowfall", "n_wind"]

# Local wall-clock times in a payload look like 2024-01-31T23:00.
_LOCAL_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$"


# Layout of a landed weather payload document.
PAYLOAD_SCHEMA = StructType([
    StructField("month", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("timezone", StringType()),
    StructField("hourly", StructType([
        StructField("time", ArrayType(StringType())),
        StructField("temperature_2m", ArrayType(DoubleType())),
        StructField("precipitation", ArrayType(DoubleType())),
        StructField("snowfall", ArrayType(DoubleType())),
        StructField("wind_speed_10m", ArrayType(DoubleType())),
    ])),
])


def read_payload_documents(spark, path: str) -> DataFrame:
    """Read landed weather payloads kept as JSON documents (one document per file)."""
    return spark.read.schema(PAYLOAD_SCHEMA).option("multiLine", True).json(path)


def _length(arr: Column) -> Column:
    return F.when(arr.isNotNull(), F.size(arr))


def payload_lengths(payloads: DataFrame) -> DataFrame:
    """Each payload (copies removed) with the length of each array, NULL where absent."""
    distinct = payloads.dropDuplicates(["month", "fetched_at"])
    lengths = [
        _length(F.when(F.col("hourly").isNotNull(), F.col("hourly").getField(field))).alias(name)
        for (field, _), name in zip(HOURLY_ARRAYS, LENGTH_COLUMNS)
    ]
    n = [F.col(c) for c in LENGTH_COLUMNS]
    accepted = F.col("hourly").isNotNull()
    for c in n:
        accepted = accepted & c.isNotNull() & (c == n[0])
    return distinct.select("month", "fetched_at", "hourly", *lengths) \
        .withColumn("accepted", F.coalesce(accepted, F.lit(False)))


def refused_payloads(judged: DataFrame) -> DataFrame:
    """The refused ones of :func:`payload_lengths` with the reason, to be kept for later."""
    reason = F.when(F.col("hourly").isNull(), "no hourly data").when(
        F.greatest(*(F.col(c).isNull() for c in LENGTH_COLUMNS)), "an array is missing").otherwise("arrays of unequal length")
    return judged.where(~F.col("accepted")).select("month", "fetched_at", *(F.col(c).cast("int").alias(c) for c in LENGTH_COLUMNS), reason.alias("reason"), "hourly")


def quarantined_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads that a load would refuse: month, fetch time and the length of each array."""
    return refused_payloads(payload_lengths(payloads)).drop("reason", "hourly")


def accepted_payloads(payloads: DataFrame) -> DataFrame:
    """Accepted payloads with their row count ``rows`` (the common array length)."""
    return (payload_lengths(payloads).where(F.col("accepted"))
            .select("month", "fetched_at", "hourly", F.col("n_time").cast("long").alias("rows")))


def latest_accepted_payloads(payloads: DataFrame) -> DataFrame:
    """For each month, its most recently fetched accepted payload.

    Applying accepted payloads in fetch order, each replacing its month,
    leaves exactly these.
    """
    accepted = accepted_payloads(payloads)
    latest = accepted.groupBy("month").agg(F.max("fetched_at").alias("fetched_at"))
    return accepted.join(latest, ["month", "fetched_at"],
                         "left_semi")


def flatten_payloads(accepted: DataFrame) -> DataFrame:
    """One raw weather row per array position of each accepted payload.

    ``obs_time`` is the local time read as wall clock, without any zone
    conversion; NULL elements stay NULL and a time repeated at a clock change
    gives two rows.
    """
    zipped = F.arrays_zip(*[F.col("hourly").getField(f).alias(f) for f, _ in HOURLY_ARRAYS])
    rows = accepted.select("month", "fetched_at", F.inline(zipped))
    text = F.col("time")
    obs_time = F.when(text.rlike(_LOCAL_TIME),
                      F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd'T'HH:mm")))
    return rows.select(
        obs_time.alias("obs_time"),
        F.col("temperature_2m").alias("temperature_c"),
        F.col("precipitation").alias("precipitation_mm"),
        F.col("snowfall").alias("snowfall_cm"),
        F.col("wind_speed_10m").alias("wind_speed_kmh"),
        F.col("month").alias("source_month"),
        F.col("fetched_at").alias("loaded_at"),
    )
