"""Declarative data-quality checks. Each returns offending rows; none means pass.

Row checks on one table share a single aggregation; key checks aggregate
before they join, so a relationship check shuffles one row per distinct
value and task, not one per fact row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from tripmart.functions import date_text

ACCEPTED_PAYMENT_CODES = [0, 1, 2, 3, 4, 5, 6]
MAX_TIP_SHARE = 2.0


def _text(col: str, dtype: str):
    c = F.col(col)
    if dtype == "date":
        return date_text(c)
    return c.cast("string")


def null_counts(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """``(table_name, column_name, failures)`` with the NULL count of each column, one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return (counts.unpivot([], columns, "column_name", "failures")
            .select(F.lit(table_name).alias("table_name"), "column_name",
                    F.col("failures").cast("long").alias("failures")))


def repeated_values(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Each non-NULL value of ``column`` that occurs more than once, with its count."""
    dtype = dict(df.dtypes)[column]
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                    _text(column, dtype).alias("value"), "occurrences"))


def check_payment_codes(staged: DataFrame) -> DataFrame:
    """Staged payment codes outside 0 to 6 and how many rows carry each; NULL passes."""
    code = F.col("payment_type_id")
    return (staged.where(code.isNotNull() & ~code.isin(ACCEPTED_PAYMENT_CODES))
            .groupBy("payment_type_id").agg(F.count(F.lit(1)).alias("rows")))


def missing_parents(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Non-NULL values of ``child.column`` absent from ``parent.key`` with their row counts."""
    dtype = dict(child.dtypes)[column]
    values = (child.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("rows")))
    keys = parent.select(F.col(key).alias("_key")).distinct()
    missing = values.join(keys, F.col(column) == F.col("_key"),
                          "left_anti")
    return missing.select(F.lit(column).alias("column_name"), _text(column, dtype).alias("value"), "rows")


def check_dimension_links(fact: DataFrame, zones: DataFrame, payments: DataFrame,
                          dates: DataFrame) -> DataFrame:
    """Fact values with no dimension row: both zones, the payment code and the pickup date."""
    parts = [
        missing_parents(fact, "pickup_zone_id", zones, "zone_id"),
        missing_parents(fact, "dropoff_zone_id", zones, "zone_id"),
        missing_parents(fact, "payment_type_id", payments, "payment_type_id"),
        missing_parents(fact, "pickup_date", dates, "date_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


def check_dropoff_after_pickup(fact: DataFrame) -> DataFrame:
    """Ids of fact trips whose dropoff is at or before pickup."""
    return fact.where(F.col("dropoff_datetime") <= F.col("pickup_datetime")).select("trip_id")


def check_positive_fares(fact: DataFrame) -> DataFrame:
    """Ids of fact trips whose fare or total is not positive."""
    return fact.where((F.col("fare_amount") <= 0) | (F.col("total_amount") <= 0)).select("trip_id")


def check_tip_outliers(fact: DataFrame) -> DataFrame:
    """Ids of fact trips whose tip share exceeds two; a NULL share passes."""
    return fact.where(F.col("tip_pct") > MAX_TIP_SHARE).select("trip_id")


def check_not_null_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of the eleven key columns that must be filled."""
    pairs = [
        ("stage_trips", ["trip_id", "pickup_datetime"]),
        ("build_fact_trips", ["trip_id", "pickup_zone_id"]),
        ("stage_zones", ["zone_id"]),
        ("stage_weather_hours", ["weather_hour"]),
        ("dim_zone", ["zone_id"]),
        ("dim_date", ["date_id"]),
        ("dim_payment", ["payment_type_id"]),
        ("dim_weather", ["weather_hour"]),
        ("mart_weather_impact", ["weather_category"]),
    ]
    return reduce(DataFrame.unionByName, [null_counts(tables[t], t, cols) for t, cols in pairs])


UNIQUE_KEYS = [
    ("stage_zones", "zone_id"),
    ("stage_weather_hours", "weather_hour"),
    ("build_fact_trips", "trip_id"),
    ("dim_zone", "zone_id"),
    ("dim_weather", "weather_hour"),
    ("dim_date", "date_id"),
    ("dim_payment", "payment_type_id"),
    ("mart_weather_impact", "weather_category"),
]


def check_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated non-NULL values in the eight columns that must be unique."""
    return reduce(DataFrame.unionByName,
                  [repeated_values(tables[t], t, c) for t, c in UNIQUE_KEYS])


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """All 27 checks, one row each, with failures and pass or fail. Nothing is rolled back.

    ``tables`` maps stage_trips, build_fact_trips, stage_zones,
    stage_weather_hours, dim_zone, dim_date, dim_payment, dim_weather and
    mart_weather_impact to DataFrames. Failures count offending rows, and for
    uniqueness the values that repeat.
    """
    fact = tables["build_fact_trips"]
    not_null = check_not_null_keys(tables).select(
        "table_name", F.lit("not_null").alias("check_name"), "column_name", "failures")
    unique_parts = []
    for t, c in UNIQUE_KEYS:
        repeats = repeated_values(tables[t], t, c).agg(F.count(F.lit(1)).alias("failures"))
        unique_parts.append(repeats.select(F.lit(t).alias("table_name"), F.lit("unique").alias("check_name"),
                                           F.lit(c).alias("column_name"), "failures"))
    unique = reduce(DataFrame.unionByName, unique_parts)
    accepted = check_payment_codes(tables["stage_trips"]).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("failures")).select(
        F.lit("stage_trips").alias("table_name"), F.lit("accepted_values").alias("check_name"),
        F.lit("payment_type_id").alias("column_name"), "failures")
    links = check_dimension_links(fact, tables["dim_zone"], tables["dim_payment"], tables["dim_date"])
    relation_columns = ["pickup_zone_id", "dropoff_zone_id", "payment_type_id", "pickup_date"]
    link_counts = links.groupBy("column_name").agg(F.sum("rows").alias("failures"))
    relations = (fact.sparkSession.createDataFrame([(c,) for c in relation_columns], "column_name string")
                 .join(link_counts, "column_name", "left")
                 .select(F.lit("build_fact_trips").alias("table_name"),
                         F.lit("relationships").alias("check_name"), "column_name",
                         F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures")))
    c = F.col
    custom = fact.agg(
        F.count_if(c("dropoff_datetime") <= c("pickup_datetime")).alias("dropoff_after_pickup"),
        F.count_if((c("fare_amount") <= 0) | (c("total_amount") <= 0)).alias("positive_fares"),
        F.count_if(c("tip_pct") > MAX_TIP_SHARE).alias("tip_outliers"),
    ).unpivot([], ["dropoff_after_pickup", "positive_fares", "tip_outliers"], "check_name", "failures") \
        .select(F.lit("build_fact_trips").alias("table_name"), "check_name",
                F.lit(None).cast("string").alias("column_name"), F.col("failures").cast("long"))
    report = reduce(DataFrame.unionByName, [not_null, unique, accepted, relations, custom])
    return report.select("table_name", "check_name", "column_name", "failures",
                         F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"))
