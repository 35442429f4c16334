"""Approximate aggregates backed by mergeable sketches.

Both run as ordinary partial and final aggregations: each task folds its rows
into a small sketch per group and only sketches cross the shuffle, so a zone
holding a large share of all trips costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Quantile sketch accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.004


def approx_zone_fare_quantiles(fact: DataFrame) -> DataFrame:
    """Per pickup zone: exact trips and approximate median and 90th-percentile fare."""
    q = F.percentile_approx("fare_amount", [0.5, 0.9], QUANTILE_ACCURACY)
    return (fact.groupBy("pickup_zone_id")
            .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
            .select("pickup_zone_id", "trips", F.col("_q")[0].alias("fare_p50"),
                    F.col("_q")[1].alias("fare_p90")))


def approx_distinct_trips_by_month(staged: DataFrame) -> DataFrame:
    """Per file month: exact row count and an estimate of distinct trip ids."""
    return (staged.groupBy("source_month")
            .agg(F.count(F.lit(1)).alias("raw_rows"),
                 F.approx_count_distinct("trip_id", DISTINCT_RSD).alias("approx_distinct_trips")))
