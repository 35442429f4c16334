"""Approximate aggregates against exact answers, and the regression against numpy."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Window, functions as F

from tripmart.operators.approx import approx_distinct_trips_by_month, approx_zone_fare_quantiles
from tripmart.operators.model import WEATHER_TERMS, hourly_model_rows, weather_demand_regression
from tripmart.plans.layers import Layers


def test_quantiles_within_rank_bound(spark, sf001):
    fact = Layers(spark, sf001).fact
    approx = approx_zone_fare_quantiles(fact)
    w = Window.partitionBy("pickup_zone_id").orderBy("fare_amount")
    ranked = fact.select("pickup_zone_id", "fare_amount", F.row_number().over(w).alias("r"),
                         F.count(F.lit(1)).over(Window.partitionBy("pickup_zone_id")).alias("n"))
    joined = ranked.join(approx, "pickup_zone_id")
    checks = joined.groupBy("pickup_zone_id", "n", "trips").agg(
        F.min(F.when(F.col("fare_amount") == F.col("fare_p50"), F.col("r"))).alias("lo50"),
        F.max(F.when(F.col("fare_amount") == F.col("fare_p50"), F.col("r"))).alias("hi50"),
        F.min(F.when(F.col("fare_amount") == F.col("fare_p90"), F.col("r"))).alias("lo90"),
        F.max(F.when(F.col("fare_amount") == F.col("fare_p90"), F.col("r"))).alias("hi90")).collect()
    assert checks
    for c in checks:
        assert c.n == c.trips
        for lo, hi, p in ((c.lo50, c.hi50, 0.5), (c.lo90, c.hi90, 0.9)):
            target = math.ceil(p * c.n)
            slack = 0.01 * c.n
            assert lo - slack <= target <= hi + slack, (c, p)


def test_distinct_estimate_within_two_percent(spark, sf001):
    staged = Layers(spark, sf001).staged_trips
    exact = {r.source_month: r.n for r in staged.groupBy("source_month")
             .agg(F.count_distinct("trip_id").alias("n")).collect()}
    for r in approx_distinct_trips_by_month(staged).collect():
        assert abs(r.approx_distinct_trips - exact[r.source_month]) <= 0.02 * exact[r.source_month]


def test_regression_matches_least_squares(spark, sf001):
    L = Layers(spark, sf001)
    rows = hourly_model_rows(L.fact, L.weather, L.dates)
    got = {r.term: (r.coefficient, r.hours) for r in weather_demand_regression(rows).collect()}
    data = rows.toPandas()
    x = np.column_stack([np.ones(len(data))] + [data[t].to_numpy() for t in WEATHER_TERMS] +
                        [(data["slot"] == s).to_numpy(float) for s in range(1, 48)])
    beta, *_ = np.linalg.lstsq(x, data["trips"].to_numpy(), rcond=None)
    for i, term in enumerate(WEATHER_TERMS):
        assert math.isclose(got[term][0], beta[i + 1], rel_tol=1e-6, abs_tol=1e-6), term
        assert got[term][1] == len(data)
