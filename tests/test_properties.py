"""Invariants on generated trips: counts add up and results do not depend on partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from tests.rows import landed_df, trip
from tripmart.operators.marts import mart_data_quality
from tripmart.operators.staging import stage_trips
from tripmart.operators.star import build_clustered_fact, build_fact_trips
from tripmart.sources.trips import conform_trips

money = st.one_of(st.none(), st.sampled_from([-5.0, 0.0, 0.01, 2.5, 10.0, 12.345, 99.99]))
trips = st.lists(st.fixed_dictionaries({
    "minute": st.integers(0, 3000),
    "length": st.integers(-120, 30000),
    "fare_amount": money,
    "tip_amount": money,
    "total_amount": money,
    "trip_distance": st.one_of(st.none(), st.sampled_from([-1.0, 0.0, 0.05, 0.1, 3.3, 200.0, 250.0])),
    "PULocationID": st.one_of(st.none(), st.integers(1, 4)),
    "payment_type": st.one_of(st.none(), st.integers(0, 9)),
    "source_month": st.sampled_from(["2024-01", "2024-02"]),
}), min_size=1, max_size=40)


def build(spark, specs):
    rows = []
    for s in specs:
        start = dt.datetime(2024, 1, 30) + dt.timedelta(minutes=s["minute"])
        rows.append(trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(seconds=s["length"]),
                         fare_amount=s["fare_amount"], tip_amount=s["tip_amount"], total_amount=s["total_amount"],
                         trip_distance=s["trip_distance"], PULocationID=s["PULocationID"],
                         payment_type=s["payment_type"], source_month=s["source_month"]))
        if s["minute"] % 3 == 0:
            rows.append(dict(rows[-1], tip_amount=None if s["tip_amount"] else 1.0))
    return conform_trips(landed_df(spark, rows))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(specs=trips)
def test_counts_add_up_and_partitioning_does_not_matter(spark, specs):
    raw = build(spark, specs)
    staged = stage_trips(raw)
    quality = mart_data_quality(staged).collect()
    assert sum(r.raw_rows for r in quality) == raw.count()
    assert all(r.valid_rows + r.rejected_rows == r.raw_rows for r in quality)
    valid = sum(r.valid_rows for r in quality)
    one = build_fact_trips(stage_trips(raw.repartition(1)))
    many = build_fact_trips(stage_trips(raw.repartition(7)))
    clustered = build_clustered_fact(stage_trips(raw.repartition(3)))
    assert one.count() <= valid
    assert one.select("trip_id").distinct().count() == one.count()
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    assert one.exceptAll(clustered).count() == 0 and clustered.exceptAll(one).count() == 0
    assert one.where(F.col("source_month") != F.substring(F.col("pickup_datetime").cast("string"), 1, 7)).count() == 0
