"""Validity, rounding, defaults and deduplication on hand-built edge rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.rows import landed_df, minutes_after, trip
from tripmart.operators.marts import mart_data_quality
from tripmart.operators.staging import stage_trips
from tripmart.operators.star import build_fact_trips
from tripmart.sources.trips import conform_trips


def staged_one(spark, **changes):
    return stage_trips(conform_trips(landed_df(spark, [trip(**changes)]))).first()


def test_base_trip_is_valid_with_derived_values(spark):
    row = staged_one(spark)
    assert row.is_valid and row.trip_minutes == 15.0
    fact = build_fact_trips(stage_trips(conform_trips(landed_df(spark, [trip()])))).first()
    assert fact.tip_pct == 0.2 and fact.avg_speed_mph == 12.0
    assert fact.pickup_hour == dt.datetime(2024, 1, 15, 8, 0) and fact.pickup_date == dt.date(2024, 1, 15)
    assert len(row.trip_id) == 32 and row.trip_id == row.trip_id.lower()


@pytest.mark.parametrize("distance,valid", [(0.1, True), (200.0, True), (-1.0, False), (0.0, False),
                                            (0.09, False), (200.01, False)])
def test_distance_bounds(spark, distance, valid):
    assert staged_one(spark, trip_distance=distance).is_valid is valid


@pytest.mark.parametrize("end,minutes,valid", [
    (minutes_after(seconds=59.7), 1.0, True),
    (minutes_after(seconds=60), 1.0, True),
    (minutes_after(minutes=360), 360.0, True),
    (minutes_after(seconds=-60), -1.0, False),
    (minutes_after(), 0.0, False),
    (minutes_after(seconds=59), 0.98, False),
    (minutes_after(minutes=360, seconds=1), 360.02, False),
])
def test_duration_bounds_use_rounded_minutes(spark, end, minutes, valid):
    row = staged_one(spark, tpep_dropoff_datetime=end)
    assert row.trip_minutes == minutes and row.is_valid is valid


@pytest.mark.parametrize("changes", [
    {"fare_amount": 0.0}, {"total_amount": 0.0}, {"tip_amount": 20.01}, {"PULocationID": None},
    {"DOLocationID": None}, {"source_month": "2024-02"}, {"fare_amount": None}, {"tip_amount": None},
    {"trip_distance": None}, {"tpep_dropoff_datetime": None},
])
def test_invalid_rows(spark, changes):
    assert staged_one(spark, **changes).is_valid is False


@pytest.mark.parametrize("changes,tip_pct,payment", [
    ({"tip_amount": 20.0}, 2.0, 1), ({"tip_amount": -1.0}, -0.1, 1),
    ({"payment_type": 2}, None, 2), ({"payment_type": None}, None, 5),
])
def test_tip_share_and_payment_default(spark, changes, tip_pct, payment):
    fact = build_fact_trips(stage_trips(conform_trips(landed_df(spark, [trip(**changes)])))).first()
    assert fact.tip_pct == tip_pct and fact.payment_type_id == payment


def test_reasons_counted_and_nulls_uncounted(spark):
    rows = [trip(), trip(fare_amount=0.0), trip(trip_distance=0.0),
            trip(tpep_dropoff_datetime=minutes_after()), trip(fare_amount=None), trip(total_amount=0.0)]
    q = mart_data_quality(stage_trips(conform_trips(landed_df(spark, rows)))).first()
    assert (q.raw_rows, q.valid_rows, q.rejected_rows) == (6, 1, 5)
    assert (q.non_positive_fare, q.bad_duration, q.bad_distance) == (1, 1, 1)
    assert q.rejected_pct == 83.33


def test_dedup_keeps_smallest_tip_and_ignores_invalid_rows(spark):
    rows = [trip(tip_amount=3.0), trip(tip_amount=2.0), trip(tip_amount=None),
            trip(tip_amount=1.0, source_month="2024-02")]
    staged = stage_trips(conform_trips(landed_df(spark, rows)))
    assert staged.select("trip_id").distinct().count() == 1
    fact = build_fact_trips(staged).collect()
    assert len(fact) == 1 and fact[0].tip_amount == 2.0


def test_integer_coercion_half_to_even_and_nan(spark):
    rows = [trip(passenger_count=2.5), trip(passenger_count=3.5), trip(passenger_count=float("nan")),
            trip(congestion_surcharge=float("nan"))]
    raw = conform_trips(landed_df(spark, rows)).collect()
    assert [r.passenger_count for r in raw] == [2, 4, None, 1]
    assert raw[3].congestion_surcharge is None


def test_unparsable_text_counts_become_null(spark):
    df = landed_df(spark, [trip()]).withColumn("passenger_count", F.lit("abc"))
    assert conform_trips(df).first().passenger_count is None


def test_mixed_case_unknown_and_missing_columns(spark):
    df = (landed_df(spark, [trip()]).withColumnRenamed("VendorID", "vendorID")
          .withColumn("surprise", F.lit(1)).drop("Airport_fee"))
    raw = conform_trips(df)
    assert len(raw.columns) == 21 and "surprise" not in raw.columns
    row = raw.first()
    assert row.vendor_id == 1 and row.airport_fee is None
    assert stage_trips(raw).first().airport_fee == 0.0


def test_wall_clock_survives_daylight_saving_gap(spark):
    start = dt.datetime(2024, 3, 10, 1, 50)
    end = dt.datetime(2024, 3, 10, 3, 10)
    row = staged_one(spark, tpep_pickup_datetime=start, tpep_dropoff_datetime=end, source_month="2024-03")
    assert row.trip_minutes == 80.0
    fact = build_fact_trips(stage_trips(conform_trips(landed_df(
        spark, [trip(tpep_pickup_datetime=dt.datetime(2024, 3, 10, 2, 30), tpep_dropoff_datetime=end,
                     source_month="2024-03")])))).first()
    assert fact.pickup_hour == dt.datetime(2024, 3, 10, 2, 0)
