"""The rollup kept by deliveries, repairs of the stored fact and drift of columns, on rows that the tests build."""

from __future__ import annotations

import datetime as dt
import glob
import os
from bisect import bisect_right

import pytest
from pyspark.sql import functions as F

from tests.rows import landed_df, trip
from tripmart.operators.marts import daily_zone_kpis
from tripmart.operators.movement import NUMBER_COLUMNS, column_values, monthly_column_drift
from tripmart.operators.planning import vehicles_in_use
from tripmart.operators.staging import stage_trips
from tripmart.operators.star import build_fact_trips
from tripmart.plans import queries as q
from tripmart.plans.repair import compare_fact, repair_fact
from tripmart.plans.restatements import add_share, current_rollup, restated_figures
from tripmart.plans.warehouse import Warehouse, delivery_keys, one_delivery
from tripmart.sources.trips import conform_trips


def same(left, right) -> bool:
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def on(month: int, day: int = 5, landed: int = 1, **changes) -> dict:
    """A trip of a day in 2024, in a delivery numbered by the day in June on which it landed."""
    start = dt.datetime(2024, month, day, 8)
    return trip(**{"source_month": f"2024-{month:02}", "tpep_pickup_datetime": start, "tpep_dropoff_datetime": start + dt.timedelta(minutes=15),
                   "landed_at": dt.datetime(2024, 6, landed)} | changes)


def rounded(rollup):
    return sorted((r["pickup_date"], r["pickup_zone_id"], r["trips"], round(r["revenue"], 6), r["avg_tip_pct"] and round(r["avg_tip_pct"], 9)) for r in rollup.collect())


@pytest.mark.parametrize("name", ["sf0001", "odd"])
def test_rollup_equals_a_full_refresh_after_every_delivery(spark, request, name):
    landed = q.all_trip_deliveries(q.Layers(spark, request.getfixturevalue(name)))
    wh = q.fresh_warehouse(spark, "shares")
    for key in delivery_keys(landed):
        wh.apply_trip_deliveries(one_delivery(landed, key))
        add_share(wh, landed, key)
        assert rounded(current_rollup(wh)) == rounded(daily_zone_kpis(build_fact_trips(stage_trips(wh.raw_trips()))))


def test_restated_figures(spark):
    """January comes four times: as is, with one day dearer and one moved to another zone, unchanged, and without a valid trip."""
    second = [on(1, 5, 3, total_amount=20.0), on(1, 6, 3, PULocationID=9), on(1, 7, 3)]
    rows = [on(1, 5), on(1, 6), on(1, 7), on(2, 5, 2), *second, *({**r, "landed_at": dt.datetime(2024, 6, 4)} for r in second), on(1, 5, 5, fare_amount=-1.0)]
    landed = landed_df(spark, rows)
    wh = q.fresh_warehouse(spark, "restated")
    assert restated_figures(wh).isEmpty() and current_rollup(wh).isEmpty()
    keys = delivery_keys(landed)
    for key in [*keys, keys[2]]:  # an older delivery applied again changes nothing
        add_share(wh, landed, key)
    found = sorted((r["landed_at"].day, r["pickup_date"].day, r["pickup_zone_id"], *tuple(r)[4:]) for r in restated_figures(wh).collect())
    assert found == [(3, 5, 1, 1, 1, 13.5, 20.0), (3, 6, 1, 1, 0, 13.5, 0.0), (3, 6, 9, 0, 1, 0.0, 13.5),
                     (5, 5, 1, 1, 0, 20.0, 0.0), (5, 6, 9, 1, 0, 13.5, 0.0), (5, 7, 1, 1, 0, 13.5, 0.0)]
    assert [r["pickup_date"].month for r in current_rollup(wh).collect()] == [2]


def test_repair_rebuilds_stale_months_only(spark):
    """January gets a dearer and a new trip and loses one, February loses its only trip, March stays."""
    built = q.fresh_warehouse(spark, "repair")
    built.apply_trip_deliveries(landed_df(spark, [on(1, 5), on(1, 6), on(2), on(3)]))
    built.build_fact()
    built.apply_trip_deliveries(landed_df(spark, [on(1, 5, 2, tip_amount=3.0), on(1, 8, 2), on(2, 5, 2, trip_distance=0.0)]))
    wh = Warehouse(spark, built.root)
    march = lambda: {p: os.path.getmtime(p) for p in glob.glob(f"{wh.path('fact_trips')}/source_month=2024-03/*.parquet")}
    before = march()
    found = sorted(tuple(r) for r in repair_fact(wh).collect())
    assert found == [("2024-01", 2, 2, 1, 1, 1, 27.0, 27.0, True), ("2024-02", 1, 0, 0, 1, 0, 13.5, 0.0, True), ("2024-03", 1, 1, 0, 0, 0, 13.5, 13.5, False)]
    assert march() == before and same(wh.fact(), build_fact_trips(stage_trips(wh.raw_trips())))
    assert [r["stale"] for r in repair_fact(wh).collect()] == [False, False]


def test_repair_after_upserts(spark, sf0001):
    wh = q.upserted_warehouse(spark, sf0001, "repair")
    assert repair_fact(wh).where("stale").count() > 0
    assert compare_fact(wh).where("stale").isEmpty() and same(wh.fact(), build_fact_trips(stage_trips(wh.raw_trips())))


def test_vehicles_in_use_at_the_edges_of_hours(spark):
    """One trip ends as another starts; one lasts over a whole hour and midnight, and ends on the hour."""
    at = lambda day, hour, minute=0: dt.datetime(2024, 3, day, hour, minute)
    ride = lambda start, end: trip(source_month="2024-03", tpep_pickup_datetime=start, tpep_dropoff_datetime=end)
    rows = [ride(at(9, 8, 10), at(9, 8, 30)), ride(at(9, 8, 30), at(9, 8, 40)), ride(at(9, 22, 30), at(10, 1)), ride(at(10, 0, 15), at(10, 0, 45))]
    # 02:00 to 03:00 on 10 March doesn't exist in New York, the zone of the test session.
    rows += [ride(at(10, 1, 30), at(10, 3, 30))]
    found = vehicles_in_use(build_fact_trips(stage_trips(conform_trips(landed_df(spark, rows))))).orderBy("hour_start").collect()
    assert [tuple(r) for r in found] == [
        (at(9, 8), 1, at(9, 8, 10), 0.5), (at(9, 22), 1, at(9, 22, 30), 0.5), (at(9, 23), 1, at(9, 23), 1.0), (at(10, 0), 2, at(10, 0, 15), 1.5),
        (at(10, 1), 1, at(10, 1, 30), 0.5), (at(10, 2), 1, at(10, 2), 1.0), (at(10, 3), 1, at(10, 3), 0.5)]


@pytest.mark.parametrize("name", ["sf0001", "odd"])
def test_column_drift_equals_brute_force(spark, request, name):
    raw = q.reload_trip_months(spark, request.getfixturevalue(name)).select("source_month", *NUMBER_COLUMNS)
    held = {}
    for row in raw.collect():
        for column in NUMBER_COLUMNS:
            held.setdefault(row["source_month"], {}).setdefault(column, []).append(row[column])
    expected = {}
    for before, month in zip(sorted(held), sorted(held)[1:]):
        for column in NUMBER_COLUMNS:
            then, now = held[before][column], held[month][column]
            old, new = (sorted(v for v in values if v is not None) for values in (then, now))
            gap = max(abs(bisect_right(new, x) / len(new) - bisect_right(old, x) / len(old)) for x in {*old, *new}) if old and new else None
            expected[month, column] = (1 - len(new) / len(now), 1 - len(old) / len(then), gap)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in monthly_column_drift(column_values(raw.union(raw))).collect()}
    assert found.keys() == expected.keys() and len(NUMBER_COLUMNS) == 16
    for key, figures in expected.items():
        assert found[key] == pytest.approx(figures), key


def test_one_layout_serves_days_and_zones(spark):
    """One trip for each of 32 days and 32 zones, 16 to a file."""
    fact = spark.range(1024).select(F.col("id").cast("string").alias("trip_id"), F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 32).cast("int")).alias("pickup_date"),
                                    F.floor(F.col("id") / 32).cast("int").alias("pickup_zone_id"))
    built = q.fresh_warehouse(spark, "layout")
    stored = Warehouse(spark, built.root, rows_per_file=16).cluster_by_date_and_zone(fact)
    assert same(stored, fact)
    files = stored.groupBy(F.col("_metadata.file_path")).agg(*(f(c).alias(f"{c}_{name}") for c in ("pickup_date", "pickup_zone_id") for name, f in (("min", F.min), ("max", F.max))))
    total = files.count()
    assert files.where("DATE '2024-01-15' BETWEEN pickup_date_min AND pickup_date_max").count() < total / 3
    assert files.where("7 BETWEEN pickup_zone_id_min AND pickup_zone_id_max").count() < total / 3
