"""Warehouses that stay in use: changing columns, backlogs, retention, weather loads and the dashboard."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.rows import landed_df, trip
from tripmart.plans import queries as q
from tripmart.plans.backlog import run_backlog, run_backlog_job
from tripmart.plans.dashboard import publish_dashboard
from tripmart.plans.retention import keep_recent_months, months_held, refresh_monthly_tables
from tripmart.plans.warehouse import TRIPS, WEATHER, ZONES, Warehouse
from tripmart.sources.requests import resolve_run_requests
from tripmart.sources.weather import PAYLOAD_SCHEMA


def in_month(month: int, **changes) -> dict:
    day = dt.datetime(2024, month, 5, 8)
    return trip(**{"source_month": f"2024-{month:02}", "tpep_pickup_datetime": day, "tpep_dropoff_datetime": day + dt.timedelta(minutes=15)} | changes)


def files(wh: Warehouse, table: str) -> dict[str, float]:
    return {p: os.path.getmtime(p) for p in glob.glob(f"{wh.path(table)}/*/*.parquet")}


def test_columns_changed_between_deliveries_last(spark):
    wh = q.fresh_warehouse(spark, "model")
    deliver = lambda rows: (wh.apply_trip_deliveries(landed_df(spark, rows)), wh.upsert_fact())
    seen = lambda: {(r["source_month"], r["tip_amount"]): r["vendor_id"] for r in wh.fact().collect()}
    at = lambda month: dt.datetime(2024, month, 20)
    deliver([in_month(1, landed_at=at(2)), in_month(2, landed_at=at(2))])
    wh.change_fact_model(add={"vendor_id": "vendor_id"}, drop=["avg_speed_mph"])
    assert wh.fact().columns[-2:] == ["source_month", "vendor_id"] and "avg_speed_mph" not in wh.fact().columns
    assert set(seen().values()) == {None}
    deliver([in_month(3, landed_at=at(4), VendorID=2)])
    # The latest month so far belongs to the batch and is replaced; the one before stays.
    assert seen() == {("2024-01", 2.0): None, ("2024-02", 2.0): 1, ("2024-03", 2.0): 2}
    deliver([in_month(3, landed_at=at(5), VendorID=2, fare_amount=11.0, tip_amount=1.0)])
    assert seen() == {("2024-01", 2.0): None, ("2024-02", 2.0): 1, ("2024-03", 2.0): 2, ("2024-03", 1.0): 2}
    wh.upsert_fact(full_refresh=True)
    assert seen()["2024-01", 2.0] == 1
    for bad in ({"drop": ["trip_id"]}, {"drop": ["nothing"]}, {"add": {"fare_amount": "1"}}):
        with pytest.raises(ValueError):
            wh.change_fact_model(**bad)


def test_model_change_leaves_all_else_as_it_was(spark, sf0001):
    changed, plain = q.upsert_with_model_change(spark, sf0001), q.incremental_fact_upsert(spark, sf0001).drop("avg_speed_mph")
    assert changed.columns == [*plain.columns, "vendor_id"]
    assert changed.drop("vendor_id").exceptAll(plain).isEmpty() and plain.exceptAll(changed.drop("vendor_id")).isEmpty()
    filled = {r["source_month"]: r["n"] for r in changed.groupBy("source_month").agg(F.count("vendor_id").alias("n")).collect()}
    assert filled["2023-10"] == 0 and filled["2024-03"] > 0


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_backlog_equals_one_request_after_the_other(spark, request, name):
    folder = request.getfixturevalue(name)
    layers = q.Layers(spark, folder)
    micros = lambda c: F.unix_micros(c).alias(c)
    trips = [tuple(r) for r in q.all_trip_deliveries(layers).groupBy("source_month", "landed_at").count().select("source_month", micros("landed_at"), "count").collect()]
    weather = [tuple(r) for r in q.Warehouse(spark, "").spark.read.parquet(f"{folder}/weather_payloads.parquet").dropDuplicates(["month", "fetched_at"])
               .where("size(hourly.time) >= 0 and size(hourly.time) = size(hourly.temperature_2m) and size(hourly.time) = size(hourly.precipitation) "
                      "and size(hourly.time) = size(hourly.snowfall) and size(hourly.time) = size(hourly.wind_speed_10m)")
               .select("month", micros("fetched_at"), F.size("hourly.time")).collect()]
    zones = q.load_zone_lookup(spark, folder).count() or None
    requests = layers.landed("run_requests")
    expected = {}
    for r in resolve_run_requests(requests).where("accepted").drop("dataset").join(requests, "request_id").withColumn("at", F.unix_micros("requested_at")).collect():
        latest = lambda loads: max(((at, n) for month, at, n in loads if month == r["month_text"] and at <= r["at"]), default=(None, None))
        asked = lambda dataset: r["dataset"] in ("all", dataset)
        expected[r["request_id"]] = (r["month_text"], *(latest(trips) if asked("trips") else (None, None)),
                                     *(latest(weather) if asked("weather") else (None, None)), zones if asked("zones") else None)
    found = run_backlog(spark, folder).select("request_id", "month_text", micros("trips_landed_at"), "trip_rows", micros("weather_fetched_at"), "weather_rows", "zone_rows")
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected


def test_backlog_that_begins_with_zones_leaves_the_last_loads(spark):
    """Made-up requests: zones first, then January before and after its second delivery."""
    wh = q.fresh_warehouse(spark, "backlog")
    at = lambda day: dt.datetime(2024, 3, day)
    trips = landed_df(spark, [in_month(1, landed_at=at(2)), in_month(1, landed_at=at(2)), in_month(1, landed_at=at(6), tip_amount=1.0), in_month(2, landed_at=at(9))])
    asked = [(1, at(1), "manual", None, "2024-01", "zones", 1), (2, at(3), "manual", None, "2024-01", "trips", 1), (3, at(7), "manual", None, "2024-01", "all", 1)]
    requests = spark.createDataFrame(asked, "request_id long, requested_at timestamp, trigger string, interval_start timestamp_ntz, conf_month string, dataset string, attempt int")
    zones = spark.createDataFrame([(1, "A", "Z", "S")], "LocationID int, Borough string, Zone string, service_zone string")
    found = run_backlog_job(wh, requests, trips, spark.createDataFrame([], PAYLOAD_SCHEMA), zones).orderBy("request_id").collect()
    assert [(r["trip_rows"], r["weather_rows"], r["zone_rows"]) for r in found] == [(None, None, 1), (2, None, None), (1, None, 1)]
    assert [r["tip_amount"] for r in wh.raw_trips().collect()] == [1.0] and wh.raw_weather().isEmpty()
    log = {r["dataset"]: r["count"] for r in wh.read_log().groupBy("dataset").count().collect()}
    assert log == {TRIPS: 2, ZONES: 2}


def test_retention_on_a_warehouse_opened_again(spark):
    built = q.fresh_warehouse(spark, "retention")
    built.apply_trip_deliveries(landed_df(spark, [in_month(m, total_amount=10.0 * m) for m in range(1, 6)]))
    built.build_fact()
    refresh_monthly_tables(built)
    wh = Warehouse(spark, built.root)
    kept = {p for p in files(wh, "raw_trips") if "2024-01" not in p and "2024-02" not in p}
    before = files(wh, "raw_trips")
    wh.empty_months("raw_trips", ["2024-01"])  # a run that stopped after its first step
    keep_recent_months(wh, 3)
    state = lambda: sorted(tuple(r) for r in months_held(wh).collect())
    assert state() == [("2024-03", 1, 1, 1, None), ("2024-04", 1, 1, 1, 33.33), ("2024-05", 1, 1, 1, 25.0)]
    assert all(files(wh, "raw_trips")[p] == before[p] for p in kept)
    first = state()
    keep_recent_months(wh, 3)
    assert state() == first
    keep_recent_months(wh, 9)
    assert state() == first


def test_weather_loads_touch_only_their_month_and_keep_refused_payloads(spark):
    """Payloads made up for the test: two months, one of them fetched again, and two that can't be read."""
    hours = lambda n, **other: dict(dict.fromkeys(("temperature_2m", "precipitation", "snowfall", "wind_speed_10m"), [1.0] * n), time=[f"2024-01-01T{h:02}:00" for h in range(n)], **other)
    payload = lambda month, day, hourly: (month, dt.datetime(2024, 5, day), 1.0, 1.0, "x", hourly)
    frame = lambda *rows: spark.createDataFrame(list(rows), PAYLOAD_SCHEMA)
    wh = q.fresh_warehouse(spark, "weather")
    assert wh.apply_weather_payloads(frame(payload("2024-01", 1, None), payload("2024-01", 2, hours(2) | {"snowfall": [1.0]}))) == 0
    assert wh.raw_weather().isEmpty()
    assert {r["reason"] for r in wh.refused_weather().collect()} == {"no hourly data", "arrays of unequal length"}
    wh.apply_weather_payloads(frame(payload("2024-01", 3, hours(2)), payload("2024-02", 3, hours(3))))
    before = {p: t for p, t in files(wh, "raw_weather").items() if "2024-02" in p}
    wh.apply_weather_payloads(frame(payload("2024-01", 4, hours(1))))
    count = lambda: {r["source_month"]: r["count"] for r in wh.raw_weather().groupBy("source_month").count().collect()}
    assert count() == {"2024-01": 1, "2024-02": 3} and before.items() <= files(wh, "raw_weather").items()
    wh.apply_weather_payloads(frame(payload("2024-01", 5, hours(0))))
    assert count() == {"2024-02": 3} and wh.refused_weather().count() == 2
    assert wh.read_log().where(F.col("dataset") == WEATHER).count() == 4


def test_dashboard_equals_its_single_panels(spark, sf0001):
    found = {(r["panel"], r["item"], r["series"]): r["value"] for r in publish_dashboard(spark, sf0001).collect()}
    panels = {"headline": (q.headline_kpis, None), "hourly": (q.hourly_demand_profile, "hour_of_day"), "zones": (q.top_zone_labels, "zone"),
              "weather": (q.mart_weather_impact, "weather_category"), "revenue": (q.mart_monthly_revenue, "source_month"), "quality": (q.mart_data_quality, "source_month")}
    shown = {"weather": ["avg_trips_per_hour", "avg_tip_pct"], "revenue": ["revenue", "revenue_3m_avg"]}
    expected = {}
    for panel, (query, key) in panels.items():
        for row in query(spark, sf0001).collect():
            for series in shown.get(panel, [c for c in row.asDict() if c != key]):
                expected[panel, str(row[key]) if key else "all", series] = row[series]
    assert found == pytest.approx(expected)
