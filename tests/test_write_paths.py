"""Loads, reloads, upserts, retention and the stored rollup, each in a fresh warehouse."""

from __future__ import annotations

import datetime as dt
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.compare import LANDED_TABLES, assert_same_rows
from tests.rows import landed_df, trip
from tripmart.operators.marts import daily_zone_kpis
from tripmart.plans import queries as q
from tripmart.plans.reference_sql import reference_sql
from tripmart.plans.warehouse import Warehouse
from tripmart.sources.zones import ZoneLoadRefused


def new_wh(spark) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))


def _raw_sorted(df):
    cols = [c for c in df.columns if c != "loaded_at"]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_reload_keeps_latest_delivery_per_month(spark, sf001):
    raw = q.reload_trip_months(spark, sf001)
    layers = q.Layers(spark, sf001)
    landed = q.all_trip_deliveries(layers)
    latest = landed.groupBy("source_month").agg(F.max("landed_at").alias("landed_at"))
    expected = q.conform_trips(landed.join(latest, ["source_month", "landed_at"], "left_semi"))
    assert raw.count() == expected.count()
    assert raw.drop("loaded_at").exceptAll(expected.drop("loaded_at")).count() == 0
    assert expected.drop("loaded_at").exceptAll(raw.drop("loaded_at")).count() == 0


def test_applying_a_delivery_again_changes_nothing_but_the_log(spark):
    wh = new_wh(spark)
    jan = landed_df(spark, [trip(), trip(tip_amount=3.0)])
    assert wh.apply_trip_deliveries(jan) == 1
    before = _raw_sorted(wh.raw_trips())
    assert wh.apply_trip_deliveries(jan) == 1
    assert _raw_sorted(wh.raw_trips()) == before
    assert wh.read_log().where(F.col("dataset") == "yellow_trips").count() == 2
    assert wh.apply_trip_deliveries(jan, resume=True) == 0
    assert wh.read_log().where(F.col("dataset") == "yellow_trips").count() == 2


def test_weather_payload_loaded_again_is_logged_again(spark, sf0001):
    wh = new_wh(spark)
    payloads = q.Layers(spark, sf0001).landed("weather_payloads")
    first = wh.apply_weather_payloads(payloads)
    rows = wh.raw_weather().count()
    assert wh.apply_weather_payloads(payloads) == first
    assert wh.raw_weather().count() == rows
    assert wh.apply_weather_payloads(payloads, resume=True) == 0
    assert wh.read_log().where(F.col("dataset") == "weather_hourly").count() == 2 * first


def test_reload_shrinks_month_and_leaves_others(spark):
    wh = new_wh(spark)
    t1, t2 = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 20)
    jan = [trip(), trip(tip_amount=1.0)]
    feb = [trip(source_month="2024-02", tpep_pickup_datetime=dt.datetime(2024, 2, 3, 9),
                tpep_dropoff_datetime=dt.datetime(2024, 2, 3, 9, 20), landed_at=t1, tip_amount=float(i))
           for i in range(3)]
    wh.apply_trip_deliveries(landed_df(spark, jan + feb))
    wh.apply_trip_deliveries(landed_df(spark, [dict(feb[0], landed_at=t2)]))
    counts = {r.source_month: r["count"] for r in wh.raw_trips().groupBy("source_month").count().collect()}
    assert counts == {"2024-01": 2, "2024-02": 1}
    log = wh.read_log().where(F.col("dataset") == "yellow_trips").collect()
    assert sorted((r.source_month, r.rows_loaded) for r in log) == [("2024-01", 2), ("2024-02", 1), ("2024-02", 3)]


def test_earlier_delivery_never_overwrites_a_later_one(spark):
    wh = new_wh(spark)
    early = trip(landed_at=dt.datetime(2024, 2, 1), tip_amount=5.0)
    late = trip(landed_at=dt.datetime(2024, 3, 1), tip_amount=1.0)
    wh.apply_trip_deliveries(landed_df(spark, [late]))
    wh.apply_trip_deliveries(landed_df(spark, [early, late]))
    assert [r.tip_amount for r in wh.raw_trips().collect()] == [1.0]


def test_drop_month_removes_only_that_partition(spark, sf001):
    kept = q.drop_month_partition(spark, sf001, "2023-10")
    raw = q.load_raw_trips(spark, sf001)
    assert kept.where(F.col("source_month") == "2023-10").count() == 0
    assert kept.count() == raw.where(F.col("source_month") != "2023-10").count()
    absent = q.drop_month_partition(spark, sf001, "1999-01")
    assert absent.count() == raw.count()


def test_zone_load_refuses_null_or_repeated_ids(spark):
    wh = new_wh(spark)
    # Made-up zone rows for the test.
    good = spark.createDataFrame([(1, "A", "Z1", "S"), (2, "N/A", " Z2 ", "")],
                                 "LocationID int, Borough string, Zone string, service_zone string")
    assert wh.load_zones(good) == 2
    rows = sorted(wh.raw_zones().collect())
    assert rows[1].borough is None and rows[1].zone == " Z2 " and rows[1].service_zone is None
    bad = spark.createDataFrame([(1, "A", "Z", "S"), (1, "B", "Y", "S"), (None, "C", "X", "S")],
                                "LocationID int, Borough string, Zone string, service_zone string")
    with pytest.raises(ZoneLoadRefused):
        wh.load_zones(bad)
    assert wh.raw_zones().count() == 2
    assert wh.read_log().where(F.col("dataset") == "taxi_zones").count() == 1


def test_ingestion_log_counts(spark, sf001):
    log = q.ingestion_log(spark, sf001)
    by_dataset = {r.dataset: r["count"] for r in log.groupBy("dataset").count().collect()}
    layers = q.Layers(spark, sf001)
    deliveries = q.all_trip_deliveries(layers).select("source_month", "landed_at").distinct().count()
    assert by_dataset["yellow_trips"] == deliveries
    assert by_dataset["taxi_zones"] == 1
    quarantined = q.quarantined_weather_payloads(spark, sf001).count()
    payloads = layers.landed("weather_payloads").select("month", "fetched_at").distinct().count()
    assert by_dataset["weather_hourly"] == payloads - quarantined
    assert log.select("load_id").distinct().count() == log.count()
    trips_logged = log.where(F.col("dataset") == "yellow_trips").agg(F.sum("rows_loaded")).first()[0]
    assert trips_logged == q.all_trip_deliveries(layers).count()


def _simulated_upsert(folder: str) -> tuple[list[str], list[tuple]]:
    """The incremental fact, computed delivery by delivery in DuckDB."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        con.execute(f"CREATE VIEW landed_{name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    con.execute("CREATE TABLE raw AS SELECT * FROM landed_trip_records LIMIT 0")
    for name in ("zone_lookup", "weather_payloads", "run_requests"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM landed_{name}")
    con.execute("CREATE VIEW trip_records AS SELECT * FROM raw")
    con.execute("CREATE VIEW all_landed AS SELECT * FROM landed_trip_records UNION ALL BY NAME "
                "SELECT * FROM landed_trip_reloads")
    fact_sql = reference_sql("build_fact_trips")
    deliveries = con.execute("SELECT DISTINCT source_month, landed_at FROM all_landed ORDER BY landed_at").fetchall()
    fact = None
    for month, landed_at in deliveries:
        con.execute("DELETE FROM raw WHERE source_month = ?", [month])
        con.execute("INSERT INTO raw SELECT * FROM all_landed WHERE source_month = ? AND landed_at = ?",
                    [month, landed_at])
        if fact is None:
            con.execute(f"CREATE TABLE fact AS {fact_sql}")
            fact = True
            continue
        high = con.execute("SELECT max(source_month) FROM fact").fetchone()[0]
        con.execute(f"CREATE OR REPLACE VIEW trip_records AS SELECT * FROM raw WHERE source_month >= '{high}'")
        con.execute(f"CREATE OR REPLACE TABLE batch AS {fact_sql}")
        con.execute("DELETE FROM fact WHERE trip_id IN (SELECT trip_id FROM batch)")
        con.execute("INSERT INTO fact SELECT * FROM batch")
        con.execute("CREATE OR REPLACE VIEW trip_records AS SELECT * FROM raw")
    cur = con.execute("SELECT * FROM fact")
    return [d[0] for d in cur.description], cur.fetchall()


def test_incremental_upsert_matches_delivery_by_delivery_simulation(spark, sf0001):
    df = q.incremental_fact_upsert(spark, sf0001)
    cols, rows = _simulated_upsert(sf0001)
    assert_same_rows(df.columns, df.collect(), cols, rows)
    assert df.select("trip_id").distinct().count() == df.count()


def test_upsert_ignores_months_below_the_latest_until_full_refresh(spark):
    wh = new_wh(spark)
    feb = trip(source_month="2024-02", tpep_pickup_datetime=dt.datetime(2024, 2, 5, 8),
               tpep_dropoff_datetime=dt.datetime(2024, 2, 5, 8, 20), landed_at=dt.datetime(2024, 3, 1))
    wh.apply_trip_deliveries(landed_df(spark, [feb]))
    wh.upsert_fact()
    jan = trip(landed_at=dt.datetime(2024, 3, 2))
    wh.apply_trip_deliveries(landed_df(spark, [jan]))
    wh.upsert_fact()
    assert [r.source_month for r in wh.fact().collect()] == ["2024-02"]
    wh.upsert_fact(full_refresh=True)
    assert sorted(r.source_month for r in wh.fact().collect()) == ["2024-01", "2024-02"]


def test_upsert_replaces_corrected_trip_and_keeps_vanished_ones(spark):
    wh = new_wh(spark)
    t1, t2 = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 20)
    a = trip(source_month="2024-02", tpep_pickup_datetime=dt.datetime(2024, 2, 5, 8),
             tpep_dropoff_datetime=dt.datetime(2024, 2, 5, 8, 20), landed_at=t1, passenger_count=1.0)
    b = dict(a, tpep_pickup_datetime=dt.datetime(2024, 2, 6, 8), tpep_dropoff_datetime=dt.datetime(2024, 2, 6, 8, 20))
    wh.apply_trip_deliveries(landed_df(spark, [a, b]))
    wh.upsert_fact()
    corrected = dict(a, landed_at=t2, passenger_count=3.0)
    mar = trip(source_month="2024-03", tpep_pickup_datetime=dt.datetime(2024, 3, 5, 8),
               tpep_dropoff_datetime=dt.datetime(2024, 3, 5, 8, 20), landed_at=t2)
    wh.apply_trip_deliveries(landed_df(spark, [corrected, mar]))
    wh.upsert_fact()
    rows = sorted((r.source_month, str(r.pickup_date), r.passenger_count) for r in wh.fact().collect())
    assert rows == [("2024-02", "2024-02-05", 3), ("2024-02", "2024-02-06", 1), ("2024-03", "2024-03-05", 1)]


def test_rollup_refresh_switches_versions_whole(spark, sf0001):
    wh = new_wh(spark)
    fact = q.Layers(spark, sf0001).fact
    v1 = wh.refresh_rollup(daily_zone_kpis(fact), "daily_zone_kpis", ["pickup_date", "pickup_zone_id"])
    old = wh.read_rollup("daily_zone_kpis").count()
    v2 = wh.refresh_rollup(daily_zone_kpis(fact.where(F.col("source_month") == "2024-01")), "daily_zone_kpis",
                           ["pickup_date", "pickup_zone_id"])
    assert v2 > v1 and wh.current_version("daily_zone_kpis") == v2
    assert wh.read_rollup("daily_zone_kpis").count() < old
    bad = daily_zone_kpis(fact).unionByName(daily_zone_kpis(fact))
    with pytest.raises(ValueError):
        wh.refresh_rollup(bad, "daily_zone_kpis", ["pickup_date", "pickup_zone_id"])
    assert wh.current_version("daily_zone_kpis") == v2


def test_daily_zone_counts_equal_the_rollup_lookup(spark, sf001):
    counts = q.daily_zone_counts(spark, sf001).select("pickup_date", "pickup_zone_id", "trips")
    lookup = q.daily_kpi_lookup(spark, sf001).select("pickup_date", "pickup_zone_id", "trips")
    assert counts.count() > 0
    assert counts.exceptAll(lookup).count() == 0 and lookup.exceptAll(counts).count() == 0


@pytest.mark.parametrize("name", ["mart_monthly_revenue", "peak_hours", "mart_weather_impact",
                                  "check_dimension_links", "zone_growth", "weather_gap_hours",
                                  "mart_data_quality", "monthly_close_report"])
def test_questions_on_a_built_warehouse_equal_questions_on_landed_tables(spark, sf001, name):
    layers = q.Layers(spark, sf001)
    wh = new_wh(spark)
    wh.load_zones(layers.landed("zone_lookup"))
    wh.apply_weather_payloads(layers.landed("weather_payloads"))
    wh.apply_trip_deliveries(layers.landed("trip_records"))
    wh.build_fact()
    landed = getattr(q, name)(spark, sf001)
    stored = getattr(q, name)(spark, wh.root)
    assert landed.exceptAll(stored).count() == 0 and stored.exceptAll(landed).count() == 0


def test_monthly_run_loads_one_month_and_reports_all_checks(spark, sf001):
    from tripmart.plans.pipeline import run_month_job

    layers = q.Layers(spark, sf001)
    wh = new_wh(spark)
    report = run_month_job(wh, layers, "2024-01", "all").collect()
    assert len(report) == 27 and {r.run_month for r in report} == {"2024-01"}
    assert {r.source_month for r in wh.raw_trips().select("source_month").distinct().collect()} == {"2024-01"}
    expected = q.Layers(spark, sf001).fact.where(F.col("source_month") == "2024-01")
    assert wh.fact().exceptAll(expected).count() == 0 and expected.exceptAll(wh.fact()).count() == 0
    stored_revenue = spark.read.parquet(wh.path("mart_monthly_revenue")).collect()
    assert [r.source_month for r in stored_revenue] == ["2024-01"]
    run_month_job(wh, layers, "2024-02", "trips")
    assert wh.fact().select("source_month").distinct().count() == 2
    with pytest.raises(ValueError):
        run_month_job(wh, layers, "2024-13", "all")
    with pytest.raises(ValueError):
        run_month_job(wh, layers, "2024-01", "Trips")


@pytest.mark.parametrize("dataset", ["sf0001", "odd"])
def test_one_pass_backfill_equals_delivery_by_delivery_upserts(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    wh = new_wh(spark)
    wh.backfill(q.all_trip_deliveries(q.Layers(spark, folder)))
    sequential = q.incremental_fact_upsert(spark, folder)
    assert wh.fact().exceptAll(sequential).count() == 0 and sequential.exceptAll(wh.fact()).count() == 0
    assert _raw_sorted(wh.raw_trips()) == _raw_sorted(q.reload_trip_months(spark, folder))
