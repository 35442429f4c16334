"""Trip versions, rule costs, the demand forecast and the full refresh, on rows that the tests build."""

from __future__ import annotations

import datetime as dt

from tests.rows import landed_df, trip
from tripmart.functions import tasks
from tripmart.operators.planning import forecast_zone_demand, hourly_zone_trips
from tripmart.operators.rejections import RULES, rejected_trips, validity_rule_cost
from tripmart.operators.staging import stage_trips
from tripmart.operators.star import build_fact_trips
from tripmart.plans.history import trip_history
from tripmart.plans.refresh import rebuild_warehouse, refresh_tables, table_sizes
from tripmart.session import new_run_dir
from tripmart.sources.trips import conform_trips

FIRST, SECOND, THIRD = (dt.datetime(2024, month, 20, 6, tzinfo=dt.timezone.utc) for month in (2, 3, 4))


def landed_folder(spark, **tables) -> str:
    folder = new_run_dir(spark, "landed")
    for name, rows in tables.items():
        landed_df(spark, rows).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_versions_open_and_close_with_deliveries(spark):
    """Trips told apart by their distance: one unchanged, one corrected and put back, one gone and back, one that another month holds."""
    first = [trip(trip_distance=float(n), landed_at=FIRST) for n in (1, 2, 3)] + [trip(trip_distance=1.0, landed_at=FIRST)]
    other = [trip(trip_distance=9.0, landed_at=FIRST, source_month="2023-12", tpep_pickup_datetime=dt.datetime(2023, 12, 5, 8),
                  tpep_dropoff_datetime=dt.datetime(2023, 12, 5, 9), passenger_count=None)]
    second = [trip(trip_distance=1.0, landed_at=SECOND), trip(trip_distance=2.0, tip_amount=3.0, landed_at=SECOND)]
    third = [trip(trip_distance=float(n), landed_at=THIRD) for n in (1, 2, 3)]
    folder = landed_folder(spark, trip_records=first + other, trip_reloads=second + third)
    ids = {r["trip_id"]: r["trip_distance"] for r in stage_trips(conform_trips(landed_df(spark, first + other))).collect()}
    instants = {FIRST.timestamp(): 1, SECOND.timestamp(): 2, THIRD.timestamp(): 3}
    found = trip_history(spark, folder).selectExpr("trip_id", "tip_amount", "unix_seconds(valid_from) a", "unix_seconds(valid_to) b").collect()
    assert sorted((ids[r["trip_id"]], r["tip_amount"], instants[r["a"]], instants.get(r["b"], 0)) for r in found) == [
        (1.0, 2.0, 1, 0), (2.0, 2.0, 1, 2), (2.0, 2.0, 3, 0), (2.0, 3.0, 2, 3), (3.0, 2.0, 1, 2), (3.0, 2.0, 3, 0), (9.0, 2.0, 1, 0)]


def test_versions_of_many_trips_are_dealt_over_enough_tasks(spark, monkeypatch):
    """Made-up trips, each delivered twice and corrected once, ten times as many as a task may get."""
    monkeypatch.setattr(tasks, "TRIPS_PER_TASK", 4)
    first, second = ([trip(trip_distance=1.0 + n, tip_amount=tip, landed_at=at) for n in range(20)] for tip, at in ((2.0, FIRST), (3.0, SECOND)))
    found = trip_history(spark, landed_folder(spark, trip_records=first, trip_reloads=second))
    assert "hashpartitioning(source_month" in found._jdf.queryExecution().toString() and found.rdd.getNumPartitions() == 10
    assert found.count() == 40 and found.where("valid_to is null and tip_amount = 3").count() == 20


def test_rule_costs_add_up_to_the_rejected_rows(spark):
    rows = [trip(), trip(fare_amount=None), trip(trip_distance=0.0), trip(trip_distance=0.0), trip(PULocationID=None, trip_distance=500.0)]
    staged = stage_trips(conform_trips(landed_df(spark, rows)))
    assert sorted(r["broken_rules"] for r in rejected_trips(staged).collect()) == ["distance", "distance", "distance,pickup_zone", "fare,tip"]
    cost = {r["rule"]: (r["rejected_rows"], r["sole_rows"], r["sole_fares"]) for r in validity_rule_cost(staged).collect()}
    assert cost == dict.fromkeys(RULES, (0, 0, 0.0)) | {
        "fare": (1, 0, 0.0), "tip": (1, 0, 0.0), "distance": (3, 2, 20.0), "pickup_zone": (1, 0, 0.0)}


def test_forecast_is_the_mean_of_like_days(spark):
    """One trip on each of two January Mondays at 8; February's trips must not matter."""
    at = lambda month, day: dict(tpep_pickup_datetime=dt.datetime(2024, month, day, 8), tpep_dropoff_datetime=dt.datetime(2024, month, day, 8, 15), source_month=f"2024-{month:02}")
    rows = [trip(**at(1, 8)), trip(**at(1, 15)), trip(**at(2, 5)), trip(**at(2, 5), PULocationID=7)]
    hourly = hourly_zone_trips(build_fact_trips(stage_trips(conform_trips(landed_df(spark, rows)))))
    found = forecast_zone_demand(hourly, "2024-02").collect()
    assert len(found) == 29 * 24 and {r["pickup_zone_id"] for r in found} == {1}
    usual = {r["pickup_hour"]: r["forecast"] for r in found}
    # January 2024 had 23 weekdays.
    assert usual[dt.datetime(2024, 2, 6, 8)] == 2 / 23 and usual[dt.datetime(2024, 2, 3, 8)] == 0.0
    assert [r["pickup_hour"] for r in found if r["trips"]] == [dt.datetime(2024, 2, 5, 8)]
    assert forecast_zone_demand(hourly, "2024-01").count() == 0


def test_full_refresh_stores_ten_tables(spark, sf0001):
    sizes = {r["table_name"]: (r["rows"], r["trips"]) for r in rebuild_warehouse(spark, sf0001).collect()}
    assert len(sizes) == 10 and sizes["dim_date"] == (3287, None) and sizes["dim_payment"] == (7, None)
    trips = sizes["fact_trips"][0]
    assert trips > 0 and all(sizes[t][1] == trips for t in ("fact_trips", "mart_monthly_revenue", "daily_zone_kpis"))
    assert 0 < sizes["mart_hourly_zone_demand"][1] <= trips


def test_refresh_again_drops_months_that_are_gone(spark, sf0001):
    from tripmart.plans.queries import fresh_warehouse
    from tripmart.plans.layers import Layers

    wh, landed = fresh_warehouse(spark, "refresh-test"), Layers(spark, sf0001)
    wh.load_zones(landed.landed("zone_lookup"))
    wh.apply_weather_payloads(landed.landed("weather_payloads"))
    wh.apply_trip_deliveries(landed.landed("trip_records"))
    before = {r["table_name"]: r["rows"] for r in table_sizes(refresh_tables(wh)).collect()}
    wh.drop_month("2024-01")
    tables = refresh_tables(wh)
    after = {r["table_name"]: r["rows"] for r in table_sizes(tables).collect()}
    assert after["mart_monthly_revenue"] == before["mart_monthly_revenue"] - 1
    assert tables["fact_trips"].where("source_month = '2024-01'").count() == 0


def test_date_ranges_of_stored_files_cover_the_fact(spark, sf0001):
    from tripmart.plans.queries import build_fact_trips_query, stored_fact_row_groups

    files = stored_fact_row_groups(spark, sf0001).collect()
    assert sum(r["trips"] for r in files) == build_fact_trips_query(spark, sf0001).count()
    assert all(r["first_date"] <= r["last_date"] and str(r["first_date"])[:7] == r["source_month"] for r in files)


def test_filters_on_pickup_time_come_before_copies_are_compared(spark, sf0001):
    from tripmart.plans.queries import evening_demand_by_weather, late_night_demand, weekly_trips, zone_growth

    filters = {weekly_trips: "2024-02-01", late_night_demand: "hour(", evening_demand_by_weather: "hour(", zone_growth: "IN (2024-02,2024-03)"}
    for query, condition in filters.items():
        plan = query(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        assert condition in plan[plan.index("Window [row_number"):], query.__name__
