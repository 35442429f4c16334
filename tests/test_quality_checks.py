"""Every kind of data check fails on dirty input and passes on clean input."""

from __future__ import annotations

import datetime as dt

from tests.rows import landed_df, trip
from tripmart.operators import quality as Q
from tripmart.operators.marts import mart_weather_impact
from tripmart.operators.staging import stage_trips, stage_weather_hours, stage_zones
from tripmart.operators.star import build_fact_trips, dim_date, dim_payment, dim_weather, dim_zone
from tripmart.sources.trips import conform_trips
from tripmart.sources.zones import conform_zones

ZONES = "LocationID int, Borough string, Zone string, service_zone string"
WEATHER = ("obs_time timestamp_ntz, temperature_c double, precipitation_mm double, snowfall_cm double, "
           "wind_speed_kmh double, source_month string, loaded_at timestamp")


def tables(spark, trips, zones, weather):
    staged = stage_trips(trips)
    fact = build_fact_trips(staged)
    zone_dim = dim_zone(stage_zones(conform_zones(zones)))
    staged_weather = stage_weather_hours(weather)
    weather_dim = dim_weather(staged_weather)
    return {
        "stage_trips": staged, "build_fact_trips": fact, "stage_zones": zone_dim,
        "stage_weather_hours": staged_weather, "dim_zone": zone_dim, "dim_date": dim_date(spark),
        "dim_payment": dim_payment(spark), "dim_weather": weather_dim,
        "mart_weather_impact": mart_weather_impact(fact, weather_dim),
    }


def clean(spark):
    """Made-up clean trips, zones and weather for the test."""
    trips = landed_df(spark, [trip(), trip(tpep_pickup_datetime=dt.datetime(2024, 1, 15, 9),
                                           tpep_dropoff_datetime=dt.datetime(2024, 1, 15, 9, 10))])
    zones = spark.createDataFrame([(1, "A", "Z1", "S"), (2, "B", "Z2", "S")], ZONES)
    weather = spark.createDataFrame(
        [(dt.datetime(2024, 1, 15, 8), 1.0, 0.0, 0.0, 5.0, "2024-01", dt.datetime(2024, 2, 8))], WEATHER)
    return conform_trips(trips), zones, weather


def report(spark, trips, zones, weather):
    return {(r.table_name, r.check_name, r.column_name): r
            for r in Q.quality_report(tables(spark, trips, zones, weather)).collect()}


def test_clean_input_passes_all_27(spark):
    got = report(spark, *clean(spark))
    assert len(got) == 27
    assert all(r.status == "pass" for r in got.values()), [k for k, r in got.items() if r.status != "pass"]


def test_each_check_kind_fails_on_dirty_input(spark):
    trips = conform_trips(landed_df(spark, [
        trip(payment_type=9, PULocationID=999),
        trip(tpep_pickup_datetime=dt.datetime(2024, 1, 15, 9), tpep_dropoff_datetime=dt.datetime(2024, 1, 15, 9, 10),
             tip_amount=20.0),
    ]))
    zones = spark.createDataFrame([(1, "A", "Z1", "S"), (2, "B", "Z2", "S"), (2, "B", "Z2", "S")], ZONES)
    weather = spark.createDataFrame(
        [(dt.datetime(2024, 1, 15, 8), 1.0, 0.0, 0.0, 5.0, "2024-01", dt.datetime(2024, 2, 8)),
         (None, 1.0, 0.0, 0.0, 5.0, "2024-01", dt.datetime(2024, 2, 8))], WEATHER)
    got = report(spark, trips, zones, weather)
    assert got[("stage_trips", "accepted_values", "payment_type_id")].failures == 1
    assert got[("build_fact_trips", "relationships", "payment_type_id")].failures == 1
    assert got[("build_fact_trips", "relationships", "pickup_zone_id")].failures == 1
    assert got[("stage_zones", "unique", "zone_id")].failures == 1
    assert got[("stage_weather_hours", "not_null", "weather_hour")].failures == 1
    assert got[("build_fact_trips", "tip_outliers", None)].status == "pass"
    fact = build_fact_trips(stage_trips(trips))
    assert Q.check_tip_outliers(fact).count() == 0
    bad_fact = fact.withColumn("tip_pct", fact.tip_pct * 20)
    assert Q.check_tip_outliers(bad_fact).count() == 1
    swapped = fact.withColumn("dropoff_datetime", fact.pickup_datetime)
    assert Q.check_dropoff_after_pickup(swapped).count() == 2
    negative = fact.withColumn("total_amount", fact.total_amount * -1)
    assert Q.check_positive_fares(negative).count() == 2
    repeated = Q.check_unique_keys({**tables(spark, trips, zones, weather),
                                    "build_fact_trips": fact.unionByName(fact)})
    assert repeated.where("table_name = 'build_fact_trips'").count() == 2


def test_dimension_link_values_as_text(spark):
    trips = conform_trips(landed_df(spark, [trip(PULocationID=999, DOLocationID=998)]))
    fact = build_fact_trips(stage_trips(trips))
    zones = dim_zone(stage_zones(conform_zones(spark.createDataFrame([(1, "A", "Z", "S")], ZONES))))
    links = {(r.column_name, r.value): r.rows
             for r in Q.check_dimension_links(fact, zones, dim_payment(spark), dim_date(spark)).collect()}
    assert links == {("pickup_zone_id", "999"): 1, ("dropoff_zone_id", "998"): 1}
