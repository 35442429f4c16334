"""Each query with reference SQL returns exactly what the SQL states, on two data sets.

The SQL is an independent statement of each query's meaning, evaluated by
DuckDB over the same landed tables.
"""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from tripmart.plans import queries as q
from tripmart.plans.reference_sql import all_reference_sql

QUERIES = {
    "stage_trips": q.stage_trips_query,
    "build_fact_trips": q.build_fact_trips_query,
    "stage_zones": q.stage_zones_query,
    "stage_weather_hours": q.stage_weather_hours_query,
    "dim_weather": q.dim_weather_query,
    "quarantined_weather_payloads": q.quarantined_weather_payloads,
    "load_zone_lookup": q.load_zone_lookup,
    "cluster_fact_by_date": q.cluster_fact_by_date,
    "zone_date_copy": q.zone_date_copy,
    "date_and_zone_copy": q.date_and_zone_copy,
    "mart_hourly_zone_demand": q.mart_hourly_zone_demand,
    "hourly_trips_with_weather": q.hourly_trips_with_weather,
    "mart_weather_impact": q.mart_weather_impact,
    "mart_monthly_revenue": q.mart_monthly_revenue,
    "mart_data_quality": q.mart_data_quality,
    "refresh_daily_zone_kpis": q.refresh_daily_zone_kpis,
    "daily_kpi_lookup": q.daily_kpi_lookup,
    "daily_zone_counts": q.daily_zone_counts,
    "top_zones_per_borough_day": q.top_zones_per_borough_day,
    "trips_moving_average": q.trips_moving_average,
    "check_payment_codes": q.check_payment_codes,
    "check_dropoff_after_pickup": q.check_dropoff_after_pickup,
    "check_positive_fares": q.check_positive_fares,
    "check_tip_outliers": q.check_tip_outliers,
    "check_dimension_links": q.check_dimension_links,
    "check_not_null_keys": q.check_not_null_keys,
    "check_unique_keys": q.check_unique_keys,
    "quality_report": q.quality_report,
    "peak_hours": q.peak_hours,
    "late_night_demand": q.late_night_demand,
    "weekly_trips": q.weekly_trips,
    "hourly_demand_profile": q.hourly_demand_profile,
    "top_pickup_zones": q.top_pickup_zones,
    "top_zone_labels": q.top_zone_labels,
    "day_top_zones": q.day_top_zones,
    "zone_avg_fare": q.zone_avg_fare,
    "month_top_zones": q.month_top_zones,
    "distance_anomalies": q.distance_anomalies,
    "zero_mile_profile": q.zero_mile_profile,
    "monthly_profile": q.monthly_profile,
    "daytype_growth": q.daytype_growth,
    "headline_kpis": q.headline_kpis,
    "zone_pair_flows": q.zone_pair_flows,
    "zone_hour_speed": q.zone_hour_speed,
    "payment_mix_by_month": q.payment_mix_by_month,
    "late_arrival_audit": q.late_arrival_audit,
    "revenue_trend": q.revenue_trend,
    "rejections_by_month": q.rejections_by_month,
    "monthly_weather": q.monthly_weather,
    "overnight_weather_share": q.overnight_weather_share,
    "freezing_hours_by_month": q.freezing_hours_by_month,
    "evening_demand_by_weather": q.evening_demand_by_weather,
    "evening_demand_by_month_weather": q.evening_demand_by_month_weather,
    "rainy_evenings": q.rainy_evenings,
    "weekday_evening_demand": q.weekday_evening_demand,
    "weather_ranking": q.weather_ranking,
    "weather_gap_hours": q.weather_gap_hours,
    "monthly_close_report": q.monthly_close_report,
    "duplicate_trip_audit": q.duplicate_trip_audit,
    "resolve_run_requests": q.resolve_requests,
    "run_request_summary": q.run_request_summary,
    "reload_diff": q.reload_diff,
    "flatten_weather_payloads": q.flatten_weather_payloads,
    "tip_share_by_hour": q.tip_share_by_hour,
    "incremental_fact_upsert": q.incremental_fact_upsert,
    "delivery_timeline": q.delivery_timeline,
    "quarantine_rejected_trips": q.quarantine_rejected_trips,
    "zone_hour_balance": q.zone_hour_balance,
    "vehicles_in_use": q.vehicles_in_use,
    "revenue_change_drivers": q.revenue_change_drivers,
}

# Stream jobs need a landing folder of delivery files; their comparison with
# the reference SQL runs with the stream tests.
STREAMED = {"stream_hourly_zone_counts", "stream_trip_landings"}

ORDERED = {"weather_ranking", "revenue_trend", "rejections_by_month"}
SQL = all_reference_sql()


def test_every_reference_sql_has_a_query():
    assert set(SQL) - STREAMED <= set(QUERIES), sorted(set(SQL) - STREAMED - set(QUERIES))


@pytest.mark.parametrize("name", sorted(set(SQL) - STREAMED))
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, dataset):
    folder = request.getfixturevalue(dataset)
    df = QUERIES[name](spark, folder)
    rows = df.collect()
    cols, expected = duckdb_rows(folder, SQL[name])
    assert_same_rows(df.columns, rows, cols, expected, ordered=name in ORDERED)
