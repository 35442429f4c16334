"""Window frames, rank ties and weather categories on hand-built rows."""

from __future__ import annotations

import datetime as dt

from tripmart.operators.analysis import top_zones_per_borough_day, trips_moving_average
from tripmart.operators.marts import mart_monthly_revenue
from tripmart.operators.star import dim_date, dim_weather
from tripmart.operators.weather_analysis import weather_gap_hours


def test_monthly_revenue_change_and_three_row_mean(spark):
    fact = spark.createDataFrame(
        [("2024-01", 100.0, 10.0), ("2024-02", 150.0, 10.0), ("2024-04", 120.0, 10.0)],
        "source_month string, total_amount double, fare_amount double")
    rows = mart_monthly_revenue(fact).orderBy("source_month").collect()
    assert [r.revenue_mom_pct for r in rows] == [None, 50.0, -20.0]
    assert [r.revenue_3m_avg for r in rows] == [100.0, 125.0, 123.0]


def test_change_is_null_after_zero_revenue(spark):
    fact = spark.createDataFrame([("2024-01", 0.0, 1.0), ("2024-02", 5.0, 1.0)],
                                 "source_month string, total_amount double, fare_amount double")
    rows = mart_monthly_revenue(fact).orderBy("source_month").collect()
    assert rows[1].revenue_mom_pct is None


def test_rank_keeps_ties(spark):
    zones = spark.createDataFrame([(i, "B", f"Z{i}", "S") for i in range(1, 6)],
                                  "zone_id int, borough string, zone_name string, service_zone string")
    rollup = spark.createDataFrame([(dt.date(2024, 1, 15), z, t) for z, t in zip(range(1, 6), [9, 7, 5, 5, 1])],
                                   "pickup_date date, pickup_zone_id int, trips bigint")
    ranks = sorted(r.rnk for r in top_zones_per_borough_day(rollup, zones).collect())
    assert ranks == [1, 2, 3, 3]


def test_moving_average_counts_rows_not_days(spark):
    days = [dt.date(2024, 1, d) for d in (1, 2, 5, 6, 7, 8, 9, 20)]
    rollup = spark.createDataFrame([(d, 1, i + 1) for i, d in enumerate(days)],
                                   "pickup_date date, pickup_zone_id int, trips bigint")
    rows = trips_moving_average(rollup).orderBy("pickup_date").collect()
    assert rows[0].trips_7d_avg == 1.0
    assert rows[-1].trips_7d_avg == round(sum(range(2, 9)) / 7.0)


def test_weather_categories_first_match_wins(spark):
    hours = spark.createDataFrame([
        (dt.datetime(2024, 1, 1, h), t, p, s, 1.0) for h, (t, p, s) in enumerate(
            [(-5.0, 2.0, 0.1), (-5.0, 0.1, 0.0), (30.0, 0.09, 0.0), (0.0, 0.0, 0.0), (None, None, None)])],
        "weather_hour timestamp_ntz, temperature_c double, precipitation_mm double, snowfall_cm double, "
        "wind_speed_kmh double")
    got = [r.weather_category for r in dim_weather(hours).orderBy("weather_hour").collect()]
    assert got == ["Snow", "Rain", "Hot (30C+)", "Freezing (0C-)", "Mild / dry"]


def test_calendar_dimension(spark):
    dates = dim_date(spark)
    assert dates.count() == 3287
    row = dates.where("date_id = date'2024-01-15'").first()
    assert (row.day_name, row.month_name, row.iso_day_of_week, row.is_weekend) == ("Mon", "Jan", 1, False)
    assert dates.where("date_id = date'2024-01-14'").first().is_weekend


def test_gap_hours_cover_missing_and_empty_hours(spark):
    present = [dt.datetime(2024, 2, 1) + dt.timedelta(hours=h) for h in range(29 * 24) if h not in (5, 6)]
    rows = [(t, 1.0, 0.0, 0.0, 1.0) for t in present]
    rows[0] = (present[0], None, None, None, None)
    staged = spark.createDataFrame(rows, "weather_hour timestamp_ntz, temperature_c double, "
                                         "precipitation_mm double, snowfall_cm double, wind_speed_kmh double")
    months = spark.createDataFrame([("2024-02",)], "source_month string")
    gaps = sorted((r.weather_hour, r.gap) for r in weather_gap_hours(staged, months).collect())
    assert gaps == [(dt.datetime(2024, 2, 1, 0), "all_null"), (dt.datetime(2024, 2, 1, 5), "missing"),
                    (dt.datetime(2024, 2, 1, 6), "missing")]
