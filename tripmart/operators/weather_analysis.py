"""What weather does to demand: queries over the weather dimension and the hourly rollup.

All of them start from one row per hour (the weather dimension, or fact trips
counted per pickup hour), so their joins and groupings handle at most a few
rows per hour of calendar, however many trips there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import DecimalType

from tripmart.functions import month_text, round_half_up
from tripmart.operators.marts import join_dates, join_weather
from tripmart.operators.star import FREEZING, RAIN

EVENING_HOURS = [17, 18, 19]
OVERNIGHT_END_HOUR = 6

_EXACT = DecimalType(38, 12)


def _exact_sum(col: str):
    return F.sum(F.col(col).try_cast(_EXACT))


def monthly_weather(weather: DataFrame) -> DataFrame:
    """Per calendar month: mean temperature and total precipitation and snowfall."""
    return (weather.groupBy(month_text("weather_hour").alias("month"))
            .agg(round_half_up(F.avg("temperature_c"), 1).alias("avg_temp_c"),
                 F.round(_exact_sum("precipitation_mm"), 0).cast("double").alias("total_rain_mm"),
                 F.round(_exact_sum("snowfall_cm"), 0).cast("double").alias("total_snow_cm")))


def overnight_weather_share(weather: DataFrame) -> DataFrame:
    """Per category: its hours and the share of them between midnight and 6 am."""
    return (weather.groupBy("weather_category")
            .agg(F.count(F.lit(1)).alias("hours"),
                 round_half_up(F.count_if(F.hour("weather_hour") < OVERNIGHT_END_HOUR) * 100.0
                               / F.count(F.lit(1)), 1).alias("pct_hours_midnight_to_6am")))


def freezing_hours_by_month(weather: DataFrame) -> DataFrame:
    """Per month: hours categorised as freezing, and all observed hours."""
    return (weather.groupBy(month_text("weather_hour").alias("month"))
            .agg(F.count_if(F.col("weather_category") == FREEZING).alias("freezing_hours"),
                 F.count(F.lit(1)).alias("hours")))


def evening_hours(fact: DataFrame, weather: DataFrame) -> DataFrame:
    """Trips per evening pickup hour that has trips and a weather row, with its category."""
    hourly = (fact.where(F.hour("pickup_datetime").isin(EVENING_HOURS))
              .groupBy("pickup_hour").agg(F.count(F.lit(1)).alias("trips")))
    return join_weather(hourly, weather.select("weather_hour", "weather_category"))


def evening_demand_by_weather(fact: DataFrame, weather: DataFrame) -> DataFrame:
    """Mean trips per evening hour for each weather category."""
    return (evening_hours(fact, weather).groupBy("weather_category")
            .agg(F.count(F.lit(1)).alias("hours"),
                 round_half_up(F.avg("trips"), 0).alias("avg_trips_5_to_8pm")))


def evening_demand_by_month_weather(fact: DataFrame, weather: DataFrame) -> DataFrame:
    """Mean trips per evening hour by calendar month and weather category."""
    return (evening_hours(fact, weather)
            .groupBy(month_text("weather_hour").alias("month"), "weather_category")
            .agg(F.count(F.lit(1)).alias("hours"),
                 round_half_up(F.avg("trips"), 0).alias("avg_trips_5_to_8pm")))


def _evening_days(fact: DataFrame, weather: DataFrame, dates: DataFrame) -> DataFrame:
    hours = evening_hours(fact, weather).withColumn("day", F.to_date("pickup_hour"))
    return join_dates(hours, dates, "day")


def rainy_evenings(fact: DataFrame, weather: DataFrame, dates: DataFrame) -> DataFrame:
    """Each day with a rainy evening hour: day type, rainy hours and their mean trips."""
    rainy = _evening_days(fact, weather, dates).where(F.col("weather_category") == RAIN)
    return (rainy.groupBy("day", "is_weekend")
            .agg(F.count(F.lit(1)).alias("rain_hours"),
                 round_half_up(F.avg("trips"), 0).alias("avg_trips")))


def weekday_evening_demand(fact: DataFrame, weather: DataFrame, dates: DataFrame) -> DataFrame:
    """Mean trips per weekday evening hour by calendar month and weather category."""
    weekday = _evening_days(fact, weather, dates).where(~F.col("is_weekend"))
    return (weekday.groupBy(month_text("pickup_hour").alias("month"), "weather_category")
            .agg(F.count(F.lit(1)).alias("hours"),
                 round_half_up(F.avg("trips"), 0).alias("avg_trips")))


def within_month_correlation(fact: DataFrame, dates: DataFrame, weather: DataFrame) -> DataFrame:
    """Pearson correlation of weekday trip counts and daily mean temperature.

    Both series are taken as deviations from their own calendar month's mean
    over the joined days, so seasonal drift does not count as correlation.
    NULL when undefined (fewer than two days or no variance).
    """
    weekday = (join_dates(fact, dates).where(~F.col("is_weekend"))
               .groupBy("pickup_date").agg(F.count(F.lit(1)).alias("trips")))
    temps = (weather.groupBy(F.to_date("weather_hour").alias("day"))
             .agg(F.avg("temperature_c").alias("temp"))
             .where(F.col("temp").isNotNull()))
    days = weekday.join(temps, F.col("pickup_date") == F.col("day"), "inner")
    by_month = Window.partitionBy(F.trunc("pickup_date", "month"))
    dev = days.select(
        (F.col("trips") - F.avg("trips").over(by_month)).alias("trips_dev"),
        (F.col("temp") - F.avg("temp").over(by_month)).alias("temp_dev"))
    r = F.try_divide(F.covar_pop("trips_dev", "temp_dev"),
                     F.stddev_pop("trips_dev") * F.stddev_pop("temp_dev"))
    return dev.agg(round_half_up(r, 2).alias("within_month_corr"),
                   F.count(F.lit(1)).alias("days"))


def weather_gap_hours(staged_weather: DataFrame, months: DataFrame) -> DataFrame:
    """Local hours of each loaded month with no observation, or only NULL measures.

    ``months`` holds the loaded months (``source_month``). Expected hours are
    every whole wall-clock hour of each month; there are at most 744 per month.
    """
    start = F.to_timestamp_ntz(F.concat(F.col("source_month"), F.lit("-01 00:00:00")))
    first_day = F.to_date(F.concat(F.col("source_month"), F.lit("-01")))
    n_hours = F.dayofmonth(F.last_day(first_day)) * 24
    expected = (months.select("source_month").distinct()
                .select(start.alias("_start"), F.explode(F.sequence(F.lit(0), n_hours - 1)).alias("_h"))
                .select((F.col("_start") + F.make_dt_interval(hours=F.col("_h"))).alias("weather_hour")))
    measures = ["temperature_c", "precipitation_mm", "snowfall_cm", "wind_speed_kmh"]
    all_null = F.lit(True)
    for m in measures:
        all_null = all_null & F.col(m).isNull()
    observed = staged_weather.select("weather_hour", all_null.alias("_all_null"), F.lit(True).alias("_seen"))
    joined = expected.join(observed, "weather_hour", "left")
    gap = F.when(F.col("_seen").isNull(), F.lit("missing")).when(F.col("_all_null"), F.lit("all_null"))
    return joined.select("weather_hour", gap.alias("gap")).where(F.col("gap").isNotNull())
