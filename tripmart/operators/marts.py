"""Marts: the rebuilt-in-full summary tables the dashboard and reports read.

Each is an aggregation with partial (map-side) aggregation before its shuffle,
so a hot key such as one busy pickup zone costs one buffer row per task, not a
hot reducer. Joins go to dimensions of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import DecimalType

from tripmart.functions import round_half_up


# Exact money sums: twelve decimals more than any fare needs, 26 integer digits.
_MONEY = DecimalType(38, 12)


def join_zones(df: DataFrame, zones: DataFrame, on_col: str, how: str = "inner") -> DataFrame:
    """Join rows to the zone dimension on ``on_col = zone_id``."""
    return df.join(zones,
                   F.col(on_col) == F.col("zone_id"), how)


def join_dates(df: DataFrame, dates: DataFrame, on_col: str = "pickup_date") -> DataFrame:
    """Inner join to the calendar dimension, which has one row per day of a fixed span."""
    return df.join(F.broadcast(dates.select("date_id", "is_weekend")),
                   F.col(on_col) == F.col("date_id"), "inner")


def join_weather(df: DataFrame, weather: DataFrame, how: str = "inner") -> DataFrame:
    """Join hourly rows to the weather dimension on ``pickup_hour = weather_hour``."""
    return df.join(weather,
                   F.col("pickup_hour") == F.col("weather_hour"), how)


def mart_hourly_zone_demand(fact: DataFrame, zones: DataFrame, dates: DataFrame) -> DataFrame:
    """Trips, mean fare and distance per pickup zone, hour of day and day type."""
    joined = join_dates(join_zones(fact, zones, "pickup_zone_id"), dates)
    return (joined.groupBy("zone_id", "borough", "zone_name",
                           F.hour("pickup_datetime").alias("hour_of_day"), "is_weekend")
            .agg(F.count(F.lit(1)).alias("trips"),
                 round_half_up(F.avg("fare_amount"), 2).alias("avg_fare"),
                 round_half_up(F.avg("trip_distance"), 2).alias("avg_distance_miles")))


def hourly_trips(fact: DataFrame) -> DataFrame:
    """Trips, mean tip share and mean fare per pickup hour with trips, unrounded."""
    return (fact.groupBy("pickup_hour")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg("tip_pct").alias("avg_tip_pct"),
                 F.avg("fare_amount").alias("avg_fare")))


def hourly_trips_with_weather(fact: DataFrame, weather: DataFrame) -> DataFrame:
    """The shared hourly rollup with each hour's weather category (NULL without weather)."""
    hourly = hourly_trips(fact)
    joined = join_weather(hourly, weather.select("weather_hour", "weather_category"), "left")
    return joined.select("pickup_hour", "trips", "avg_tip_pct", "avg_fare", "weather_category")


def mart_weather_impact(fact: DataFrame, weather: DataFrame) -> DataFrame:
    """Per weather category: hours observed and the unweighted means of hourly figures."""
    hourly = join_weather(hourly_trips(fact), weather.select("weather_hour", "weather_category"))
    return (hourly.groupBy("weather_category")
            .agg(F.count(F.lit(1)).alias("hours_observed"),
                 round_half_up(F.avg("trips"), 0).alias("avg_trips_per_hour"),
                 round_half_up(F.avg("avg_tip_pct") * 100, 2).alias("avg_tip_pct"),
                 round_half_up(F.avg("avg_fare"), 2).alias("avg_fare")))


def mart_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Monthly trips, revenue and mean fare, with change on the previous row and a 3-row mean.

    Revenue is summed exactly in decimal, so its rounding and the windows do
    not depend on summation order. The window sees one row per month.
    """
    monthly = (fact.groupBy("source_month")
               .agg(F.count(F.lit(1)).alias("trips"),
                    F.sum(F.col("total_amount").try_cast(_MONEY)).alias("_revenue"),
                    F.avg("fare_amount").alias("_avg_fare")))
    w = Window.orderBy("source_month")
    previous = F.lag("_revenue").over(w)
    change = F.when(previous != 0, (F.col("_revenue").cast("double") / previous.cast("double") - 1) * 100)
    rolling = F.avg("_revenue").over(w.rowsBetween(-2, 0))
    return monthly.select(
        "source_month", "trips",
        F.round("_revenue", 0).cast("double").alias("revenue"),
        round_half_up("_avg_fare", 2).alias("avg_fare"),
        round_half_up(change, 2).alias("revenue_mom_pct"),
        F.round(rolling, 0).cast("double").alias("revenue_3m_avg"),
    )


def mart_data_quality(staged: DataFrame) -> DataFrame:
    """Per file month: raw, valid and rejected rows, rejection share and three reasons.

    The reasons overlap, a NULL counts under none, and they need not add up
    to the rejected rows.
    """
    c = F.col
    agg = (staged.groupBy("source_month")
           .agg(F.count(F.lit(1)).alias("raw_rows"),
                F.count_if(c("is_valid")).alias("valid_rows"),
                F.count_if(c("fare_amount") <= 0).alias("non_positive_fare"),
                F.count_if(~c("trip_minutes").between(1, 360)).alias("bad_duration"),
                F.count_if(~c("trip_distance").between(0.1, 200)).alias("bad_distance")))
    rejected = c("raw_rows") - c("valid_rows")
    return agg.select(
        "source_month", "raw_rows", "valid_rows", rejected.alias("rejected_rows"),
        round_half_up(rejected * 100.0 / c("raw_rows"), 2).alias("rejected_pct"),
        "non_positive_fare", "bad_duration", "bad_distance")


def daily_zone_kpis(fact: DataFrame) -> DataFrame:
    """Per pickup date and zone: trips, revenue and mean tip share, unrounded."""
    return (fact.groupBy("pickup_date", "pickup_zone_id")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("total_amount").alias("revenue"),
                 F.avg("tip_pct").alias("avg_tip_pct")))
