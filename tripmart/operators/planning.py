"""Where vehicles are needed: zone balances, a demand forecast and vehicles in use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tripmart.functions import seconds_between


def zone_hour_balance(fact: DataFrame) -> DataFrame:
    """Arrivals against departures per zone and hour of day.

    Each trip counts as a pickup in one zone and hour and as a dropoff in
    another, in one pass over the fact; partial aggregation leaves a few
    thousand rows per task to shuffle.
    """
    side = lambda end, pickup: F.struct(F.col(f"{end}_zone_id").alias("zone_id"), F.hour(f"{end}_datetime").alias("hour_of_day"), F.lit(pickup).alias("pickup"))
    ends = fact.select(F.explode(F.array(side("pickup", True), side("dropoff", False))).alias("end")).select("end.*")
    return (ends.groupBy("zone_id", "hour_of_day")
            .agg(F.count_if("pickup").alias("pickups"), F.count_if(~F.col("pickup")).alias("dropoffs"))
            .withColumn("net", F.col("dropoffs") - F.col("pickups")))


def hourly_zone_trips(fact: DataFrame) -> DataFrame:
    """Trips per file month, pickup zone and pickup hour."""
    return fact.groupBy("source_month", "pickup_zone_id", "pickup_hour").agg(F.count(F.lit(1)).alias("trips"))


def _weekend(day: str) -> Column:
    return F.weekday(day) >= 5


def forecast_zone_demand(hourly: DataFrame, month: str) -> DataFrame:
    """Expected and actual trips per zone and hour of ``month``, learned from earlier months.

    ``hourly`` is :func:`hourly_zone_trips`. The forecast is the zone's mean
    number of trips in that hour of day on such days (weekdays, or Saturday and
    Sunday); days without trips count. Zones without earlier trips have no rows.
    """
    past = hourly.where(F.col("source_month") < month)
    first_day = F.to_date(F.concat("source_month", F.lit("-01")))
    days = (past.select("source_month").distinct()
            .select(F.explode(F.sequence(first_day, F.last_day(first_day))).alias("day"))
            .groupBy(_weekend("day").alias("is_weekend")).agg(F.count(F.lit(1)).alias("days")))
    usual = (past.groupBy("pickup_zone_id", F.hour("pickup_hour").alias("hour"), _weekend("pickup_hour").alias("is_weekend"))
             .agg(F.sum("trips").alias("past_trips")).join(days, "is_weekend")
             .select("pickup_zone_id", "hour", "is_weekend", (F.col("past_trips") / F.col("days")).alias("expected")))
    start = F.lit(f"{month}-01 00:00:00").cast("timestamp_ntz")
    hours = F.sequence(F.lit(0), F.dayofmonth(F.last_day(F.lit(f"{month}-01").cast("date"))) * 24 - 1)
    grid = (past.select("pickup_zone_id").distinct().select("pickup_zone_id", F.explode(hours).alias("n"))
            .select("pickup_zone_id", (start + F.make_dt_interval(hours=F.col("n"))).alias("pickup_hour"))
            .withColumn("hour", F.hour("pickup_hour")).withColumn("is_weekend", _weekend("pickup_hour")))
    actual = hourly.where(F.col("source_month") == month).select("pickup_zone_id", "pickup_hour", "trips")
    return (grid.join(usual, ["pickup_zone_id", "hour", "is_weekend"], "left").join(actual, ["pickup_zone_id", "pickup_hour"], "left")
            .select("pickup_zone_id", "pickup_hour", F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
                    F.coalesce("expected", F.lit(0.0)).alias("forecast")))


def vehicles_in_use(fact: DataFrame) -> DataFrame:
    """Per hour with a trip under way: the most at one moment, the first such moment and the time carried.

    A trip is under way from its pickup up to, not including, its dropoff. Each is cut at full hours,
    and starts and ends at the same moment are added up before anything is ordered. The
    count is carried from minute to minute first, so that one task orders a minute, not a busy hour.
    """
    c = F.col
    hours = F.datediff(F.to_date("dropoff_datetime"), F.to_date("pickup_datetime")) * 24 + F.hour("dropoff_datetime") - F.hour("pickup_datetime")
    pieces = (fact.select("pickup_hour", "pickup_datetime", "dropoff_datetime", F.explode(F.sequence(F.lit(0), hours)).alias("n"))
              .withColumn("hour_start", c("pickup_hour") + F.make_dt_interval(hours=c("n")))
              .select("hour_start", F.greatest("hour_start", "pickup_datetime").alias("start"),
                      F.least(c("hour_start") + F.make_dt_interval(hours=F.lit(1)), "dropoff_datetime").alias("end"))
              .where("start < end"))
    carried = pieces.groupBy("hour_start").agg((F.sum(seconds_between("start", "end")) / 3600).cast("double").alias("trip_hours"))
    moment = lambda at, change: F.struct(c(at).alias("at"), F.lit(change).alias("change"))
    moments = (pieces.select("hour_start", F.explode(F.array(moment("start", 1), moment("end", -1))).alias("moment")).select("hour_start", "moment.*")
               .where(c("at") < c("hour_start") + F.make_dt_interval(hours=F.lit(1)))
               .groupBy("hour_start", F.minute("at").alias("minute"), "at").agg(F.sum("change").alias("change")))
    by_minute = Window.partitionBy("hour_start").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = (moments.groupBy("hour_start", "minute").agg(F.sum("change").alias("change"))
              .select("hour_start", "minute", F.coalesce(F.sum("change").over(by_minute), F.lit(0)).alias("before")))
    in_minute = Window.partitionBy("hour_start", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    under_way = moments.withColumn("so_far", F.sum("change").over(in_minute)).join(before, ["hour_start", "minute"])
    peaks = (under_way.withColumn("trips", c("before") + c("so_far")).groupBy("hour_start", "trips").agg(F.min("at").alias("at"))
             .groupBy("hour_start").agg(F.max("trips").alias("peak_trips"), F.max_by("at", "trips").alias("peak_at")))
    return peaks.join(carried, "hour_start").select("hour_start", "peak_trips", "peak_at", "trip_hours")
