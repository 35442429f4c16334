"""Demand, revenue and benchmark queries over the fact, the marts and raw trips.

"Per day" always means a group's trips divided by the number of distinct
pickup dates on which that group had trips. Rankings state a full order,
ties broken by the group key, so limits are deterministic.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from tripmart.functions import month_text, round_half_up, week_start
from tripmart.operators.marts import join_dates, join_zones

LATE_NIGHT_HOURS = [0, 1, 2, 3]


def _per_day() -> Column:
    return F.count(F.lit(1)) / F.count_distinct("pickup_date")


def _day_bounds(day: str):
    start = _dt.date.fromisoformat(day)
    return start, start + _dt.timedelta(days=1)


def peak_hours(fact: DataFrame, dates: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` busiest hours of the day by trips per day, for weekdays and weekends."""
    rates = (join_dates(fact, dates)
             .groupBy("is_weekend", F.hour("pickup_datetime").alias("hr"))
             .agg(_per_day().alias("_rate")))
    w = Window.partitionBy("is_weekend").orderBy(F.col("_rate").desc(), F.col("hr").asc())
    return (rates.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k)
            .select("is_weekend", "hr", round_half_up("_rate", 0).alias("avg_trips_per_day"), "rn"))


def top_pickup_zones(hourly_zone_demand: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` pickup zones with most trips; zones of equal borough and name merge."""
    return (hourly_zone_demand.groupBy("borough", "zone_name").agg(F.sum("trips").alias("trips"))
            .orderBy(F.col("trips").desc(), "borough", "zone_name").limit(k))


def late_night_demand(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Trips per day for each hour from midnight to 4 am, weekday against weekend."""
    night = fact.where(F.hour("pickup_datetime").isin(LATE_NIGHT_HOURS))
    return (join_dates(night, dates)
            .groupBy(F.hour("pickup_datetime").alias("hr"), "is_weekend")
            .agg(round_half_up(_per_day(), 0).alias("avg_trips_per_day")))


def weekly_trips(fact: DataFrame, start: str = "2024-02-01", end: str = "2024-03-31") -> DataFrame:
    """Trips per Monday-started week for pickup dates in ``[start, end]``."""
    return (fact.where(F.col("pickup_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
            .groupBy(week_start("pickup_date").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("trips")))


def hourly_demand_profile(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Trips per day by hour of day, weekday and weekend side by side (unrounded)."""
    rates = (join_dates(fact, dates)
             .groupBy(F.hour("pickup_datetime").alias("hour_of_day"), "is_weekend")
             .agg(_per_day().alias("_rate")))
    return (rates.groupBy("hour_of_day")
            .agg(F.max(F.when(~F.col("is_weekend"), F.col("_rate"))).alias("Weekday"),
                 F.max(F.when(F.col("is_weekend"), F.col("_rate"))).alias("Weekend")))


def top_zone_labels(hourly_zone_demand: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` busiest ``borough - zone name`` labels."""
    label = F.concat(F.col("borough"), F.lit(" - "), F.col("zone_name"))
    return (hourly_zone_demand.groupBy(label.alias("zone")).agg(F.sum("trips").alias("trips"))
            .orderBy(F.col("trips").desc(), "zone").limit(k))


def day_top_zones(raw: DataFrame, day: str = "2024-01-15", k: int = 10) -> DataFrame:
    """For raw trips picked up on ``day``, the ``k`` busiest pickup ids with mean fare.

    The half-open time range reaches the Parquet scan as a pushed filter, so
    row groups whose pickup statistics miss the day are skipped.
    """
    lo, hi = _day_bounds(day)
    # Literals from text: a Python datetime would pass through the session zone.
    lo_ts = F.lit(f"{lo.isoformat()} 00:00:00").cast("timestamp_ntz")
    hi_ts = F.lit(f"{hi.isoformat()} 00:00:00").cast("timestamp_ntz")
    in_day = (F.col("pickup_datetime") >= lo_ts) & (F.col("pickup_datetime") < hi_ts)
    return (raw.where(in_day).groupBy("pu_location_id")
            .agg(F.count(F.lit(1)).alias("trips"), round_half_up(F.avg("fare_amount"), 2).alias("avg_fare"))
            .orderBy(F.col("trips").desc(), F.col("pu_location_id").asc_nulls_last()).limit(k))


def zone_avg_fare(raw: DataFrame) -> DataFrame:
    """Mean raw fare per pickup id, the NULL id as a group of its own."""
    return raw.groupBy("pu_location_id").agg(F.avg("fare_amount").alias("avg_fare"))


def month_top_zones(raw: DataFrame, month: str = "2024-01", k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup ids among raw rows filed under ``month`` (a partition filter)."""
    return (raw.where(F.col("source_month") == month).groupBy("pu_location_id")
            .agg(F.count(F.lit(1)).alias("trips"))
            .orderBy(F.col("trips").desc(), F.col("pu_location_id").asc_nulls_last()).limit(k))


def daily_kpi_lookup(rollup: DataFrame, day: str = "2024-01-15") -> DataFrame:
    """All stored daily zone figures for one day."""
    return rollup.where(F.col("pickup_date") == F.lit(day).cast("date"))


def daily_zone_counts(fact: DataFrame, day: str = "2024-01-15", month_partitioned: bool = True) -> DataFrame:
    """Live trip count per pickup zone for one day.

    Every fact row is picked up in its file month, so the day also fixes the
    ``source_month`` partition; adding that filter lets a month-partitioned
    fact skip all other months.
    """
    cond = F.col("pickup_date") == F.lit(day).cast("date")
    if month_partitioned:
        cond = cond & (F.col("source_month") == day[:7])
    return (fact.where(cond).groupBy("pickup_date", "pickup_zone_id")
            .agg(F.count(F.lit(1)).alias("trips")))


def top_zones_per_borough_day(rollup: DataFrame, zones: DataFrame, k: int = 3) -> DataFrame:
    """Per day and borough, the ``k`` busiest zones, ties kept (rank with gaps)."""
    joined = join_zones(rollup, zones, "pickup_zone_id")
    w = Window.partitionBy("pickup_date", "borough").orderBy(F.col("trips").desc())
    return (joined.withColumn("rnk", F.rank().over(w)).where(F.col("rnk") <= k)
            .select("pickup_date", "borough", "zone_name", "trips", "rnk"))


def trips_moving_average(rollup: DataFrame, n: int = 7) -> DataFrame:
    """Daily trip totals with the mean of the last ``n`` rows (not calendar days)."""
    daily = rollup.groupBy("pickup_date").agg(F.sum("trips").alias("trips"))
    w = Window.orderBy("pickup_date").rowsBetween(1 - n, 0)
    return daily.select("pickup_date", "trips",
                        round_half_up(F.avg("trips").over(w), 0).alias("trips_7d_avg"))


def distance_anomalies(staged: DataFrame) -> DataFrame:
    """Per file month: negative, zero, tiny (between 0 and 0.1) and huge (over 200) distances."""
    d = F.col("trip_distance")
    return (staged.groupBy("source_month")
            .agg(F.count_if(d < 0).alias("negative"),
                 F.count_if(d == 0).alias("zero_miles"),
                 F.count_if((d > 0) & (d < 0.1)).alias("under_0_1_miles"),
                 F.count_if(d > 200).alias("over_200_miles")))


def zero_mile_profile(staged: DataFrame) -> DataFrame:
    """One row profiling zero-mile staged trips."""
    zero = staged.where(F.col("trip_distance") == 0)
    paid = F.col("fare_amount") > 0
    return zero.agg(
        F.count(F.lit(1)).alias("zero_mile_trips"),
        F.count_if(paid).alias("with_positive_fare"),
        round_half_up(F.avg(F.when(paid, F.col("fare_amount"))), 2).alias("avg_fare_when_positive"),
        round_half_up(F.avg("trip_minutes"), 1).alias("avg_minutes"),
    )


def monthly_profile(fact: DataFrame) -> DataFrame:
    """Per file month: trips, days with trips, trips per day and mean trip figures."""
    agg = (fact.groupBy("source_month")
           .agg(F.count(F.lit(1)).alias("trips"),
                F.count_distinct("pickup_date").alias("days"),
                F.avg("fare_amount").alias("_fare"), F.avg("trip_distance").alias("_miles"),
                F.avg("trip_minutes").alias("_minutes"), F.avg("passenger_count").alias("_riders")))
    return agg.select(
        "source_month", "trips", "days",
        round_half_up(F.col("trips") / F.col("days"), 0).alias("trips_per_day"),
        round_half_up("_fare", 2).alias("avg_fare"),
        round_half_up("_miles", 2).alias("avg_miles"),
        round_half_up("_minutes", 1).alias("avg_minutes"),
        round_half_up("_riders", 2).alias("avg_passengers"))


def daytype_growth(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Trips per day by file month, weekday against weekend."""
    return (join_dates(fact, dates).groupBy("source_month", "is_weekend")
            .agg(round_half_up(_per_day(), 0).alias("trips_per_day")))


def zone_growth(fact: DataFrame, zones: DataFrame, before: str = "2024-02", after: str = "2024-03",
                k: int = 10) -> DataFrame:
    """Zones that gained most trips per day from month ``before`` to month ``after``.

    A zone missing from either month has a NULL change and sorts last.
    """
    rates = (fact.where(F.col("source_month").isin(before, after))
             .groupBy("pickup_zone_id", "source_month").agg(_per_day().alias("_rate")))
    by_zone = (rates.groupBy("pickup_zone_id")
               .agg(F.max(F.when(F.col("source_month") == before, F.col("_rate"))).alias("_before"),
                    F.max(F.when(F.col("source_month") == after, F.col("_rate"))).alias("_after")))
    joined = join_zones(by_zone, zones, "pickup_zone_id").withColumn("_change", F.col("_after") - F.col("_before"))
    return (joined.orderBy(F.col("_change").desc_nulls_last(), F.col("zone_id").asc()).limit(k)
            .select("borough", "zone_name",
                    round_half_up("_before", 0).alias("before_per_day"),
                    round_half_up("_after", 0).alias("after_per_day"),
                    round_half_up("_change", 0).alias("added")))


def weather_ranking(weather_impact: DataFrame) -> DataFrame:
    """Weather categories by trips per hour, most first; the order is the result."""
    return weather_impact.orderBy(F.col("avg_trips_per_hour").desc(), F.col("weather_category").asc())


def revenue_trend(monthly_revenue: DataFrame) -> DataFrame:
    """Monthly revenue rows in month order."""
    return monthly_revenue.select("source_month", "trips", "revenue", "avg_fare", "revenue_mom_pct",
                                  "revenue_3m_avg").orderBy("source_month")


def rejections_by_month(data_quality: DataFrame) -> DataFrame:
    """Data-quality mart rows in month order."""
    return data_quality.orderBy("source_month")


def headline_kpis(fact: DataFrame) -> DataFrame:
    """One unrounded row: trips, revenue and mean fare over the whole fact."""
    return fact.agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"),
                    F.avg("fare_amount").alias("fare"))


def zone_pair_flows(fact: DataFrame, zones: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest pickup-to-dropoff zone pairs with mean minutes, miles and fare."""
    pairs = (fact.groupBy("pickup_zone_id", "dropoff_zone_id")
             .agg(F.count(F.lit(1)).alias("trips"),
                  round_half_up(F.avg("trip_minutes"), 2).alias("avg_minutes"),
                  round_half_up(F.avg("trip_distance"), 2).alias("avg_miles"),
                  round_half_up(F.avg("fare_amount"), 2).alias("avg_fare"))
             .orderBy(F.col("trips").desc(), F.col("pickup_zone_id").asc_nulls_last(),
                      F.col("dropoff_zone_id").asc_nulls_last())
             .limit(k))
    names = zones.select("zone_id", "zone_name")
    pu = names.select(F.col("zone_id").alias("_pu"), F.col("zone_name").alias("pickup_zone_name"))
    do = names.select(F.col("zone_id").alias("_do"), F.col("zone_name").alias("dropoff_zone_name"))
    return (pairs.join(pu, F.col("pickup_zone_id") == F.col("_pu"), "left")
            .join(do, F.col("dropoff_zone_id") == F.col("_do"), "left")
            .select("pickup_zone_id", "dropoff_zone_id", "pickup_zone_name", "dropoff_zone_name",
                    "trips", "avg_minutes", "avg_miles", "avg_fare"))


def zone_hour_speed(fact: DataFrame) -> DataFrame:
    """Mean speed per pickup zone and hour of day."""
    return (fact.groupBy("pickup_zone_id", F.hour("pickup_datetime").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 round_half_up(F.avg("avg_speed_mph"), 1).alias("avg_speed")))


def payment_mix_by_month(fact: DataFrame, payments: DataFrame) -> DataFrame:
    """Per file month and payment code: trips, share of the month, revenue and mean tip share."""
    mix = (fact.groupBy("source_month", "payment_type_id")
           .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"),
                F.avg("tip_pct").alias("avg_tip_pct")))
    month_total = F.sum("trips").over(Window.partitionBy("source_month"))
    return (mix.join(F.broadcast(payments), "payment_type_id", "left")
            .select("source_month", "payment_type_id", "payment_type_name", "trips",
                    (F.col("trips") / month_total).alias("trip_share"), "revenue", "avg_tip_pct"))


def late_arrival_audit(raw: DataFrame) -> DataFrame:
    """Raw rows filed under a month other than their pickup month (or without a pickup)."""
    pickup_month = month_text("pickup_datetime")
    late = raw.where(pickup_month.isNull() | (pickup_month != F.col("source_month")))
    return (late.groupBy("source_month", pickup_month.alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.min("pickup_datetime").alias("first_pickup"),
                 F.max("pickup_datetime").alias("last_pickup")))


def tip_share_by_hour(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """When riders tip most: card-trip tip share by hour of day and day type.

    Per hour of day and weekday/weekend: all trips, card trips with a tip
    share (card payment, positive fare), their mean tip share (as a fraction,
    rounded to 4 places) and the share of those trips that tipped at all.
    """
    c = F.col
    with_share = c("tip_pct").isNotNull()
    return (join_dates(fact, dates)
            .groupBy(F.hour("pickup_datetime").alias("hour_of_day"), "is_weekend")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(with_share).alias("card_trips"),
                 round_half_up(F.avg("tip_pct"), 4).alias("avg_tip_pct"),
                 round_half_up(F.try_divide(F.count_if(with_share & (c("tip_amount") > 0)).cast("double"),
                                            F.count_if(with_share).cast("double")), 4).alias("tipped_share")))
