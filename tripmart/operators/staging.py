"""Staging: keyed, renamed, defaulted and validated rows. No row is dropped."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window, functions as F

from tripmart.functions import minutes_between, month_text, trip_key

# Validity thresholds.
MIN_FARE = 0.0
MIN_TOTAL = 0.0
DISTANCE_RANGE = (0.1, 200.0)
MINUTES_RANGE = (1.0, 360.0)
MAX_TIP_TO_FARE = 2.0

# Payment code given to rows without one.
UNKNOWN_PAYMENT = 5

UNKNOWN_TEXT = "Unknown"


def validity_rules(df: DataFrame) -> list:
    """The eight conditions a staged trip must meet to be valid."""
    c = F.col
    return [
        c("fare_amount") > MIN_FARE,
        c("total_amount") > MIN_TOTAL,
        c("trip_distance").between(*DISTANCE_RANGE),
        c("trip_minutes").between(*MINUTES_RANGE),
        c("tip_amount") <= MAX_TIP_TO_FARE * c("fare_amount"),
        month_text("pickup_datetime") == c("source_month"),
        c("pickup_zone_id").isNotNull(),
        c("dropoff_zone_id").isNotNull(),
    ]


def stage_trips(raw: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Every raw trip with its ``trip_id``, defaults, minutes and validity flag.

    ``is_valid`` is true only when all rules hold; a rule that cannot be
    decided because of a NULL makes the row invalid. A narrow projection:
    no shuffle. ``carry`` names raw columns to pass along unchanged as
    ``_raw_<name>``, for audits that compare whole raw rows.
    """
    c = F.col
    keyed = raw.select(
        trip_key(c("vendor_id"), c("pickup_datetime"), c("dropoff_datetime"),
                 c("pu_location_id"), c("do_location_id"), c("fare_amount"),
                 c("total_amount"), c("trip_distance")).alias("trip_id"),
        "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance",
        c("pu_location_id").alias("pickup_zone_id"),
        c("do_location_id").alias("dropoff_zone_id"),
        F.coalesce(c("payment_type"), F.lit(UNKNOWN_PAYMENT)).alias("payment_type_id"),
        "fare_amount", "tip_amount", "tolls_amount", "total_amount",
        F.coalesce(c("congestion_surcharge"), F.lit(0.0)).alias("congestion_surcharge"),
        F.coalesce(c("airport_fee"), F.lit(0.0)).alias("airport_fee"),
        minutes_between("pickup_datetime", "dropoff_datetime").alias("trip_minutes"),
        "source_month",
        *[F.col(name).alias(f"_raw_{name}") for name in (carry or [])],
    )
    valid = F.coalesce(reduce(and_, validity_rules(keyed)), F.lit(False))
    return keyed.withColumn("is_valid", valid)


def stage_zones(raw_zones: DataFrame) -> DataFrame:
    """Zones with a missing borough, name or service zone shown as ``Unknown``."""
    return raw_zones.select(
        F.col("location_id").alias("zone_id"),
        F.coalesce("borough", F.lit(UNKNOWN_TEXT)).alias("borough"),
        F.coalesce("zone", F.lit(UNKNOWN_TEXT)).alias("zone_name"),
        F.coalesce("service_zone", F.lit(UNKNOWN_TEXT)).alias("service_zone"),
    )


def stage_weather_hours(raw_weather: DataFrame) -> DataFrame:
    """One observation per local hour, the most recently loaded one.

    Rows tied on load time (an hour repeated when clocks go back) are
    ordered by their measures, smallest first and NULLs last. Groups are
    single hours, so the window never gathers more than a few rows.
    """
    order = [F.col("loaded_at").desc()] + [
        F.col(m).asc_nulls_last()
        for m in ("temperature_c", "precipitation_mm", "snowfall_cm", "wind_speed_kmh")
    ]
    w = Window.partitionBy("obs_time").orderBy(*order)
    return (raw_weather.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select(F.col("obs_time").alias("weather_hour"), "temperature_c", "precipitation_mm",
                    "snowfall_cm", "wind_speed_kmh"))
