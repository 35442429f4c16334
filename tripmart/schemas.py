"""Schemas of the stored tables."""

from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType, TimestampType,
)

# Raw trip table: one row per landed row, typed and renamed.
RAW_TRIPS = StructType([
    StructField("vendor_id", IntegerType()),
    StructField("pickup_datetime", TimestampNTZType()),
    StructField("dropoff_datetime", TimestampNTZType()),
    StructField("passenger_count", IntegerType()),
    StructField("trip_distance", DoubleType()),
    StructField("rate_code_id", IntegerType()),
    StructField("store_and_fwd_flag", StringType()),
    StructField("pu_location_id", IntegerType()),
    StructField("do_location_id", IntegerType()),
    StructField("payment_type", IntegerType()),
    StructField("fare_amount", DoubleType()),
    StructField("extra", DoubleType()),
    StructField("mta_tax", DoubleType()),
    StructField("tip_amount", DoubleType()),
    StructField("tolls_amount", DoubleType()),
    StructField("improvement_surcharge", DoubleType()),
    StructField("total_amount", DoubleType()),
    StructField("congestion_surcharge", DoubleType()),
    StructField("airport_fee", DoubleType()),
    StructField("source_month", StringType(), nullable=False),
    StructField("loaded_at", TimestampType(), nullable=False),
])
RAW_TRIP_COLUMNS = RAW_TRIPS.fieldNames()

RAW_ZONES = StructType([
    StructField("location_id", IntegerType(), nullable=False),
    StructField("borough", StringType()),
    StructField("zone", StringType()),
    StructField("service_zone", StringType()),
])

RAW_WEATHER = StructType([
    StructField("obs_time", TimestampNTZType()),
    StructField("temperature_c", DoubleType()),
    StructField("precipitation_mm", DoubleType()),
    StructField("snowfall_cm", DoubleType()),
    StructField("wind_speed_kmh", DoubleType()),
    StructField("source_month", StringType(), nullable=False),
    StructField("loaded_at", TimestampType(), nullable=False),
])

# Append-only load log. ``delivered_at`` is the landing time of the trip
# delivery a row records; it lets a restarted job skip finished deliveries.
INGESTION_LOG = StructType([
    StructField("load_id", StringType(), nullable=False),
    StructField("dataset", StringType(), nullable=False),
    StructField("source_month", StringType()),
    StructField("rows_loaded", LongType()),
    StructField("loaded_at", TimestampType(), nullable=False),
    StructField("delivered_at", TimestampType()),
])
INGESTION_LOG_COLUMNS = ["load_id", "dataset", "source_month", "rows_loaded", "loaded_at"]

FACT_TRIPS = StructType([
    StructField("trip_id", StringType()),
    StructField("pickup_datetime", TimestampNTZType()),
    StructField("dropoff_datetime", TimestampNTZType()),
    StructField("pickup_hour", TimestampNTZType()),
    StructField("pickup_date", DateType()),
    StructField("pickup_zone_id", IntegerType()),
    StructField("dropoff_zone_id", IntegerType()),
    StructField("payment_type_id", IntegerType()),
    StructField("passenger_count", IntegerType()),
    StructField("trip_distance", DoubleType()),
    StructField("trip_minutes", DoubleType()),
    StructField("fare_amount", DoubleType()),
    StructField("tip_amount", DoubleType()),
    StructField("tolls_amount", DoubleType()),
    StructField("total_amount", DoubleType()),
    StructField("tip_pct", DoubleType()),
    StructField("avg_speed_mph", DoubleType()),
    StructField("source_month", StringType()),
])
FACT_COLUMNS = FACT_TRIPS.fieldNames()

STAGED_TRIP_COLUMNS = [
    "trip_id", "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count",
    "trip_distance", "pickup_zone_id", "dropoff_zone_id", "payment_type_id", "fare_amount",
    "tip_amount", "tolls_amount", "total_amount", "congestion_surcharge", "airport_fee",
    "trip_minutes", "source_month", "is_valid",
]

__all__ = [
    "RAW_TRIPS", "RAW_TRIP_COLUMNS", "RAW_ZONES", "RAW_WEATHER", "INGESTION_LOG",
    "INGESTION_LOG_COLUMNS", "FACT_TRIPS", "FACT_COLUMNS", "STAGED_TRIP_COLUMNS",
]
