"""Small landed trip rows built by the tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
    TimestampType,
)

LANDED_SCHEMA = StructType([
    StructField("VendorID", IntegerType()),
    StructField("tpep_pickup_datetime", TimestampNTZType()),
    StructField("tpep_dropoff_datetime", TimestampNTZType()),
    StructField("passenger_count", DoubleType()),
    StructField("trip_distance", DoubleType()),
    StructField("RatecodeID", DoubleType()),
    StructField("store_and_fwd_flag", StringType()),
    StructField("PULocationID", IntegerType()),
    StructField("DOLocationID", IntegerType()),
    StructField("payment_type", LongType()),
    StructField("fare_amount", DoubleType()),
    StructField("extra", DoubleType()),
    StructField("mta_tax", DoubleType()),
    StructField("tip_amount", DoubleType()),
    StructField("tolls_amount", DoubleType()),
    StructField("improvement_surcharge", DoubleType()),
    StructField("total_amount", DoubleType()),
    StructField("congestion_surcharge", DoubleType()),
    StructField("Airport_fee", DoubleType()),
    StructField("source_month", StringType()),
    StructField("landed_at", TimestampType()),
])

BASE = {
    "VendorID": 1,
    "tpep_pickup_datetime": dt.datetime(2024, 1, 15, 8, 0, 0),
    "tpep_dropoff_datetime": dt.datetime(2024, 1, 15, 8, 15, 0),
    "passenger_count": 1.0,
    "trip_distance": 3.0,
    "RatecodeID": 1.0,
    "store_and_fwd_flag": "N",
    "PULocationID": 1,
    "DOLocationID": 2,
    "payment_type": 1,
    "fare_amount": 10.0,
    "extra": 0.0,
    "mta_tax": 0.5,
    "tip_amount": 2.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 1.0,
    "total_amount": 13.5,
    "congestion_surcharge": 0.0,
    "Airport_fee": 0.0,
    "source_month": "2024-01",
    "landed_at": dt.datetime(2024, 2, 18, 6, 0, 0),
}


def trip(**changes) -> dict:
    row = dict(BASE)
    for key, value in changes.items():
        row[key] = value
    return row


def landed_df(spark, rows: list[dict]):
    names = LANDED_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], LANDED_SCHEMA)


def minutes_after(minutes: float = 0, seconds: float = 0) -> dt.datetime:
    return BASE["tpep_pickup_datetime"] + dt.timedelta(minutes=minutes, seconds=seconds)
