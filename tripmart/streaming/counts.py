"""Running valid-trip counts per pickup hour and zone from a stream of landed rows.

The stream's state is one entry per trip seen (its id with its pickup hour and
zone) holding the micro-batch time it was first and last seen. The state is a
streaming aggregation, so Spark aggregates each micro-batch partially before
the state shuffle: however many copies of a trip arrive, each task sends one
row for it. A trip first seen in a micro-batch adds one to its hour and zone;
those increments are stored per micro-batch, so a replayed batch overwrites its
own increments instead of adding them twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripmart.functions import hour_start
from tripmart.operators.staging import stage_trips
from tripmart.sources.trips import conform_trips

KEYS = ["pickup_hour", "pickup_zone_id"]

# State store for the seen-trip state, which grows with the number of trips:
# RocksDB keeps it on local disk instead of the executor heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def seen_trips_stream(landed: DataFrame) -> DataFrame:
    """Per valid trip: its hour and zone and the micro-batch times it was first and last seen.

    Hour and zone are part of what the trip id hashes, so every valid copy of
    a trip falls in the same group; ``current_timestamp()`` is the micro-batch
    time, recorded in the checkpoint and reused if the batch is replayed.
    """
    valid = (stage_trips(conform_trips(landed)).where(F.col("is_valid"))
             .select("trip_id", hour_start("pickup_datetime").alias("pickup_hour"), "pickup_zone_id",
                     F.current_timestamp().alias("_seen_at")))
    return (valid.groupBy("trip_id", *KEYS)
            .agg(F.min("_seen_at").alias("first_seen"), F.max("_seen_at").alias("last_seen")))


def write_increments(updated: DataFrame, batch_id: int, table: str) -> None:
    """Store this micro-batch's count increments: trips first seen now, per hour and zone."""
    new = updated.where(F.col("first_seen") == F.col("last_seen"))
    increments = (new.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("trips"))
                  .withColumn("batch_id", F.lit(batch_id)))
    (increments.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(table))


def start_hourly_zone_counts(spark: SparkSession, landing: str, landing_schema: StructType, table: str,
                             checkpoint: str, files_per_batch: int | None = None,
                             available_now: bool = True,
                             state_store_provider: str | None = ROCKSDB_PROVIDER) -> StreamingQuery:
    """Maintain the per-batch increments in ``table`` from a stream of landed trip files.

    The query is started with ``state_store_provider`` (the session's own
    setting is restored afterwards); a restart keeps the provider recorded in
    its checkpoint. Read the running counts with :func:`read_counts`.
    """
    reader = spark.readStream.schema(landing_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    seen = seen_trips_stream(reader.parquet(landing))
    writer = (seen.writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: write_increments(df, batch_id, table))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    previous = spark.conf.get(_PROVIDER_CONF, None)
    if state_store_provider:
        spark.conf.set(_PROVIDER_CONF, state_store_provider)
    try:
        return writer.start()
    finally:
        if state_store_provider:
            if previous is None:
                spark.conf.unset(_PROVIDER_CONF)
            else:
                spark.conf.set(_PROVIDER_CONF, previous)


def read_counts(spark: SparkSession, table: str) -> DataFrame:
    """Running trips per pickup hour and zone: the sum of all stored increments."""
    return (spark.read.parquet(table).groupBy(*KEYS)
            .agg(F.sum("trips").cast("long").alias("trips")))
