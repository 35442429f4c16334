"""How many tasks trips are dealt over, so that none holds more than its memory takes.

Spark's own number of tasks is a setting that doesn't follow the data: with many trips each task
would sort too many to hold and write them to disk in between.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# A task that sorts so many holds some 60 MB.
TRIPS_PER_TASK = 250_000


def tasks_for(spark: SparkSession, trips: int) -> int | None:
    """The number of tasks for so many trips, or None where a task could hold them all and Spark may choose."""
    return max(-(-trips // TRIPS_PER_TASK), spark.sparkContext.defaultParallelism) if trips > TRIPS_PER_TASK else None


def dealt_by_range(df: DataFrame, trips: int, *keys: str) -> DataFrame:
    """Range-partitioned by ``keys``, for ``trips`` rows."""
    tasks = tasks_for(df.sparkSession, trips)
    return df.repartitionByRange(tasks, *keys) if tasks else df.repartitionByRange(*keys)


def dealt_by_key(df: DataFrame, trips: int, *keys: str) -> DataFrame:
    """Ready to be grouped by ``keys``, for ``trips`` rows; few are left for Spark to deal when it groups them."""
    tasks = tasks_for(df.sparkSession, trips)
    return df.repartition(tasks, *keys) if tasks else df


@contextmanager
def enough_tasks(spark: SparkSession, trips: int):
    """What runs within reads and shuffles ``trips`` rows in enough tasks; the session's settings are put back afterwards."""
    tasks = tasks_for(spark, trips)
    wanted = {"spark.sql.files.minPartitionNum": str(tasks), "spark.sql.shuffle.partitions": str(tasks),
              "spark.sql.adaptive.coalescePartitions.enabled": "false"} if tasks else {}
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
