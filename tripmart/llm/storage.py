"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The table is computed once, later readers don't depend on executors that
    may be lost meanwhile, and Spark knows its size when it plans a join.
    """
    spark: SparkSession = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def task_count(df: DataFrame) -> int:
    """Buckets for work that is dealt out by hand: as many as shuffles have."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
