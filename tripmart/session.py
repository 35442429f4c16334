"""Session settings and the shared folder that jobs write into."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings a job relies on. Adaptive execution re-plans joins and shuffle
# partition counts from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions of about 256 MB after coalescing; on a large cluster
    # set spark.sql.shuffle.partitions high (tens of thousands) and let
    # adaptive execution merge the small ones.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(app_name: str = "tripmart", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Every executor and the driver must see this folder, so it is where
    stored tables, stream checkpoints and lineage cuts go. A local session
    without the setting gets a private folder under the system temp area;
    a cluster session without it is refused, because a machine-local folder
    would not survive the loss of that machine.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if value:
        try:
            if not spark.sparkContext.getCheckpointDir():
                spark.sparkContext.setCheckpointDir(value)
        except Exception:
            pass
        return value.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if master.startswith("local"):
        import tempfile
        value = tempfile.mkdtemp(prefix="tripmart-")
        spark.conf.set("spark.checkpoint.dir", value)
        try:
            spark.sparkContext.setCheckpointDir(value)
        except Exception:
            pass
        return value
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), "tripmart", f"{label}-{uuid.uuid4().hex[:12]}")
