"""Maintain the trip fact from deliveries arriving as a stream.

A delivery may consist of many files. Whoever lands them adds one small JSON file
to a folder of notices once all are in place: ``{"path": ...}`` names the delivery's
folder. The stream reads notices, so it never sees half a delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripmart.plans.warehouse import Warehouse, delivery_keys, one_delivery

NOTICE = "path string"


def apply_noticed_deliveries(wh: Warehouse, notices: DataFrame, landing_schema: StructType) -> None:
    """Apply the delivery behind each notice whole: replace its month, upsert the fact.

    Re-running a batch after a failure is harmless: logged deliveries are not
    written again, and the fact upsert is idempotent for a given raw table.
    """
    paths = [r.path for r in notices.select("path").distinct().collect()]
    if not paths:
        return
    landed = wh.spark.read.schema(landing_schema).parquet(*paths)
    for key in delivery_keys(landed):
        wh.apply_trip_deliveries(one_delivery(landed, key), resume=True)
        wh.upsert_fact()


def start_trip_landings(spark: SparkSession, notices: str, landing_schema: StructType, wh: Warehouse,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Stream delivery notices, oldest first, and upsert the fact once per delivery."""
    stream = spark.readStream.schema(NOTICE).option("maxFilesPerTrigger", 1).json(notices)
    writer = (stream.writeStream.foreachBatch(lambda df, _: apply_noticed_deliveries(wh, df, landing_schema))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
