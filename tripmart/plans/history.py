"""Every version of each trip across the deliveries of its month.

The stored history is a table of changes, one partition for each delivery: a trip
appeared or took other values, or it is gone. A delivery only adds its own
partition, so versions closed earlier can't change, and a delivery applied again
after a crash replaces just what it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tripmart.functions import dealt_by_key, enough_tasks
from tripmart.operators.staging import stage_trips
from tripmart.operators.star import build_fact_trips
from tripmart.plans.warehouse import Warehouse, of_deliveries
from tripmart.sources.trips import conform_trips

VALUES = ["payment_type_id", "passenger_count", "tip_amount", "tolls_amount"]
CHANGES = ("trip_id string, payment_type_id int, passenger_count int, tip_amount double, tolls_amount double, "
           "present boolean, landed_at timestamp, source_month string, delivery long")


def stored_changes(wh: Warehouse) -> DataFrame:
    if not wh.exists("trip_changes"):
        return wh.spark.createDataFrame([], CHANGES)
    return wh.spark.read.schema(CHANGES).parquet(wh.path("trip_changes"))


def add_deliveries(wh: Warehouse, landed: DataFrame, deliveries: DataFrame) -> None:
    """Store what ``deliveries`` (source_month, landed_at; one per month) change.

    Each is compared with the state that its month's earlier deliveries left.
    A valid trip lies in one month only, so its id is enough to match it. The list of
    deliveries goes to every task, so that a month's trips stay spread over many.
    """
    rows = of_deliveries(landed, deliveries)
    now = build_fact_trips(stage_trips(conform_trips(rows))).select("source_month", "trip_id", F.struct(*VALUES).alias("now"))
    earlier = stored_changes(wh).join(F.broadcast(deliveries.withColumnRenamed("landed_at", "arrival")), "source_month").where("landed_at < arrival")
    before = (earlier.groupBy("source_month", "trip_id")
              .agg(F.max_by(F.struct("present", F.struct(*VALUES).alias("was")), "landed_at").alias("last"))
              .where("last.present").select("source_month", "trip_id", F.col("last.was").alias("was")))
    changed = now.join(before, ["source_month", "trip_id"], "full").where(~F.col("now").eqNullSafe(F.col("was")))
    stamped = (changed.join(F.broadcast(deliveries), "source_month")
               .select("trip_id", *(F.col(f"now.{c}").alias(c) for c in VALUES), F.col("now").isNotNull().alias("present"), "landed_at",
                       "source_month", F.unix_micros("landed_at").alias("delivery")))
    with enough_tasks(wh.spark, rows.count() + earlier.count()):
        (stamped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("source_month", "delivery").parquet(wh.path("trip_changes")))


def read_history(wh: Warehouse) -> DataFrame:
    """One row per version, current from valid_from until the trip's next change."""
    in_time = Window.partitionBy("source_month", "trip_id").orderBy("landed_at")
    changes = stored_changes(wh)
    return (dealt_by_key(changes, changes.count(), "source_month", "trip_id").withColumn("valid_to", F.lead("landed_at").over(in_time)).where("present")
            .select("trip_id", "source_month", *VALUES, F.col("landed_at").alias("valid_from"), "valid_to"))


def trip_history(spark: SparkSession, folder: str) -> DataFrame:
    """Keep every version of each trip across re-deliveries, with the time in which it was current.

    The first deliveries of all months are applied together, then the second ones, and so on.
    """
    from tripmart.plans.layers import Layers
    from tripmart.plans.queries import all_trip_deliveries, fresh_warehouse

    wh = fresh_warehouse(spark, "trip_history")
    landed = all_trip_deliveries(Layers(spark, folder))
    in_order = Window.partitionBy("source_month").orderBy("landed_at")
    numbered = wh.materialized(landed.select("source_month", "landed_at").distinct().withColumn("number", F.row_number().over(in_order)))
    for number in range(1, (numbered.agg(F.max("number")).first()[0] or 0) + 1):
        add_deliveries(wh, landed, numbered.where(F.col("number") == number).drop("number"))
    return read_history(wh)
