"""The daily zone rollup kept by deliveries, and the published figures that re-deliveries changed.

Every delivery stores its month's share of the rollup beside those of earlier deliveries. A valid
trip lies in the month it is filed under, so the rollup is the latest share of each month: a
delivery never touches the figures of other months, and one applied again after a stop only
replaces what it had written. Older shares stay as a record of what was published before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tripmart.operators.marts import daily_zone_kpis
from tripmart.operators.staging import stage_trips
from tripmart.operators.star import build_fact_trips
from tripmart.plans.warehouse import Warehouse, delivery_keys, one_delivery
from tripmart.sources.trips import conform_trips

TABLE = "daily_zone_shares"
SHARES = "pickup_date date, pickup_zone_id int, trips long, revenue double, avg_tip_pct double, source_month string, delivery long"

# Revenue that differs by less is the same figure, summed in another order.
LEAST_CHANGE = 0.005


def add_share(wh: Warehouse, landed: DataFrame, delivery: tuple[str, int]) -> None:
    """Store the rollup of one delivery, given as (source_month, landing time in epoch microseconds).

    A row without a date marks the delivery, so that one without any valid trip empties its month.
    """
    month, landed_us = delivery
    figures = daily_zone_kpis(build_fact_trips(stage_trips(conform_trips(one_delivery(landed, delivery)))))
    marker = wh.spark.range(1).select(F.lit(0).cast("long").alias("trips"))
    (figures.unionByName(marker, allowMissingColumns=True).withColumns({"source_month": F.lit(month), "delivery": F.lit(landed_us)})
     .coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_month", "delivery").parquet(wh.path(TABLE)))


def stored_shares(wh: Warehouse) -> DataFrame:
    """All shares, each row with the number of its delivery among those of its month."""
    if not wh.exists(TABLE):
        shares = wh.spark.createDataFrame([], SHARES)
    else:
        shares = wh.spark.read.schema(SHARES).parquet(wh.path(TABLE))
    in_month = Window.partitionBy("source_month").orderBy("delivery")
    deliveries = (shares.where("pickup_date IS NULL").select("source_month", "delivery", F.row_number().over(in_month).alias("number"))
                  .withColumn("deliveries", F.count(F.lit(1)).over(Window.partitionBy("source_month"))))
    return shares.join(deliveries, ["source_month", "delivery"])


def current_rollup(wh: Warehouse) -> DataFrame:
    """The daily figures per zone as of the latest delivery of each month."""
    return (stored_shares(wh).where("number = deliveries AND pickup_date IS NOT NULL")
            .select("pickup_date", "pickup_zone_id", "trips", "revenue", "avg_tip_pct"))


def restated_figures(wh: Warehouse) -> DataFrame:
    """Each day and zone whose trips or revenue a delivery changed against the one it replaced.

    Figures that appear or vanish count as changed from or to 0.
    """
    shares = stored_shares(wh)
    deliveries = shares.where("pickup_date IS NULL AND number > 1").select("source_month", "number", F.timestamp_micros("delivery").alias("landed_at"))
    figures = shares.where("pickup_date IS NOT NULL")
    side = lambda name, later: figures.select(
        "source_month", (F.col("number") + later).alias("number"), "pickup_date", "pickup_zone_id",
        F.col("trips").alias(f"trips_{name}"), F.col("revenue").alias(f"revenue_{name}"))
    both = side("after", 0).join(side("before", 1), ["source_month", "number", "pickup_date", "pickup_zone_id"], "full")
    return (both.fillna(0, ["trips_before", "trips_after", "revenue_before", "revenue_after"])
            .where((F.col("trips_before") != F.col("trips_after")) | (F.abs(F.col("revenue_after") - F.col("revenue_before")) >= LEAST_CHANGE))
            .join(deliveries, ["source_month", "number"])
            .select("source_month", "landed_at", "pickup_date", "pickup_zone_id", "trips_before", "trips_after", "revenue_before", "revenue_after"))


def kpi_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the daily zone rollup current through all deliveries and report each figure that a re-delivery changed."""
    from tripmart.plans.layers import Layers
    from tripmart.plans.queries import all_trip_deliveries, fresh_warehouse

    wh = fresh_warehouse(spark, "kpi_restatements")
    landed = all_trip_deliveries(Layers(spark, folder))
    for delivery in delivery_keys(landed):
        add_share(wh, landed, delivery)
    return restated_figures(wh)
