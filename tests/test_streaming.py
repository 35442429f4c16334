"""Stream jobs stopped after one micro-batch and restarted equal their batch counterparts."""

from __future__ import annotations

import tempfile
import time

from pyspark.sql import functions as F

from tripmart.plans import queries as q
from tripmart.plans.warehouse import Warehouse, delivery_keys, one_delivery
from tripmart.streaming import start_hourly_zone_counts, start_trip_landings
from tripmart.streaming.counts import read_counts


def land(df, folder):
    for i, key in enumerate(delivery_keys(df)):
        one_delivery(df, key).repartition(3).write.parquet(f"{folder}/d{i:03d}")
        notice = df.sparkSession.createDataFrame([(f"{folder}/d{i:03d}",)], "path string")
        notice.coalesce(1).write.json(f"{folder}/../notices/d{i:03d}")
        time.sleep(0.05)


def stop_after_first(query):
    while query.isActive and query.lastProgress is None:
        time.sleep(0.1)
    query.stop()


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).fillna(-1).fillna("~").collect())


def test_trip_landings_equal_batch_upsert(spark, sf0001):
    run = tempfile.mkdtemp(prefix="stream-")
    landed = q.all_trip_deliveries(q.Layers(spark, sf0001))
    land(landed, f"{run}/landing")
    wh = Warehouse(spark, f"{run}/wh")

    def start():
        return start_trip_landings(spark, f"{run}/notices/*", landed.schema, wh, f"{run}/ckpt")
    stop_after_first(start())
    start().awaitTermination()
    expected = q.incremental_fact_upsert(spark, sf0001)
    assert _rows(wh.fact(), expected.columns) == _rows(expected, expected.columns)


def test_hourly_counts_equal_batch_counts_in_any_batching(spark, sf0001):
    run = tempfile.mkdtemp(prefix="stream-")
    landed = q.Layers(spark, sf0001).landed("trip_records")
    doubled = landed.unionByName(landed.where(F.col("source_month") == "2024-01"))
    land(doubled, f"{run}/landing")

    def start():
        return start_hourly_zone_counts(spark, f"{run}/landing/*", landed.schema, f"{run}/counts",
                                        f"{run}/ckpt", files_per_batch=2)
    stop_after_first(start())
    start().awaitTermination()
    got = read_counts(spark, f"{run}/counts")
    fact = q.Layers(spark, sf0001).fact
    expected = fact.groupBy("pickup_hour", "pickup_zone_id").agg(F.count(F.lit(1)).alias("trips"))
    assert _rows(got, ["pickup_hour", "pickup_zone_id", "trips"]) == \
        _rows(expected, ["pickup_hour", "pickup_zone_id", "trips"])
