"""Keeping only the recent months of a standing warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripmart.functions import month_text
from tripmart.operators import marts as M
from tripmart.operators.staging import stage_trips
from tripmart.plans.warehouse import Warehouse


def refresh_monthly_tables(wh: Warehouse) -> None:
    """Store the two monthly marts and the daily rollup anew from the stored raw trips and fact."""
    wh.replace("mart_monthly_revenue", M.mart_monthly_revenue(wh.fact()))
    wh.replace("mart_data_quality", M.mart_data_quality(stage_trips(wh.raw_trips())))
    wh.refresh_rollup(M.daily_zone_kpis(wh.fact()), "daily_zone_kpis", ["pickup_date", "pickup_zone_id"])


def keep_recent_months(wh: Warehouse, n: int = 3) -> None:
    """Keep the ``n`` greatest file months of the raw trips; remove older ones from all stored tables.

    The raw trips go first, and what to keep follows from them: after a stop half-way, the same call
    finishes the rest. Months kept aren't rewritten in the raw trips and the fact, where a valid
    trip's month is the one it was filed under. The small tables are stored anew, as
    the oldest month left has no month before it to compare with.
    """
    months = wh.months("raw_trips")
    keep = months[-n:] if n > 0 else []
    wh.empty_months("raw_trips", [m for m in months if m not in keep])
    wh.empty_months("fact_trips", [m for m in wh.months("fact_trips") if m not in keep])
    refresh_monthly_tables(wh)


def months_held(wh: Warehouse) -> DataFrame:
    """One row per month that any stored table has: its raw rows, fact trips, trips of the rollup and revenue change."""
    count = lambda df, name: df.groupBy("source_month").agg(F.count(F.lit(1)).alias(name))
    read = lambda table: wh.spark.read.parquet(wh.path(table))
    rollup = wh.read_rollup("daily_zone_kpis").groupBy(month_text("pickup_date").alias("source_month")).agg(F.sum("trips").alias("rollup_trips"))
    held = (count(wh.raw_trips(), "raw_rows").join(count(wh.fact(), "fact_trips"), "source_month", "full").join(rollup, "source_month", "full")
            .join(read("mart_monthly_revenue").select("source_month", "revenue_mom_pct"), "source_month", "full")
            .join(read("mart_data_quality").select("source_month"), "source_month", "full"))
    return held.select("source_month", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("raw_rows", "fact_trips", "rollup_trips")), "revenue_mom_pct")


def retain_recent_months(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Build a warehouse, open it anew, remove all but its latest months and list what is left."""
    from tripmart.plans.queries import loaded_warehouse

    built = loaded_warehouse(spark, folder, "retain_recent_months", reloads=True)
    built.build_fact()
    refresh_monthly_tables(built)
    standing = Warehouse(spark, built.root)
    keep_recent_months(standing, n)
    return months_held(standing)
