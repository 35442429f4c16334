"""Finding and rebuilding the months in which the stored trip fact has fallen behind the raw trips.

An upsert reads raw months from the fact's latest month on, so a re-delivery of an older
month doesn't reach the fact until that month is repaired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripmart.operators.staging import stage_trips
from tripmart.operators.star import DEDUP_ORDER, build_clustered_fact, dedupe_fact_rows, fact_rows, packed_ids
from tripmart.plans.warehouse import Warehouse


def compare_fact(wh: Warehouse) -> DataFrame:
    """Per month, how the stored fact differs from one built anew from the raw trips.

    A valid trip lies in one month only, so trips are matched by id alone, which leaves
    those built anew where their copies were compared. Values are compared between trips of
    the same id only, so 64 bits stand in for them, and they do so before anything moves.
    """
    model = wh.fact_model()
    compared = [c for c in model.schema.fieldNames() if c not in ("source_month", "trip_id")]
    values = F.xxhash64(*(F.col(c).isNull() for c in compared), *compared).alias("values")
    staged = stage_trips(wh.raw_trips()).where("is_valid")
    copies = fact_rows(packed_ids(staged), model.added).select("trip_id", "source_month", "total_amount", *DEDUP_ORDER, values)
    right = dedupe_fact_rows(copies, columns=None)
    side = lambda fact, name, of=values: fact.select("trip_id", F.struct("source_month", "total_amount", of).alias(name))
    both = (side(packed_ids(wh.fact()), "stored").join(side(right, "right", F.col("values")), "trip_id", "full")
            .withColumn("source_month", F.coalesce("stored.source_month", "right.source_month")))
    stored, expected = F.col("stored").isNotNull(), F.col("right").isNotNull()
    revenue = lambda name: F.coalesce(F.sum(f"{name}.total_amount"), F.lit(0.0)).alias(f"{name}_revenue")
    return (both.groupBy("source_month")
            .agg(F.count_if(stored).alias("stored_trips"), F.count_if(expected).alias("right_trips"),
                 F.count_if(~stored).alias("missing"), F.count_if(~expected).alias("extra"),
                 F.count_if(stored & expected & (F.col("stored.values") != F.col("right.values"))).alias("changed"),
                 revenue("stored"), revenue("right"))
            .withColumn("stale", F.col("missing") + F.col("extra") + F.col("changed") > 0))


def rebuild_months(wh: Warehouse, months: list[str]) -> None:
    """Build these months of the fact anew from their raw trips; all other months keep their files.

    A month without valid trips leaves nothing to write, so it is emptied.
    """
    if not months:
        return
    model = wh.fact_model()
    staged = stage_trips(wh.raw_trips().where(F.col("source_month").isin(months)))
    filled = {r[0] for r in staged.where("is_valid").select("source_month").distinct().collect()}
    if filled:
        wh.replace_fact_months(build_clustered_fact(staged, model.schema.fieldNames(), model.added))
    wh.empty_months("fact_trips", sorted(set(months) - filled))


def repair_fact(wh: Warehouse) -> DataFrame:
    """Rebuild the stale months of the stored fact; returns the comparison made before, one row per month.

    The comparison is stored first. After a stop half-way, the same call repairs what is left.
    """
    found = wh.replace("fact_comparison", compare_fact(wh))
    rebuild_months(wh, sorted(r[0] for r in found.where("stale").select("source_month").collect()))
    return found


def repair_stale_months(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the fact through all deliveries, then open the warehouse anew, report its stale months and rebuild them."""
    from tripmart.plans.queries import upserted_warehouse
    return repair_fact(Warehouse(spark, upserted_warehouse(spark, folder, "repair_stale_months").root))
