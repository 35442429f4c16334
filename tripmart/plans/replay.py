"""The incremental fact after a whole series of deliveries, computed in one pass.

Applying deliveries one by one (replace the raw month, upsert the fact from
its latest month onward) is how a running warehouse stays current. For a
backfill of many deliveries the same end state can be computed at once: which
deliveries ever reach the fact depends only on delivery metadata (month,
landing time, whether it has any valid trip), and the fact is then the valid
rows of those deliveries with each trip taken from its latest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tripmart.operators.staging import stage_trips
from tripmart.operators.star import clustered, dedupe_fact_rows, fact_columns
from tripmart.plans.warehouse import of_deliveries
from tripmart.schemas import FACT_TRIPS
from tripmart.sources.trips import conform_trips


def delivery_summary(landed: DataFrame) -> list:
    """One row per delivery: month, landing time (epoch microseconds), whether it has a valid trip."""
    staged = stage_trips(conform_trips(landed, keep=("landed_at",)), carry=["landed_at"])
    return (staged.groupBy("source_month", F.unix_micros("_raw_landed_at").alias("landed_us"))
            .agg(F.max(F.col("is_valid").cast("int")).alias("has_valid"))
            .orderBy("landed_us", "source_month").collect())


def contributing_deliveries(summary: list) -> set[tuple[str, int]]:
    """Deliveries whose rows the fact is ever built from, replaying the upsert rule.

    While the fact is empty a delivery triggers a full build over every
    month's current delivery; afterwards the build covers months at or after
    the fact's latest month. The fact's latest month only grows, to the
    latest month built with a valid trip.
    """
    current: dict[str, tuple[str, int, bool]] = {}
    high: str | None = None
    used: set[tuple[str, int]] = set()
    for row in summary:
        month = row["source_month"]
        current[month] = (month, row["landed_us"], bool(row["has_valid"]))
        built = [d for m, d in current.items() if high is None or m >= high]
        used.update((m, us) for m, us, _ in built)
        valid_months = [m for m, _, valid in built if valid]
        if valid_months:
            high = max([high] + valid_months) if high is not None else max(valid_months)
    return used


def replay_fact(landed: DataFrame) -> DataFrame:
    """The fact after applying every delivery in ``landed`` in landing order, laid out by date.

    One pass over the landed rows to summarise deliveries, one to build: the
    valid rows of contributing deliveries, each trip from its latest delivery
    (then the usual order within it). The same per-task group limit as the
    regular build cuts copies before the shuffle.
    """
    used = contributing_deliveries(delivery_summary(landed))
    if not used:
        return landed.sparkSession.createDataFrame([], FACT_TRIPS)
    keys = landed.sparkSession.createDataFrame(sorted(used), "source_month string, landed_us bigint") \
        .select("source_month", F.timestamp_micros("landed_us").alias("landed_at"))
    rows = of_deliveries(landed, keys)
    staged = stage_trips(conform_trips(rows, keep=("landed_at",)), carry=["landed_at"])
    candidates = fact_columns(staged.where(F.col("is_valid"))
                              .withColumn("_priority", F.unix_micros("_raw_landed_at")), carry=("_priority",))
    return clustered(dedupe_fact_rows(candidates, priority="_priority"))
