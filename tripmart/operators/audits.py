"""Audits of what arrived: repeated trips, re-deliveries and run requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tripmart.functions import row_fingerprint
from tripmart.operators.staging import stage_trips
from tripmart.schemas import RAW_TRIP_COLUMNS, STAGED_TRIP_COLUMNS


def duplicate_trip_audit(raw: DataFrame) -> DataFrame:
    """Per file month: rows repeating a trip id or a whole row, before and after validity.

    Whole rows compare the raw columns except ``loaded_at``, NULLs equal, by
    their fingerprints: a task holds some 50 bytes for each row it groups.
    Both groupings aggregate partially before their shuffle: exact copies
    collapse into one counted row per task, and an id's variants into one
    partial sum, so even a trip repeated across a third of all rows never
    gathers in one task.
    """
    whole = [c for c in RAW_TRIP_COLUMNS if c != "loaded_at"]
    staged = stage_trips(raw, carry=whole)
    by_id = staged.select(F.unhex("trip_id").alias("trip_id"), "is_valid", "source_month",
                          row_fingerprint(*(f"_raw_{c}" for c in whole)).alias("_row"))
    per_row = (by_id.groupBy("trip_id", "source_month", "_row")
               .agg(F.count(F.lit(1)).alias("_n"), F.max(F.col("is_valid").cast("int")).alias("_valid")))
    per_id = (per_row.groupBy("trip_id", "source_month")
              .agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_whole_rows"),
                   F.sum(F.col("_n") * F.col("_valid")).alias("_valid_rows")))
    monthly = (per_id.groupBy("source_month")
               .agg(F.sum("_rows").alias("raw_rows"), F.count(F.lit(1)).alias("distinct_trip_ids"),
                    F.sum("_whole_rows").alias("_distinct_rows"),
                    F.sum("_valid_rows").alias("valid_rows"),
                    F.count_if(F.col("_valid_rows") > 0).alias("_valid_ids")))
    return monthly.select(
        "source_month", "raw_rows", "distinct_trip_ids",
        (F.col("raw_rows") - F.col("distinct_trip_ids")).alias("repeated_rows"),
        (F.col("raw_rows") - F.col("_distinct_rows")).alias("exact_repeat_rows"),
        "valid_rows", (F.col("valid_rows") - F.col("_valid_ids")).alias("valid_repeated_rows"))


def reload_diff(landed: DataFrame, conform) -> DataFrame:
    """For each re-delivery, what changed against the latest earlier delivery of its month, if any.

    ``landed`` holds all delivered rows with ``landed_at`` and a boolean
    ``is_reload``; ``conform`` turns landed rows into raw rows keeping
    ``landed_at``. Deliveries are paired first: one row per delivery, small
    enough to send to every task, so that no task has to gather a whole
    delivery. The rows of each pair are then compared by trip id, each row
    standing in by its fingerprint.
    """
    c = F.col
    deliveries = (landed.groupBy("source_month", "landed_at")
                  .agg(F.max(c("is_reload").cast("int")).alias("_reload")))
    w = Window.partitionBy("source_month").orderBy("landed_at")
    pairs = (deliveries.withColumn("_previous", F.lag("landed_at").over(w))
             .where(c("_reload") == 1)
             .select("source_month", "landed_at", "_previous"))
    # A re-delivery is the new side of its own pair and may be the old side of the next.
    side = lambda landed_at, new: F.struct(c(landed_at).alias("_landed"), F.lit(new).alias("_new"))
    sides = pairs.select("source_month", "landed_at", F.inline(F.array(side("landed_at", 1), side("_previous", 0))))
    staged = stage_trips(conform(landed), carry=["landed_at"])
    rows = staged.select("source_month", F.unhex("trip_id").alias("trip_id"), row_fingerprint(*STAGED_TRIP_COLUMNS).alias("_row"),
                         c("_raw_landed_at").alias("_landed"))
    per_row = (rows.join(F.broadcast(sides), ["source_month", "_landed"])
               .groupBy("source_month", "landed_at", "trip_id", "_row")
               .agg(F.sum(1 - c("_new")).alias("_old_rows"), F.sum("_new").alias("_new_rows")))
    per_id = (per_row.groupBy("source_month", "landed_at", "trip_id")
              .agg(F.sum("_old_rows").alias("_old_rows"), F.sum("_new_rows").alias("_new_rows"),
                   F.max((c("_old_rows") > 0) != (c("_new_rows") > 0)).alias("_differs")))
    in_old, in_new = c("_old_rows") > 0, c("_new_rows") > 0
    figures = {"previous_rows": F.sum("_old_rows"), "new_rows": F.sum("_new_rows"), "ids_removed": F.count_if(in_old & ~in_new),
               "ids_added": F.count_if(~in_old & in_new), "ids_changed": F.count_if(in_old & in_new & c("_differs"))}
    found = per_id.groupBy("source_month", "landed_at").agg(*(figure.alias(name) for name, figure in figures.items()))
    return found.select("source_month", "landed_at", *(c(name).cast("long").alias(name) for name in figures))


def run_request_summary(resolved: DataFrame, requests: DataFrame) -> DataFrame:
    """Per resolved month text: requests, accepted ones, retries, top attempt, last request time."""
    joined = resolved.join(requests.select("request_id", "trigger", "attempt", "requested_at"),
                           "request_id", "inner")
    return (joined.groupBy("month_text")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("accepted")).alias("accepted"),
                 F.count_if(F.col("trigger") == "retry").alias("retries"),
                 F.max("attempt").alias("max_attempt"),
                 F.max("requested_at").alias("last_requested_at")))


def delivery_timeline(landed: DataFrame, raw: DataFrame) -> DataFrame:
    """Every trip delivery with its size, its rank among its month's deliveries and whether it is current.

    ``landed`` holds all delivered rows (first deliveries and re-deliveries);
    ``raw`` is the raw trip table. A delivery is current when it is its
    month's latest, i.e. the one the raw table holds; ``raw_rows`` is the raw
    table's row count for the month, equal to ``rows`` for the current one.
    """
    deliveries = landed.groupBy("source_month", "landed_at").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("source_month").orderBy("landed_at")
    latest = Window.partitionBy("source_month")
    held = raw.groupBy("source_month").agg(F.count(F.lit(1)).alias("raw_rows"))
    return (deliveries
            .withColumn("delivery_number", F.row_number().over(w))
            .withColumn("is_current", F.col("landed_at") == F.max("landed_at").over(latest))
            .join(held, "source_month", "left")
            .select("source_month", "landed_at", "rows", F.col("delivery_number").cast("int"),
                    "is_current", "raw_rows"))
