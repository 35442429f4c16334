"""How much the trip jobs move, hold and rewrite, on rows that the tests build."""

from __future__ import annotations

import glob
import os
from contextlib import contextmanager

from pyspark.sql import functions as F

from tests.rows import landed_df
from tests.test_deliveries_and_repair import on
from tests.test_plans import plan
from tripmart.functions import row_fingerprint, tasks
from tripmart.operators.audits import duplicate_trip_audit, reload_diff
from tripmart.operators.staging import stage_trips
from tripmart.operators.star import at_busy_moments, build_clustered_fact, clustered_once, packed_ids, upsert_clustered_fact
from tripmart.plans import queries as q
from tripmart.plans.repair import compare_fact
from tripmart.plans.warehouse import of_deliveries
from tripmart.sources.trips import conform_trips


@contextmanager
def no_small_tables(spark):
    """Spark takes no table for small enough to send to every task unless it is told so."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def test_deliveries_are_picked_where_they_are_read(spark):
    landed = landed_df(spark, [on(1), on(1, landed=2), on(2)])
    with no_small_tables(spark):
        picked = of_deliveries(landed, landed.where("source_month = '2024-02'").select("source_month", "landed_at").distinct())
        assert "SortMergeJoin" not in plan(picked)
        assert [r["source_month"] for r in picked.collect()] == ["2024-02"]


def test_reload_diff_gathers_no_delivery(spark):
    """January: one trip stays, one gets dearer, one goes and one comes; then only the first is left, twice."""
    first, second, third = ([on(1, 5, n), *more] for n, more in ((1, [on(1, 6, 1), on(1, 7, 1)]), (2, [on(1, 6, 2, tip_amount=3.0), on(1, 8, 2)]), (3, [on(1, 5, 3)])))
    landed = landed_df(spark, first + second + third).withColumn("is_reload", F.col("landed_at") > F.lit("2024-06-01 12:00:00 UTC").cast("timestamp"))
    with no_small_tables(spark):
        found = reload_diff(landed, lambda df: conform_trips(df, keep=("landed_at",)))
        assert "SortMergeJoin" not in plan(found)
        assert sorted(tuple(r)[2:] for r in found.collect()) == [(3, 2, 2, 0, 0), (3, 3, 1, 1, 1)]


def test_duplicate_audit_groups_rows_by_fingerprint(spark):
    raw = conform_trips(landed_df(spark, [on(1), on(1), on(1, tip_amount=None), on(1, extra=None), on(1, 6)]))
    audit = duplicate_trip_audit(raw)
    assert "improvement_surcharge" not in plan(audit).split("Exchange hashpartitioning(trip_id")[0]
    assert [tuple(r)[1:5] for r in audit.collect()] == [(5, 2, 3, 1)]


def test_fingerprints_tell_nulls_apart(spark):
    rows = spark.createDataFrame([(1, None), (None, 1), (1, None), (0, 1), (None, None)], "a int, b int")
    assert rows.select(row_fingerprint("a", "b")).distinct().count() == 4


def test_derived_columns_are_not_moved(spark):
    text = plan(build_clustered_fact(stage_trips(conform_trips(landed_df(spark, [on(1)])))))
    assert "tip_pct" in text and "tip_pct" not in text.split("Exchange rangepartitioning")[1]


def test_trips_move_without_their_ids(spark):
    text = plan(build_clustered_fact(stage_trips(conform_trips(landed_df(spark, [on(1)])))))
    assert "md5" in text.split("Exchange rangepartitioning")[0]


def test_few_trips_move_twice_while_the_fact_is_built(spark):
    """Made-up trips of 40 moments, one of them with three copies of a trip; only what shares a busy moment moves twice."""
    copies = [on(1, tip_amount=tip) for tip in (3.0, None, 1.0)]
    staged = stage_trips(conform_trips(landed_df(spark, copies + [on(1, 2 + n % 20, fare_amount=20.0 + n) for n in range(40)])))
    trips = packed_ids(staged.where("is_valid"))
    for busy in (F.lit(False), at_busy_moments(staged, 1), at_busy_moments(staged)):
        found = clustered_once(trips, busy)
        assert "Exchange hashpartitioning" not in plan(found).split("Exchange rangepartitioning")[0]
        assert found.count() == 41 and found.where("fare_amount = 10").first()["tip_amount"] == 1.0
    assert plan(clustered_once(trips, F.lit(False))).count("Exchange") == 1


def test_merged_trips_move_as_staged(spark):
    """January's made-up trip is corrected by a copy with a smaller tip, one is new and one is only stored."""
    staged = lambda *rows: stage_trips(conform_trips(landed_df(spark, list(rows))))
    stored = build_clustered_fact(staged(on(1, tip_amount=3.0), on(1, 7))).withColumn("avg_speed_mph", F.lit(-1.0))
    batch = staged(on(1, tip_amount=1.0), on(1, tip_amount=2.0), on(1, 6))
    merged = upsert_clustered_fact(batch, stored)
    assert "AS tip_pct" in plan(merged).split("Exchange rangepartitioning")[0]
    assert merged.schema.names == stored.schema.names
    assert sorted((r.pickup_date.day, r.tip_amount, r.tip_pct, r.avg_speed_mph == -1.0) for r in merged.collect()) == [(5, 1.0, 0.1, False), (6, 2.0, 0.2, False), (7, 2.0, 0.2, True)]
    # A fact that has lost its pickup times is still matched by id.
    assert upsert_clustered_fact(batch, stored.drop("pickup_datetime"), [c for c in stored.columns if c != "pickup_datetime"]).count() == 3


def test_tasks_follow_the_number_of_trips(spark, monkeypatch):
    """Made-up trips, ten times as many as a task may get."""
    monkeypatch.setattr(tasks, "TRIPS_PER_TASK", 4)
    wh = q.fresh_warehouse(spark, "tasks")
    wh.apply_trip_deliveries(landed_df(spark, [on(1, 2 + n % 20, fare_amount=20.0 + n) for n in range(40)]))
    assert len(glob.glob(f"{wh.path('raw_trips')}/source_month=2024-01/*.parquet")) == 10
    built = build_clustered_fact(stage_trips(wh.raw_trips()))
    merged = upsert_clustered_fact(stage_trips(wh.raw_trips()), built)
    assert [df.rdd.getNumPartitions() for df in (built, merged)] == [10, 20]
    assert built.count() == merged.count() == 40


def test_audit_reads_and_groups_few_trips_in_a_task(spark, monkeypatch):
    """The settings hold while the audit runs and not afterwards. The trips are made up."""
    folder = q.new_run_dir(spark, "landed")
    landed_df(spark, [on(1, 2 + n % 20, fare_amount=20.0 + n % 30) for n in range(40)]).write.parquet(f"{folder}/trip_records.parquet")
    names = ("spark.sql.files.minPartitionNum", "spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")
    settings = lambda: [spark.conf.get(name, None) for name in names]
    seen, before, store = [], settings(), q._stored
    monkeypatch.setattr(tasks, "TRIPS_PER_TASK", 4)
    monkeypatch.setattr(q, "_stored", lambda *args: seen.append(settings()) or store(*args))
    assert [tuple(r)[1:4] for r in q.duplicate_trip_audit(spark, folder).collect()] == [(40, 40, 0)]
    assert seen == [["10", "10", "false"]] and settings() == before


def test_upsert_rewrites_only_months_that_changed(spark):
    wh = q.fresh_warehouse(spark, "merges")
    files = lambda: {p for p in glob.glob(f"{wh.path('fact_trips')}/source_month=2024-01/*.parquet") if os.path.exists(p)}

    def deliver(*rows):
        wh.apply_trip_deliveries(landed_df(spark, list(rows)))
        wh.upsert_fact()
        return files()
    january = deliver(on(1))
    assert deliver(on(2)) == january
    wh.upsert_fact()
    assert deliver(on(2, landed=2), on(2, 6, 2)) == january and wh.fact().count() == 3
    wh.empty_months("fact_trips", ["2024-02"])
    wh.upsert_fact()
    assert wh.fact().count() == 3


def test_comparison_moves_each_side_once(spark):
    wh = q.fresh_warehouse(spark, "comparison")
    wh.apply_trip_deliveries(landed_df(spark, [on(1), on(2)]))
    wh.build_fact()
    with no_small_tables(spark):
        text = plan(compare_fact(wh))
    assert text.count("Exchange hashpartitioning(trip_id") == 2 and text.count("Exchange") == 3
    # Below its shuffle a trip is just its id, a fingerprint and what tells its copies apart.
    assert "dropoff_zone_id" not in text.split("WindowGroupLimit")[1]
