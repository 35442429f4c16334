"""Physical plans: filters reach the scan, dimensions are broadcast, no Python runs per row."""

from __future__ import annotations

import inspect

import pytest

from tripmart.plans import queries as q


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


@pytest.fixture(scope="module")
def built(spark, sf001) -> str:
    """The folder of a warehouse with stored raw trips and fact."""
    return q.fact_warehouse(spark, sf001, "plans").root


def test_day_filter_is_pushed_to_the_landed_scan(spark, sf001):
    text = formatted(q.day_top_zones(spark, sf001))
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2024-01-15T00:00), LessThan(tpep_pickup_datetime,2024-01-16T00:00)" in text


def test_day_filter_is_pushed_to_the_raw_scan(spark, built):
    text = formatted(q.day_top_zones(spark, built))
    assert "PushedFilters: [IsNotNull(pickup_datetime), GreaterThanOrEqual(pickup_datetime" in text


def test_month_filter_prunes_raw_partitions(spark, built):
    top = q.month_top_zones(spark, built)
    text = formatted(top)
    assert "PartitionFilters: [isnotnull(source_month" in text and "(source_month" in text
    read = top.select("pu_location_id").collect() and q.Warehouse(spark, built).raw_trips().where("source_month = '2024-01'")
    assert {f.split("source_month=")[1][:7] for f in read.select("_metadata.file_path").distinct().toPandas()["file_path"]} == {"2024-01"}


def test_daily_counts_prune_fact_months_and_push_the_date(spark, built):
    text = formatted(q.daily_zone_counts(spark, built))
    assert "PartitionFilters: [isnotnull(source_month" in text
    assert "EqualTo(pickup_date,2024-01-15)" in text


def test_two_column_projection_reads_two_columns(spark, sf001):
    text = formatted(q.zone_avg_fare(spark, sf001))
    assert "ReadSchema: struct<PULocationID:int,fare_amount:double>" in text


def test_zone_dimension_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan(q.top_pickup_zones(spark, sf001))


CHEAP = ["top_zone_labels", "weather_ranking", "revenue_trend", "rejections_by_month",
         "peak_hours", "hourly_demand_profile", "within_month_correlation", "zone_pair_flows",
         "duplicate_trip_audit", "reload_diff", "approx_zone_fare_quantiles", "check_dimension_links",
         "weather_gap_hours", "monthly_close_report", "payment_mix_by_month", "rainy_evenings"]


@pytest.mark.parametrize("name", CHEAP)
def test_no_python_evaluation_in_plans(spark, sf001, name):
    fn = getattr(q, name)
    text = plan(fn(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text, (name, node)


def test_every_query_function_takes_spark_and_folder():
    helpers = {"fresh_warehouse", "loaded_warehouse", "fact_warehouse", "all_trip_deliveries", "open_layers"}
    for name, fn in inspect.getmembers(q, inspect.isfunction):
        if fn.__module__ == q.__name__ and not name.startswith("_") and name not in helpers:
            assert list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"], name


def _row_group_share(folder: str, column: str, lo, hi) -> float:
    """Share of stored rows in row groups whose statistics on ``column`` overlap [lo, hi)."""
    import glob

    import pyarrow.parquet as pq

    total = hit = 0
    for path in glob.glob(f"{folder}/**/*.parquet", recursive=True):
        meta = pq.ParquetFile(path).metadata
        idx = meta.schema.to_arrow_schema().get_field_index(column)
        for g in range(meta.num_row_groups):
            rg = meta.row_group(g)
            stats = rg.column(idx).statistics
            total += rg.num_rows
            if stats is None or not stats.has_min_max or (stats.min < hi and stats.max >= lo):
                hit += rg.num_rows
    return hit / total


def test_one_day_touches_a_small_share_of_stored_rows(spark, sf001):
    import datetime as dt

    # At this size the default file size holds a whole month in one file;
    # smaller files make the per-file key ranges visible.
    wh = q.Warehouse(spark, q.new_run_dir(spark, "layout"), rows_per_file=1000)
    wh.apply_trip_deliveries(q.Layers(spark, sf001).landed("trip_records"))
    wh.build_fact()
    raw_share = _row_group_share(wh.path("raw_trips"), "pickup_datetime",
                                 dt.datetime(2024, 1, 15), dt.datetime(2024, 1, 16))
    fact_share = _row_group_share(wh.path("fact_trips"), "pickup_date",
                                  dt.date(2024, 1, 15), dt.date(2024, 1, 16))
    assert raw_share < 0.2 and fact_share < 0.2, (raw_share, fact_share)


def test_copies_are_cut_to_one_per_task_before_the_dedup_shuffle(spark, sf001):
    from tripmart.operators.staging import stage_trips
    from tripmart.operators.star import build_clustered_fact, build_fact_trips

    staged = stage_trips(q.Layers(spark, sf001).raw_trips)
    for df in (build_fact_trips(staged), build_clustered_fact(staged)):
        text = plan(df)
        limits = text.count("WindowGroupLimit")
        assert limits >= 2, text
        before_exchange = text.split("Exchange hashpartitioning(trip_id")[1]
        assert "WindowGroupLimit" in before_exchange


def test_duplicate_audit_aggregates_before_each_shuffle(spark, sf001):
    text = plan(q.duplicate_trip_audit(spark, sf001))
    assert "RoundRobinPartitioning" in text or "hashpartitioning(trip_id" in text
    assert text.count("partial_count") + text.count("partial_sum") >= 2
