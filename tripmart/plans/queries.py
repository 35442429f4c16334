"""Every question the warehouse answers, as ``f(spark, folder) -> DataFrame``.

``folder`` holds the landed tables (``trip_records``, ``trip_reloads``,
``zone_lookup``, ``weather_payloads``, ``run_requests``). Read-only questions
are lazy plans over :func:`~tripmart.plans.layers.open_layers`, which also
accepts a built warehouse folder and then reads its stored tables. Questions about
stored tables first build those tables in a fresh warehouse folder under the
cluster's shared folder (``spark.checkpoint.dir``), then read them back, so
they exercise the same partitioned layout a scheduled run leaves behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripmart.functions import enough_tasks, tasks_for
from tripmart.operators import analysis as A
from tripmart.operators import approx as X
from tripmart.operators import audits as U
from tripmart.operators import marts as M
from tripmart.operators import model as R
from tripmart.operators import planning as P
from tripmart.operators import quality as Q
from tripmart.operators import rejections as J
from tripmart.operators import movement as V
from tripmart.operators import weather_analysis as W
from tripmart.operators.staging import stage_trips
from tripmart.operators.star import packed_ids
from tripmart.plans.layers import Layers, StoredLayers, open_layers
from tripmart.plans.warehouse import Warehouse, delivery_keys, one_delivery
from tripmart.schemas import RAW_ZONES
from tripmart.session import new_run_dir
from tripmart.sources.requests import resolve_run_requests
from tripmart.sources.trips import conform_trips
from tripmart.sources.zones import ZoneLoadRefused


def fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A new, empty warehouse folder under the shared folder."""
    return Warehouse(spark, new_run_dir(spark, label))


def all_trip_deliveries(layers: Layers) -> DataFrame:
    """First deliveries and re-deliveries together; a delivery is (source_month, landed_at)."""
    return layers.landed("trip_records").unionByName(layers.landed("trip_reloads"))


def loaded_warehouse(spark: SparkSession, folder: str, label: str, reloads: bool = False) -> Warehouse:
    """A fresh warehouse holding the raw trip table of the landed first deliveries."""
    layers = Layers(spark, folder)
    wh = fresh_warehouse(spark, label)
    landed = all_trip_deliveries(layers) if reloads else layers.landed("trip_records")
    wh.apply_trip_deliveries(landed)
    return wh


def fact_warehouse(spark: SparkSession, folder: str, label: str) -> Warehouse:
    """A fresh warehouse holding the raw trips and the stored, date-clustered fact."""
    wh = loaded_warehouse(spark, folder, label)
    wh.build_fact()
    return wh


# ---------------------------------------------------------------- loading
def load_raw_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed monthly trip file into the month-partitioned raw table."""
    return loaded_warehouse(spark, folder, "load_raw_trips").raw_trips()


def reload_trip_months(spark: SparkSession, folder: str) -> DataFrame:
    """Apply first deliveries and re-deliveries; each month holds its latest delivery."""
    return loaded_warehouse(spark, folder, "reload_trip_months", reloads=True).raw_trips()


def load_zone_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Load the zone table, or keep the previous (here: none) when the file is refused."""
    wh = fresh_warehouse(spark, "load_zone_lookup")
    try:
        wh.load_zones(Layers(spark, folder).landed("zone_lookup"))
    except ZoneLoadRefused:
        return spark.createDataFrame([], RAW_ZONES)
    return wh.raw_zones()


def flatten_weather_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Load accepted weather payloads into the raw weather table, latest per month."""
    wh = fresh_warehouse(spark, "flatten_weather_payloads")
    wh.apply_weather_payloads(Layers(spark, folder).landed("weather_payloads"))
    return wh.raw_weather()


def quarantined_weather_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Weather payloads refused on load and set aside, with the lengths of their arrays."""
    wh = fresh_warehouse(spark, "quarantined_weather_payloads")
    wh.apply_weather_payloads(Layers(spark, folder).landed("weather_payloads"))
    return wh.refused_weather().drop("reason", "hourly")


def ingestion_log(spark: SparkSession, folder: str) -> DataFrame:
    """Load zones, weather and all trip deliveries, and return the load log."""
    layers = Layers(spark, folder)
    wh = fresh_warehouse(spark, "ingestion_log")
    try:
        wh.load_zones(layers.landed("zone_lookup"))
    except ZoneLoadRefused:
        pass
    wh.apply_weather_payloads(layers.landed("weather_payloads"))
    wh.apply_trip_deliveries(all_trip_deliveries(layers))
    return wh.ingestion_log()


def drop_month_partition(spark: SparkSession, folder: str, month: str = "2023-10") -> DataFrame:
    """Load raw trips, then drop the partition of one file month."""
    wh = loaded_warehouse(spark, folder, "drop_month_partition")
    wh.drop_month(month)
    return wh.raw_trips()


def resolve_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each run request with its resolved month, validity and the month's first and last day."""
    return resolve_run_requests(Layers(spark, folder).landed("run_requests"))


def run_request_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per resolved month: requests, accepted ones, retries, top attempt and last request."""
    requests = Layers(spark, folder).landed("run_requests")
    return U.run_request_summary(resolve_run_requests(requests), requests)


# ---------------------------------------------------------------- staging and star
def stage_trips_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw trip keyed, defaulted, timed and flagged valid or not."""
    return open_layers(spark, folder).staged_trips


def _stored(L: Layers, name: str, df: DataFrame) -> DataFrame:
    """Store a table in full, in the warehouse that was asked or else in a fresh one, and read it back."""
    wh = L.warehouse if isinstance(L, StoredLayers) else fresh_warehouse(L.spark, name)
    return wh.replace(name, df)


def stage_zones_query(spark: SparkSession, folder: str) -> DataFrame:
    """Store the zone dimension, with missing texts shown as Unknown."""
    L = open_layers(spark, folder)
    return _stored(L, "dim_zone", L.zones)


def stage_weather_hours_query(spark: SparkSession, folder: str) -> DataFrame:
    """One weather observation per local hour, the latest loaded."""
    return open_layers(spark, folder).staged_weather


def dim_weather_query(spark: SparkSession, folder: str) -> DataFrame:
    """Observed hours with their measures and weather category."""
    return open_layers(spark, folder).weather


def build_fact_trips_query(spark: SparkSession, folder: str) -> DataFrame:
    """Build the trip fact in full and store it partitioned by file month."""
    return fact_warehouse(spark, folder, "build_fact_trips").fact()


def upserted_warehouse(spark: SparkSession, folder: str, label: str) -> Warehouse:
    """A fresh warehouse after every delivery in landing order, the fact upserted after each one."""
    wh = fresh_warehouse(spark, label)
    landed = all_trip_deliveries(Layers(spark, folder))
    for key in delivery_keys(landed):
        wh.apply_trip_deliveries(one_delivery(landed, key))
        wh.upsert_fact()
    return wh


def incremental_fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every delivery in landing order, upserting the fact after each one."""
    return upserted_warehouse(spark, folder, "incremental_fact_upsert").fact()


def upsert_with_model_change(spark: SparkSession, folder: str, since: str = "2024-03-01 00:00:00 UTC") -> DataFrame:
    """Upsert the fact after each delivery; from ``since`` on it also has the vendor and no longer the speed."""
    wh = fresh_warehouse(spark, "upsert_with_model_change")
    landed = all_trip_deliveries(Layers(spark, folder))
    change_at = spark.range(1).select(F.unix_micros(F.lit(since).cast("timestamp"))).first()[0]
    changed = False
    for key in [*delivery_keys(landed), None]:
        if not changed and (key is None or key[1] >= change_at):
            wh.change_fact_model(add={"vendor_id": "vendor_id"}, drop=["avg_speed_mph"])
            changed = True
        if key:
            wh.apply_trip_deliveries(one_delivery(landed, key))
            wh.upsert_fact()
    return wh.fact()


def cluster_fact_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Store the fact grouped and ordered by pickup date."""
    wh = fresh_warehouse(spark, "cluster_fact_by_date")
    return wh.cluster_by_date(Layers(spark, folder).fact)


def zone_date_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Store a narrow copy of the fact ordered by pickup zone and date."""
    wh = fresh_warehouse(spark, "zone_date_copy")
    return wh.cluster_by_zone(Layers(spark, folder).fact)


def date_and_zone_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Store the fact in one layout that serves questions about a day and about a zone."""
    return fresh_warehouse(spark, "date_and_zone_copy").cluster_by_date_and_zone(Layers(spark, folder).fact)


# ---------------------------------------------------------------- marts
def _zone_demand(L: Layers) -> DataFrame:
    return M.mart_hourly_zone_demand(L.fact, L.zones, L.dates)


def mart_hourly_zone_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Store trips, mean fare and distance per pickup zone, hour and day type."""
    L = open_layers(spark, folder)
    return _stored(L, "mart_hourly_zone_demand", _zone_demand(L))


def mart_weather_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Store, per weather category, hours and unweighted hourly means."""
    L = open_layers(spark, folder)
    return _stored(L, "mart_weather_impact", M.mart_weather_impact(L.fact, L.weather))


def mart_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Store monthly trips, revenue, mean fare, change and three-row mean."""
    L = open_layers(spark, folder)
    return _stored(L, "mart_monthly_revenue", M.mart_monthly_revenue(L.fact))


def mart_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Store, per file month, raw, valid and rejected rows with three reasons."""
    L = open_layers(spark, folder)
    return _stored(L, "mart_data_quality", M.mart_data_quality(L.staged_trips))


def hourly_trips_with_weather(spark: SparkSession, folder: str) -> DataFrame:
    """The shared hourly rollup with the hour's weather category."""
    L = open_layers(spark, folder)
    return M.hourly_trips_with_weather(L.fact, L.weather)


def _stored_rollup(spark: SparkSession, folder: str, label: str) -> DataFrame:
    """Refresh the daily zone rollup in a fresh warehouse and read its current version."""
    wh = fresh_warehouse(spark, label)
    wh.refresh_rollup(M.daily_zone_kpis(open_layers(spark, folder).fact), "daily_zone_kpis",
                      ["pickup_date", "pickup_zone_id"])
    return wh.read_rollup("daily_zone_kpis")


def refresh_daily_zone_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Write a new version of the daily zone rollup, check its key, switch readers to it."""
    return _stored_rollup(spark, folder, "refresh_daily_zone_kpis")


def _daily_kpis_on(spark: SparkSession, folder: str, day: str) -> DataFrame:
    L = open_layers(spark, folder)
    return L.daily_kpis() if isinstance(L, StoredLayers) else M.daily_zone_kpis(L.fact_between(day, day))


def daily_kpi_lookup(spark: SparkSession, folder: str, day: str = "2024-01-15") -> DataFrame:
    """All stored daily zone figures for one day."""
    return A.daily_kpi_lookup(_daily_kpis_on(spark, folder, day), day)


def top_zones_per_borough_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and borough, the three busiest zones, ties kept."""
    L = open_layers(spark, folder)
    return A.top_zones_per_borough_day(L.daily_kpis(), L.zones)


def trips_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Daily trip totals with a trailing seven-row mean."""
    return A.trips_moving_average(open_layers(spark, folder).daily_kpis())


# ---------------------------------------------------------------- checks
def _check_tables(L: Layers, fact: DataFrame | None = None) -> dict[str, DataFrame]:
    """The tables that checks read. Without a stored fact one is stored first, so that trips are deduplicated once."""
    if fact is None:
        fact = L.fact if isinstance(L, StoredLayers) else fresh_warehouse(L.spark, "checks").replace("fact_trips", L.fact)
    return {
        "stage_trips": L.staged_trips,
        "build_fact_trips": fact,
        "stage_zones": L.zones,
        "stage_weather_hours": L.staged_weather,
        "dim_zone": L.zones,
        "dim_date": L.dates,
        "dim_payment": L.payments,
        "dim_weather": L.weather,
        "mart_weather_impact": M.mart_weather_impact(fact, L.weather),
    }


def check_not_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of the eleven key columns that must be filled."""
    return Q.check_not_null_keys(_check_tables(open_layers(spark, folder)))


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated values in the eight columns that must be unique."""
    return Q.check_unique_keys(_check_tables(open_layers(spark, folder)))


def check_payment_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Staged payment codes outside 0 to 6."""
    return Q.check_payment_codes(open_layers(spark, folder).staged_trips)


def check_dimension_links(spark: SparkSession, folder: str) -> DataFrame:
    """Fact values without a dimension row."""
    tables = _check_tables(open_layers(spark, folder))
    return Q.check_dimension_links(*(tables[t] for t in ("build_fact_trips", "dim_zone", "dim_payment", "dim_date")))


def check_dropoff_after_pickup(spark: SparkSession, folder: str) -> DataFrame:
    """Fact trips whose dropoff is at or before pickup."""
    return Q.check_dropoff_after_pickup(open_layers(spark, folder).fact)


def check_positive_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Fact trips whose fare or total is not positive."""
    return Q.check_positive_fares(open_layers(spark, folder).fact)


def check_tip_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Fact trips whose tip share exceeds two."""
    return Q.check_tip_outliers(open_layers(spark, folder).fact)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the fact, then run all 27 checks against the stored tables."""
    L = Layers(spark, folder)
    wh = fact_warehouse(spark, folder, "quality_report")
    # The report counts ids but doesn't show them, so they may stay packed.
    tables = _check_tables(L, packed_ids(wh.fact()))
    tables["stage_trips"] = stage_trips(wh.raw_trips())
    return Q.quality_report(tables)


def duplicate_trip_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per file month: rows repeating a trip id or a whole row.

    With many trips the audit runs at once, over as many tasks as they need, and its few rows are stored.
    """
    L = open_layers(spark, folder)
    audit, rows = U.duplicate_trip_audit(L.raw_trips), L.raw_trips.count()
    if tasks_for(spark, rows) is None:
        return audit
    with enough_tasks(spark, rows):
        return _stored(L, "duplicate_trip_audit", audit)


# ---------------------------------------------------------------- demand and revenue
def peak_hours(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """The busiest hours of the day for weekdays and weekends."""
    L = open_layers(spark, folder)
    return A.peak_hours(L.fact, L.dates, k)


def top_pickup_zones(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The busiest pickup zones, equal names merged."""
    return A.top_pickup_zones(_zone_demand(open_layers(spark, folder)), k)


def late_night_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per day for each hour from midnight to 4 am."""
    L = open_layers(spark, folder)
    return A.late_night_demand(L.fact_where(F.hour("pickup_datetime").isin(A.LATE_NIGHT_HOURS)), L.dates)


def weekly_trips(spark: SparkSession, folder: str, start: str = "2024-02-01",
                 end: str = "2024-03-31") -> DataFrame:
    """Trips per Monday-started week within a date range."""
    return A.weekly_trips(open_layers(spark, folder).fact_between(start, end), start, end)


def hourly_demand_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per day by hour, weekday and weekend side by side."""
    L = open_layers(spark, folder)
    return A.hourly_demand_profile(L.fact, L.dates)


def top_zone_labels(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    """The busiest ``borough - zone`` labels."""
    return A.top_zone_labels(_zone_demand(open_layers(spark, folder)), k)


def day_top_zones(spark: SparkSession, folder: str, day: str = "2024-01-15", k: int = 10) -> DataFrame:
    """Busiest raw pickup ids on one day, reading only rows that can lie in it."""
    return A.day_top_zones(open_layers(spark, folder).raw_trips, day, k)


def zone_avg_fare(spark: SparkSession, folder: str) -> DataFrame:
    """Mean raw fare per pickup id, NULL id included."""
    return A.zone_avg_fare(open_layers(spark, folder).raw_trips)


def month_top_zones(spark: SparkSession, folder: str, month: str = "2024-01", k: int = 10) -> DataFrame:
    """Busiest raw pickup ids filed under one month, reading only that partition."""
    return A.month_top_zones(open_layers(spark, folder).raw_trips, month, k)


def daily_zone_counts(spark: SparkSession, folder: str, day: str = "2024-01-15") -> DataFrame:
    """Live trip count per zone for one day from the stored fact."""
    return A.daily_zone_counts(open_layers(spark, folder).fact_between(day, day), day)


def distance_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Per file month: negative, zero, tiny and huge distances."""
    return A.distance_anomalies(open_layers(spark, folder).staged_trips)


def zero_mile_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of zero-mile staged trips."""
    return A.zero_mile_profile(open_layers(spark, folder).staged_trips)


def monthly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: trips, days, trips per day and mean trip figures."""
    return A.monthly_profile(open_layers(spark, folder).fact)


def daytype_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per day by month, weekday against weekend."""
    L = open_layers(spark, folder)
    return A.daytype_growth(L.fact, L.dates)


def zone_growth(spark: SparkSession, folder: str, before: str = "2024-02", after: str = "2024-03",
                k: int = 10) -> DataFrame:
    """Zones that gained most trips per day between two months."""
    L = open_layers(spark, folder)
    return A.zone_growth(L.fact_where(F.col("source_month").isin(before, after)), L.zones, before, after, k)


def revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue in month order."""
    return A.revenue_trend(M.mart_monthly_revenue(open_layers(spark, folder).fact))


def rejections_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality mart in month order."""
    return A.rejections_by_month(M.mart_data_quality(open_layers(spark, folder).staged_trips))


def headline_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Total trips, revenue and mean fare."""
    return A.headline_kpis(open_layers(spark, folder).fact)


def zone_pair_flows(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Busiest origin and destination zone pairs."""
    L = open_layers(spark, folder)
    return A.zone_pair_flows(L.fact, L.zones, k)


def zone_hour_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Mean speed per pickup zone and hour of day."""
    return A.zone_hour_speed(open_layers(spark, folder).fact)


def payment_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and payment code: trips, share, revenue and mean tip share."""
    L = open_layers(spark, folder)
    return A.payment_mix_by_month(L.fact, L.payments)


def late_arrival_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows filed under a month other than their pickup month."""
    return A.late_arrival_audit(open_layers(spark, folder).raw_trips)


def reload_diff(spark: SparkSession, folder: str) -> DataFrame:
    """For each re-delivery, what changed against the delivery it replaces."""
    L = Layers(spark, folder)
    landed = (L.landed("trip_records").withColumn("is_reload", F.lit(False))
              .unionByName(L.landed("trip_reloads").withColumn("is_reload", F.lit(True))))
    return U.reload_diff(landed, lambda df: conform_trips(df, keep=("landed_at",)))


def tip_share_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Card-trip tip share by hour of day and day type."""
    L = open_layers(spark, folder)
    return A.tip_share_by_hour(L.fact, L.dates)


def delivery_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip delivery, its rank in its month and whether the raw table holds it."""
    wh = loaded_warehouse(spark, folder, "delivery_timeline", reloads=True)
    return U.delivery_timeline(all_trip_deliveries(Layers(spark, folder)), wh.raw_trips())


def approx_zone_fare_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th-percentile fare per pickup zone."""
    return X.approx_zone_fare_quantiles(open_layers(spark, folder).fact)


def approx_distinct_trips_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct trip ids per file month."""
    return X.approx_distinct_trips_by_month(open_layers(spark, folder).staged_trips)


def quarantine_rejected_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Set rejected trip rows aside in a table of their own, with all rules each breaks."""
    return fresh_warehouse(spark, "quarantine_rejected_trips").replace(
        "rejected_trips", J.rejected_trips(open_layers(spark, folder).staged_trips))


def validity_rule_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and fares that each validity rule costs per month."""
    return J.validity_rule_cost(open_layers(spark, folder).staged_trips)


def stored_fact_row_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and pickup dates of each stored fact file, to see how much a one-day query skips."""
    fact = fact_warehouse(spark, folder, "stored_fact_row_groups").stored_fact_files()
    return fact.groupBy("source_month", "file").agg(
        F.count(F.lit(1)).alias("trips"), F.min("pickup_date").alias("first_date"), F.max("pickup_date").alias("last_date"))


def zone_hour_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals against departures per zone and hour of day."""
    return P.zone_hour_balance(open_layers(spark, folder).fact)


def forecast_zone_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly pickups per zone expected for the latest month, beside the actual ones."""
    hourly = fresh_warehouse(spark, "forecast_zone_demand").replace(
        "hourly_zone_trips", P.hourly_zone_trips(open_layers(spark, folder).fact))
    # A fact without rows has no latest month; any month then gives an empty forecast.
    return P.forecast_zone_demand(hourly, hourly.agg(F.max("source_month")).first()[0] or "1970-01")


def vehicles_in_use(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour, the most trips under way at one moment and the time spent carrying riders."""
    return P.vehicles_in_use(open_layers(spark, folder).fact)


def revenue_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's revenue change, split into calendar, demand, price and zone mix."""
    return V.revenue_change_drivers(open_layers(spark, folder).fact)


def monthly_column_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each number column of the raw trips moved from one month to the next, re-deliveries included."""
    L = open_layers(spark, folder)
    wh = L.warehouse if isinstance(L, StoredLayers) else loaded_warehouse(spark, folder, "monthly_column_drift", reloads=True)
    return V.monthly_column_drift(wh.replace("column_values", V.column_values(wh.raw_trips())))


# ---------------------------------------------------------------- weather
def weather_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Weather categories by trips per hour."""
    L = open_layers(spark, folder)
    return A.weather_ranking(M.mart_weather_impact(L.fact, L.weather))


def monthly_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean temperature and total rain and snow."""
    return W.monthly_weather(open_layers(spark, folder).weather)


def within_month_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of weekday trips and temperature within months."""
    L = open_layers(spark, folder)
    return W.within_month_correlation(L.fact, L.dates, L.weather)


def overnight_weather_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: hours and share between midnight and 6 am."""
    return W.overnight_weather_share(open_layers(spark, folder).weather)


def _evening_fact(L: Layers) -> DataFrame:
    return L.fact_where(F.hour("pickup_datetime").isin(W.EVENING_HOURS))


def evening_demand_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Mean trips per evening hour by weather category."""
    L = open_layers(spark, folder)
    return W.evening_demand_by_weather(_evening_fact(L), L.weather)


def evening_demand_by_month_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Mean trips per evening hour by month and weather category."""
    L = open_layers(spark, folder)
    return W.evening_demand_by_month_weather(_evening_fact(L), L.weather)


def rainy_evenings(spark: SparkSession, folder: str) -> DataFrame:
    """Days with a rainy evening hour."""
    L = open_layers(spark, folder)
    return W.rainy_evenings(_evening_fact(L), L.weather, L.dates)


def weekday_evening_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Mean trips per weekday evening hour by month and weather category."""
    L = open_layers(spark, folder)
    return W.weekday_evening_demand(_evening_fact(L), L.weather, L.dates)


def freezing_hours_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Freezing hours and all hours per month."""
    return W.freezing_hours_by_month(open_layers(spark, folder).weather)


def weather_gap_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours of loaded weather months without an observation or with only NULL measures."""
    L = open_layers(spark, folder)
    return W.weather_gap_hours(L.staged_weather, L.raw_weather.select("source_month"))


def weather_demand_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares effect of each weather measure on hourly trips."""
    L = open_layers(spark, folder)
    return R.weather_demand_regression(R.hourly_model_rows(L.fact, L.weather, L.dates))


def monthly_close_report(spark: SparkSession, folder: str) -> DataFrame:
    """One month-end row per file month joining quality, revenue and weather."""
    L = open_layers(spark, folder)
    quality = M.mart_data_quality(L.staged_trips)
    revenue = M.mart_monthly_revenue(L.fact).select(
        "source_month", F.col("trips").alias("fact_trips"), "revenue", "revenue_mom_pct")
    weather = W.monthly_weather(L.weather).select(
        F.col("month").alias("source_month"), "avg_temp_c", "total_rain_mm")
    return (quality.join(revenue, "source_month", "left").join(weather, "source_month", "left")
            .select("source_month", "raw_rows", "valid_rows", "rejected_pct", "fact_trips", "revenue",
                    "revenue_mom_pct", "avg_temp_c", "total_rain_mm"))


# ---------------------------------------------------------------- the monthly run
def run_month(spark: SparkSession, folder: str) -> DataFrame:
    """Run the monthly job for the most recent accepted request and return its check report.

    The month's zones, weather payloads and trip deliveries are loaded as the
    request's dataset asks, the fact is upserted, the marts are rebuilt in
    full and all data checks run; failing checks are reported, not rolled back.
    """
    from tripmart.plans.pipeline import run_requested_month
    return run_requested_month(spark, folder, fresh_warehouse(spark, "run_month"))
