"""Working off a backlog of run requests in one go."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripmart.plans.warehouse import TRIPS, WEATHER, ZONES, Warehouse, of_deliveries
from tripmart.sources.requests import resolve_run_requests
from tripmart.sources.trips import conform_trips
from tripmart.sources.weather import accepted_payloads
from tripmart.sources.zones import ZoneLoadRefused


def landed_by_then(requests: DataFrame, landed: DataFrame, dataset: str) -> DataFrame:
    """What each request for ``dataset`` loads: request_id, month, at and rows.

    ``landed`` has month, at and rows, one row per delivery. An as-of join: of the deliveries of the
    request's month that had landed when it was made, the latest counts. A month has few deliveries, so
    the join by month stays as small as the requests.
    """
    asking = requests.where(F.col("dataset").isin("all", dataset)).select("request_id", "requested_at", F.col("month_text").alias("month"))
    return (asking.join(landed, "month").where("at <= requested_at")
            .groupBy("request_id", "requested_at", "month").agg(F.max(F.struct("at", "rows")).alias("latest"))
            .select("request_id", "requested_at", "month", "latest.*"))


def run_backlog_job(wh: Warehouse, requests: DataFrame, trips: DataFrame, weather: DataFrame, zones: DataFrame) -> DataFrame:
    """Run all accepted requests, in the order they were made, on an empty warehouse.

    Each loads what had landed by then: for its month the latest trip delivery and
    the latest accepted weather payload, and the whole zone file. A later request
    replaces what an earlier one loaded, so only the last load of each month
    is written; every load is logged. Returns one row per accepted request with what it loaded; NULL
    stands for a dataset that wasn't asked for, hadn't landed or was refused.
    """
    accepted = (resolve_run_requests(requests).where("accepted").select("request_id", "month_text")
                .join(requests.select("request_id", "requested_at", "dataset"), "request_id"))
    accepted = wh.replace("run_requests", accepted)
    deliveries = trips.groupBy(F.col("source_month").alias("month"), F.col("landed_at").alias("at")).agg(F.count(F.lit(1)).alias("rows"))
    payloads = accepted_payloads(weather)
    trip_loads = wh.replace("trip_loads", landed_by_then(accepted, deliveries, "trips"))
    weather_loads = wh.replace("weather_loads", landed_by_then(accepted, payloads.select("month", F.col("fetched_at").alias("at"), "rows"), "weather"))

    # Later requests see at least as much as earlier ones, so the last load of a month is its latest.
    last = lambda loads: loads.groupBy("month").agg(F.max("at").alias("at"))
    if not trip_loads.isEmpty():
        keys = last(trip_loads).select(F.col("month").alias("source_month"), F.col("at").alias("landed_at"))
        wh.replace_trips(conform_trips(of_deliveries(trips, keys)))
    if not weather_loads.isEmpty():
        wh.replace_weather(payloads.join(last(weather_loads).withColumnRenamed("at", "fetched_at"), ["month", "fetched_at"], "left_semi"))
    asking = accepted.where(F.col("dataset").isin("all", "zones"))
    zone_rows = None
    if not asking.isEmpty():
        try:
            zone_rows = wh.load_zones(zones, log=False)
        except ZoneLoadRefused:
            pass  # the requests' other datasets still load

    entry = lambda loads, dataset: loads.select("requested_at", "request_id", F.lit(dataset).alias("dataset"), F.col("month").alias("source_month"),
                                                F.col("rows").alias("rows_loaded"), F.col("at").alias("delivered_at"))
    zone_loads = asking.where(F.lit(zone_rows is not None)).select(
        "requested_at", "request_id", F.lit(None).cast("string").alias("month"), F.lit(zone_rows).cast("long").alias("rows"), F.lit(None).cast("timestamp").alias("at"))
    wh.append_log(entry(trip_loads, TRIPS).union(entry(weather_loads, WEATHER)).union(entry(zone_loads, ZONES)).orderBy("requested_at", "request_id"))

    loaded = lambda loads, at, rows: loads.select("request_id", *([F.col("at").alias(at)] if at else []), F.col("rows").alias(rows))
    return (accepted.join(loaded(trip_loads, "trips_landed_at", "trip_rows"), "request_id", "left")
            .join(loaded(weather_loads, "weather_fetched_at", "weather_rows"), "request_id", "left")
            .join(loaded(zone_loads, None, "zone_rows"), "request_id", "left")
            .select("request_id", "month_text", "trips_landed_at", "trip_rows", "weather_fetched_at", "weather_rows", "zone_rows"))


def run_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Work off all accepted run requests in order, and list what each loaded."""
    from tripmart.plans.queries import Layers, all_trip_deliveries, fresh_warehouse

    landed = Layers(spark, folder)
    return run_backlog_job(fresh_warehouse(spark, "run_backlog"), landed.landed("run_requests"), all_trip_deliveries(landed),
                           landed.landed("weather_payloads"), landed.landed("zone_lookup"))
