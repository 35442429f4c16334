"""The full refresh: every dimension, the fact and all marts built and stored anew."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripmart.operators import marts as M
from tripmart.operators.staging import stage_trips
from tripmart.plans.layers import StoredLayers
from tripmart.plans.warehouse import Warehouse
from tripmart.schemas import RAW_ZONES
from tripmart.sources.zones import ZoneLoadRefused


def refresh_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """Rebuild all tables that derive from the raw ones, each replaced in full, and return them as stored.

    The fact comes first; the marts read it as stored.
    """
    wh.build_fact()
    L = StoredLayers(wh.spark, wh.root)
    built = {"dim_date": L.dates, "dim_payment": L.payments, "dim_zone": L.zones, "dim_weather": L.weather}
    stored = {name: wh.replace(name, df) for name, df in built.items()} | {"fact_trips": wh.fact()}
    fact, zones, dates, weather = (stored[t] for t in ("fact_trips", "dim_zone", "dim_date", "dim_weather"))
    marts = {
        "mart_hourly_zone_demand": M.mart_hourly_zone_demand(fact, zones, dates),
        "mart_weather_impact": M.mart_weather_impact(fact, weather),
        "mart_monthly_revenue": M.mart_monthly_revenue(fact),
        "mart_data_quality": M.mart_data_quality(stage_trips(wh.raw_trips())),
    }
    stored |= {name: wh.replace(name, df) for name, df in marts.items()}
    wh.refresh_rollup(M.daily_zone_kpis(fact), "daily_zone_kpis", ["pickup_date", "pickup_zone_id"])
    return stored | {"daily_zone_kpis": wh.read_rollup("daily_zone_kpis")}


def table_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each table, and the fact trips it accounts for where it counts trips."""
    per_trip = {"fact_trips": F.count(F.lit(1))} | {
        t: F.coalesce(F.sum("trips"), F.lit(0)) for t in ("mart_hourly_zone_demand", "mart_monthly_revenue", "daily_zone_kpis")}
    sizes = [df.agg(F.count(F.lit(1)).alias("rows"), per_trip.get(name, F.first(F.lit(None))).cast("long").alias("trips"))
             .select(F.lit(name).alias("table_name"), "rows", "trips") for name, df in tables.items()]
    return reduce(DataFrame.union, sizes)


def load_everything(spark: SparkSession, folder: str, label: str, trips: DataFrame) -> Warehouse:
    """A fresh warehouse with the landed zones and weather of ``folder`` and the deliveries ``trips``."""
    from tripmart.plans.layers import Layers
    from tripmart.plans.queries import fresh_warehouse

    wh, landed = fresh_warehouse(spark, label), Layers(spark, folder)
    try:
        wh.load_zones(landed.landed("zone_lookup"))
    except ZoneLoadRefused:
        # A first load that is refused leaves no zones.
        wh.replace("raw_zones", spark.createDataFrame([], RAW_ZONES))
    wh.apply_weather_payloads(landed.landed("weather_payloads"))
    wh.apply_trip_deliveries(trips)
    return wh


def rebuild_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest raw data, rebuild and store every table, and list what each holds."""
    from tripmart.plans.queries import Layers, all_trip_deliveries

    return table_sizes(refresh_tables(load_everything(spark, folder, "rebuild_warehouse", all_trip_deliveries(Layers(spark, folder)))))
