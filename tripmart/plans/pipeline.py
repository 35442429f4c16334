"""The monthly job: load one accepted month, rebuild the star and marts, run the checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripmart.operators import marts as M
from tripmart.operators import quality as Q
from tripmart.operators.staging import stage_trips, stage_weather_hours, stage_zones
from tripmart.operators.star import dim_date, dim_payment, dim_weather, dim_zone
from tripmart.plans.layers import Layers
from tripmart.plans.warehouse import Warehouse
from tripmart.sources.requests import DATASETS, check_month, resolve_run_requests
from tripmart.schemas import RAW_ZONES
from tripmart.sources.zones import ZoneLoadRefused


def run_month_job(wh: Warehouse, layers: Layers, month: str, dataset: str = "all") -> DataFrame:
    """Load ``month`` for ``dataset`` (all, trips, zones or weather), rebuild, check.

    Returns the 27-row check report. A refused zone file keeps the previous
    zone table (empty on a first run); rejected weather payloads load nothing.
    """
    check_month(month)
    if dataset not in DATASETS:
        raise ValueError(f"unknown dataset: {dataset!r}")
    spark = wh.spark
    if dataset in ("all", "zones") or not wh.exists("raw_zones"):
        try:
            wh.load_zones(layers.landed("zone_lookup"))
        except ZoneLoadRefused:
            # The previous zone table stays; a first run has none, so the
            # zone dimension is empty and the relationship checks report it.
            if not wh.exists("raw_zones"):
                spark.createDataFrame([], RAW_ZONES).write.mode("overwrite").parquet(wh.path("raw_zones"))
    if dataset in ("all", "weather"):
        wh.apply_weather_payloads(layers.landed("weather_payloads").where(F.col("month") == month))
    if dataset in ("all", "trips"):
        landed = (layers.landed("trip_records").unionByName(layers.landed("trip_reloads"))
                  .where(F.col("source_month") == month))
        wh.apply_trip_deliveries(landed)
    if wh.exists("raw_trips"):
        wh.upsert_fact()
    zones = dim_zone(stage_zones(wh.raw_zones()))
    staged_weather = (stage_weather_hours(wh.raw_weather()) if wh.exists("raw_weather")
                      else spark.createDataFrame([], "weather_hour timestamp_ntz, temperature_c double, "
                                                 "precipitation_mm double, snowfall_cm double, "
                                                 "wind_speed_kmh double"))
    weather = dim_weather(staged_weather)
    dates, payments = dim_date(spark), dim_payment(spark)
    fact = wh.fact()
    staged = stage_trips(wh.raw_trips())
    marts = {
        "mart_hourly_zone_demand": M.mart_hourly_zone_demand(fact, zones, dates),
        "mart_weather_impact": M.mart_weather_impact(fact, weather),
        "mart_monthly_revenue": M.mart_monthly_revenue(fact),
        "mart_data_quality": M.mart_data_quality(staged),
    }
    for name, df in marts.items():
        df.write.mode("overwrite").parquet(wh.path(name))
    tables = {
        "stage_trips": staged, "build_fact_trips": fact, "stage_zones": zones,
        "stage_weather_hours": staged_weather, "dim_zone": zones, "dim_date": dates,
        "dim_payment": payments, "dim_weather": weather,
        "mart_weather_impact": spark.read.parquet(wh.path("mart_weather_impact")),
    }
    report = Q.quality_report(tables)
    report.write.mode("overwrite").parquet(wh.path("quality_report"))
    return spark.read.parquet(wh.path("quality_report")).withColumn("run_month", F.lit(month))


def run_requested_month(spark: SparkSession, folder: str, wh: Warehouse) -> DataFrame:
    """Run the job for the latest accepted run request; rejected requests load nothing."""
    layers = Layers(spark, folder)
    requests = layers.landed("run_requests")
    resolved = resolve_run_requests(requests).join(requests.select("request_id", "requested_at"),
                                                   "request_id")
    chosen = (resolved.where(F.col("accepted"))
              .orderBy(F.col("requested_at").desc(), F.col("request_id").desc()).limit(1)
              .join(requests.select("request_id", "dataset"), "request_id").first())
    if chosen is None:
        raise ValueError("no accepted run request")
    return run_month_job(wh, layers, chosen["month_text"], chosen["dataset"])
