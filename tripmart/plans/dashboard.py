"""All panels of the dashboard from stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripmart.operators import analysis as A
from tripmart.operators.marts import join_dates


def _series(df: DataFrame, panel: str, item, columns: list[str]) -> DataFrame:
    """One row per item and column: panel, item, series, value."""
    wide = df.select(item.cast("string").alias("item"), *(F.col(c).cast("double").alias(c) for c in columns))
    return wide.unpivot(["item"], columns, "series", "value").select(F.lit(panel).alias("panel"), "item", "series", "value")


def dashboard_panels(tables: dict[str, DataFrame]) -> DataFrame:
    """Every panel of the dashboard as panel, item, series and value.

    ``tables`` are the stored fact, calendar and marts. The fact is read once:
    grouping sets give the headline and the trips per hour and day type side by side.
    """
    fact = tables["fact_trips"].select("pickup_date", F.hour("pickup_datetime").alias("hour_of_day"), "total_amount", "fare_amount")
    # Days outside the calendar have no day type; they count in the headline alone.
    days = tables["dim_date"].select(F.col("date_id").alias("pickup_date"), "is_weekend")
    rollup = (fact.join(days, "pickup_date", "left")
              .groupingSets([[], ["hour_of_day", "is_weekend"]], "hour_of_day", "is_weekend")
              .agg(F.grouping_id().alias("_level"), F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"),
                   F.avg("fare_amount").alias("fare"), F.count_distinct("pickup_date").alias("days")))
    headline = rollup.where("_level > 0")
    rate = lambda weekend: F.max(F.when(F.col("is_weekend") == weekend, F.col("trips") / F.col("days")))
    hourly = rollup.where("_level = 0 and is_weekend is not null").groupBy("hour_of_day").agg(rate(False).alias("Weekday"), rate(True).alias("Weekend"))
    quality = tables["mart_data_quality"]
    panels = [
        _series(headline, "headline", F.lit("all"), ["trips", "revenue", "fare"]),
        _series(hourly, "hourly", F.col("hour_of_day"), ["Weekday", "Weekend"]),
        _series(A.top_zone_labels(tables["mart_hourly_zone_demand"]), "zones", F.col("zone"), ["trips"]),
        _series(tables["mart_weather_impact"], "weather", F.col("weather_category"), ["avg_trips_per_hour", "avg_tip_pct"]),
        _series(tables["mart_monthly_revenue"], "revenue", F.col("source_month"), ["revenue", "revenue_3m_avg"]),
        _series(quality, "quality", F.col("source_month"), [c for c in quality.columns if c != "source_month"]),
    ]
    return reduce(DataFrame.union, panels)


def publish_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Store fact, dimensions and marts of the first deliveries, then answer all panels from them."""
    from tripmart.plans.queries import Layers
    from tripmart.plans.refresh import load_everything, refresh_tables

    wh = load_everything(spark, folder, "publish_dashboard", Layers(spark, folder).landed("trip_records"))
    return wh.replace("dashboard", dashboard_panels(refresh_tables(wh)))
