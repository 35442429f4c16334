"""The warehouse layers as lazy DataFrames over a folder of landed tables.

Each property is a plan, not data: Spark reads the landed Parquet only when a
query built on it runs, and prunes the columns and rows that query does not
need. Landed tables are ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tripmart.operators.marts import daily_zone_kpis
from tripmart.operators.staging import stage_trips, stage_weather_hours, stage_zones
from tripmart.operators.star import build_fact_trips, dim_date, dim_payment, dim_weather, dim_zone
from tripmart.sources.trips import conform_trips, read_landed
from tripmart.sources.weather import flatten_payloads, latest_accepted_payloads
from tripmart.sources.zones import conform_zones, loadable_zones


class Layers:
    """Raw, staged, star and dimension tables derived from landed inputs."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def landed(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.folder, name)

    @cached_property
    def raw_trips(self) -> DataFrame:
        """Raw trips of the first deliveries, converted as on load."""
        return conform_trips(self.landed("trip_records"))

    @cached_property
    def staged_trips(self) -> DataFrame:
        return stage_trips(self.raw_trips)

    @cached_property
    def fact(self) -> DataFrame:
        return build_fact_trips(self.staged_trips)

    def fact_where(self, condition: Column) -> DataFrame:
        """The fact rows that meet a condition on pickup_datetime or source_month.

        All valid copies of a trip share both, so the others are dropped
        before copies are compared and never reach the shuffle.
        """
        return build_fact_trips(self.staged_trips.where(condition))

    def fact_between(self, first: str, last: str) -> DataFrame:
        """The fact of the pickup days from ``first`` to ``last``."""
        return self.fact_where((F.col("pickup_datetime") >= F.lit(first).cast("date").cast("timestamp_ntz"))
                               & (F.col("pickup_datetime") < F.date_add(F.lit(last).cast("date"), 1).cast("timestamp_ntz")))

    def daily_kpis(self) -> DataFrame:
        """Daily figures per zone."""
        return daily_zone_kpis(self.fact)

    @cached_property
    def raw_zones(self) -> DataFrame:
        """The zone file, or no rows if the load would refuse it."""
        return loadable_zones(conform_zones(self.landed("zone_lookup")))

    @cached_property
    def zones(self) -> DataFrame:
        return dim_zone(stage_zones(self.raw_zones))

    @cached_property
    def raw_weather(self) -> DataFrame:
        return flatten_payloads(latest_accepted_payloads(self.landed("weather_payloads")))

    @cached_property
    def staged_weather(self) -> DataFrame:
        return stage_weather_hours(self.raw_weather)

    @cached_property
    def weather(self) -> DataFrame:
        return dim_weather(self.staged_weather)

    @cached_property
    def dates(self) -> DataFrame:
        return dim_date(self.spark)

    @cached_property
    def payments(self) -> DataFrame:
        return dim_payment(self.spark)


class StoredLayers(Layers):
    """The same layers read from a built warehouse instead of landed files.

    Questions asked of a warehouse reuse its stored raw table, deduplicated
    fact, zones and weather, so no question re-stages or re-deduplicates the
    trips; the fact's month partitions and date layout serve their filters.
    """

    def __init__(self, spark: SparkSession, warehouse_root: str):
        super().__init__(spark, warehouse_root)
        from tripmart.plans.warehouse import Warehouse
        self.warehouse = Warehouse(spark, warehouse_root)

    @cached_property
    def raw_trips(self) -> DataFrame:
        return self.warehouse.raw_trips()

    @cached_property
    def fact(self) -> DataFrame:
        return self.warehouse.fact()

    def fact_where(self, condition: Column) -> DataFrame:
        return self.fact.where(condition)

    def fact_between(self, first: str, last: str) -> DataFrame:
        """As stored, where files hold few pickup dates each."""
        return self.fact.where(F.col("pickup_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))

    def daily_kpis(self) -> DataFrame:
        """The stored rollup, or the same figures from the stored fact if none was committed."""
        if self.warehouse.exists("daily_zone_kpis/*"):
            return self.warehouse.read_rollup("daily_zone_kpis")
        return super().daily_kpis()

    @cached_property
    def raw_zones(self) -> DataFrame:
        return self.warehouse.raw_zones()

    @cached_property
    def raw_weather(self) -> DataFrame:
        return self.warehouse.raw_weather()


def open_layers(spark: SparkSession, folder: str) -> Layers:
    """Layers over ``folder``: a built warehouse if it holds a stored fact, else landed tables."""
    from tripmart.plans.warehouse import Warehouse
    wh = Warehouse(spark, folder)
    if wh.exists("fact_trips") and wh.exists("raw_trips"):
        return StoredLayers(spark, folder)
    return Layers(spark, folder)
