"""The star schema: calendar, payment, zone and weather dimensions and the trip fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tripmart.functions import day_name, dealt_by_range, hour_start, minutes_between, month_name, round_half_up, trip_key
from tripmart.schemas import FACT_COLUMNS

# Calendar span of the date dimension, inclusive.
DATE_RANGE = ("2019-01-01", "2027-12-31")

# Payment codes and their names.
PAYMENT_TYPES = [
    (0, "Flex fare"),
    (1, "Credit card"),
    (2, "Cash"),
    (3, "No charge"),
    (4, "Dispute"),
    (5, "Unknown"),
    (6, "Voided trip"),
]

# Weather categories, tested in this order; the first that holds wins.
SNOW, RAIN, HOT, FREEZING, MILD = "Snow", "Rain", "Hot (30C+)", "Freezing (0C-)", "Mild / dry"
RAIN_MIN_MM = 0.1
HOT_MIN_C = 30.0
FREEZING_MAX_C = 0.0

# Card payments are the only ones whose tips are recorded.
CARD_PAYMENT = 1


def dim_date(spark: SparkSession, start: str = DATE_RANGE[0], end: str = DATE_RANGE[1]) -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date_id"))
    iso_dow = F.weekday("date_id") + 1
    return days.select(
        "date_id",
        F.year("date_id").alias("year"),
        F.quarter("date_id").alias("quarter"),
        F.month("date_id").alias("month"),
        month_name("date_id").alias("month_name"),
        F.dayofmonth("date_id").alias("day"),
        iso_dow.alias("iso_day_of_week"),
        day_name("date_id").alias("day_name"),
        iso_dow.isin(6, 7).alias("is_weekend"),
    )


def dim_payment(spark: SparkSession) -> DataFrame:
    """The seven payment codes and their names."""
    schema = StructType([StructField("payment_type_id", IntegerType(), False),
                         StructField("payment_type_name", StringType(), False)])
    return spark.createDataFrame(PAYMENT_TYPES, schema)


def dim_zone(staged_zones: DataFrame) -> DataFrame:
    """The zone dimension is the staged zones, unchanged."""
    return staged_zones.select("zone_id", "borough", "zone_name", "service_zone")


def weather_category(temperature, precipitation, snowfall):
    return (F.when(snowfall > 0, F.lit(SNOW))
            .when(precipitation >= RAIN_MIN_MM, F.lit(RAIN))
            .when(temperature >= HOT_MIN_C, F.lit(HOT))
            .when(temperature <= FREEZING_MAX_C, F.lit(FREEZING))
            .otherwise(F.lit(MILD)))


def dim_weather(staged_weather: DataFrame) -> DataFrame:
    """Each observed hour with its measures and weather category."""
    return staged_weather.select(
        "weather_hour", "temperature_c", "precipitation_mm", "snowfall_cm", "wind_speed_kmh",
        weather_category(F.col("temperature_c"), F.col("precipitation_mm"),
                         F.col("snowfall_cm")).alias("weather_category"))


# Layout of the stored fact: file month, then pickup date, then the unique id,
# so each month's files come out in date order and a busy date still splits.
LAYOUT_KEYS = ["source_month", "pickup_date", "trip_id"]

# What a valid trip's id is made of besides its amounts: all copies of a trip share these, so rows dealt by
# them needn't carry the id. They refine the pickup date.
PLACE_KEYS = ["source_month", "pickup_datetime", "dropoff_datetime", "pickup_zone_id", "dropoff_zone_id"]

# Columns of a staged trip that the fact leaves out unless its model adds them.
STAGED_ONLY = ("vendor_id", "congestion_surcharge", "airport_fee")

DEDUP_ORDER = ("tip_amount", "payment_type_id", "passenger_count", "tolls_amount")


def dedupe_fact_rows(rows: DataFrame, priority: str | None = None, columns: list[str] | None = FACT_COLUMNS,
                     together: tuple[str, ...] = ()) -> DataFrame:
    """One fact-shaped row per ``trip_id``.

    The window hashes on the id; its ``row_number() = 1`` filter is planned as
    a group limit on both sides of the shuffle, so each task keeps one row per
    id before anything moves: however many copies a trip has, at most one per
    task crosses the network. ``priority`` names a column whose larger values
    win before the usual order (an upsert lets new rows beat stored ones).
    ``together`` names columns that a trip's copies share and by which, with the
    id, the rows are range-partitioned already: then nothing moves again.
    """
    order = ([F.col(priority).desc()] if priority else []) + \
        [F.col(c).asc_nulls_last() for c in DEDUP_ORDER]
    w = Window.partitionBy(*together, "trip_id").orderBy(*order)
    kept = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return kept.select(*(columns or rows.columns))


def packed_ids(trips: DataFrame) -> DataFrame:
    """With ``trip_id`` as 16 bytes instead of 32 digits, which sort alike, for trips about to be moved."""
    return trips.withColumn("trip_id", F.unhex("trip_id"))


def text_ids(trips: DataFrame) -> DataFrame:
    """With the packed ``trip_id`` as text again."""
    return trips.withColumn("trip_id", F.lower(F.hex("trip_id")))


def kept_trips(staged: DataFrame) -> DataFrame:
    """Valid staged trips, one per id, with packed ids.

    They are still as staged: what the fact derives from them is cheaper to compute after they have moved.
    """
    return dedupe_fact_rows(packed_ids(staged.where(F.col("is_valid"))), columns=None)


def clustered(trips: DataFrame) -> DataFrame:
    """Trips range-partitioned and sorted by :data:`LAYOUT_KEYS` for a clustered write."""
    return trips.repartitionByRange(*LAYOUT_KEYS).sortWithinPartitions(*LAYOUT_KEYS)


def at_busy_moments(trips: DataFrame, moments: int = 100) -> Column:
    """Whether a trip was picked up at one of the moments that most trips share.

    Any other moment has at most one in ``moments`` of the trips, or too few to be told apart
    among the 50,000 that are counted. One pass over one column, which moves only the counts.
    """
    top = trips.agg(F.expr(f"transform(approx_top_k(pickup_datetime, {moments}, 50000), top -> string(top.item))")).first()[0]
    return F.coalesce(F.col("pickup_datetime").isin(*(F.lit(t).cast("timestamp_ntz") for t in top or [] if t)), F.lit(False))


def cut_where_busy(trips: DataFrame, busy: Column, priority: str | None = None) -> DataFrame:
    """With the copies of trips at ``busy`` moments cut to one, as they may be so many that they would crowd one task."""
    return dedupe_fact_rows(trips.where(busy), priority, columns=None).unionByName(trips.where(~busy))


def clustered_once(trips: DataFrame, busy: Column, priority: str | None = None, rows: int = 0) -> DataFrame:
    """One row per trip, laid out by :data:`LAYOUT_KEYS`, where nearly every trip moves once only.

    A trip's copies share their month and pickup date, so the layout itself brings them
    together. Copies so many that they would crowd one task are at ``busy`` moments, where
    they are first cut to one per task and compared. ``rows``, about how many trips there
    are, sets the number of tasks.
    """
    cut = cut_where_busy(trips if "pickup_date" in trips.columns else trips.withColumn("pickup_date", F.to_date("pickup_datetime")), busy, priority)
    kept = dedupe_fact_rows(dealt_by_range(cut, rows, *LAYOUT_KEYS), priority, columns=None, together=("source_month", "pickup_date"))
    return kept.sortWithinPartitions(*LAYOUT_KEYS)


def fact_rows(trips: DataFrame, added: dict[str, str] | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Staged trips as fact rows with further columns given as SQL expressions (plus ``carry``)."""
    if not added:
        return fact_columns(trips, carry)
    return fact_columns(trips, carry=(*STAGED_ONLY, *carry)).withColumns({name: F.expr(sql) for name, sql in added.items()})


def build_clustered_fact(staged: DataFrame, columns: list[str] = FACT_COLUMNS, added: dict[str, str] | None = None) -> DataFrame:
    """The trip fact, deduplicated, laid out by file month and pickup time.

    Trips move without their ids, a quarter of what they would carry, and get them again where their copies meet.
    """
    trips, rows = staged.where(F.col("is_valid")), staged.count()
    placed = dealt_by_range(cut_where_busy(trips, at_busy_moments(staged)), rows, *PLACE_KEYS)
    keyed = packed_ids(placed.withColumn("trip_id", trip_key(*(F.col(c) for c in (
        "vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_zone_id", "dropoff_zone_id", "fare_amount", "total_amount", "trip_distance")))))
    kept = dedupe_fact_rows(keyed, columns=None, together=tuple(PLACE_KEYS)).sortWithinPartitions(*PLACE_KEYS)
    return fact_rows(text_ids(kept), added).select(*columns)


def upsert_clustered_fact(staged: DataFrame, stored: DataFrame, columns: list[str] = FACT_COLUMNS,
                          added: dict[str, str] | None = None) -> DataFrame:
    """Stored fact rows, replaced by id with the fact of ``staged``, laid out by date.

    Any valid staged copy of a trip beats its stored row; among staged copies
    the usual order decides. Since a trip's copies share its month, the
    result covers exactly the months of ``staged`` and ``stored``. New trips move as staged,
    and what the fact derives from them is computed afterwards; stored rows are carried along as they are.
    """
    kept_as_stored = [c for c in stored.columns if c not in LAYOUT_KEYS]
    new = staged.where(F.col("is_valid")).withColumns({"pickup_date": F.to_date("pickup_datetime"), "_new": F.lit(1)})
    moment = [c for c in ("pickup_datetime",) if c in stored.columns]
    old = stored.select(*LAYOUT_KEYS, *moment, F.struct(*kept_as_stored).alias("_stored"), F.lit(0).alias("_new"))
    both = packed_ids(new.unionByName(old, allowMissingColumns=True))
    once = clustered_once(both, at_busy_moments(staged), "_new", staged.count() + stored.count())
    rows = fact_rows(text_ids(once).withColumnRenamed("pickup_date", "_day"), added, carry=("_stored", "_new", "_day")).withColumn("pickup_date", F.col("_day"))
    as_stored = lambda c: F.col(f"_stored.`{c}`") if c in kept_as_stored else F.lit(None)
    return rows.select(*(c if c in LAYOUT_KEYS else F.when(F.col("_new") == 1, F.col(c)).otherwise(as_stored(c)).alias(c) for c in columns))


def fact_columns(kept: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Time keys, tip share and speed of trips, in fact column order (plus ``carry``)."""
    c = F.col
    tip_pct = F.when((c("payment_type_id") == CARD_PAYMENT) & (c("fare_amount") > 0),
                     round_half_up(F.try_divide(c("tip_amount"), c("fare_amount")), 4))
    minutes = minutes_between("pickup_datetime", "dropoff_datetime")
    speed = F.when(minutes != 0, round_half_up(F.try_divide(c("trip_distance"), minutes / 60.0), 1))
    return kept.select(
        "trip_id", "pickup_datetime", "dropoff_datetime",
        hour_start("pickup_datetime").alias("pickup_hour"),
        F.to_date("pickup_datetime").alias("pickup_date"),
        "pickup_zone_id", "dropoff_zone_id", "payment_type_id", "passenger_count",
        "trip_distance", minutes.alias("trip_minutes"), "fare_amount", "tip_amount", "tolls_amount",
        "total_amount", tip_pct.alias("tip_pct"), speed.alias("avg_speed_mph"), "source_month", *carry,
    ).select(*FACT_COLUMNS, *carry)


def build_fact_trips(staged: DataFrame) -> DataFrame:
    """The trip fact: valid staged trips, one per id, with derived columns.

    Invalid rows are filtered out before they can compete; among rows sharing
    an id the one with the smallest tip, then payment code, riders and tolls
    (NULLs last) is kept.
    """
    return fact_columns(text_ids(kept_trips(staged)))
