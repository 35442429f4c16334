"""Landed monthly trip files: name conforming, integer coercion and lineage stamps.

A landed file may name its columns in any case, lack some and carry unknown
ones. Conforming is a single ``select``: each raw column is either the matching
file column, converted, or a typed NULL. Nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import (
    ByteType, DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType, StringType,
    TimestampNTZType,
)

from tripmart.schemas import RAW_TRIPS

# Raw column for each lower-cased file column that is renamed on load; every
# other file column keeps its lower-cased name.
FILE_COLUMN_NAMES = {
    "vendorid": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "ratecodeid": "rate_code_id",
    "pulocationid": "pu_location_id",
    "dolocationid": "do_location_id",
}

# Columns that a landed row carries about its delivery rather than its trip.
DELIVERY_COLUMNS = ("source_month", "landed_at")


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _integer(col: Column, dtype) -> Column:
    """Whole numbers: fractions round half to even, anything unparsable is NULL."""
    if isinstance(dtype, IntegerType):
        return col
    if isinstance(dtype, (LongType, ShortType, ByteType)):
        return col.try_cast("int")
    if isinstance(dtype, (DoubleType, FloatType, DecimalType)):
        as_double = F.nanvl(col.cast("double"), F.lit(None).cast("double"))
        return F.bround(as_double, 0).try_cast("int")
    as_double = F.nanvl(col.try_cast("double"), F.lit(None).cast("double"))
    return F.bround(as_double, 0).try_cast("int")


def _double(col: Column, dtype) -> Column:
    """Doubles with NaN turned into NULL."""
    c = col if isinstance(dtype, DoubleType) else col.try_cast("double")
    return F.nanvl(c, F.lit(None).cast("double"))


def _wall_clock(col: Column, dtype) -> Column:
    if isinstance(dtype, TimestampNTZType):
        return col
    return col.try_cast("timestamp_ntz")


def _text(col: Column, dtype) -> Column:
    return col if isinstance(dtype, StringType) else col.cast("string")


def conform_trips(landed: DataFrame, loaded_at: Column | None = None,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Landed trip rows as raw trip rows.

    File columns match case-insensitively; missing columns become typed NULLs
    and unknown ones are dropped. Code and count columns become integers
    (half to even, unparsable to NULL), NaN doubles become NULL. ``source_month``
    is the delivery's month as landed, never derived from pickup times, and
    ``loaded_at`` the load time. ``keep`` names landed columns to carry along,
    such as ``landed_at``.
    """
    by_lower = {}
    for field in landed.schema.fields:
        by_lower.setdefault(field.name.lower(), field)
    source_for = {}
    for lower, field in by_lower.items():
        source_for[FILE_COLUMN_NAMES.get(lower, lower)] = field

    columns = []
    for target in RAW_TRIPS.fields:
        name = target.name
        if name == "loaded_at":
            columns.append((loaded_at if loaded_at is not None else F.current_timestamp()).alias(name))
            continue
        field = source_for.get(name)
        if field is None:
            columns.append(F.lit(None).cast(target.dataType).alias(name))
            continue
        src = F.col(f"`{field.name}`")
        if isinstance(target.dataType, IntegerType):
            expr = _integer(src, field.dataType)
        elif isinstance(target.dataType, DoubleType):
            expr = _double(src, field.dataType)
        elif isinstance(target.dataType, TimestampNTZType):
            expr = _wall_clock(src, field.dataType)
        else:
            expr = _text(src, field.dataType)
        columns.append(expr.alias(name))
    for name in keep:
        field = by_lower[name.lower()]
        columns.append(F.col(f"`{field.name}`").alias(name))
    return landed.select(*columns)
