"""The trip surrogate key, a short stand-in for a whole row, and a sort key made of two numbers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DecimalType

from tripmart.functions.timeparts import timestamp_text


def fixed6_text(col: Column | str) -> Column:
    """A double written with exactly six decimals, e.g. ``12.500000``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(DecimalType(24, 6)).cast("string")


def trip_key(vendor_id: Column, pickup: Column, dropoff: Column, pu_zone: Column,
             do_zone: Column, fare: Column, total: Column, distance: Column) -> Column:
    """Lower-case hex MD5 of the ``|``-joined texts of the trip's identifying fields.

    Integers are written as digits, times as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` and
    doubles with six decimals; NULL fields are skipped, as ``concat_ws`` does.
    """
    return F.md5(F.concat_ws(
        "|",
        vendor_id.cast("string"),
        timestamp_text(pickup),
        timestamp_text(dropoff),
        pu_zone.cast("string"),
        do_zone.cast("string"),
        fixed6_text(fare),
        fixed6_text(total),
        fixed6_text(distance),
    ))


def row_fingerprint(*columns: str) -> Column:
    """128 bits that stand for the values of a row: equal rows share them, NULLs being equal.

    Grouping or matching on them moves and holds 16 bytes for each row instead of all its columns.
    """
    nulls = [F.col(c).isNull() for c in columns]
    return F.struct(*(F.xxhash64(F.lit(seed), *nulls, *columns).alias(f"part_{seed}") for seed in (1, 2)))


def interleaved_bits(first: Column, second: Column, bits: int = 16) -> Column:
    """One number from the lowest ``bits`` bits of two whole numbers in turn.

    Rows in its order lie close together in both numbers, so files cut from
    them cover narrow ranges of either.
    """
    bit = lambda c, i: F.shiftleft(F.shiftright(c.cast("long"), i).bitwiseAND(F.lit(1)), i)
    parts = [F.shiftleft(bit(c, i), i + shift) for i in range(bits) for c, shift in ((first, 1), (second, 0))]
    return reduce(lambda a, b: a.bitwiseOR(b), parts)
