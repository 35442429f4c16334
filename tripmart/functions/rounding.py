"""Decimal rounding, half away from zero."""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DecimalType

# Twelve decimals absorb the last-bit noise that summation order leaves in a
# double mean, while keeping every digit that a money or distance value has.
_WORK_TYPE = DecimalType(38, 12)


def round_half_up(col: Column | str, scale: int) -> Column:
    """Round to ``scale`` places, halves away from zero, returned as a double.

    The value goes through a decimal first so that 1.005 rounds to 1.01 the
    way a decimal engine would, not to the nearest binary neighbour.
    Values that do not fit the decimal (including NaN) become NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c.try_cast(_WORK_TYPE), scale).cast("double")
