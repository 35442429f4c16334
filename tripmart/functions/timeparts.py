"""Calendar parts of wall-clock times that do not depend on the session zone.

Spark's ``date_format`` and ``date_trunc`` pass a ``timestamp_ntz`` through the
session time zone, which moves times that fall into a daylight-saving gap.
These helpers only read the stored fields, so 02:30 on a spring-forward day
stays 02:30 whatever the session zone is.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DecimalType

# Abbreviated English month and weekday names, January first and Monday first.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
DAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_text(col: Column | str) -> Column:
    """``yyyy-MM`` of a date or wall-clock time (their text form starts with it)."""
    return F.substring(_c(col).cast("string"), 1, 7)


def date_text(col: Column | str) -> Column:
    """``yyyy-MM-dd`` of a date."""
    return F.substring(_c(col).cast("string"), 1, 10)


def timestamp_text(col: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS`` of a wall-clock time.

    A ``timestamp_ntz`` cast to text needs no zone; it drops trailing zero
    fractions, so the fraction is padded back to six digits.
    """
    text = _c(col).cast("string")
    with_point = F.when(F.instr(text, ".") == 0, F.concat(text, F.lit("."))).otherwise(text)
    return F.rpad(with_point, 26, "0")


def hour_start(col: Column | str) -> Column:
    """The wall-clock time truncated to its hour, as ``timestamp_ntz``."""
    c = _c(col)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
                                F.lit(0), F.lit(0))


def week_start(col: Column | str) -> Column:
    """The Monday on or before a date."""
    c = _c(col)
    return F.date_sub(c, F.weekday(c))


def day_name(col: Column | str) -> Column:
    """Three-letter English weekday name of a date."""
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), F.weekday(_c(col)) + 1)


def month_name(col: Column | str) -> Column:
    """Three-letter English month name of a date."""
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.month(_c(col)))


def _seconds_of_day(c: Column) -> Column:
    seconds = F.date_part(F.lit("SECOND"), c).cast(DecimalType(8, 6))
    return (F.hour(c) * 3600 + F.minute(c) * 60).cast(DecimalType(12, 0)) + seconds


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Exact wall-clock seconds from ``start`` to ``end`` as a decimal.

    Built from calendar days and time-of-day fields, so no session zone (and
    no daylight-saving shift) enters the difference.
    """
    s, e = _c(start), _c(end)
    days = F.datediff(F.to_date(e), F.to_date(s)).cast(DecimalType(12, 0))
    return days * 86400 + _seconds_of_day(e) - _seconds_of_day(s)


def minutes_between(start: Column | str, end: Column | str, scale: int = 2) -> Column:
    """Wall-clock minutes from ``start`` to ``end``, rounded half away from zero.

    Exact in decimal; negative when ``end`` is earlier.
    """
    return F.round(seconds_between(start, end) / 60, scale).cast("double")
