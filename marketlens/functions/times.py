"""Time parsing and day differences.

Time texts are written ``yyyy-MM-dd HH:mm:ss``; anything else (empty text,
``n/a``, impossible dates such as 30 February, other layouts) reads as null.
Day differences come in three flavours because the analyses define them
differently: floored, truncated toward zero, and rounded half up.  All are
computed from whole microseconds, never from calendar-day subtraction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DAY_MICROS = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_time(col: Column | str) -> Column:
    """Text -> TIMESTAMP_NTZ, null when the text is not a real time in TIME_FORMAT."""
    c = _c(col)
    fmt = F.lit(TIME_FORMAT)
    readable = F.try_to_timestamp(c, fmt).isNotNull()
    return F.when(readable, F.to_timestamp_ntz(c, fmt))


def micros(start: Column | str, end: Column | str) -> Column:
    """Signed microseconds from start to end."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def days_floor(start: Column | str, end: Column | str) -> Column:
    """Whole days from start to end, rounded down (-22 hours gives -1)."""
    m = micros(start, end)
    day = F.lit(DAY_MICROS)
    return ((m - F.pmod(m, day)) / day).cast("bigint")


def days_trunc(start: Column | str, end: Column | str) -> Column:
    """Whole days from start to end, truncated toward zero."""
    m = F.abs(micros(start, end))
    day = F.lit(DAY_MICROS)
    return (F.signum(micros(start, end)) * ((m - F.pmod(m, day)) / day)).cast("bigint")


def days_round(start: Column | str, end: Column | str) -> Column:
    """Fractional days from start to end rounded half up (away from zero)."""
    m = micros(start, end)
    a = F.abs(m) * 2 + F.lit(DAY_MICROS)
    b = F.lit(2 * DAY_MICROS)
    return (F.signum(m) * ((a - F.pmod(a, b)) / b)).cast("bigint")


def month_key(ts: Column | str) -> Column:
    """'yyyy-MM' of a timestamp."""
    return F.date_format(_c(ts), "yyyy-MM")


def month_index(ts: Column | str) -> Column:
    """year*12 + month, for month arithmetic."""
    c = _c(ts)
    return F.year(c) * 12 + F.month(c)


def year_range(ts: Column | str, first_year: int, last_year: int) -> Column:
    """first_year <= year(ts) <= last_year written as a half-open range.

    A range on the raw value keeps the predicate pushable, unlike a
    comparison on a formatted year.
    """
    c = _c(ts)
    lo = F.make_timestamp_ntz(F.lit(first_year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    hi = F.make_timestamp_ntz(F.lit(last_year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return (c >= lo) & (c < hi)
