"""Exact money arithmetic.

Prices arrive as doubles holding at most two decimals.  Sums are taken over
``DECIMAL`` values so that they are exact to the cent and independent of the
order in which partitions are combined; results are emitted as doubles.
Rounding is half up (away from zero), applied once to the exact value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def cents(col: Column | str) -> Column:
    """Money value as an exact two-decimal number."""
    return F.col(col).cast(MONEY) if isinstance(col, str) else col.cast(MONEY)


def line_revenue(price: str = "price", freight: str = "freight_value") -> Column:
    """price + freight_value, exact; null when freight is null."""
    return cents(price) + cents(freight)


def as_double(col: Column) -> Column:
    return col.cast("double")


def half_up(col: Column, digits: int) -> Column:
    """Round a double or decimal half up to ``digits`` decimals, returned as double."""
    return F.round(col.cast("decimal(38,10)"), digits).cast("double")


def _integral(col: Column) -> Column:
    # Every exact input here has at most six decimals (cents, counts, sums of them).
    return (col.cast("decimal(38,6)") * F.lit(1_000_000)).cast("decimal(38,0)")


def ratio_half_up(num: Column, den: Column, digits: int) -> Column:
    """num / den rounded half up to ``digits`` decimals, computed exactly.

    Both inputs must be exact (integers or decimals with at most six
    decimals).  Null when the denominator is null or zero.
    """
    a = _integral(num) * F.lit(10**digits)
    b = _integral(den)
    top = F.abs(a) * 2 + F.abs(b)
    bottom = F.abs(b) * 2
    # floor(top / bottom) without any rounding of the quotient
    q = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)")
    sign = F.signum(a) * F.signum(b)
    value = (q * sign.cast("decimal(1,0)")) / F.lit(10**digits)
    return F.when(b != 0, value.cast("double"))


def mean_half_up(total: Column, count: Column, digits: int = 2) -> Column:
    """Exact mean of values whose exact sum is ``total``, rounded half up."""
    return ratio_half_up(total, count, digits)


def pct_half_up(part: Column, whole: Column, digits: int) -> Column:
    """100 * part / whole rounded half up, exact; null if whole is 0 or null."""
    return ratio_half_up(part * F.lit(100), whole, digits)
