"""Display labels computed as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delivery-time buckets: (upper bound in days inclusive, label, display order).
DELIVERY_BUCKETS = [
    (3, "0–3 days", 1),
    (7, "4–7 days", 2),
    (14, "8–14 days", 3),
    (21, "15–21 days", 4),
    (30, "22–30 days", 5),
]
LAST_BUCKET = ("30+ days", 6)


def signed_percent(ratio: Column) -> Column:
    """ratio*100 with one decimal and a percent sign, '+' when positive: '+12.3%', '0.0%'."""
    pct = F.round(ratio.cast("decimal(38,10)") * 100, 1)
    text = F.format_string("%.1f%%", pct.cast("double"))
    return F.when(pct > 0, F.concat(F.lit("+"), text)).otherwise(text)


def delivery_bucket(days: Column, blank_as_zero: bool = True) -> tuple[Column, Column]:
    """(bucket label, bucket order) of a delivery time in days.

    With ``blank_as_zero`` a missing delivery time compares as 0, as a
    dashboard measure engine treats blanks, and lands in the first bucket.
    """
    d = F.coalesce(days, F.lit(0)) if blank_as_zero else days
    label = None
    order = None
    for bound, name, pos in DELIVERY_BUCKETS:
        label = F.when(d <= bound, name) if label is None else label.when(d <= bound, name)
        order = F.when(d <= bound, pos) if order is None else order.when(d <= bound, pos)
    return label.otherwise(LAST_BUCKET[0]), order.otherwise(LAST_BUCKET[1]).cast("int")
