"""RFM scoring and segment rules as column expressions (no Python row code)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def segment_label(r: Column | str, f: Column | str, m: Column | str) -> Column:
    """Segment by the first matching rule on the three scores."""
    r = F.col(r) if isinstance(r, str) else r
    f = F.col(f) if isinstance(f, str) else f
    m = F.col(m) if isinstance(m, str) else m
    return (
        F.when((r == 5) & (f == 5) & (m == 5), "Champions")
        .when((r >= 4) & (f >= 4) & (m >= 3), "Loyal Customers")
        .when((r >= 3) & (f >= 3) & (m >= 3), "Potential Loyalists")
        .when((r >= 4) & (f <= 1) & (m <= 2), "New Customers")
        .when((r >= 3) & (f <= 2) & (m <= 3), "Promising")
        .when((r <= 2) & (f >= 4) & (m >= 4), "At Risk")
        .when((r <= 2) & (f >= 3) & (m >= 3), "Needs Attention")
        .when((r <= 2) & (f <= 2) & (m <= 2), "Hibernating")
        .otherwise("About to Sleep")
    )


def rfm_code(r: Column | str, f: Column | str, m: Column | str) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in (r, f, m)]
    return F.concat(*[c.cast("string") for c in cols])
