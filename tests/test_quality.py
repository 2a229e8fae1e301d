"""Profiles and estimates against pandas over the raw purchases."""

from datetime import datetime

import pandas as pd
from pyspark.sql import functions as F

from marketlens.plans import quality
from marketlens.plans.common import valid_orders, with_buyer
from marketlens.functions.times import month_key
from marketlens.sources.tables import Tables

TIME_COLUMNS = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]


def _readable(text) -> bool:
    if text is None:
        return False
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").strftime("%Y-%m-%d %H:%M:%S") == text
    except ValueError:
        return False


def _purchases(folder: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/purchases.parquet").drop_duplicates()


def test_timestamp_quality(spark, odd, scratch):
    raw = _purchases(odd)
    got = {r["column_name"]: r for r in quality.timestamp_quality_report(spark, odd, f"{scratch}/quality").collect()}
    for c in TIME_COLUMNS:
        values = raw[c].where(raw[c].notna(), None)
        nulls = int(values.isna().sum())
        readable = int(sum(_readable(v) for v in values if v is not None))
        assert got[c]["rows"] == len(raw)
        assert got[c]["nulls"] == nulls
        assert got[c]["readable"] == readable
        assert got[c]["unreadable"] == len(raw) - nulls - readable


def test_orders_profile(spark, odd):
    raw = _purchases(odd)
    rows = {(r["kind"], r["item"]): r for r in quality.orders_profile(spark, odd).collect()}
    for c in raw.columns:
        assert rows[("nulls", c)]["value"] == int(raw[c].isna().sum())
    for status, n in raw["order_status"].dropna().value_counts().items():
        assert rows[("status", status)]["value"] == n
    times = sorted(v for v in raw["order_purchase_timestamp"] if _readable(v))
    assert rows[("range", "first_purchase")]["text"] == times[0]
    assert rows[("range", "last_purchase")]["text"] == times[-1]


def test_approximate_distinct_customers(spark, small):
    exact = {
        r["order_month"]: r["n"]
        for r in with_buyer(valid_orders(Tables(spark, small), timed=True), Tables(spark, small))
        .groupBy(month_key("purchase_ts").alias("order_month"))
        .agg(F.count_distinct("customer_unique_id").alias("n"))
        .collect()
    }
    estimate = {r["order_month"]: r["customers_estimate"] for r in quality.approx_monthly_unique_customers(spark, small).collect()}
    assert set(estimate) == set(exact)
    errors = [abs(estimate[m] - exact[m]) / exact[m] for m in exact]
    assert max(errors) <= 0.05
    assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)


def test_only_orphans_are_told_from_their_copies(spark, odd):
    plan = quality.orphans(Tables(spark, odd), "order_lines", "product_id", "products", "product_id")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("LeftAnti")
