"""Dashboard measures against pandas over the same flat rows."""

import math

import pandas as pd
import pytest

from marketlens.plans import dashboard
from marketlens.plans.flat import flat_lines, flat_table
from marketlens.sources.tables import Tables


@pytest.fixture(scope="module")
def flat(spark, small, scratch):
    # Written once so every measure and pandas read identical rows.
    path = f"{scratch}/flat-rows"
    flat_table(spark, small).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path), pd.read_parquet(path)


def _close(a, b, tol=1e-6):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return math.isclose(a, b, rel_tol=tol, abs_tol=0.0100001)


def test_headline_measures(spark, flat):
    sdf, pdf = flat
    row = dashboard.dashboard_headline_measures(spark, sdf).collect()[0]
    total = pdf["total_item_value"].sum()
    orders = pdf["order_id"].nunique()
    assert _close(row["total_revenue"], total)
    assert row["total_orders"] == orders
    assert row["total_customers"] == pdf["customer_id"].nunique(dropna=False)
    assert _close(row["avg_order_value"], total / orders)
    assert _close(row["avg_review_score"], pdf["review_score"].mean())
    assert _close(row["avg_delivery_days"], pdf["delivery_days"].mean())
    on_time = (pdf["delivery_days"].fillna(0) <= 10).sum() / len(pdf)
    assert _close(row["on_time_delivery_pct"], on_time)
    assert row["items_sold"] == len(pdf)


def test_slicer_selection(spark, flat):
    sdf, pdf = flat
    kept = pdf[pdf["order_year"].isin([2018]) & pdf["customer_region"].isin(["South/Southeast", "North"])]
    row = dashboard.slicer_filtered_measures(spark, sdf, years=[2018], regions=["South/Southeast", "North"]).collect()[0]
    assert row["items_sold"] == len(kept)
    assert row["total_orders"] == kept["order_id"].nunique()
    assert _close(row["total_revenue"], kept["total_item_value"].sum())
    empty = dashboard.slicer_filtered_measures(spark, sdf, statuses=["no such status"]).collect()[0]
    assert empty["items_sold"] == 0 and empty["avg_order_value"] == 0.0 and empty["on_time_delivery_pct"] == 0.0


def test_grouped_measures(spark, flat):
    sdf, pdf = flat
    got = {r["payment_type"]: r for r in dashboard.payment_type_split(spark, sdf).collect()}
    for key, g in pdf.groupby("payment_type", dropna=False):
        r = got[None if (isinstance(key, float) and math.isnan(key)) else key]
        assert r["rows"] == len(g) and r["orders"] == g["order_id"].nunique()
        assert _close(r["revenue"], g["total_item_value"].sum())
    seg = {r["rfm_segment"]: r for r in dashboard.segment_overview(spark, sdf).collect()}
    total = pdf["total_item_value"].sum()
    for key, g in pdf.groupby("rfm_segment"):
        assert seg[key]["customers"] == g["customer_id"].nunique()
        assert _close(seg[key]["revenue_share"], g["total_item_value"].sum() / total)


def test_delivery_distribution_and_histogram(spark, flat):
    sdf, pdf = flat
    d = pdf["delivery_days"].dropna()
    d = d[(d > 0) & (d < 60)].astype(float)
    row = dashboard.delivery_distribution(spark, sdf).collect()[0]
    assert row["count"] == len(d)
    assert _close(row["mean"], d.mean())
    assert _close(row["median"], d.quantile(0.5))
    assert _close(row["p95"], d.quantile(0.95))
    hist = {r["bin"]: r["rows"] for r in dashboard.delivery_histogram(spark, sdf).collect()}
    lo, hi = d.min(), d.max()
    width = (hi - lo) / 50
    bins = ((d - lo) / width).apply(math.floor).clip(upper=49)
    assert hist == bins.value_counts().to_dict()
    approx = dashboard_quantiles(spark, sdf)
    assert abs((d <= approx["median_estimate"]).mean() - 0.5) <= 0.01 + 1 / len(d) + (d == approx["median_estimate"]).mean()


def dashboard_quantiles(spark, sdf):
    from marketlens.plans.quality import approx_delivery_quantiles

    return approx_delivery_quantiles(spark, sdf).collect()[0]


def test_rollup_and_calendar(spark, flat):
    sdf, pdf = flat
    roll = dashboard.region_state_city_rollup(spark, sdf).toPandas()
    assert (roll["level"] == 0).sum() == 1
    grand = roll[roll["level"] == 0].iloc[0]
    assert _close(grand["revenue"], pdf["total_item_value"].sum())
    assert grand["orders"] == pdf["order_id"].nunique()
    regions = roll[roll["level"] == 1]
    assert len(regions) == pdf["customer_region"].nunique(dropna=False)
    cal = dashboard.monthly_calendar_revenue(spark, sdf).toPandas()
    assert len(cal) == 36
    assert cal.loc[(cal["year"] == 2017) & (cal["month"] == 1), "month_label"].iloc[0] == "Jan 2017"
    in_range = pdf[pd.to_datetime(pdf["order_date"]).dt.year.between(2016, 2018)]
    assert cal["orders"].sum() == in_range.groupby(
        [pd.to_datetime(in_range["order_date"]).dt.year, pd.to_datetime(in_range["order_date"]).dt.month]
    )["order_id"].nunique().sum()


def test_executive_kpis(spark, flat):
    sdf, pdf = flat
    row = dashboard.executive_kpis(spark, sdf).collect()[0]
    per_order = pdf.groupby("order_id")["total_item_value"].sum(min_count=1).dropna()
    assert _close(row["avg_order_value"], round(per_order.mean(), 2))
    assert row["export_rows"] == len(pdf)
    assert row["product_categories"] == pdf["product_category_english"].nunique()
    y17 = pdf.loc[pdf["order_year"] == 2017, "total_item_value"].sum()
    y18 = pdf.loc[pdf["order_year"] == 2018, "total_item_value"].sum()
    assert _close(row["yoy_total_growth_pct"], round(100 * (y18 - y17) / y17, 1), tol=1e-3)


def test_segment_delivery_scatter(spark, flat):
    sdf, pdf = flat
    got = {r["rfm_segment"]: r for r in dashboard.segment_delivery_scatter(spark, sdf).collect()}
    for key, g in pdf.groupby("rfm_segment"):
        assert _close(got[key]["revenue"], g["total_item_value"].sum())
        assert _close(got[key]["avg_delivery_days"], g["delivery_days"].mean())
        assert got[key]["customers"] == g["customer_id"].nunique()


def test_lines_meet_their_orders_last(spark, odd):
    plan = flat_lines(Tables(spark, odd))._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert len(joins) > 3 and all("order_id" in line for line in joins[:3])
