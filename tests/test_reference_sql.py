"""Spark plans against independent DuckDB SQL on the sample and the odd tables."""

import duckdb
import pytest

from helpers import assert_same_rows
from marketlens.plans import addresses, customers, dashboard, growth, kpis, operations, orders, overlap, pipeline, reviews, rfm, suggestions
from marketlens.plans.cohorts import cohort_lifetime_value, cohort_period_counts, cohort_retention_rates
from marketlens.plans.flat import flat_table
from marketlens.plans.reference_sql import reference_sql

PLANS = {
    "kpi_overview": kpis.kpi_overview,
    "top_categories": kpis.top_categories,
    "revenue_by_macro_region": kpis.revenue_by_macro_region,
    "monthly_revenue_trend": kpis.monthly_revenue_trend,
    "top_sellers": kpis.top_sellers,
    "state_order_value_profile": orders.state_order_value_profile,
    "repeat_customer_first_last": orders.repeat_customer_first_last,
    "days_between_orders": orders.days_between_orders,
    "cohort_period_counts": cohort_period_counts,
    "rfm_base": rfm.rfm_base,
    "rfm_base_joined": rfm.rfm_base_joined,
    "revenue_by_state": dashboard.revenue_by_state,
    "payment_type_split": dashboard.payment_type_split,
    "delivery_days_by_state": dashboard.delivery_days_by_state,
    "cohort_retention_rates": cohort_retention_rates,
    "monthly_running_revenue": kpis.monthly_running_revenue,
    "state_new_customer_yoy": growth.state_new_customer_yoy,
    "top_products_per_category": orders.top_products_per_category,
    "category_yoy_growth": growth.category_yoy_growth,
    "high_value_summary": customers.high_value_summary,
    "order_value_vs_state_avg": orders.order_value_vs_state_avg,
    "retained_customers_two_years": customers.retained_customers_two_years,
    "high_value_preferred_category": customers.high_value_preferred_category,
    "payment_reconciliation": operations.payment_reconciliation,
    "products_bought_together": operations.products_bought_together,
    "seller_scorecard": operations.seller_scorecard,
    "shipping_route_profile": operations.shipping_route_profile,
    "monthly_revenue_2017_2018": kpis.monthly_revenue_2017_2018,
    "build_customer_cohorts": pipeline.build_customer_cohorts,
    "top_products_in_top_categories": orders.top_products_in_top_categories,
    "top5_category_avg_growth": growth.top5_category_avg_growth,
    "review_words_by_score": reviews.review_words_by_score,
    "latest_months_trend": kpis.latest_months_trend,
    "cohort_lifetime_value": cohort_lifetime_value,
    "order_step_times": operations.order_step_times,
    "customers_shared_by_months": overlap.customers_shared_by_months,
    "clean_buyer_addresses": addresses.clean_buyer_addresses,
    "next_category_suggestions": suggestions.next_category_suggestions,
}


OVER_SEGMENTS = {
    "rfm_segment_summary": rfm.rfm_segment_summary,
    "pareto_share_interpolated": rfm.pareto_share_interpolated,
    "rfm_descriptive_stats": rfm.rfm_descriptive_stats,
    "rfm_score_distribution": rfm.rfm_score_distribution,
    "rfm_scatter_points": rfm.rfm_scatter_points,
    "build_top50_high_value": pipeline.build_top50_high_value,
}


@pytest.fixture(scope="module")
def written(spark, odd, scratch):
    """The reporting rows and the segment table of the odd tables, which other tests check, as views."""
    con = duckdb.connect()
    for name, rows in {"flat": flat_table(spark, odd), "segments": rfm.rfm_segments(spark, odd)}.items():
        rows.write.parquet(f"{scratch}/sql-{name}")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{scratch}/sql-{name}/*.parquet'")
    return con, spark.read.parquet(f"{scratch}/sql-flat")


@pytest.mark.parametrize("name", sorted(reference_sql("flat")))
def test_measure_matches_sql(spark, written, name):
    con, flat = written
    assert_same_rows(getattr(dashboard, name)(spark, flat).toPandas(), con.execute(reference_sql("flat")[name]).fetchdf())


@pytest.mark.parametrize("name", sorted(OVER_SEGMENTS))
def test_segment_analysis_matches_sql(spark, odd, written, name):
    assert_same_rows(OVER_SEGMENTS[name](spark, odd).toPandas(), written[0].execute(reference_sql("segments")[name]).fetchdf())
