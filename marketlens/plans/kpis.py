"""Headline KPIs, category / region / seller rankings and monthly revenue series.

All sales figures count valid orders only (see ``common.is_valid``) and add
money as exact decimals.  Monthly series have one row per month, so the
windows over them (running total, moving average) are small by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.money import as_double, mean_half_up
from marketlens.functions.regions import sql_region
from marketlens.functions.times import month_key
from marketlens.plans.common import categories, priced_lines, sales_lines, valid_orders
from marketlens.sources.tables import Tables, as_tables


def kpi_overview(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Orders, revenue, line-weighted average order value and distinct customers.

    The average weighs each order by its line count (the mean over joined
    lines of their order's total), as the classic SQL form computes it.
    """
    t = as_tables(spark, source)
    per_order = (
        sales_lines(t)
        .groupBy("order_id", "customer_unique_id")
        .agg(F.sum("revenue").alias("order_total"), F.count(F.lit(1)).alias("n_lines"))
    )
    weighted = F.when(F.col("order_total").isNotNull(), F.col("order_total") * F.col("n_lines"))
    weights = F.when(F.col("order_total").isNotNull(), F.col("n_lines"))
    return per_order.agg(
        F.count(F.lit(1)).alias("total_orders"),
        as_double(F.sum("order_total")).alias("total_revenue"),
        mean_half_up(F.sum(weighted), F.sum(weights)).alias("avg_order_value"),
        F.count_distinct("customer_unique_id").alias("unique_customers"),
    )


def _sales_summary(df: DataFrame, keys: list[str], orders_name: str = "total_orders") -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count_distinct("order_id").alias(orders_name),
        as_double(F.sum("revenue")).alias("total_revenue"),
        mean_half_up(F.sum("price_c"), F.count("price_c")).alias("avg_item_price"),
        F.sum("revenue").alias("_rev_exact"),
    )


def top_categories(spark: SparkSession, source: str | Tables, k: int = 20) -> DataFrame:
    """The ``k`` categories with the most revenue from valid orders."""
    t = as_tables(spark, source)
    lines = sales_lines(t, buyer=False).join(categories(t, missing="Unknown"), "product_id", "inner")
    summary = _sales_summary(lines, ["category"])
    return (
        summary.orderBy(F.col("_rev_exact").desc_nulls_last(), F.col("category").asc())
        .limit(k)
        .select("category", "total_orders", "total_revenue", "avg_item_price")
    )


def revenue_by_macro_region(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Orders, customers and revenue per macro-region of the buyer's state."""
    t = as_tables(spark, source)
    lines = sales_lines(t).withColumn("region", sql_region("customer_state"))
    return lines.groupBy("region").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_unique_id").alias("unique_customers"),
        as_double(F.sum("revenue")).alias("total_revenue"),
        mean_half_up(F.sum("price_c"), F.count("price_c")).alias("avg_item_price"),
    )


def _monthly_sales(t: Tables, buyer: bool = True) -> DataFrame:
    return sales_lines(t, timed=True, buyer=buyer).withColumn("order_month", month_key("purchase_ts"))


def monthly_revenue_trend(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Orders and revenue per purchase month."""
    t = as_tables(spark, source)
    return _monthly_sales(t).groupBy("order_month").agg(
        F.count_distinct("order_id").alias("total_orders"),
        as_double(F.sum("revenue")).alias("monthly_revenue"),
    )


def monthly_revenue_between(
    spark: SparkSession, source: str | Tables, first_year: int = 2017, last_year: int = 2018
) -> DataFrame:
    """Revenue per month for purchases in [first_year, last_year]."""
    t = as_tables(spark, source)
    o = valid_orders(t, years=(first_year, last_year))
    lines = priced_lines(t).join(o, "order_id", "inner")
    return (
        lines.withColumn("month", month_key("purchase_ts"))
        .groupBy("month")
        .agg(as_double(F.sum("revenue")).alias("revenue"))
    )


def monthly_revenue_2017_2018(spark: SparkSession, source: str | Tables) -> DataFrame:
    return monthly_revenue_between(spark, source, 2017, 2018)


def top_sellers(spark: SparkSession, source: str | Tables, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the most revenue from valid orders."""
    t = as_tables(spark, source)
    # reduced to a row per seller before the join, so a seller with very many lines is no hot key
    summary = sales_lines(t).groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("revenue").alias("_rev_exact"),
        mean_half_up(F.sum("price_c"), F.count("price_c")).alias("avg_price_per_item"),
    )
    return (
        summary.join(t.sellers, "seller_id", "inner")
        .orderBy(F.col("_rev_exact").desc_nulls_last(), F.col("seller_id").asc())
        .limit(k)
        .select(
            "seller_id",
            "seller_state",
            "seller_city",
            "total_orders",
            as_double(F.col("_rev_exact")).alias("total_revenue"),
            "avg_price_per_item",
        )
    )


def _month_revenue(t: Tables) -> DataFrame:
    """Exact revenue per purchase month (one row per month)."""
    return (
        _monthly_sales(t)
        .groupBy(F.col("order_month").alias("month"))
        .agg(F.sum("revenue").alias("rev"))
    )


def monthly_running_revenue(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Monthly revenue and its running total over months.

    The window runs over the per-month table, whose size is the number of
    months rather than the number of rows.
    """
    t = as_tables(spark, source)
    months = _month_revenue(t)
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.select(
        "month",
        as_double(F.col("rev")).alias("monthly_revenue"),
        as_double(F.sum("rev").over(upto)).alias("running_total_revenue"),
    )


def moving_average_growth_trend(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Monthly revenue, its three-month moving average and a Growing/Declining flag."""
    t = as_tables(spark, source)
    months = _month_revenue(t)
    last3 = Window.orderBy("month").rowsBetween(-2, 0)
    by_month = Window.orderBy("month")
    avg3 = mean_half_up(F.sum("rev").over(last3), F.count("rev").over(last3))
    out = months.select("month", as_double(F.col("rev")).alias("revenue"), avg3.alias("revenue_3mo_avg"))
    out = out.withColumn("prev_3mo_avg", F.lag("revenue_3mo_avg").over(by_month))
    trend = F.when(F.col("revenue_3mo_avg") > F.col("prev_3mo_avg"), "Growing").otherwise("Declining")
    return out.withColumn("growth_trend", trend)


def latest_months_trend(spark: SparkSession, source: str | Tables, months: int = 12) -> DataFrame:
    """The latest months with sales: orders, revenue, running total, three-month average and trend.

    Totals, averages and trends also rest on the months before the first one shown.
    """
    t = as_tables(spark, source)
    trend = moving_average_growth_trend(spark, t).select(F.col("month").alias("order_month"), "revenue_3mo_avg", "growth_trend")
    running = monthly_running_revenue(spark, t).select(F.col("month").alias("order_month"), "running_total_revenue")
    found = monthly_revenue_trend(spark, t).join(running, "order_month").join(trend, "order_month")
    columns = ["order_month", "total_orders", "monthly_revenue", "running_total_revenue", "revenue_3mo_avg", "growth_trend"]
    return found.orderBy(F.desc("order_month")).limit(months).select(columns)
