"""Per-order and per-product analyses: best products per category, order
values against their state, and customers' order sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.money import as_double, mean_half_up, ratio_half_up
from marketlens.functions.times import days_round
from marketlens.operators.sequence import with_previous
from marketlens.plans.common import (
    categories,
    orders,
    priced_lines,
    sales_lines,
    with_buyer,
)
from marketlens.sources.tables import Tables, as_tables


def _product_revenue(t: Tables) -> DataFrame:
    # reduced to a row per product before the join, so a product with very many lines is no hot key
    per_product = sales_lines(t).groupBy("product_id").agg(
        F.sum("revenue").alias("_rev"),
        F.count_distinct("order_id").alias("orders_count"),
    )
    return per_product.join(categories(t), "product_id", "inner")


def _top_products(products: DataFrame, k: int) -> DataFrame:
    # rank() <= k lets Spark keep only the top rows of each category before
    # the shuffle (partial window group limit), so a huge category is cut
    # down map-side.
    w = Window.partitionBy("category").orderBy(F.col("_rev").desc_nulls_last())
    ranked = products.withColumn("rank_in_category", F.rank().over(w))
    return ranked.where(F.col("rank_in_category") <= k).select(
        "category",
        "product_id",
        as_double(F.col("_rev")).alias("product_revenue"),
        "orders_count",
        F.col("rank_in_category").cast("int").alias("rank_in_category"),
    )


def top_products_per_category(spark: SparkSession, source: str | Tables, k: int = 5) -> DataFrame:
    """Best ``k`` products by revenue inside each category, ties sharing a rank."""
    t = as_tables(spark, source)
    return _top_products(_product_revenue(t), k)


def top_products_in_top_categories(
    spark: SparkSession, source: str | Tables, k: int = 5, top: int = 5
) -> DataFrame:
    """As ``top_products_per_category``, restricted to the ``top`` non-null
    categories with the largest price sum over lines of all orders."""
    t = as_tables(spark, source)
    price_sum = (
        priced_lines(t)
        .join(categories(t), "product_id", "inner")
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.sum("price_c").alias("_price"))
    )
    leaders = price_sum.orderBy(F.col("_price").desc(), F.col("category").asc()).limit(top).select("category")
    ranked = _top_products(_product_revenue(t), k)
    return ranked.join(leaders, "category", "left_semi")


def _order_values(t: Tables) -> DataFrame:
    return sales_lines(t).groupBy("order_id", "customer_unique_id", "customer_state").agg(
        F.sum("revenue").alias("_value")
    )


def order_value_vs_state_avg(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Each valid order's value against the mean order value of its buyer's state.

    The state means come from a grouped aggregate joined back (one row per
    state, broadcast by the adaptive planner when small) rather than a window
    partitioned by state, which would put a populous state in one task.
    """
    t = as_tables(spark, source)
    values = _order_values(t)
    states = values.groupBy(F.col("customer_state").alias("_state")).agg(
        F.sum("_value").alias("_state_sum"), F.count("_value").alias("_state_n")
    )
    joined = values.join(states, F.col("customer_state").eqNullSafe(F.col("_state")), "inner")
    diff_num = F.col("_value") * F.col("_state_n") - F.col("_state_sum")
    return joined.select(
        "order_id",
        "customer_unique_id",
        "customer_state",
        as_double(F.col("_value")).alias("order_value"),
        mean_half_up(F.col("_state_sum"), F.col("_state_n")).alias("state_avg_order_value"),
        ratio_half_up(diff_num, F.col("_state_n"), 2).alias("diff_from_state_avg"),
    )


def state_order_value_profile(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Average, smallest and largest order value and order count per buyer state."""
    t = as_tables(spark, source)
    return _order_values(t).groupBy("customer_state").agg(
        mean_half_up(F.sum("_value"), F.count("_value")).alias("state_avg_order_value"),
        as_double(F.min("_value")).alias("min_order_value"),
        as_double(F.max("_value")).alias("max_order_value"),
        F.count(F.lit(1)).alias("order_count"),
    )


def _timed_customer_orders(t: Tables) -> DataFrame:
    o = orders(t).where(F.col("purchase_ts").isNotNull())
    return with_buyer(o, t).select("customer_unique_id", "order_id", "purchase_ts")


def repeat_customer_first_last(spark: SparkSession, source: str | Tables) -> DataFrame:
    """First and last purchase time of customers with two or more orders, any status."""
    t = as_tables(spark, source)
    per = _timed_customer_orders(t).groupBy("customer_unique_id").agg(
        F.min("purchase_ts").alias("first_order_date"),
        F.max("purchase_ts").alias("last_order_date"),
        F.count_distinct("order_id").alias("total_orders"),
    )
    return per.where(F.col("total_orders") >= 2)


def days_between_orders(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Days between each customer's consecutive orders (any status), rounded half up."""
    t = as_tables(spark, source)
    seq = with_previous(
        _timed_customer_orders(t),
        group="customer_unique_id",
        order=["purchase_ts", "order_id"],
        carry=["purchase_ts"],
    )
    return seq.where(F.col("prev_purchase_ts").isNotNull()).select(
        "customer_unique_id",
        "order_id",
        F.col("purchase_ts").alias("order_date"),
        F.col("prev_purchase_ts").alias("prev_order_date"),
        days_round("prev_purchase_ts", "purchase_ts").alias("days_since_prev_order"),
    )
