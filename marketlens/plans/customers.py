"""High-value customers (top 20% by spend) and customers retained across years.

The spend threshold is the value at a nearest-rank position of all customers' spend, found by
counting (``operators/selection.py``) rather than by an ORDER BY ... OFFSET over a single partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.money import as_double, mean_half_up, pct_half_up
from marketlens.functions.times import year_range
from marketlens.operators.stored import stored
from marketlens.plans.common import categories, orders, priced_lines, sales_lines, valid_orders, with_buyer
from marketlens.plans.rfm import money_at_share
from marketlens.sources.tables import Tables, as_tables


def customer_spend(t: Tables) -> DataFrame:
    """customer_unique_id -> total_spent (exact, cents) over valid orders with lines."""
    return sales_lines(t).groupBy("customer_unique_id").agg(F.sum("revenue").alias("total_spent"))


def high_value_customers(spend: DataFrame, share: float = 0.8) -> tuple[DataFrame, Column]:
    """The rows of a stored ``customer_spend`` whose total_spent reaches the threshold, and the threshold.

    threshold = total_spent at 1-based position floor(share*n)+1 in ascending order; a customer
    without any priced line sorts first, and a missing threshold is reached by nobody.
    """
    cents = money_at_share(spend, "total_spent", "customer_unique_id", share)
    threshold = (F.lit(None if cents is None or cents < 0 else cents).cast("decimal(20,0)") / 100).cast("decimal(38,2)")
    return spend.where(F.col("total_spent") >= threshold), threshold


def high_value_preferred_category(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Top-20%-spend customers with the category they spent most on (ties kept).

    Category spend counts the customer's lines of all orders, any status.
    """
    t = as_tables(spark, source)
    hv, _ = high_value_customers(stored(customer_spend(t)))
    person_orders = with_buyer(orders(t).select("order_id", "customer_id"), t).select("order_id", "customer_unique_id")
    spend_lines = (
        priced_lines(t)
        .join(person_orders, "order_id", "inner")
        .join(hv.select("customer_unique_id", "total_spent"), "customer_unique_id", "left_semi")
        .join(categories(t), "product_id", "inner")
    )
    per_cat = spend_lines.groupBy("customer_unique_id", "category").agg(F.sum("revenue").alias("_spend"))
    # Rows per customer are at most the number of categories, so a window per
    # customer stays small even for the largest buyer.
    w = Window.partitionBy("customer_unique_id").orderBy(F.col("_spend").desc_nulls_last())
    top = per_cat.withColumn("category_rank", F.rank().over(w)).where(F.col("category_rank") == 1)
    return top.join(hv.select("customer_unique_id", "total_spent"), "customer_unique_id", "inner").select(
        "customer_unique_id",
        as_double(F.col("total_spent")).alias("total_spent"),
        F.col("category").alias("preferred_category"),
        as_double(F.col("_spend")).alias("category_spend"),
        F.col("category_rank").cast("int").alias("category_rank"),
    )


def high_value_summary(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Count, threshold, mean spend and revenue share of the top-20%-spend customers."""
    spend = stored(customer_spend(as_tables(spark, source)))
    _, threshold = high_value_customers(spend)
    high = F.col("total_spent") >= threshold
    agg = spend.agg(
        F.count_if(high).alias("high_value_customer_count"),
        F.sum(F.when(high, F.col("total_spent"))).alias("_hv"),
        F.sum("total_spent").alias("_all"),
    )
    return agg.select(
        "high_value_customer_count",
        as_double(threshold).alias("min_spend_threshold"),
        mean_half_up(F.col("_hv"), F.col("high_value_customer_count")).alias("avg_spend"),
        as_double(F.col("_hv")).alias("total_hv_revenue"),
        pct_half_up(F.col("_hv"), F.col("_all"), 2).alias("pct_of_total_revenue"),
    )


def retained_customers(
    spark: SparkSession, source: str | Tables, first_year: int = 2017, second_year: int = 2018
) -> DataFrame:
    """Customers with valid orders in both years, and their value over all valid orders."""
    t = as_tables(spark, source)
    timed = with_buyer(valid_orders(t, years=(min(first_year, second_year), max(first_year, second_year))), t)
    in_first = timed.where(year_range("purchase_ts", first_year, first_year)).select("customer_unique_id")
    in_second = timed.where(year_range("purchase_ts", second_year, second_year)).select("customer_unique_id")
    retained = in_first.intersect(in_second)
    spend = (
        sales_lines(t)
        .join(retained, "customer_unique_id", "left_semi")
        .groupBy("customer_unique_id")
        .agg(F.sum("revenue").alias("_spend"), F.count_distinct("order_id").alias("_orders"))
    )
    return spend.agg(
        F.count(F.lit(1)).alias("retained_customer_count"),
        mean_half_up(F.sum("_spend"), F.count("_spend")).alias("avg_lifetime_value"),
        mean_half_up(F.sum("_orders"), F.count("_orders")).alias("avg_orders_per_retained_customer"),
        as_double(F.sum("_spend")).alias("total_revenue_from_retained"),
    )


def retained_customers_two_years(spark: SparkSession, source: str | Tables) -> DataFrame:
    return retained_customers(spark, source, 2017, 2018)

