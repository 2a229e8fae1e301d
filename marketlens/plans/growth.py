"""Year-over-year growth: category revenue and new customers per state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.money import as_double, pct_half_up
from marketlens.plans.common import categories, sales_lines, valid_orders, with_buyer
from marketlens.sources.tables import Tables, as_tables


def category_growth(
    spark: SparkSession, source: str | Tables, first_year: int = 2017, second_year: int = 2018, top: int = 5
) -> DataFrame:
    """Category revenue in two years, growth, and a flag for the ``top`` largest.

    Columns are named after the years (``revenue_<year>``).
    """
    t = as_tables(spark, source)
    a, b = f"revenue_{first_year}", f"revenue_{second_year}"
    lines = (
        sales_lines(t, buyer=False, years=(first_year, second_year))
        .join(categories(t), "product_id", "inner")
        .where(F.col("category").isNotNull())
    )
    yr = F.year("purchase_ts")
    per = lines.groupBy("category").agg(
        F.coalesce(F.sum(F.when(yr == first_year, F.col("revenue"))), F.lit(0).cast("decimal(28,2)")).alias("_a"),
        F.coalesce(F.sum(F.when(yr == second_year, F.col("revenue"))), F.lit(0).cast("decimal(28,2)")).alias("_b"),
    )
    leaders = (
        per.orderBy((F.col("_a") + F.col("_b")).desc(), F.col("category").asc())
        .limit(top)
        .select("category", F.lit("Yes").alias("_top"))
    )
    both = per.where((F.col("_a") > 0) & (F.col("_b") > 0))
    return both.join(leaders, "category", "left").select(
        "category",
        as_double(F.col("_a")).alias(a),
        as_double(F.col("_b")).alias(b),
        as_double(F.col("_b") - F.col("_a")).alias("revenue_delta"),
        pct_half_up(F.col("_b") - F.col("_a"), F.col("_a"), 1).alias("yoy_growth_pct"),
        F.coalesce(F.col("_top"), F.lit("No")).alias("is_top5_high_value"),
    )


def category_yoy_growth(spark: SparkSession, source: str | Tables) -> DataFrame:
    return category_growth(spark, source, 2017, 2018)


def top5_category_avg_growth(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Mean year-over-year growth of the five largest categories."""
    rows = category_yoy_growth(spark, source)
    return rows.agg(
        F.avg(F.when(F.col("is_top5_high_value") == "Yes", F.col("yoy_growth_pct"))).alias("avg_growth")
    )


def state_new_customers(
    spark: SparkSession, source: str | Tables, first_year: int = 2017, second_year: int = 2018
) -> DataFrame:
    """New customers per buyer state in two years and their growth.

    A customer is new in a state in the year of their earliest valid purchase
    with that state, so one who moved counts once per state.
    """
    t = as_tables(spark, source)
    a, b = f"new_{first_year}", f"new_{second_year}"
    firsts = (
        with_buyer(valid_orders(t, timed=True), t)
        .groupBy("customer_unique_id", "customer_state")
        .agg(F.year(F.min("purchase_ts")).alias("_year"))
    )
    per = firsts.groupBy("customer_state").agg(
        F.count_if(F.col("_year") == first_year).alias(a),
        F.count_if(F.col("_year") == second_year).alias(b),
    )
    return per.where((F.col(a) > 0) & (F.col(b) > 0)).select(
        "customer_state",
        a,
        b,
        (F.col(b) - F.col(a)).alias("delta"),
        pct_half_up(F.col(b) - F.col(a), F.col(a), 1).alias("yoy_acquisition_growth_pct"),
    )


def state_new_customer_yoy(spark: SparkSession, source: str | Tables) -> DataFrame:
    return state_new_customers(spark, source, 2017, 2018)

