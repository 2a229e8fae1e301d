"""The denormalized reporting table: one row per order line.

Every line of a known order is kept (all statuses).  Order-level facts are
reduced to one row per order *before* they meet the lines (payment sum and
the type of the first payment, mean review score), so no join multiplies
lines.  Customer-level facts (segment, cohort) attach by the person id.

Each side is completed while its rows are still narrow: products and sellers meet
the lines, buyers and their facts meet the orders, and only then do the two meet.

Dimension joins are left to Spark: the category list is broadcast by its
size, and the product and seller joins rely on adaptive execution to
broadcast a small side or split a hot key (one product or seller can carry a
large share of all lines) instead of routing it to one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.ids import packed_id
from marketlens.functions.money import cents
from marketlens.functions.regions import flat_region
from marketlens.functions.times import days_floor, parse_time
from marketlens.plans.cohorts import customer_cohorts
from marketlens.plans.common import review_scores
from marketlens.plans.rfm import rfm_segments
from marketlens.sources.schemas import FLAT_COLUMNS, FLAT_EXPORT
from marketlens.sources.tables import PackedTables, Tables, as_tables, packed, unpacked

UNSCORED = "Unscored"
UNKNOWN_COHORT = "Unknown"
UNKNOWN_CATEGORY = "unknown"


def order_payments(t: Tables) -> DataFrame:
    """order_id -> payment sum, and type and installments of the lowest sequence."""
    first = F.struct("payment_sequential", "payment_type", "payment_installments")
    return (
        t.payments.groupBy("order_id")
        .agg(F.sum(cents("payment_value")).alias("_pay"), F.min(first).alias("_first"))
        .select(
            "order_id",
            F.col("_first.payment_type").alias("payment_type"),
            F.col("_first.payment_installments").alias("payment_installments"),
            F.col("_pay").cast("double").alias("payment_value"),
        )
    )


def order_reviews(t: Tables) -> DataFrame:
    """order_id -> mean review score over the order's distinct reviews."""
    return review_scores(t).groupBy("order_id").agg(F.avg("review_score").alias("review_score"))


def flat_lines(t: Tables, numbered: bool = False, facts: Iterable[DataFrame] = ()) -> DataFrame:
    """The reporting rows without segment and cohort (28 minus 3 columns). From packed tables, ids stay packed.

    ``numbered`` adds ``order_item_id``, which with ``order_id`` identifies a line. ``facts`` are tables with
    a row per ``customer_unique_id``, whose other columns are added.
    """
    as_texts = (lambda df: df) if isinstance(t, PackedTables) else unpacked
    t = packed(t)
    facts = list(facts)
    key = ["order_id", "order_item_id"] if numbered else ["order_id"]
    o = t.without_copies(
        "purchases",
        t.raw("purchases").select(
            "order_id",
            "customer_id",
            "order_status",
            parse_time("order_purchase_timestamp").alias("order_date"),
            parse_time("order_delivered_customer_date").alias("_delivered"),
        ),
    )
    buyers = t.buyers.select("customer_id", "customer_unique_id", "customer_state", "customer_city")
    products = t.products.join(t.category_names, "product_category_name", "left").select(
        "product_id",
        F.coalesce("product_category_name_english", "product_category_name", F.lit(UNKNOWN_CATEGORY)).alias(
            "product_category_english"
        ),
        "product_weight_g",
    )
    sellers = t.sellers.select("seller_id", "seller_state")
    bought = o.join(buyers, "customer_id", "left")
    for fact in facts:
        bought = bought.join(packed_like(bought, fact), "customer_unique_id", "left")
    rows = (
        t.lines.select(*key, "product_id", "seller_id", "price", "freight_value")
        .join(products, "product_id", "left")
        .join(sellers, "seller_id", "left")
        # the joins by order all use one partitioning of the lines
        .join(bought, "order_id", "inner")
        .join(order_payments(t), "order_id", "left")
        .join(order_reviews(t), "order_id", "left")
    )
    d = F.col("order_date")
    return as_texts(rows).select(
        *key,
        "order_date",
        F.year(d).alias("order_year"),
        F.month(d).alias("order_month"),
        F.quarter(d).alias("order_quarter"),
        F.date_format(d, "yyyy-MM").alias("order_month_label"),
        "order_status",
        "customer_id",
        "customer_unique_id",
        "customer_state",
        "customer_city",
        flat_region("customer_state").alias("customer_region"),
        "product_id",
        F.coalesce("product_category_english", F.lit(UNKNOWN_CATEGORY)).alias("product_category_english"),
        (F.coalesce(F.col("product_weight_g"), F.lit(0.0)) / 1000.0).alias("product_weight_kg"),
        "seller_id",
        "seller_state",
        "price",
        "freight_value",
        (cents("price") + cents("freight_value")).cast("double").alias("total_item_value"),
        "payment_type",
        "payment_installments",
        "payment_value",
        F.col("review_score").cast("double").alias("review_score"),
        days_floor("order_date", "_delivered").alias("delivery_days"),
        *(name for fact in facts for name in fact.columns if name != "customer_unique_id"),
    )


def packed_like(df: DataFrame, fact: DataFrame) -> DataFrame:
    """``fact`` with customers' ids in the form that ``df`` holds them in."""
    kind = lambda rows: dict(rows.dtypes)["customer_unique_id"]
    return fact.withColumn("customer_unique_id", packed_id("customer_unique_id")) if (kind(df), kind(fact)) == ("binary", "string") else fact


def customer_facts(spark: SparkSession, t: Tables) -> tuple[DataFrame, DataFrame]:
    """Segment and high-value flag, and cohort month, of each customer."""
    return rfm_segments(spark, t), customer_cohorts(t)


def lines_with_facts(t: Tables, segments: DataFrame, cohorts: DataFrame) -> DataFrame:
    """The 28-column reporting table with the facts of a segment and a cohort table, computed
    just now or saved by an earlier run; customers missing there get defaults."""
    seg = segments.select("customer_unique_id", "rfm_segment", F.col("is_high_value").alias("is_high_value_customer"))
    rows = flat_lines(t, facts=[seg, cohort_facts(cohorts)]).withColumns(
        {
            "customer_cohort_month": known_cohort(),
            "rfm_segment": F.coalesce("rfm_segment", F.lit(UNSCORED)),
            "is_high_value_customer": F.coalesce("is_high_value_customer", F.lit(0)).cast("int"),
        }
    )
    return typed(rows)


def cohort_lines(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Reporting rows with the customer's cohort month but without segment, which then isn't computed."""
    t = as_tables(spark, source)
    rows = flat_lines(t, facts=[cohort_facts(customer_cohorts(t))])
    return typed(rows.withColumn("customer_cohort_month", known_cohort()))


def cohort_facts(cohorts: DataFrame) -> DataFrame:
    return cohorts.select("customer_unique_id", F.col("cohort_month").alias("customer_cohort_month"))


def known_cohort() -> Column:
    return F.coalesce("customer_cohort_month", F.lit(UNKNOWN_COHORT))


def typed(rows: DataFrame) -> DataFrame:
    """Those reporting columns that ``rows`` has, in order and with their declared types; packed ids stay as they are."""
    kinds = dict(rows.dtypes)
    return rows.select(*[F.col(f.name) if kinds[f.name] == "binary" else F.col(f.name).cast(f.dataType) for f in FLAT_EXPORT.fields if f.name in kinds])


def flat_table(spark: SparkSession, source: str | Tables) -> DataFrame:
    """The 28-column reporting table: lines with segment, high-value flag and cohort."""
    t = as_tables(spark, source)
    return lines_with_facts(t, *customer_facts(spark, t))


__all__ = ["FLAT_COLUMNS", "flat_lines", "flat_table", "order_payments", "order_reviews"]
