"""Data-quality reports on the raw purchases and approximate measures.

Profiles are single aggregates over the whole table (no sampling) reshaped
into long (kind, item, value, text) rows with ``inline``, so adding a column
to a profile adds an aggregate expression, not another pass over the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.times import TIME_FORMAT, month_key, parse_time
from marketlens.plans.common import orders, valid_orders, with_buyer
from marketlens.plans.dashboard import sales_rows
from marketlens.sources.outputs import publish
from marketlens.sources.schemas import PURCHASE_TIME_COLUMNS, PURCHASES
from marketlens.sources.tables import Tables, as_tables

QUARANTINE = "purchases_unreadable_times"


def orders_profile(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Null count per purchases column, row count per stored status, and the
    first and last readable purchase time."""
    t = as_tables(spark, source)
    o = orders(t)
    cols = [f.name for f in PURCHASES.fields]
    one = o.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
        F.date_format(F.min("purchase_ts"), TIME_FORMAT).alias("_first"),
        F.date_format(F.max("purchase_ts"), TIME_FORMAT).alias("_last"),
    )
    none_text = F.lit(None).cast("string")
    nulls_and_range = one.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit("nulls").alias("kind"), F.lit(c).alias("item"), F.col(c).cast("bigint").alias("value"), none_text.alias("text"))
                    for c in cols
                ],
                F.struct(F.lit("range").alias("kind"), F.lit("first_purchase").alias("item"), F.lit(None).cast("bigint").alias("value"), F.col("_first").alias("text")),
                F.struct(F.lit("range").alias("kind"), F.lit("last_purchase").alias("item"), F.lit(None).cast("bigint").alias("value"), F.col("_last").alias("text")),
            )
        )
    )
    status = (
        o.where(F.col("order_status").isNotNull())
        .groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("value"))
        .select(F.lit("status").alias("kind"), F.col("order_status").alias("item"), "value", none_text.alias("text"))
    )
    return nulls_and_range.unionByName(status)


def _unreadable(c: str) -> F.Column:
    return F.col(c).isNotNull() & parse_time(c).isNull()


def timestamp_quality(t: Tables) -> DataFrame:
    """Per time column of purchases: rows, nulls, unreadable and readable values."""
    o = t.purchases
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in PURCHASE_TIME_COLUMNS:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__n"), F.count_if(_unreadable(c)).alias(f"{c}__u")]
    one = o.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("_rows").alias("rows"),
            F.col(f"{c}__n").alias("nulls"),
            F.col(f"{c}__u").alias("unreadable"),
            (F.col("_rows") - F.col(f"{c}__n") - F.col(f"{c}__u")).alias("readable"),
        )
        for c in PURCHASE_TIME_COLUMNS
    ]
    return one.select(F.inline(F.array(*rows)))


def quarantined_purchases(t: Tables) -> DataFrame:
    """Purchases with at least one unreadable time text, with the names of those columns."""
    bad = F.array_compact(F.array(*[F.when(_unreadable(c), F.lit(c)) for c in PURCHASE_TIME_COLUMNS]))
    return t.purchases.withColumn("unreadable_columns", bad).where(F.size("unreadable_columns") > 0)


def timestamp_quality_report(spark: SparkSession, source: str | Tables, root: str | None = None) -> DataFrame:
    """Count null, unreadable and readable values per time column and write the
    rows holding an unreadable time to the quarantine table."""
    from marketlens.plans.pipeline import outputs_of

    t = as_tables(spark, source)
    publish(quarantined_purchases(t), outputs_of(spark, t, root), QUARANTINE)
    return timestamp_quality(t)


def approx_monthly_unique_customers(spark: SparkSession, source: str | Tables, rsd: float = 0.005) -> DataFrame:
    """Distinct customers per purchase month estimated with HyperLogLog++.

    Each task keeps a fixed-size sketch per month and only sketches are
    shuffled, so the memory per month does not grow with its customers.
    ``rsd`` is the target relative standard deviation.
    """
    t = as_tables(spark, source)
    o = with_buyer(valid_orders(t, timed=True), t)
    return o.groupBy(month_key("purchase_ts").alias("order_month")).agg(
        F.approx_count_distinct("customer_unique_id", rsd).alias("customers_estimate")
    )


def approx_delivery_quantiles(spark: SparkSession, source, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile of delivery days in (0, 60) from a quantile sketch.

    ``percentile_approx`` merges fixed-size summaries; with ``accuracy`` A the
    rank error is at most n/A, inside the 1% rank tolerance for A >= 100.
    """
    flat = sales_rows(spark, source)
    d = F.col("delivery_days")
    vals = flat.where(d.isNotNull() & (d > 0) & (d < 60))
    return vals.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(d, 0.5, accuracy).cast("bigint").alias("median_estimate"),
        F.percentile_approx(d, 0.95, accuracy).cast("bigint").alias("p95_estimate"),
    )


# Child table and column, parent table and column.
RELATIONS = [
    ("purchases", "customer_id", "buyers", "customer_id"),
    ("order_lines", "order_id", "purchases", "order_id"),
    ("payments", "order_id", "purchases", "order_id"),
    ("reviews", "order_id", "purchases", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("order_lines", "seller_id", "sellers", "seller_id"),
    ("products", "product_category_name", "category_names", "product_category_name"),
    ("buyers", "customer_zip_code", "geolocation", "zip_code_prefix"),
    ("sellers", "seller_zip_code", "geolocation", "zip_code_prefix"),
]


def relation_counts(t: Tables, child: str, column: str, parent: str, parent_column: str) -> DataFrame:
    """One row for a key relation. Both sides are reduced to a row per key before they meet."""
    children = t.clean(child).groupBy(F.col(column).alias("key")).agg(F.count("*").alias("n"))
    parents = t.raw(parent).select(F.col(parent_column).alias("key")).dropna().distinct().withColumn("known", F.lit(True))
    orphan = F.col("key").isNotNull() & F.col("known").isNull()
    total = lambda n: F.coalesce(F.sum(n), F.lit(0))
    return children.join(parents, "key", "full").agg(
        F.lit(child).alias("child_table"),
        F.lit(column).alias("child_column"),
        F.lit(parent).alias("parent_table"),
        total("n").alias("row_count"),
        total(F.when(F.col("key").isNull(), F.col("n"))).alias("null_rows"),
        total(F.when(orphan, F.col("n"))).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_values"),
        F.count_if(F.col("n").isNull()).alias("unused_parents"),
    )


def orphans(t: Tables, child: str, column: str, parent: str, parent_column: str) -> DataFrame:
    """Rows of ``child`` whose key no row of ``parent`` has; null keys are not orphans."""
    parents = t.raw(parent).select(F.col(parent_column).alias(column))
    rows = t.raw(child).where(F.col(column).isNotNull()).join(parents, column, "left_anti").select(t.raw(child).columns)
    return t.without_copies(child, rows)  # the few rows left, not the whole table


def foreign_key_report(spark: SparkSession, source: str | Tables, root: str | None = None) -> DataFrame:
    """Count the rows without a match in every key relation between the raw tables, and write
    them to the quarantine tables ``orphans/<child table>_<column>``."""
    from marketlens.plans.pipeline import outputs_of

    t = as_tables(spark, source)
    for relation in RELATIONS:
        publish(orphans(t, *relation), outputs_of(spark, t, root), f"orphans/{relation[0]}_{relation[1]}")
    return reduce(DataFrame.union, (relation_counts(t, *relation) for relation in RELATIONS))


__all__ = [
    "approx_delivery_quantiles",
    "approx_monthly_unique_customers",
    "foreign_key_report",
    "orders_profile",
    "quarantined_purchases",
    "timestamp_quality",
    "timestamp_quality_report",
]
