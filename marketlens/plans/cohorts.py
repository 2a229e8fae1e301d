"""Cohort retention.

A customer's cohort is the month of their first counted purchase (valid,
with a purchase time, with a buyer row).  Activity is first reduced to one
row per (customer, month) — at most a few dozen rows per customer however
many orders they place — and only then combined with the cohort, so the
heaviest buyer never dominates a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.money import as_double, half_up, pct_half_up
from marketlens.functions.times import month_index
from marketlens.operators.joins import attach_row
from marketlens.operators.stored import stored
from marketlens.plans.common import is_valid, priced_lines, valid_orders, with_buyer, with_purchase_time
from marketlens.sources.tables import PackedTables, Tables, as_tables, packed, unpacked

PERIODS = list(range(13))
BEST_LABEL = "Best 3 cohorts"
WORST_LABEL = "Worst 3 cohorts"


def active_months(t: Tables) -> DataFrame:
    """Distinct (customer_unique_id, month index) of counted orders, with packed ids."""
    t = packed(t)
    months = counted_purchases(t).select("customer_id", month_index("purchase_ts").alias("_m"))
    return with_buyer(months, t).select("customer_unique_id", "_m").distinct()


def counted_purchases(t: Tables) -> DataFrame:
    """Valid purchases with a time. Copies are left in, as they don't change in which months a customer bought."""
    return with_purchase_time(t.raw("purchases").where(is_valid())).where(F.col("purchase_ts").isNotNull())


def month_text(idx) -> F.Column:
    # idx = year*12 + month, month in 1..12
    year = F.floor((idx - 1) / 12)
    month = idx - year * 12
    return F.format_string("%04d-%02d", year.cast("int"), month.cast("int"))


def customer_cohorts(t: Tables, active: DataFrame | None = None) -> DataFrame:
    """customer_unique_id -> cohort_month ('yyyy-MM' of the first counted purchase). From packed tables, ids stay packed.

    ``active`` gives the ``active_months`` when the caller has them.
    """
    as_texts = (lambda df: df) if isinstance(t, PackedTables) else unpacked
    if active is None:
        t = packed(t)
        active = with_buyer(counted_purchases(t).groupBy("customer_id").agg(F.min(month_index("purchase_ts")).alias("_m")), t)
    first = active.groupBy("customer_unique_id").agg(F.min("_m").alias("_c"))
    return as_texts(first.select("customer_unique_id", month_text(F.col("_c")).alias("cohort_month")))


def _period_counts(t: Tables, active: DataFrame | None = None) -> DataFrame:
    active = active_months(t) if active is None else active
    first = F.min("_m").over(Window.partitionBy("customer_unique_id"))
    known = active.where(F.col("customer_unique_id").isNotNull()).withColumn("_c", first)
    return known.groupBy("_c", (F.col("_m") - F.col("_c")).alias("period_number")).agg(
        F.count(F.lit(1)).alias("customers")
    ).select(
        month_text(F.col("_c")).alias("cohort_month"),
        F.col("period_number").cast("int").alias("period_number"),
        "customers",
    )


def cohort_period_counts(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Distinct customers per cohort month and months since the first purchase."""
    return _period_counts(as_tables(spark, source))


def _with_sizes(counts: DataFrame) -> DataFrame:
    size = F.max(F.when(F.col("period_number") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).where(F.col("cohort_size").isNotNull())


def cohort_retention(
    spark: SparkSession,
    source: str | Tables,
    min_cohort: str = "2017-01",
    max_period: int = 12,
    active: DataFrame | None = None,
) -> DataFrame:
    """Retention % per cohort (from ``min_cohort``) and period (up to ``max_period``)."""
    t = as_tables(spark, source)
    counts = _period_counts(t, active).where(
        (F.col("cohort_month") >= min_cohort) & (F.col("period_number") <= max_period)
    )
    rates = _with_sizes(counts)
    return rates.select(
        "cohort_month",
        "cohort_size",
        "period_number",
        F.col("customers").alias("returning_customers"),
        pct_half_up(F.col("customers"), F.col("cohort_size"), 2).alias("retention_rate_pct"),
    )


def cohort_retention_rates(spark: SparkSession, source: str | Tables) -> DataFrame:
    return cohort_retention(spark, source, "2017-01", 12)


def avg_retention_rounded(
    spark: SparkSession, source: str | Tables, min_cohort: str = "2017-01", active: DataFrame | None = None
) -> DataFrame:
    """Mean of the rounded 1-, 3- and 6-month retention rates; null where absent.

    ``active`` gives the ``active_months`` when the caller has them."""
    rates = cohort_retention(spark, source, min_cohort, 12, active)
    p = F.col("period_number")
    r = F.col("retention_rate_pct")
    return rates.agg(
        *[half_up(F.avg(F.when(p == k, r)), 2).alias(f"avg_{k}mo_retention") for k in (1, 3, 6)]
    )


def _unrounded_rates(t: Tables) -> DataFrame:
    rates = _with_sizes(_period_counts(t))
    return rates.withColumn("rate", F.col("customers") * 100.0 / F.col("cohort_size"))


def avg_retention(spark: SparkSession, source: str | Tables, min_cohort: str = "2017-01") -> DataFrame:
    """Mean unrounded 1-, 3- and 6-month retention over cohorts that reach that
    period, then rounded; 0.0 where no cohort reaches it."""
    t = as_tables(spark, source)
    rates = _unrounded_rates(t).where(F.col("cohort_month") >= min_cohort)
    p = F.col("period_number")
    return rates.agg(
        *[
            F.coalesce(half_up(F.avg(F.when(p == k, F.col("rate"))), 2), F.lit(0.0)).alias(f"m{k}")
            for k in (1, 3, 6)
        ]
    )


def _wide(long: DataFrame, value: str, dtype: str) -> DataFrame:
    # Pivot with an explicit value list: no extra job to discover the periods.
    wide = long.groupBy("cohort_month").pivot("period_number", PERIODS).agg(F.first(value))
    return wide.select("cohort_month", *[F.col(str(k)).cast(dtype).alias(f"p{k}") for k in PERIODS])


def cohort_count_matrix(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Cohort x period matrix of customer counts, periods 0..12."""
    t = as_tables(spark, source)
    return _wide(_period_counts(t).where(F.col("period_number") <= 12), "customers", "bigint")


def cohort_rate_matrix(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Cohort x period matrix of unrounded retention %, periods 0..12."""
    t = as_tables(spark, source)
    return _wide(_unrounded_rates(t).where(F.col("period_number") <= 12), "rate", "double")


def best_worst_cohort_curves(
    spark: SparkSession, source: str | Tables, min_cohort: str = "2017-01", pick: int = 3, last_period: int = 9
) -> DataFrame:
    """Retention curves (periods 0..last_period) of the ``pick`` cohorts with the
    highest and the ``pick`` with the lowest unrounded 3-month retention."""
    t = as_tables(spark, source)
    rates = _unrounded_rates(t).where(F.col("cohort_month") >= min_cohort)
    at3 = rates.where(F.col("period_number") == 3).select("cohort_month", F.col("rate").alias("_r3"))
    best = at3.orderBy(F.col("_r3").desc(), F.col("cohort_month").asc()).limit(pick).withColumn("label", F.lit(BEST_LABEL))
    worst = at3.orderBy(F.col("_r3").asc(), F.col("cohort_month").asc()).limit(pick).withColumn("label", F.lit(WORST_LABEL))
    chosen = best.unionByName(worst).select("cohort_month", "label")
    curves = rates.where(F.col("period_number") <= last_period).join(chosen, "cohort_month", "inner")
    return curves.select("cohort_month", "period_number", "rate", "label")


def cohort_lifetime_value(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Revenue per cohort and month since the first purchase, and what a customer has spent on average by then.

    Every cohort has a row for each month up to the latest one with an order, also where nobody bought.
    """
    t = as_tables(spark, source)
    paid = priced_lines(t).groupBy("order_id").agg(F.sum("revenue").alias("revenue"))
    bought = with_buyer(valid_orders(t, timed=True), t).join(paid, "order_id", "left")
    monthly = stored(bought.groupBy("customer_unique_id", month_index("purchase_ts").alias("month")).agg(F.sum("revenue").alias("revenue")))
    first = monthly.groupBy("customer_unique_id").agg(F.min("month").alias("cohort"))
    per = stored(monthly.join(first, "customer_unique_id").groupBy("cohort", (F.col("month") - F.col("cohort")).alias("period")).agg(F.sum("revenue").alias("revenue"), F.count("*").alias("customers")))
    # from here on there is a row for each cohort and month
    last = per.agg(F.max(F.col("cohort") + F.col("period")).alias("last"))
    cohorts = attach_row(per.where("period = 0").select("cohort", F.col("customers").alias("cohort_size")), last)
    grid = cohorts.select("cohort", "cohort_size", F.explode(F.sequence(F.lit(0), F.col("last") - F.col("cohort"))).alias("period"))
    filled = grid.join(per.drop("customers"), ["cohort", "period"], "left").withColumn("revenue", F.coalesce("revenue", F.lit(0)))
    so_far = F.sum("revenue").over(Window.partitionBy("cohort").orderBy("period"))
    return filled.select(
        month_text(F.col("cohort")).alias("cohort_month"),
        F.col("period").alias("period_number"),
        "cohort_size",
        as_double(F.col("revenue")).alias("revenue"),
        (so_far.cast("double") / F.col("cohort_size")).alias("value_per_customer"),
    )
