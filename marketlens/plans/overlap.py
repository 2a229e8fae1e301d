"""Customers that months or longer periods have in common.

The exact table groups customers by the months in which they bought, as very many share the same few months, and
pairs up months once for each such group. For questions about any two periods there are also stored sketches, one
a month: they merge and intersect, so an answer within about two percent reads a few small rows and no order.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.times import month_key
from marketlens.plans.common import valid_orders, with_buyer
from marketlens.plans.pipeline import outputs_of
from marketlens.sources.outputs import publish, read_current
from marketlens.sources.tables import Tables, as_tables

SKETCHES = "monthly_customer_sketches"
SKETCH_ENTRIES = 17  # as a power of two


def active_months(t: Tables) -> DataFrame:
    """``customer_unique_id`` and ``month`` ('yyyy-MM') of each counted order."""
    return with_buyer(valid_orders(t, timed=True), t).select("customer_unique_id", month_key("purchase_ts").alias("month"))


def customers_shared_by_months(spark: SparkSession, source: str | Tables) -> DataFrame:
    """For any two months: the customers active in each of them, and in both."""
    by_customer = active_months(as_tables(spark, source)).groupBy("customer_unique_id").agg(F.sort_array(F.collect_set("month")).alias("months"))
    alike = by_customer.groupBy("months").agg(F.count("*").alias("customers"))
    pairs = "flatten(transform(months, (a, i) -> transform(slice(months, i + 1, size(months)), b -> struct(a AS first_month, b AS second_month))))"
    shared = alike.select(F.inline(F.expr(pairs)), "customers").groupBy("first_month", "second_month").agg(F.sum("customers").alias("shared"))
    # a month paired with itself gives its own customers; months are few, so all their pairs fit into one row
    own = shared.where("first_month = second_month")
    every = own.agg(F.sort_array(F.collect_list("first_month")).alias("months")).select(F.inline(F.expr(pairs))).where("first_month < second_month")
    first = own.select("first_month", F.col("shared").alias("first_customers"))
    second = own.select("second_month", F.col("shared").alias("second_customers"))
    found = every.join(first, "first_month").join(second, "second_month").join(shared, ["first_month", "second_month"], "left")
    return found.select("first_month", "second_month", "first_customers", "second_customers", F.coalesce("shared", F.lit(0)).alias("shared_customers"))


def write_customer_sketches(spark: SparkSession, source: str | Tables, root: str | None = None) -> DataFrame:
    """Write a sketch of each month's customers and return them."""
    base = outputs_of(spark, source, root)
    months = active_months(as_tables(spark, source)).groupBy("month")
    publish(months.agg(F.theta_sketch_agg("customer_unique_id", SKETCH_ENTRIES).alias("sketch")), base, SKETCHES)
    return read_current(spark, base, SKETCHES)


def shared_customers(sketches: DataFrame, first: Iterable[str], second: Iterable[str]) -> DataFrame:
    """One row with the estimated ``first_customers``, ``second_customers`` and ``shared_customers`` of two sets of months."""
    union = lambda months: F.theta_union_agg(F.when(F.col("month").isin(list(months)), F.col("sketch")), SKETCH_ENTRIES)
    periods = sketches.agg(union(first).alias("a"), union(second).alias("b"))
    size = F.theta_sketch_estimate
    return periods.select(size("a").alias("first_customers"), size("b").alias("second_customers"), size(F.theta_intersection("a", "b")).alias("shared_customers"))
