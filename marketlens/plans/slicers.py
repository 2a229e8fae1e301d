"""The dashboard's measures for any choice of its slicers, answered from one small stored table.

The reporting rows are added up once for each combination of slicer values. Revenue, items and means add up
from there for any selection, but distinct orders and customers don't: an order can have lines of two categories.
An id that occurs in one combination only, as nearly all do, is counted there; the few others are kept by
name next to the sums, one row for each of their combinations, and are counted when the question is asked.
So all counts are exact, and a selection never reads an order line.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.ids import packed_id, unpacked_id
from marketlens.functions.money import as_double, cents
from marketlens.operators.stored import stored
from marketlens.plans.dashboard import ON_TIME_DAYS, flat_rows
from marketlens.plans.pipeline import outputs_of
from marketlens.sources.outputs import publish, read_current
from marketlens.sources.tables import Tables, as_tables, packed

SLICERS = ["order_year", "customer_region", "customer_state", "rfm_segment", "order_status", "product_category_english"]
CUBE_SLICERS = SLICERS[:5]
VALUE_SLICERS = [*SLICERS, "customer_cohort_month"]
IDS = ["order_id", "customer_id"]
MEASURED = ["total_item_value", "price", "review_score", "delivery_days"]
NO_ID = b"none"  # shorter than any packed id

PARTS = "slicer_parts"
CUBE = "slicer_selection_cube"


def line_sums() -> list[Column]:
    """What the measures need of the reporting rows, apart from distinct ids."""
    summed = {"revenue": cents("total_item_value"), "price": cents("price"), "review": F.col("review_score"), "days": F.col("delivery_days")}
    sums = [f(value).alias(f"{name}_{f.__name__}") for name, value in summed.items() for f in (F.sum, F.count)]
    return [*sums, F.count_if(F.coalesce("delivery_days", F.lit(0)) <= ON_TIME_DAYS).alias("on_time"), F.count("*").alias("items")]


def slicer_parts(flat: DataFrame) -> DataFrame:
    """Partial sums for each combination of slicer values, and the ids that occur in several combinations.

    ``flat`` may hold ids as texts or packed. Rows joined by packed order ids lie together by order already, so that
    orders are counted without moving them. A missing customer id counts as one customer, as on the dashboard.
    """
    same_order = Window.partitionBy("order_id")
    combination = F.struct(*SLICERS)
    texts = {kind: packed_id(kind) for kind in IDS if dict(flat.dtypes)[kind] == "string"}
    lines = flat.withColumns(texts).select(
        *IDS,
        *SLICERS,
        *MEASURED,
        (F.row_number().over(same_order.orderBy("order_id")) == 1).alias("first_line"),
        (F.min(combination).over(same_order) == F.max(combination).over(same_order)).alias("order_alone"),
    )
    lines = stored(lines)
    parts = lines.groupBy(*SLICERS).agg(*line_sums(), F.count_if(F.col("first_line") & F.col("order_alone")).alias("order_id_alone"))
    text = lambda name: F.when(F.coalesce(name, F.lit(NO_ID)) == NO_ID, "none").otherwise(F.concat(F.lit("="), unpacked_id(name)))
    orders = lines.where("NOT order_alone").select(*SLICERS, text("order_id").alias("order_id_shared")).distinct()
    customers = stored(with_combinations(lines.select(F.col("customer_id").alias("id"), *SLICERS).distinct()))
    return parts.unionByName(orders, allowMissingColumns=True).unionByName(id_parts(customers, "customer_id", SLICERS, text("id")), allowMissingColumns=True)


def with_combinations(held: DataFrame) -> DataFrame:
    """``held``, which has a row for each combination that an ``id`` occurs in, with their number."""
    return held.withColumn("combinations", F.count("*").over(Window.partitionBy("id")))


def id_parts(held: DataFrame, kind: str, slicers: list[str], text: Column) -> DataFrame:
    """For each combination, how many ids occur nowhere else, and the names ``text`` of its other ids."""
    alone = held.where("combinations = 1").groupBy(*slicers).agg(F.count("*").alias(f"{kind}_alone"))
    shared = held.where("combinations > 1").select(*slicers, text.alias(f"{kind}_shared"))
    return alone.unionByName(shared, allowMissingColumns=True)


def parts_by(parts: DataFrame, slicers: list[str]) -> DataFrame:
    """``slicer_parts`` added up for some of the slicers.

    Most orders in several combinations have lines of several categories. Without the category they occur in one
    combination, where they are counted, so few ids are left to be named.
    """
    names = {kind: f"{kind}_shared" for kind in IDS}
    sums = [name for name in parts.columns if name not in (*SLICERS, *names.values())]
    added = parts.groupBy(*slicers).agg(*(F.sum(name).alias(name) for name in sums))
    for kind, name in names.items():
        held = with_combinations(parts.where(F.col(name).isNotNull()).select(F.col(name).alias("id"), *slicers).distinct())
        added = added.unionByName(id_parts(held, kind, slicers, F.col("id")), allowMissingColumns=True)
    return added


def part_measures() -> list[Column]:
    """The dashboard's headline measures as aggregates over ``slicer_parts``."""
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    distinct = lambda kind: total(f"{kind}_alone") + F.count_distinct(f"{kind}_shared")
    mean = lambda name: (F.sum(f"{name}_sum").cast("double") / F.nullif(F.sum(f"{name}_count"), F.lit(0)))
    share = lambda part, whole: F.coalesce(part / F.nullif(whole, F.lit(0)), F.lit(0.0))
    revenue = as_double(F.sum("revenue_sum"))
    return [
        revenue.alias("total_revenue"),
        distinct("order_id").alias("total_orders"),
        distinct("customer_id").alias("total_customers"),
        F.when(distinct("order_id") > 0, revenue / distinct("order_id")).otherwise(F.lit(0.0)).alias("avg_order_value"),
        mean("review").alias("avg_review_score"),
        mean("days").alias("avg_delivery_days"),
        share(F.sum("on_time"), F.sum("items")).alias("on_time_delivery_pct"),
        mean("price").alias("avg_item_price"),
        total("items").alias("items_sold"),
    ]


def selected_measures(parts: DataFrame, selections: dict[str, Iterable]) -> DataFrame:
    """Headline measures of the rows whose slicer values are in the given sets, from stored ``slicer_parts``."""
    for slicer, chosen in selections.items():
        parts = parts.where(F.col(slicer).isin(list(chosen)))
    return parts.agg(*part_measures())


def selection_cube(parts: DataFrame, slicers: list[str]) -> DataFrame:
    """The measures of every selection that sets each slicer to one value or to all."""
    chosen = F.concat_ws(",", *(F.when(F.grouping(name) == 0, F.lit(name)) for name in slicers)).alias("chosen")
    return parts_by(parts, slicers).cube(*slicers).agg(chosen, *part_measures()).select("chosen", *slicers, *MEASURES).where("items_sold > 0 OR chosen = ''")


MEASURES = ["total_revenue", "total_orders", "total_customers", "avg_order_value", "avg_review_score", "avg_delivery_days", "on_time_delivery_pct", "avg_item_price", "items_sold"]


def slicer_selection_cube(spark: SparkSession, source: str | Tables, root: str | None = None) -> DataFrame:
    """Write the partial sums and, from them, the measures of every choice of the five main slicers."""
    base = outputs_of(spark, source, root)
    publish(slicer_parts(flat_rows(spark, packed(as_tables(spark, source)))), base, PARTS)
    publish(selection_cube(read_current(spark, base, PARTS), CUBE_SLICERS), base, CUBE)
    return read_current(spark, base, CUBE)


def slicer_values(spark: SparkSession, source) -> DataFrame:
    """The values that each slicer offers, with the rows and orders behind them.

    All of an order's lines share every slicer's value but the category, so orders are counted as rows.
    """
    category = "product_category_english"
    by_order = [name for name in VALUE_SLICERS if name != category]
    lines = stored(flat_rows(spark, source).groupBy("order_id", *VALUE_SLICERS).agg(F.count("*").alias("items")))
    value = lambda name: F.struct(F.lit(name).alias("slicer"), F.col(name).cast("string").alias("value"))
    orders = lines.groupBy("order_id", *by_order).agg(F.sum("items").alias("items")).select(F.inline(F.array(*map(value, by_order))), "items")
    categories = lines.select(F.inline(F.array(value(category))), "items")
    return orders.union(categories).groupBy("slicer", "value").agg(F.sum("items").alias("items_sold"), F.count("*").alias("orders"))
