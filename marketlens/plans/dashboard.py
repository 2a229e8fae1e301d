"""Dashboard measures over the flat reporting table (one row per order line).

Every function takes ``(spark, source)`` where ``source`` is a dataset folder,
a ``Tables`` or an already built frame of flat rows (for instance the export
read back with ``read_typed_export``), so a dashboard can compute all of its
measures from one materialized table.

Distinct counts per group run as Spark's two-level distinct aggregate: rows
are first reduced to one per (group, id) before the group key is shuffled, so
a state or category holding a third of all rows is pre-aggregated map-side.
Top-k lists use ``orderBy().limit()``, which Spark plans as a per-partition
top-k whose small partial results are merged in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.ids import packed_id
from marketlens.functions.labels import delivery_bucket, signed_percent
from marketlens.functions.money import as_double, cents, half_up, ratio_half_up
from marketlens.operators.joins import attach_row
from marketlens.operators.stored import stored
from marketlens.plans.flat import cohort_lines, flat_lines, flat_table, typed
from marketlens.sources.tables import Tables, as_tables

# The dashboard's date table covers these calendar years.
CALENDAR_FIRST_YEAR = 2016
CALENDAR_LAST_YEAR = 2018
# Deliveries within this many days count as on time (a missing time counts as 0).
ON_TIME_DAYS = 10
HISTOGRAM_BINS = 50
MAX_DELIVERY_DAYS = 60


def flat_rows(spark: SparkSession, source: "str | Tables | DataFrame") -> DataFrame:
    """The flat rows of ``source``: the frame itself, or the table built from a folder."""
    if isinstance(source, DataFrame):
        return source
    return flat_table(spark, source)


def sales_rows(spark: SparkSession, source: "str | Tables | DataFrame") -> DataFrame:
    """As ``flat_rows``, for measures that use neither segment, high-value flag nor cohort,
    which are then not computed."""
    if isinstance(source, DataFrame):
        return source
    return typed(flat_lines(as_tables(spark, source)))


def cohort_rows(spark: SparkSession, source: "str | Tables | DataFrame") -> DataFrame:
    """As ``flat_rows``, for measures that use the cohort but no segment, which then isn't computed."""
    return source if isinstance(source, DataFrame) else cohort_lines(spark, source)


def _revenue() -> Column:
    """Exact sum of total_item_value (decimal)."""
    return F.sum(cents("total_item_value"))


def _group_sales(flat: DataFrame, key: str) -> DataFrame:
    return flat.groupBy(key).agg(
        as_double(_revenue()).alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )


def executive_kpis(spark: SparkSession, source) -> DataFrame:
    """Revenue, orders, true mean order value, customers, categories, states,
    rows and the 2017 -> 2018 revenue growth of the flat table."""
    flat = sales_rows(spark, source).withColumns({name: packed_id(name) for name in ("order_id", "customer_id")})
    yr = F.col("order_year")
    totals = flat.agg(
        _revenue().alias("_all"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct(F.when(F.col("total_item_value").isNotNull(), F.col("order_id"))).alias("_priced_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
        # short lists of names
        F.size(F.collect_set("product_category_english")).cast("bigint").alias("product_categories"),
        F.size(F.collect_set("customer_state")).cast("bigint").alias("states_covered"),
        F.count(F.lit(1)).alias("export_rows"),
        F.sum(F.when(yr == 2017, cents("total_item_value"))).alias("_y17"),
        F.sum(F.when(yr == 2018, cents("total_item_value"))).alias("_y18"),
        F.count_if(yr == 2017).alias("_n17"),
        F.count_if(yr == 2018).alias("_n18"),
    )
    growth = F.when(
        (F.col("_n17") > 0) & (F.col("_n18") > 0),
        ratio_half_up((F.coalesce("_y18", F.lit(0)) - F.coalesce("_y17", F.lit(0))) * 100, F.col("_y17"), 1),
    )
    return totals.select(
        half_up(F.col("_all"), 2).alias("total_revenue"),
        "total_orders",
        # the mean of the orders' totals
        ratio_half_up(F.col("_all"), F.col("_priced_orders"), 2).alias("avg_order_value"),
        "total_customers",
        "product_categories",
        "states_covered",
        "export_rows",
        growth.alias("yoy_total_growth_pct"),
    )


# Columns whose null counts the quality profile reports, in report order.
PROFILED_COLUMNS = [
    "order_id",
    "order_date",
    "order_year",
    "customer_id",
    "customer_state",
    "customer_region",
    "product_category_english",
    "price",
    "total_item_value",
    "rfm_segment",
    "customer_cohort_month",
]


def flat_quality_profile(spark: SparkSession, source) -> DataFrame:
    """Null counts of key columns, row / order / customer counts and date range,
    as (item, value, text) rows computed in a single aggregate."""
    flat = flat_rows(spark, source)
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in PROFILED_COLUMNS]
    aggs += [
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.count_distinct("customer_unique_id").alias("distinct_customers"),
        F.date_format(F.min("order_date"), "yyyy-MM-dd HH:mm:ss").alias("first_order_date"),
        F.date_format(F.max("order_date"), "yyyy-MM-dd HH:mm:ss").alias("last_order_date"),
    ]
    one = flat.agg(*aggs)
    counts = PROFILED_COLUMNS + ["rows", "distinct_orders", "distinct_customers"]
    items = [
        F.struct(F.lit(c).alias("item"), F.col(c).cast("bigint").alias("value"), F.lit(None).cast("string").alias("text"))
        for c in counts
    ]
    items += [
        F.struct(F.lit(c).alias("item"), F.lit(None).cast("bigint").alias("value"), F.col(c).alias("text"))
        for c in ("first_order_date", "last_order_date")
    ]
    return one.select(F.inline(F.array(*items)))


def _delivery_values(flat: DataFrame) -> DataFrame:
    d = F.col("delivery_days")
    return flat.where(d.isNotNull() & (d > 0) & (d < MAX_DELIVERY_DAYS))


def delivery_distribution(spark: SparkSession, source) -> DataFrame:
    """Count, mean, interpolated median and 95th percentile of delivery days in (0, 60).

    There are at most 59 different values, so rows are first counted per value.
    """
    per_value = _delivery_values(sales_rows(spark, source)).groupBy("delivery_days").agg(F.count("*").alias("rows"))
    days, rows = F.col("delivery_days").cast("double"), F.col("rows")
    found = per_value.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("count"),
        (F.sum(days * rows) / F.sum("rows")).alias("mean"),
        F.percentile(days, F.array(F.lit(0.5), F.lit(0.95)), rows).alias("quantiles"),
    )
    return found.select("count", "mean", F.get("quantiles", F.lit(0)).alias("median"), F.get("quantiles", F.lit(1)).alias("p95"))


def delivery_histogram(spark: SparkSession, source, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins between the smallest and largest delivery time in (0, 60)."""
    flat = sales_rows(spark, source)
    vals = _delivery_values(flat).select(F.col("delivery_days").cast("double").alias("d"))
    bounds = vals.agg(F.min("d").alias("_lo"), F.max("d").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("d") - F.col("_lo")) / width), F.lit(bins - 1))
    )
    counted = attach_row(vals, bounds).groupBy(b.cast("int").alias("bin"), "_lo", "_hi").agg(
        F.count(F.lit(1)).alias("rows")
    )
    start = F.col("_lo") + F.col("bin") * width
    return counted.select("bin", start.alias("bin_start"), (start + width).alias("bin_end"), "rows")


def review_score_distribution(spark: SparkSession, source) -> DataFrame:
    """Flat rows per review score, with the mean score over all scored rows."""
    flat = sales_rows(spark, source)
    scored = flat.where(F.col("review_score").isNotNull())
    mean = scored.agg(F.avg("review_score").alias("mean_score"))
    per = scored.groupBy("review_score").agg(F.count(F.lit(1)).alias("rows"))
    return attach_row(per, mean).select("review_score", "rows", "mean_score")


def headline_measures(flat: DataFrame) -> DataFrame:
    """The dashboard's headline cards over ``flat``, unrounded, in one row."""
    total = _revenue()
    orders = F.count_distinct("order_id")
    d = F.coalesce(F.col("delivery_days"), F.lit(0))
    n = F.count(F.lit(1))
    one = flat.agg(
        as_double(total).alias("total_revenue"),
        orders.alias("total_orders"),
        (F.count_distinct("customer_id") + F.max(F.col("customer_id").isNull().cast("int"))).alias("_customers"),
        F.avg("review_score").alias("avg_review_score"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.count_if(d <= ON_TIME_DAYS).alias("_on_time"),
        F.avg("price").alias("avg_item_price"),
        n.alias("items_sold"),
    )
    return one.select(
        "total_revenue",
        "total_orders",
        F.coalesce(F.col("_customers"), F.lit(0)).cast("bigint").alias("total_customers"),
        F.when(F.col("total_orders") > 0, F.col("total_revenue") / F.col("total_orders"))
        .otherwise(F.lit(0.0))
        .alias("avg_order_value"),
        "avg_review_score",
        "avg_delivery_days",
        F.when(F.col("items_sold") > 0, F.col("_on_time") / F.col("items_sold"))
        .otherwise(F.lit(0.0))
        .alias("on_time_delivery_pct"),
        "avg_item_price",
        "items_sold",
    )


def dashboard_headline_measures(spark: SparkSession, source) -> DataFrame:
    return headline_measures(sales_rows(spark, source))


def selected_rows(
    spark: SparkSession,
    source,
    years: Iterable[int] | None = None,
    regions: Iterable[str] | None = None,
    states: Iterable[str] | None = None,
    segments: Iterable[str] | None = None,
    statuses: Iterable[str] | None = None,
    categories: Iterable[str] | None = None,
) -> DataFrame:
    """The flat rows kept by the slicer selections.

    A selection left as ``None`` keeps every row; a given set keeps rows whose value is in it.
    Segments are computed only if some are selected.
    """
    flat = (sales_rows if segments is None else flat_rows)(spark, source)
    selections = {
        "order_year": years,
        "customer_region": regions,
        "customer_state": states,
        "rfm_segment": segments,
        "order_status": statuses,
        "product_category_english": categories,
    }
    for col, chosen in selections.items():
        if chosen is not None:
            flat = flat.where(F.col(col).isin(list(chosen)))
    return flat


def slicer_filtered_measures(spark: SparkSession, source, **selections) -> DataFrame:
    """Headline measures over the rows that ``selected_rows`` keeps."""
    return headline_measures(selected_rows(spark, source, **selections))


# Columns that each visual of a category's page groups by.
CATEGORY_VISUALS = {
    "total": [],
    "month": ["order_month_label"],
    "region": ["customer_region"],
    "state": ["customer_region", "customer_state"],
    "city": ["customer_region", "customer_state", "customer_city"],
}


def category_drillthrough(spark: SparkSession, source, **selections) -> DataFrame:
    """Every category's page: total, monthly trend and regional drill-down of the rows that ``selected_rows`` keeps.

    An order has one buyer and one month, so rows are reduced to one per category and order first,
    and orders are then counted as rows.
    """
    cat, parts = "product_category_english", ["order_month_label", *CATEGORY_VISUALS["city"]]
    per_order = selected_rows(spark, source, **selections).groupBy(cat, "order_id", *parts).agg(
        _revenue().alias("_revenue"), F.count("*").alias("_items"), F.sum("price").alias("_price"), F.count("price").alias("_priced")
    )
    grouped_out = {name: sum(1 << i for i, c in enumerate(reversed(parts)) if c not in by) for name, by in CATEGORY_VISUALS.items()}
    visual = F.create_map(*(F.lit(x) for name, bits in grouped_out.items() for x in (bits, name)))
    measures = per_order.groupingSets([[cat, *by] for by in CATEGORY_VISUALS.values()], cat, *parts).agg(
        F.grouping_id().cast("int").alias("_visual"),
        as_double(F.sum("_revenue")).alias("revenue"),
        F.count("*").alias("orders"),
        F.sum("_items").alias("items_sold"),
        (F.sum("_price") / F.nullif(F.sum("_priced"), F.lit(0))).alias("avg_item_price"),
    )
    return measures.select(cat, visual[F.col("_visual")].alias("visual"), *parts, "revenue", "orders", "items_sold", "avg_item_price")


def current_vs_prior_year_revenue(spark: SparkSession, source) -> DataFrame:
    """Revenue of the calendar's last year against the year before it."""
    flat = sales_rows(spark, source)
    yr = F.year("order_date")
    cy, py = CALENDAR_LAST_YEAR, CALENDAR_LAST_YEAR - 1
    one = flat.agg(
        F.sum(F.when(yr == cy, cents("total_item_value"))).alias("_cy"),
        F.sum(F.when(yr == py, cents("total_item_value"))).alias("_py"),
    )
    growth = F.when(
        F.coalesce(F.col("_py"), F.lit(0)) != 0,
        (F.coalesce(F.col("_cy"), F.lit(0)) - F.col("_py")).cast("double") / F.col("_py").cast("double"),
    ).otherwise(F.lit(0.0))
    return one.select(
        as_double(F.col("_cy")).alias("cy_revenue"),
        as_double(F.col("_py")).alias("py_revenue"),
        growth.alias("yoy_growth"),
    ).withColumn("yoy_label", signed_percent(F.col("yoy_growth")))


def high_value_measures(spark: SparkSession, source) -> DataFrame:
    """Revenue, revenue share and distinct per-order customers of high-value rows."""
    flat = flat_rows(spark, source)
    hv = F.col("is_high_value_customer") == 1
    one = flat.agg(
        F.sum(F.when(hv, cents("total_item_value"))).alias("_hv"),
        _revenue().alias("_all"),
        F.count_distinct(F.when(hv, F.col("customer_id"))).alias("high_value_customers"),
    )
    share = F.when(F.coalesce(F.col("_all"), F.lit(0)) != 0, F.col("_hv").cast("double") / F.col("_all").cast("double"))
    return one.select(
        as_double(F.coalesce(F.col("_hv"), F.lit(0))).alias("high_value_revenue"),
        F.coalesce(share, F.lit(0.0)).alias("high_value_revenue_pct"),
        "high_value_customers",
    )


def monthly_calendar_revenue(spark: SparkSession, source) -> DataFrame:
    """Revenue and orders for every month of the 2016-2018 date table, empty months included."""
    flat = sales_rows(spark, source)
    d = F.col("order_date")
    lo = F.make_timestamp_ntz(F.lit(CALENDAR_FIRST_YEAR), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    hi = F.make_timestamp_ntz(F.lit(CALENDAR_LAST_YEAR + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    per = (
        flat.where((d >= lo) & (d < hi))
        .groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
        .agg(_revenue().alias("_rev"), F.count_distinct("order_id").alias("_orders"))
    )
    n_months = 12 * (CALENDAR_LAST_YEAR - CALENDAR_FIRST_YEAR + 1)
    months = spark.range(n_months).select(
        (F.lit(CALENDAR_FIRST_YEAR) + F.floor(F.col("id") / 12)).cast("int").alias("year"),
        (F.col("id") % 12 + 1).cast("int").alias("month"),
    )
    # The calendar has a fixed 36 rows; it is the broadcast side.
    joined = per.join(F.broadcast(months), ["year", "month"], "right")
    label = F.date_format(F.make_date("year", "month", F.lit(1)), "MMM yyyy")
    return joined.select(
        "year",
        "month",
        label.alias("month_label"),
        as_double(F.col("_rev")).alias("revenue"),
        F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint").alias("orders"),
    )


def calendar_dimension(
    spark: SparkSession, source, first_day: str = "2016-01-01", last_day: str = "2018-12-31"
) -> DataFrame:
    """The day-level date table, with the items, orders and revenue of each day; days without sales are included."""
    span = F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    days = spark.range(1).select(F.explode(span).alias("calendar_date"))
    day = F.col("order_date").cast("date")
    sales = sales_rows(spark, source).where(day.between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    sales = sales.groupBy(day.alias("calendar_date")).agg(
        F.count("*").alias("items_sold"), F.count_distinct("order_id").alias("orders"), as_double(_revenue()).alias("revenue")
    )
    return days.join(sales, "calendar_date", "left").select(
        "calendar_date",
        F.year("calendar_date").alias("year"),
        F.quarter("calendar_date").alias("quarter"),
        F.month("calendar_date").alias("month"),
        F.date_format("calendar_date", "MMM yyyy").alias("month_label"),
        F.date_format("calendar_date", "EEEE").alias("weekday"),
        F.coalesce("items_sold", F.lit(0)).alias("items_sold"),
        F.coalesce("orders", F.lit(0)).alias("orders"),
        "revenue",
    )


def revenue_by_state(spark: SparkSession, source) -> DataFrame:
    return _group_sales(sales_rows(spark, source), "customer_state")


def revenue_by_region_flat(spark: SparkSession, source) -> DataFrame:
    return _group_sales(sales_rows(spark, source), "customer_region")


def category_price_volume(spark: SparkSession, source) -> DataFrame:
    """Per category: revenue, items sold, mean item price and orders."""
    flat = sales_rows(spark, source)
    return flat.groupBy("product_category_english").agg(
        as_double(_revenue()).alias("revenue"),
        F.count(F.lit(1)).alias("items_sold"),
        F.avg("price").alias("avg_item_price"),
        F.count_distinct("order_id").alias("orders"),
    )


def _top_keys(per: DataFrame, key: str, measure: str, k: int) -> DataFrame:
    """The ``k`` keys with the largest ``measure``, ties by key ascending."""
    return per.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last()).limit(k).select(key, measure)


def top5_category_monthly(spark: SparkSession, source, k: int = 5) -> DataFrame:
    """Monthly revenue of the ``k`` categories with the most revenue."""
    flat = sales_rows(spark, source)
    cat = "product_category_english"
    per_cat = flat.groupBy(cat).agg(_revenue().alias("_rev"))
    top = _top_keys(per_cat, cat, "_rev", k).select(cat)
    kept = flat.join(F.broadcast(top), cat, "left_semi")
    return kept.groupBy("order_month_label", cat).agg(as_double(_revenue()).alias("revenue"))


def region_state_city_rollup(spark: SparkSession, source) -> DataFrame:
    """Revenue and orders at region/state/city, region/state, region and total level.

    An order has one buyer and so one city: orders are counted per city and added up from there.
    """
    keys = ["customer_region", "customer_state", "customer_city"]
    per_city = sales_rows(spark, source).groupBy(*keys).agg(_revenue().alias("_rev"), F.count_distinct("order_id").alias("_orders"))
    grouped_out = sum(F.grouping(k).cast("int") for k in keys)
    per = per_city.rollup(*keys).agg(
        (F.lit(len(keys)) - grouped_out).cast("int").alias("level"),
        as_double(F.sum("_rev")).alias("revenue"),
        F.coalesce(F.sum("_orders"), F.lit(0)).alias("orders"),
    )
    return per.select("level", *keys, "revenue", "orders")


def segment_overview(spark: SparkSession, source) -> DataFrame:
    """Per segment: customers, revenue, share of all revenue and mean delivery days."""
    per = flat_rows(spark, source).groupBy("rfm_segment").agg(
        F.count_distinct("customer_id").alias("customers"),
        _revenue().alias("_rev"),
        F.avg("delivery_days").alias("avg_delivery_days"),
    )
    per = stored(per)  # a row for each segment, read again for the total
    total = per.agg(F.sum("_rev").alias("_all"))
    share = F.when(F.col("_all") != 0, F.col("_rev").cast("double") / F.col("_all").cast("double"))
    return attach_row(per, total).select(
        "rfm_segment",
        "customers",
        as_double(F.col("_rev")).alias("revenue"),
        share.alias("revenue_share"),
        "avg_delivery_days",
    )


def top50_customer_table(spark: SparkSession, source, k: int = 50) -> DataFrame:
    """The ``k`` high-value per-order customer ids with the most revenue."""
    flat = flat_rows(spark, source)
    per = (
        flat.where(F.col("is_high_value_customer") == 1)
        .groupBy("customer_id")
        .agg(
            F.max("rfm_segment").alias("rfm_segment"),
            _revenue().alias("_rev"),
            F.avg("delivery_days").alias("avg_delivery_days"),
            F.avg("review_score").alias("avg_review_score"),
        )
    )
    top = per.orderBy(F.col("_rev").desc_nulls_last(), F.col("customer_id").asc()).limit(k)
    return top.select(
        "customer_id", "rfm_segment", as_double(F.col("_rev")).alias("revenue"), "avg_delivery_days", "avg_review_score"
    )


def cohort_matrix_by_order_month(spark: SparkSession, source) -> DataFrame:
    """Distinct per-order customer ids per cohort month and calendar order month."""
    flat = cohort_rows(spark, source)
    return flat.groupBy("customer_cohort_month", F.col("order_month_label").alias("order_period")).agg(
        F.count_distinct("customer_id").alias("customer_count")
    )


def cohort_orders_and_size(spark: SparkSession, source) -> DataFrame:
    flat = cohort_rows(spark, source)
    return flat.groupBy("customer_cohort_month").agg(
        F.count_distinct("order_id").alias("orders"), F.count_distinct("customer_id").alias("customers")
    )


def delivery_bucket_histogram(spark: SparkSession, source) -> DataFrame:
    """Flat rows per delivery-time bucket; a missing time falls in the first bucket."""
    flat = sales_rows(spark, source)
    label, order = delivery_bucket(F.col("delivery_days"), blank_as_zero=True)
    return flat.groupBy(label.alias("bucket"), order.alias("bucket_order")).agg(F.count(F.lit(1)).alias("rows"))


def review_by_top_categories(spark: SparkSession, source, k: int = 20) -> DataFrame:
    """Mean review score of the ``k`` categories with the most orders."""
    flat = sales_rows(spark, source)
    cat = "product_category_english"
    per = flat.groupBy(cat).agg(
        F.count_distinct("order_id").alias("orders"), F.avg("review_score").alias("avg_review_score")
    )
    return per.orderBy(F.col("orders").desc(), F.col(cat).asc_nulls_last()).limit(k)


def delivery_days_by_state(spark: SparkSession, source) -> DataFrame:
    flat = sales_rows(spark, source)
    return flat.groupBy("customer_state").agg(
        F.avg("delivery_days").alias("avg_delivery_days"), F.count(F.lit(1)).alias("rows")
    )


def payment_type_split(spark: SparkSession, source) -> DataFrame:
    flat = sales_rows(spark, source)
    return flat.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("rows"),
        as_double(_revenue()).alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )


def category_delivery_vs_review(spark: SparkSession, source) -> DataFrame:
    flat = sales_rows(spark, source)
    return flat.groupBy("product_category_english").agg(
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.avg("review_score").alias("avg_review_score"),
        as_double(_revenue()).alias("revenue"),
    )


def segment_delivery_scatter(spark: SparkSession, source) -> DataFrame:
    """Per segment: mean delivery days against revenue, the points of the
    segment delivery chart."""
    flat = flat_rows(spark, source)
    return flat.groupBy("rfm_segment").agg(
        F.avg("delivery_days").alias("avg_delivery_days"),
        as_double(_revenue()).alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
    )
