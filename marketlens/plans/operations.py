"""Order handling: payments against order values, seller service, shipping routes and shared baskets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.money import as_double, cents, line_revenue
from marketlens.functions.times import days_floor, month_key, parse_time
from marketlens.operators.joins import attach_row
from marketlens.operators.selection import quantiles
from marketlens.operators.stored import stored
from marketlens.plans.common import EXCLUDED_STATUSES, is_valid
from marketlens.plans.flat import order_reviews
from marketlens.sources.tables import Tables, as_tables

EARTH_RADIUS_KM = 6371.0


def payment_reconciliation(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Orders of any status whose payments differ from the value of their lines, even by one cent.

    Lines and payments are stacked and summed per order, so several of one never multiply the other.
    """
    t = as_tables(spark, source)
    none = F.lit(0).cast("decimal(18,2)")
    owed = t.lines.select("order_id", line_revenue().alias("owed"), none.alias("paid"))
    paid = t.payments.select("order_id", none.alias("owed"), cents("payment_value").alias("paid"))
    total = lambda c: F.coalesce(F.sum(c), none)
    per_order = owed.union(paid).groupBy("order_id").agg(total("owed").alias("owed"), total("paid").alias("paid"))
    return (
        per_order.where(F.col("owed") != F.col("paid"))
        .join(t.raw("purchases").select("order_id"), "order_id", "left_semi")
        .select(
            "order_id",
            as_double(F.col("owed")).alias("order_value"),
            as_double(F.col("paid")).alias("paid_value"),
            as_double(F.col("paid") - F.col("owed")).alias("difference"),
        )
    )


def products_bought_together(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Pairs of products that share valid orders, and how much more often than chance (``lift``).

    Pairs are formed within one order, whose number of products does not grow with the data.
    """
    t = as_tables(spark, source)
    valid = t.raw("purchases").where(is_valid()).select("order_id")
    baskets = t.raw("order_lines").join(valid, "order_id", "left_semi").select("order_id", "product_id").distinct()
    orders = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    pairs = (
        baskets.withColumnRenamed("product_id", "product_a")
        .join(baskets.withColumnRenamed("product_id", "product_b"), "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders_together"))
        .join(orders.toDF("product_a", "orders_a"), "product_a")
        .join(orders.toDF("product_b", "orders_b"), "product_b")
    )
    all_orders = baskets.agg(F.count_distinct("order_id").cast("double").alias("all_orders"))
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return attach_row(pairs, all_orders).select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together") * F.col("all_orders") / by_chance).alias("lift"),
    )


def seller_scorecard(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Per seller: orders, cancellations, revenue, late hand-overs, late deliveries and mean review score.

    Lines are reduced to a row per order and seller first; an order counts for each of its sellers.
    """
    t = as_tables(spark, source)
    carried, delivered, estimated = map(
        parse_time, ("order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date")
    )
    orders = t.purchases.select(
        "order_id",
        F.coalesce(F.col("order_status").isin(*EXCLUDED_STATUSES), F.lit(False)).alias("canceled"),
        is_valid().alias("valid"),
        carried.alias("carried"),
        (F.to_date(delivered) > F.to_date(estimated)).alias("late"),
    )
    lines = t.lines.select("order_id", "seller_id", line_revenue().alias("revenue"), parse_time("shipping_limit_date").alias("limit"))
    per_order = lines.join(orders, "order_id").groupBy("order_id", "seller_id", "canceled", "late").agg(
        F.sum(F.when(F.col("valid"), F.col("revenue"))).alias("revenue"),
        F.count_if(F.col("carried") > F.col("limit")).alias("late_lines"),
        F.count(F.col("carried") > F.col("limit")).alias("judged_lines"),
    )
    share = lambda part, whole: F.when(whole > 0, part / whole)
    per_seller = per_order.join(order_reviews(t), "order_id", "left").groupBy("seller_id").agg(
        F.count("*").alias("orders"),
        F.count_if("canceled").alias("canceled_orders"),
        as_double(F.sum("revenue")).alias("revenue"),
        share(F.sum("late_lines"), F.sum("judged_lines")).alias("late_handover_share"),
        share(F.count_if("late"), F.count("late")).alias("late_delivery_share"),
        F.avg("review_score").alias("avg_review_score"),
    )
    states = t.sellers.select("seller_id", "seller_state")
    return per_seller.join(states, "seller_id", "left").select("seller_id", "seller_state", *per_seller.columns[1:])


def prefix_places(t: Tables) -> DataFrame:
    """zip_code_prefix -> median latitude and longitude, which single wrong coordinates don't move."""
    return t.geolocation.groupBy("zip_code_prefix").agg(F.median("lat").alias("lat"), F.median("lng").alias("lng"))


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Distance of two points given in degrees, by the haversine formula."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = lambda x: F.pow(F.sin(x / 2), 2)
    chord = half(b - a) + F.cos(a) * F.cos(b) * half(F.radians(lng_b) - F.radians(lng_a))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))  # null without coordinates


def shipping_route_profile(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Per seller state and buyer state: items and their mean distance, freight and delivery days."""
    t = as_tables(spark, source)
    places = prefix_places(t)
    buyers = t.buyers.join(places, F.col("customer_zip_code") == F.col("zip_code_prefix"), "left")
    buyers = buyers.select("customer_id", "customer_state", F.col("lat").alias("to_lat"), F.col("lng").alias("to_lng"))
    sellers = t.sellers.join(places, F.col("seller_zip_code") == F.col("zip_code_prefix"), "left")
    sellers = sellers.select("seller_id", "seller_state", F.col("lat").alias("from_lat"), F.col("lng").alias("from_lng"))
    days = days_floor(parse_time("order_purchase_timestamp"), parse_time("order_delivered_customer_date"))
    orders = t.purchases.select("order_id", "customer_id", days.alias("days")).join(buyers, "customer_id")
    lines = t.lines.select("order_id", "seller_id", "freight_value").join(orders, "order_id").join(sellers, "seller_id")
    return lines.groupBy("seller_state", "customer_state").agg(
        F.count("*").alias("items"),
        F.avg(great_circle_km("from_lat", "from_lng", "to_lat", "to_lng")).alias("avg_distance_km"),
        F.avg("freight_value").alias("avg_freight"),
        F.avg("days").alias("avg_delivery_days"),
    )


# The steps of an order, each from the time in its column to that of the next step.
ORDER_STEPS = {
    "approval": "order_purchase_timestamp",
    "handover": "order_approved_at",
    "delivery": "order_delivered_carrier_date",
    None: "order_delivered_customer_date",
}


def order_step_times(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Per purchase month and step of an order: how many started and finished it, and the median and 95th percentile of its hours.

    Finished steps that end before they start are counted as reversed and have no hours.
    """
    columns = list(ORDER_STEPS.values())
    times = as_tables(spark, source).purchases.select("order_id", *(parse_time(c).alias(c) for c in columns))
    took = lambda start, end: F.timestamp_diff("SECOND", start, end)
    steps = [
        F.when(F.col(start).isNotNull(), F.struct(F.lit(step).alias("step"), took(F.col(start), F.col(end)).alias("seconds")))
        for (step, start), end in zip(ORDER_STEPS.items(), columns[1:])
    ]
    month = month_key(columns[0]).alias("order_month")
    taken = times.where(F.col(columns[0]).isNotNull()).select("order_id", month, F.inline(F.array_compact(F.array(*steps))))
    taken = stored(taken.withColumn("group", F.concat_ws(" ", "order_month", "step")))
    found = quantiles(taken.where("seconds >= 0"), {"hours": F.col("seconds")}, "order_id", {"median": 0.5, "p95": 0.95}, {"hours": 3600}, "group")
    groups = {group for (_, group), _ in found}
    rows = [(group, *(found[("hours", group), share] for share in ("median", "p95"))) for group in groups]
    hours = F.broadcast(spark.createDataFrame(rows, "group string, median_hours double, p95_hours double"))  # a row for each month and step
    counts = taken.groupBy("order_month", "step", "group").agg(
        F.count("*").alias("started"), F.count("seconds").alias("finished"), F.count_if(F.col("seconds") < 0).alias("reversed")
    )
    return counts.join(hours, "group", "left").drop("group")
