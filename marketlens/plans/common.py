"""Frames shared by many analyses: orders with parsed times, validity,
buyers, priced lines and product categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.money import cents, line_revenue
from marketlens.functions.times import month_key, parse_time, year_range
from marketlens.sources.organised import PURCHASE_MONTH
from marketlens.sources.tables import Tables

# Statuses that do not count as sales.  Compared exactly: 'Canceled' or
# ' canceled' are other statuses and count; a null status never counts.
EXCLUDED_STATUSES = ("canceled", "unavailable")


def is_valid(status: str = "order_status", excluded=EXCLUDED_STATUSES) -> Column:
    s = F.col(status)
    return s.isNotNull() & ~s.isin(*excluded)


def orders(t: Tables) -> DataFrame:
    """Deduplicated purchases with the purchase time parsed (``purchase_ts``)."""
    return with_purchase_time(t.purchases)


def with_purchase_time(purchases: DataFrame) -> DataFrame:
    return purchases.withColumn("purchase_ts", parse_time("order_purchase_timestamp"))


def valid_orders(t: Tables, timed: bool = False, years: tuple[int, int] | None = None) -> DataFrame:
    """Orders that count as sales, with ``timed`` only those with a purchase time, or only those of some years."""
    where = is_valid() if years is None else is_valid() & written_in(t, *years)
    df = with_purchase_time(t.clean("purchases", where=where))
    if years:
        return df.where(year_range("purchase_ts", *years))
    return df.where(F.col("purchase_ts").isNotNull()) if timed else df


def written_in(t: Tables, first_year: int, last_year: int) -> Column:
    """Whether a purchase's time text can lie in these years, in terms that the scan can use.

    Readable times sort like their texts. Purchases stored by month are read for these years only.
    """
    within = lambda text: F.col(text).between(f"{first_year:04d}", f"{last_year:04d}~")
    stored_by_month = PURCHASE_MONTH in t.raw("purchases").columns
    return within("order_purchase_timestamp") & within(PURCHASE_MONTH) if stored_by_month else within("order_purchase_timestamp")


def buyer_columns(t: Tables) -> DataFrame:
    return t.buyers.select("customer_id", "customer_unique_id", "customer_state", "customer_city")


def with_buyer(df: DataFrame, t: Tables) -> DataFrame:
    """Attach the person behind each order; orders without a buyer row drop."""
    return df.join(buyer_columns(t), "customer_id", "inner")


def priced_lines(t: Tables) -> DataFrame:
    """Deduplicated order lines with exact ``revenue`` (price + freight) and ``price_c``."""
    return t.lines.withColumn("revenue", line_revenue()).withColumn("price_c", cents("price"))


def categories(t: Tables, missing: str | None = None) -> DataFrame:
    """product_id -> category: English name, else local name, else ``missing``."""
    names = t.category_names
    fallback = F.lit(missing).cast("string")
    return t.products.join(names, "product_category_name", "left").select(
        "product_id",
        F.coalesce("product_category_name_english", "product_category_name", fallback).alias("category"),
    )


def sales_lines(t: Tables, timed: bool = False, buyer: bool = True, years: tuple[int, int] | None = None) -> DataFrame:
    """Lines of valid orders, optionally with buyer or of some years only, as the sales analyses count them."""
    o = valid_orders(t, timed, years)
    if buyer:
        o = with_buyer(o, t)
    return priced_lines(t).join(o, "order_id", "inner")


def monthly(df: DataFrame, ts: str = "purchase_ts", name: str = "order_month") -> DataFrame:
    return df.withColumn(name, month_key(ts))


def review_scores(t: Tables) -> DataFrame:
    """(review_id, order_id, review_score) of each review, rows that repeat in every column counted once."""
    return t.reviews.select("review_id", "order_id", "review_score")
