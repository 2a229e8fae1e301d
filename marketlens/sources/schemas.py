"""Declared schemas of the nine raw tables and of the flat export.

Tables are always read with these schemas, never inferred, so a file whose
columns or types drift fails at read time instead of producing silently
different results.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, D, TS = StringType(), IntegerType(), DoubleType(), TimestampNTZType()

PURCHASES = _schema(
    ("order_id", S),
    ("customer_id", S),
    ("order_status", S),
    ("order_purchase_timestamp", S),
    ("order_approved_at", S),
    ("order_delivered_carrier_date", S),
    ("order_delivered_customer_date", S),
    ("order_estimated_delivery_date", S),
)
BUYERS = _schema(
    ("customer_id", S),
    ("customer_unique_id", S),
    ("customer_zip_code", S),
    ("customer_city", S),
    ("customer_state", S),
)
ORDER_LINES = _schema(
    ("order_id", S),
    ("order_item_id", I),
    ("product_id", S),
    ("seller_id", S),
    ("shipping_limit_date", S),
    ("price", D),
    ("freight_value", D),
)
PRODUCTS = _schema(
    ("product_id", S),
    ("product_category_name", S),
    ("product_name_length", I),
    ("product_description_length", I),
    ("product_photos_qty", I),
    ("product_weight_g", D),
    ("product_length_cm", D),
    ("product_height_cm", D),
    ("product_width_cm", D),
)
SELLERS = _schema(
    ("seller_id", S),
    ("seller_zip_code", S),
    ("seller_city", S),
    ("seller_state", S),
)
PAYMENTS = _schema(
    ("order_id", S),
    ("payment_sequential", I),
    ("payment_type", S),
    ("payment_installments", I),
    ("payment_value", D),
)
REVIEWS = _schema(
    ("review_id", S),
    ("order_id", S),
    ("review_score", I),
    ("review_comment_title", S),
    ("review_comment_message", S),
    ("review_creation_date", TS),
    ("review_answer_timestamp", TS),
)
GEOLOCATION = _schema(
    ("zip_code_prefix", S),
    ("lat", D),
    ("lng", D),
    ("city", S),
    ("state", S),
)
CATEGORY_NAMES = _schema(
    ("product_category_name", S),
    ("product_category_name_english", S),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "purchases": PURCHASES,
    "buyers": BUYERS,
    "order_lines": ORDER_LINES,
    "products": PRODUCTS,
    "payments": PAYMENTS,
    "reviews": REVIEWS,
    "sellers": SELLERS,
    "geolocation": GEOLOCATION,
    "category_names": CATEGORY_NAMES,
}

# Columns that hold ids, in whichever table.
ID_COLUMNS = {"order_id", "customer_id", "customer_unique_id", "product_id", "seller_id", "review_id"}

# Columns that identify a row: rows equal on these are copies of one another.
# Tables without an entry are deduplicated on all columns.
COPY_KEYS: dict[str, list[str]] = {
    "purchases": ["order_id"],
    "buyers": ["customer_id"],
    "order_lines": ["order_id", "order_item_id"],
    "payments": ["order_id", "payment_sequential"],
}

# Tables whose first column never repeats: they need no deduplication.
UNIQUE_TABLES = {"products", "sellers", "category_names"}

# Time texts of purchases, parsed on load.
PURCHASE_TIME_COLUMNS = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]

# The flat reporting table, in export order.
FLAT_EXPORT = _schema(
    ("order_id", S),
    ("order_date", TS),
    ("order_year", I),
    ("order_month", I),
    ("order_quarter", I),
    ("order_month_label", S),
    ("order_status", S),
    ("customer_id", S),
    ("customer_unique_id", S),
    ("customer_state", S),
    ("customer_city", S),
    ("customer_region", S),
    ("product_id", S),
    ("product_category_english", S),
    ("product_weight_kg", D),
    ("seller_id", S),
    ("seller_state", S),
    ("price", D),
    ("freight_value", D),
    ("total_item_value", D),
    ("payment_type", S),
    ("payment_installments", I),
    ("payment_value", D),
    ("review_score", D),
    ("delivery_days", LongType()),
    ("rfm_segment", S),
    ("customer_cohort_month", S),
    ("is_high_value_customer", I),
)
FLAT_COLUMNS = [f.name for f in FLAT_EXPORT.fields]
