"""SQL text over the raw tables by name, and the standing reports written that way (``reports/<name>.sql``).

SQL text can also use the library's rules as functions, so that none is written out again:

* ``read_time(text)``: a time as the raw tables write it, null if unreadable, whatever the session's time zone;
* ``exact_money(amount)`` and ``item_revenue(price, freight)``: amounts that add up exactly;
* ``is_sale(status)``: whether an order counts as a sale;
* ``macro_region(state)``: the macro-region of a buyer's state.

Most reports look at orders with their buyer, at the lines of these orders, or at what each sale came to. Further views
name these: ``buyer_orders``, ``buyer_lines`` and ``order_sales``, and ``all_orders`` and ``all_lines``, which keep orders
whose buyer is missing. For the standing reports their rows are written once and then read by all.
"""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.money import MONEY
from marketlens.functions.regions import CENTRAL_WEST, NORTH, NORTHEAST
from marketlens.functions.times import TIME_FORMAT
from marketlens.plans.common import EXCLUDED_STATUSES
from marketlens.plans.pipeline import outputs_of
from marketlens.sources.outputs import current, publish, read_current
from marketlens.sources.schemas import RAW_SCHEMAS
from marketlens.sources.tables import Tables, as_tables

REPORTS = Path(__file__).parent / "reports"


def standing_reports() -> dict[str, str]:
    """Report name -> SQL text."""
    return {path.stem: path.read_text() for path in sorted(REPORTS.glob("*.sql"))}


def in_list(column: str, values: Iterable[str]) -> str:
    return f"{column} IN ({', '.join(map(repr, values))})"


# Name and arguments -> result type and expression.
FUNCTIONS = {
    "read_time(text STRING)": ("TIMESTAMP_NTZ", f"CASE WHEN try_to_timestamp(text, '{TIME_FORMAT}') IS NOT NULL THEN to_timestamp_ntz(text, '{TIME_FORMAT}') END"),
    "exact_money(amount DOUBLE)": (MONEY, f"CAST(amount AS {MONEY})"),
    "item_revenue(price DOUBLE, freight DOUBLE)": ("decimal(19,2)", f"CAST(price AS {MONEY}) + CAST(freight AS {MONEY})"),
    "is_sale(status STRING)": ("BOOLEAN", f"status IS NOT NULL AND NOT {in_list('status', EXCLUDED_STATUSES)}"),
    "macro_region(state STRING)": (
        "STRING",
        f"CASE WHEN {in_list('state', NORTH)} THEN 'North' WHEN {in_list('state', NORTHEAST)} THEN 'Northeast'"
        f" WHEN {in_list('state', CENTRAL_WEST)} THEN 'Central-West' ELSE 'South/Southeast' END",
    ),
}


# View -> its rows, from the tables or the views before it.
SHARED_VIEWS = {
    "all_orders": "SELECT order_id, order_status, order_purchase_timestamp, customer_unique_id, customer_state, buyers.customer_id IS NOT NULL AS has_buyer FROM purchases LEFT JOIN buyers USING (customer_id)",
    "all_lines": "SELECT all_orders.*, product_id, seller_id, price, freight_value FROM all_orders JOIN order_lines USING (order_id)",
    "buyer_orders": "SELECT * EXCEPT (has_buyer) FROM all_orders WHERE has_buyer",
    "buyer_lines": "SELECT * EXCEPT (has_buyer) FROM all_lines WHERE has_buyer",
    "order_sales": """
        SELECT order_id, order_purchase_timestamp, customer_unique_id, customer_state, COUNT(*) AS items,
               SUM(item_revenue(price, freight_value)) AS revenue, SUM(exact_money(price)) AS price, COUNT(price) AS priced_items
        FROM buyer_lines
        WHERE is_sale(order_status)
        GROUP BY order_id, order_purchase_timestamp, customer_unique_id, customer_state""",
}
# Those whose rows are written for the standing reports; the others only filter them.
WRITTEN_VIEWS = {"all_orders", "all_lines", "order_sales"}


def create_functions(spark: SparkSession) -> None:
    """Make the library's rules available to ``spark.sql`` for as long as the session lasts."""
    for signature, (kind, expression) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS {kind} RETURN {expression}")


def create_views(spark: SparkSession, source: str | Tables) -> None:
    """Name the nine raw tables, identical repeated rows once, and their shared joins for ``spark.sql``, and create its functions.

    The temporary views last as long as the session and replace views of the same names.
    """
    create_functions(spark)
    t = as_tables(spark, source)
    for name in RAW_SCHEMAS:
        t.clean(name).createOrReplaceTempView(name)
    for name, text in SHARED_VIEWS.items():
        spark.sql(text).createOrReplaceTempView(name)


def write_shared_views(spark: SparkSession, root: str) -> None:
    """Write the rows of the shared joins and let their views read what was written."""
    for name, text in SHARED_VIEWS.items():
        rows = spark.sql(text)
        if name in WRITTEN_VIEWS:
            publish(rows, root, name)
            rows = read_current(spark, root, name)
        rows.createOrReplaceTempView(name)


def run_sql_reports(
    spark: SparkSession, source: str | Tables, statements: dict[str, str] | None = None, root: str | None = None
) -> DataFrame:
    """Run named SELECT statements, by default the standing reports, and keep each result as the output of its name.

    Returns ``report_name`` and ``row_count``.
    """
    create_views(spark, source)
    base = f"{outputs_of(spark, source, root)}/reports"
    if statements is None:
        write_shared_views(spark, f"{base}/shared")
    rows = []
    for name, text in (standing_reports() if statements is None else statements).items():
        publish(spark.sql(text), base, name)
        rows.append((name, current(spark, base, name)["row_count"]))
    return spark.createDataFrame(rows, "report_name string, row_count bigint")
