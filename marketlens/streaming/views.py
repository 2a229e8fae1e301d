"""Reporting rows kept current from streamed input.

The order-line reporting rows combine eight tables with left joins: a payment
or review that arrives after its line must revise that line's row, which an
append-only stream cannot do.  So the input streams are landed exactly once
(see ``landing``) and the rows are evaluated over all landed rows
(``revisions`` evaluates only those that new input can change).  The sales
views that only ever add to their totals are maintained incrementally
instead (see ``incremental``).

Late rows are simply more landed rows: a line that arrives before its order
appears once the order lands, a payment or review arriving after its line
changes that line's row on the next evaluation, and repeated copies are
removed by the same keyed de-duplication the batch analyses use.  After all
input has landed the rows equal the batch rows over the full tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans.flat import flat_lines, typed
from marketlens.sources.outputs import output_root, publish, read_current
from marketlens.streaming.landing import stream_key, land_tables

FLAT_TABLES = ("purchases", "buyers", "order_lines", "products", "payments", "reviews", "sellers", "category_names")


def stream_flat_enrichment(
    spark: SparkSession,
    source: str,
    landing: str | None = None,
    checkpoint: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """The order-line reporting rows over all streamed input, written as a new
    committed run of the ``stream_flat_rows`` table and returned as written."""
    t = land_tables(spark, source, FLAT_TABLES, landing, checkpoint)
    rows = typed(flat_lines(t))
    base = root or f"{output_root(spark)}/{stream_key(source)}"
    publish(rows, base, "stream_flat_rows")
    return read_current(spark, base, "stream_flat_rows")
