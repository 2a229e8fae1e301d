"""Streamed reporting rows: late payments and reviews revise rows, restarts add nothing."""

import os

import pyarrow.parquet as pq

from helpers import assert_same_rows
from marketlens.plans.flat import flat_lines, typed
from marketlens.sources.tables import Tables
from marketlens.streaming.views import FLAT_TABLES, stream_flat_enrichment

LATE = ("order_lines", "payments", "reviews")


def test_late_payments_and_reviews_revise_rows(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    dataset = f"{scratch}/flat-stream-source"
    landing, checkpoint = f"{scratch}/flat-landing", f"{scratch}/flat-checkpoints"
    root = f"{scratch}/flat-stream-out"
    held = {}
    for name in FLAT_TABLES:
        table = pq.read_table(f"{source}/{name}.parquet")
        os.makedirs(f"{dataset}/{name}.parquet")
        keep = [i for i in range(table.num_rows) if name not in LATE or i % 2]
        pq.write_table(table.take(keep), f"{dataset}/{name}.parquet/part-0.parquet")
        if name in LATE:
            held[name] = table.take([i for i in range(table.num_rows) if not i % 2])
    early = stream_flat_enrichment(spark, dataset, landing, checkpoint, root).toPandas()
    for name, table in held.items():
        pq.write_table(table, f"{dataset}/{name}.parquet/part-1.parquet")
    final = stream_flat_enrichment(spark, dataset, landing, checkpoint, root).toPandas()
    expected = typed(flat_lines(Tables(spark, source))).toPandas()
    assert len(early) < len(final)
    assert_same_rows(final, expected)
    again = stream_flat_enrichment(spark, dataset, landing, checkpoint, root).toPandas()
    assert_same_rows(again, expected)
