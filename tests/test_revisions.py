"""Streamed revisions: late input changes only the rows it concerns, repeated and no input change nothing."""

import os

import pyarrow.parquet as pq

from helpers import assert_same_rows, rows_of
from marketlens.plans.flat import flat_lines
from marketlens.sources.outputs import read_current
from marketlens.sources.tables import Tables
from marketlens.streaming.revisions import REVISIONS, stream_flat_revisions
from marketlens.streaming.views import FLAT_TABLES


def test_only_changed_rows_are_passed_on(spark, data_dir, scratch):
    source, dataset, root = f"{data_dir}/sf0.001", f"{scratch}/revised-source", f"{scratch}/revised-out"
    places = f"{scratch}/revised-landing", f"{scratch}/revised-checkpoints", root
    tables = {name: pq.read_table(f"{source}/{name}.parquet") for name in FLAT_TABLES}

    def arrive(name, rows, file):
        os.makedirs(f"{dataset}/{name}.parquet", exist_ok=True)
        pq.write_table(rows, f"{dataset}/{name}.parquet/{file}.parquet")

    late = ("payments", "sellers")
    for name, table in tables.items():
        arrive(name, table.slice(0, table.num_rows - 3) if name in late else table, "first")
    early = stream_flat_revisions(spark, dataset, *places).toPandas()
    assert len(read_current(spark, root, REVISIONS).toPandas()) == len(early)

    for name in late:
        arrive(name, tables[name].slice(tables[name].num_rows - 3), "second")
    final = stream_flat_revisions(spark, dataset, *places).toPandas()
    expected = flat_lines(Tables(spark, source), numbered=True).toPandas()
    assert_same_rows(final, expected)
    changed = read_current(spark, root, REVISIONS).drop("revision").toPandas()
    columns = list(final.columns)
    different = set(rows_of(final, columns)) - set(rows_of(early, columns))
    assert 0 < len(changed) == len(different) < len(final)

    arrive("payments", tables["payments"].slice(0, 50), "repeated")
    assert_same_rows(stream_flat_revisions(spark, dataset, *places).toPandas(), expected)
    assert read_current(spark, root, REVISIONS).count() == 0
    assert_same_rows(stream_flat_revisions(spark, dataset, *places).toPandas(), expected)
