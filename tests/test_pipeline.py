"""The publish chain: outputs, reruns after a stop, missing tables, export checks."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from marketlens.plans import pipeline
from marketlens.plans.flat import flat_table
from marketlens.plans.rfm import rfm_segments
from marketlens.sources.outputs import current, read_current
from marketlens.sources.schemas import FLAT_COLUMNS, FLAT_EXPORT
from marketlens.sources.tables import MissingTableError, Tables


def test_refresh_and_rerun_after_stop(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    root = f"{scratch}/outputs-refresh"
    first = {r["output_name"]: r["row_count"] for r in pipeline.refresh_all_outputs(spark, source, root).collect()}
    assert first["rfm_segments"] == rfm_segments(spark, source).count()
    # A run stopped after writing data but before its commit leaves files
    # that readers must never see; this stray run and its content are made up
    # for the test.
    stray = f"{root}/flat_export/data/run=99999999T999999999999-stopped"
    os.makedirs(stray)
    with open(f"{stray}/part-00000.csv", "w") as fh:
        fh.write("garbage\n")
    export = pipeline.read_typed_export(spark, source, root)
    assert export.count() == first["flat_export"]
    assert export.columns == FLAT_COLUMNS
    again = {r["output_name"]: r["row_count"] for r in pipeline.refresh_all_outputs(spark, source, root).collect()}
    assert again == first
    assert current(spark, root, "flat_export")["path"] != stray


def test_load_reports_minimums_and_missing_table(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    report = {r["table_name"]: r for r in pipeline.load_raw_tables(spark, source, f"{scratch}/load").collect()}
    assert set(report) == set(pipeline.MINIMUM_ROWS)
    assert report["purchases"]["row_count"] == spark.read.parquet(f"{source}/purchases.parquet").count()
    small_minimums = {name: 1 for name in pipeline.MINIMUM_ROWS}
    passed = pipeline.load_passed(pipeline.load_raw_tables(spark, source, f"{scratch}/load", small_minimums))
    assert passed.collect()[0]["passed"] is True

    partial = f"{scratch}/partial-dataset"
    os.makedirs(partial)
    for name in pipeline.MINIMUM_ROWS:
        if name != "reviews":
            shutil.copy(f"{source}/{name}.parquet", partial)
    with pytest.raises(MissingTableError, match="reviews"):
        pipeline.load_raw_tables(spark, partial, f"{scratch}/load-partial")


def test_export_checks(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    export = pipeline.build_flat_export(spark, source, f"{scratch}/export")
    checks = {r["check"]: r["passed"] for r in pipeline.validate_export(export, FLAT_COLUMNS, 1).collect()}
    assert all(checks.values())
    wrong = {r["check"]: r["passed"] for r in pipeline.validate_export(export, FLAT_COLUMNS[::-1], 10**9).collect()}
    assert wrong["column_list"] is False and wrong["row_count_minimum"] is False
    with pytest.raises(pipeline.ExportValidationError):
        pipeline.build_flat_export(spark, source, f"{scratch}/export", min_rows=10**9, strict=True)


def test_export_keeps_every_cell(spark, odd, scratch):
    export = pipeline.read_typed_export(spark, odd, f"{scratch}/export-cells")
    built = flat_table(spark, odd)
    assert export.dtypes == built.dtypes
    assert export.exceptAll(built).count() == 0 and built.exceptAll(export).count() == 0


def test_segment_counts_and_load_result_are_recorded(spark, data_dir, scratch):
    source, root = f"{data_dir}/sf0.001", f"{scratch}/recorded"
    segments = pipeline.build_rfm_segments(spark, source, root)
    expected = {r["rfm_segment"]: r["count"] for r in segments.groupBy("rfm_segment").count().collect()}
    schema = pipeline.summary_schema(spark, Tables(spark, source))
    assert read_current(spark, root, "kpi_summary", schema=schema).first()["segment_counts"] == expected
    pipeline.kpi_summary_document(spark, source, root)
    pipeline.build_rfm_segments(spark, source, root)
    summary = read_current(spark, root, "kpi_summary", schema=schema).first()
    assert summary["segment_counts"] == expected and summary["row_counts"]["purchases"] > 0
    pipeline.load_raw_tables(spark, source, root)
    assert read_current(spark, root, "load_result").first()["passed"] is False


def test_export_keeps_every_text(spark, scratch):
    """Texts made up for the test, as a buyer's city might hold them by mistake."""
    texts = ["a\nb", "a\r\nb", "\r", 'say "hi"', '"', "\\", "\\N", "\\\\N", 'x\\"y', "", " ", " pad ", "a,b", "NULL", "é\u2028ß", None, "plain"]
    rows = spark.createDataFrame([(float(i), text) for i, text in enumerate(texts)], "price double, customer_city string")
    rows = rows.select(*(F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in FLAT_EXPORT))
    back = pipeline.publish_export(rows.withColumn("order_status", F.col("customer_city")), f"{scratch}/export-texts", "texts")
    found = {row.price: (row.customer_city, row.order_status, row.seller_id) for row in back.collect()}
    assert found == {i: (text, text, None) for i, text in enumerate(texts)}
