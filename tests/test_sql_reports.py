"""Standing SQL reports against the analyses of the same names, and user statements over the named tables."""

import pytest

from helpers import assert_same_rows
from marketlens.plans import customers, growth, kpis, orders, sql_reports
from marketlens.plans.sql_reports import create_functions, create_views, run_sql_reports, standing_reports
from marketlens.sources.outputs import read_current


@pytest.fixture(params=["UTC", "America/Sao_Paulo"])
def time_zone(spark, request):
    """Clocks in the second one skipped the first hour of 2017-10-15."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_skipped_hours_are_read_as_written(spark, time_zone):
    create_functions(spark)
    found = spark.sql("SELECT CAST(read_time('2017-10-15 00:10:00') AS STRING), read_time('2017-02-30 10:00:00'), read_time('')").first()
    assert tuple(found) == ("2017-10-15 00:10:00", None, None)


@pytest.mark.parametrize("name", sorted(standing_reports()))
def test_report_matches_analysis(spark, odd, name, time_zone):
    create_views(spark, odd)
    analysis = next(getattr(module, name) for module in (kpis, orders, customers, growth) if hasattr(module, name))
    assert_same_rows(spark.sql(standing_reports()[name]).toPandas(), analysis(spark, odd).toPandas())


def test_results_are_kept_and_replaced(spark, odd, scratch):
    root = f"{scratch}/reports-out"
    few = {"states": "SELECT DISTINCT seller_state FROM sellers", "none": "SELECT * FROM payments WHERE false"}
    counts = {r["report_name"]: r["row_count"] for r in run_sql_reports(spark, odd, few, root).collect()}
    assert counts["none"] == 0 and counts["states"] == read_current(spark, f"{root}/reports", "states").count() > 0
    run_sql_reports(spark, odd, {"states": "SELECT 1 AS one"}, root)
    assert read_current(spark, f"{root}/reports", "states").columns == ["one"]


def test_standing_reports_share_their_joins(spark, odd, scratch, monkeypatch):
    text = standing_reports()["kpi_overview"]
    monkeypatch.setattr(sql_reports, "standing_reports", lambda: {"kpi_overview": text})
    run_sql_reports(spark, odd, root=f"{scratch}/shared-joins")
    files = spark.sql(text).inputFiles()
    assert files and all("/shared-joins/" in file for file in files)


def test_standing_reports_leave_orders_and_lines_unread(spark, odd, scratch):
    """They read what was written of the shared views instead."""
    create_views(spark, odd)
    sql_reports.write_shared_views(spark, f"{scratch}/shared-rows")
    for name, text in standing_reports().items():
        files = spark.sql(text).inputFiles()
        assert not [file for file in files if "purchases.parquet" in file or "order_lines.parquet" in file], name


def test_sales_without_prices(spark, odd):
    """Sales made up for the test: one order has no price at all, another lacks one."""
    create_views(spark, odd)
    rows = [("a", "x", 10.0), ("a", "x", None), ("b", "y", None), ("c", "y", 5.0), ("c", "y", 5.0), ("c", "y", 6.0)]
    lines = spark.createDataFrame(rows, "order_id string, customer_unique_id string, price double")
    lines.selectExpr("*", "0D AS freight_value", "'SP' AS customer_state", "'delivered' AS order_status", "'2017-01-01 00:00:00' AS order_purchase_timestamp").createOrReplaceTempView("buyer_lines")
    spark.sql(sql_reports.SHARED_VIEWS["order_sales"]).createOrReplaceTempView("order_sales")
    texts = standing_reports()
    assert tuple(spark.sql(texts["kpi_overview"]).first()) == (3, 26.0, 13.6, 2)
    assert tuple(spark.sql(texts["revenue_by_macro_region"]).first())[1:] == (3, 2, 26.0, 6.5)
