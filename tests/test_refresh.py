"""The stored reporting months after refreshes, against the rows built at once."""

import pytest
from pyspark.sql import functions as F

from marketlens.plans import refresh
from marketlens.sources.tables import Tables


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_only_changed_months_are_written(spark, data_dir, scratch, monkeypatch):
    source, root = f"{data_dir}/sf0.001", f"{scratch}/monthly"
    given = Tables(spark, source)
    paid = given.raw("payments").join(given.raw("purchases").where("order_purchase_timestamp LIKE '2018-02%'"), "order_id", "left_semi").join(given.raw("order_lines"), "order_id", "left_semi")
    late = paid.agg(F.min("order_id")).first()[0]
    known = {
        "purchases": given.raw("purchases").where("order_purchase_timestamp < '2018-07' OR order_purchase_timestamp IS NULL"),
        "payments": given.raw("payments").where(F.col("order_id") != late),
    }
    first = refresh.refresh_changed_months(spark, Tables(spark, source, _raw=known), root)
    assert first.where("NOT written OR new_rows != total_rows OR changed_rows > 0").count() == 0

    # a refresh that stops before its months are on the list changes nothing for readers
    stored = refresh.stored_rows(spark, root)
    with monkeypatch.context() as stopped:
        stopped.setattr(refresh, "LISTED", "broken")
        with pytest.raises(Exception):
            refresh.write_months(refresh.numbered_rows(given), {"2018-02": (1, None, None)}, root)
    assert same_rows(refresh.stored_rows(spark, root), stored)

    expected = refresh.numbered_rows(given)
    before = {row.month: row.path for row in refresh.listed_months(spark, root).collect()}
    report = {row.order_month_label: row for row in refresh.refresh_changed_months(spark, source, root).collect()}
    written = {month for month, row in report.items() if row.written}
    recent = {month for month in report if month and month >= "2018-07"}
    assert written - recent == {"2018-02"} | {month for month in (None,) if report.get(None) and report[None].new_rows}
    assert report["2018-02"].changed_rows == expected.where(F.col("order_id") == late).count() and report["2018-02"].new_rows == 0
    assert all(report[month].new_rows == report[month].total_rows for month in recent)
    assert same_rows(refresh.stored_rows(spark, root), expected)
    after = {row.month: row.path for row in refresh.listed_months(spark, root).collect()}
    assert {month for month in after if after[month] != before.get(month)} == written

    again = refresh.refresh_changed_months(spark, source, root)
    assert again.where("written OR new_rows + changed_rows > 0").count() == 0

    # orders that disappear from the tables leave their month
    fewer = {"purchases": given.raw("purchases").where("order_purchase_timestamp NOT LIKE '2017-05%'")}
    refresh.refresh_changed_months(spark, Tables(spark, source, _raw=fewer), root)
    assert same_rows(refresh.stored_rows(spark, root), refresh.numbered_rows(Tables(spark, source, _raw=fewer)))


def test_rows_are_built_once(spark, data_dir, scratch, monkeypatch):
    files, write = [], refresh.write_months
    monkeypatch.setattr(refresh, "write_months", lambda rows, *others: (files.append(rows.inputFiles()), write(rows, *others)))
    refresh.refresh_changed_months(spark, f"{data_dir}/sf0.001", f"{scratch}/built-once")
    assert files == [[]]  # the new folder is filled from the stored rows
