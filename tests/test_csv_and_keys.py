"""CSV files, key relations, saved segments and category pages."""

import csv

import duckdb
import pytest

from helpers import assert_same_rows
from marketlens.plans import dashboard, kpis, pipeline
from marketlens.plans.flat import flat_table
from marketlens.plans.quality import RELATIONS, foreign_key_report
from marketlens.sources.outputs import read_current
from marketlens.sources.schemas import RAW_SCHEMAS
from marketlens.sources.tables import MissingTableError, Tables


@pytest.fixture(scope="module")
def csv_folder(odd, scratch) -> str:
    """The odd tables as CSV files, as a database or a spreadsheet exports them."""
    for name in RAW_SCHEMAS:
        rows = duckdb.sql(f"SELECT * FROM '{odd}/{name}.parquet'")
        with open(f"{scratch}/{name}.csv", "w", encoding="utf-8", newline="") as file:
            writer = csv.writer(file, lineterminator="\n")
            writer.writerow(rows.columns)
            writer.writerows(rows.fetchall())
    return scratch


def test_csv_files_load_like_the_given_tables(spark, odd, csv_folder):
    root = f"{csv_folder}/csv-loaded"
    profile = {(r["table_name"], r["column_name"]): r for r in pipeline.load_csv_files(spark, csv_folder, root).collect()}
    assert len(profile) == sum(map(len, RAW_SCHEMAS.values()))
    for name in ("reviews", "buyers", "order_lines"):
        loaded = read_current(spark, root, f"typed/{name}")
        given = spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{odd}/{name}.parquet").replace("", None)
        assert loaded.exceptAll(given).count() == 0 and given.exceptAll(loaded).count() == 0
        texts = given.toPandas()
        for column in given.columns:
            row = profile[name, column]
            assert (row["row_count"], row["filled"], row["distinct_values"]) == (len(texts), texts[column].count(), texts[column].nunique())


def test_analyses_read_csv_files(spark, odd, csv_folder):
    assert_same_rows(kpis.kpi_overview(spark, Tables(spark, csv_folder, "csv")).toPandas(), kpis.kpi_overview(spark, odd).toPandas())


def test_missing_csv_file_is_named(spark, odd, scratch):
    with pytest.raises(MissingTableError, match="purchases"):
        pipeline.load_csv_files(spark, f"{scratch}/no-such-folder")


def test_key_relations(spark, odd, scratch):
    report = {(r["child_table"], r["child_column"]): r for r in foreign_key_report(spark, odd, f"{scratch}/keys").collect()}
    for child, column, parent, key in RELATIONS:
        rows = f"(SELECT DISTINCT * FROM '{odd}/{child}.parquet')"
        parents = f"(SELECT {key} FROM '{odd}/{parent}.parquet' WHERE {key} IS NOT NULL)"
        orphan = f"{column} IS NOT NULL AND {column} NOT IN {parents}"
        expected = duckdb.sql(f"""
            SELECT COUNT(*), COUNT(*) - COUNT({column}), COUNT(*) FILTER (WHERE {orphan}), COUNT(DISTINCT {column}) FILTER (WHERE {orphan}),
                   (SELECT COUNT(DISTINCT {key}) FROM {parents} WHERE {key} NOT IN (SELECT {column} FROM {rows} WHERE {column} IS NOT NULL))
            FROM {rows}""").fetchall()[0]
        assert tuple(report[child, column])[3:] == expected, (child, column)
        assert read_current(spark, f"{scratch}/keys", f"orphans/{child}_{column}").count() == expected[2]


def test_saved_segments_and_defaults(spark, odd, scratch):
    built = flat_table(spark, odd)
    saved = f"{scratch}/saved-segments"
    pipeline.build_rfm_segments(spark, odd, saved)
    with pytest.warns(UserWarning, match="customer_cohorts"):
        export = pipeline.export_with_saved_segments(spark, odd, saved, f"{scratch}/saved-export")
    assert export.select("customer_cohort_month").distinct().collect() == [("Unknown",)]
    left, right = export.drop("customer_cohort_month"), built.drop("customer_cohort_month")
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_category_pages(spark, odd):
    flat = dashboard.sales_rows(spark, odd).toPandas()
    pages = dashboard.category_drillthrough(spark, odd).toPandas()
    assert set(pages.groupby(["product_category_english", "visual"])["items_sold"].sum().groupby(level=0).nunique()) == {1}
    for visual, by in dashboard.CATEGORY_VISUALS.items():
        keys = ["product_category_english", *by]
        expected = flat.groupby(keys, dropna=False, as_index=False).agg(
            revenue=("total_item_value", lambda x: x.sum(min_count=1)), orders=("order_id", "nunique"), items_sold=("price", "size"), avg_item_price=("price", "mean")
        )
        assert_same_rows(pages[pages["visual"] == visual][expected.columns], expected)
    one = pages["product_category_english"].iloc[0]
    assert_same_rows(dashboard.category_drillthrough(spark, odd, categories=[one]).toPandas(), pages[pages["product_category_english"] == one])
