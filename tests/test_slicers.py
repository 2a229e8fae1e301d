"""Stored partial sums against measures computed from the reporting rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from marketlens.operators.stored import stored
from marketlens.plans import slicers
from marketlens.plans.dashboard import headline_measures, selected_rows
from marketlens.plans.flat import flat_table


@pytest.fixture(scope="module")
def flat(spark, odd):
    """Reporting rows, some of which lose their customer or share one with other orders, which the raw tables seldom show."""
    rows = flat_table(spark, odd)
    digit = F.col("order_id").substr(1, 1)
    return stored(rows.withColumn("customer_id", F.when(digit == "0", None).when(digit == "1", F.lit("shared")).otherwise(F.col("customer_id"))))


@pytest.fixture(scope="module")
def parts(flat):
    return stored(slicers.slicer_parts(flat))


def numbers(row):
    return [math.nan if x is None else float(x) for x in row]


def values(row):
    return pytest.approx(numbers(row), rel=1e-9, nan_ok=True)


def test_any_selection_equals_the_rows_measures(spark, flat, parts):
    rng = random.Random(1)
    names = dict(zip(slicers.SLICERS, ["years", "regions", "states", "segments", "statuses", "categories"], strict=True))
    offered = {name: sorted(row[0] for row in flat.select(name).distinct().collect() if row[0] is not None) for name in names}
    asked = [{}, {"order_year": [1900]}] + [{name: rng.sample(offered[name], min(len(offered[name]), rng.randint(1, 12))) for name in rng.sample(list(names), i % 4 + 1)} for i in range(8)]
    for selection in asked:
        expected = headline_measures(selected_rows(spark, flat, **{names[name]: chosen for name, chosen in selection.items()})).first()
        assert numbers(slicers.selected_measures(parts, selection).first()) == values(expected), selection


def test_cube_has_a_row_for_every_selection(flat, parts):
    two = ["order_year", "order_status"]
    found = {tuple(row)[:3]: numbers(tuple(row)[3:]) for row in slicers.selection_cube(parts, two).collect()}
    keys = {("", None, None)}
    for row in flat.select(*two).distinct().collect():
        keys |= {("order_year", row[0], None), ("order_status", None, row[1]), ("order_year,order_status", *row)}
    assert set(found) == keys
    assert found["", None, None] == values(headline_measures(flat).first())
    for chosen, year, status in [("order_year", None, None), ("order_status", None, "delivered"), ("order_year,order_status", 2017, "shipped")]:
        rows = flat.where(F.col("order_year").eqNullSafe(F.lit(year))) if "year" in chosen else flat
        rows = rows.where(F.col("order_status").eqNullSafe(F.lit(status))) if "status" in chosen else rows
        assert found[chosen, year, status] == values(headline_measures(rows).first())


def test_slicer_values(spark, flat):
    found = {(row.slicer, row.value): (row.items_sold, row.orders) for row in slicers.slicer_values(spark, flat).collect()}
    for name in slicers.VALUE_SLICERS:
        expected = flat.groupBy(F.col(name).cast("string").alias("value")).agg(F.count("*"), F.count_distinct("order_id")).collect()
        assert {value: counts for (slicer, value), counts in found.items() if slicer == name} == {row[0]: tuple(row)[1:] for row in expected}


def test_ids_are_stored_as_bytes_and_named_as_texts(flat, parts, monkeypatch):
    kept = []
    monkeypatch.setattr(slicers, "stored", lambda df: kept.append(dict(df.dtypes)) or df)
    slicers.slicer_parts(flat)
    assert kept[0]["order_id"] == kept[0]["customer_id"] == kept[1]["id"] == "binary"
    assert {"none", "=shared"} <= {row[0] for row in parts.select("customer_id_shared").distinct().collect()}


def test_missing_and_repeated_ids(spark, flat):
    """Rows made up for the test: orders without id, an order of two customers, and rows that come twice."""
    digit = F.substring("order_id", 2, 1)
    rows = flat.withColumn("customer_id", F.when(digit < "8", F.col("customer_id")).otherwise(F.col("product_id")))
    rows = rows.withColumn("order_id", F.when(digit == "0", None).when(digit == "1", "one").otherwise(F.col("order_id")))
    rows = rows.union(rows.where(digit < "5"))
    cube = slicers.selection_cube(slicers.slicer_parts(rows), ["order_year"])
    found = {(row.chosen, row.order_year): (row.total_orders, row.total_customers, row.items_sold) for row in cube.collect()}
    distinct = [F.count_distinct(F.coalesce(name, F.lit("none"))) for name in slicers.IDS]
    expected = {("order_year", row[0]): tuple(row)[1:] for row in rows.groupBy("order_year").agg(*distinct, F.count("*")).collect()}
    assert found == expected | {("", None): tuple(rows.agg(*distinct, F.count("*")).first())}


def test_orders_that_differ_in_category_only_are_not_named_for_the_cube(parts):
    named = lambda rows: {row[0] for row in rows.select("order_id_shared").distinct().collect()} - {None}
    assert named(parts)
    assert not named(slicers.parts_by(parts, slicers.CUBE_SLICERS))


def test_joined_rows_are_not_moved_to_count_orders(spark, odd, monkeypatch):
    """Nor are cohorts computed, which no slicer of these sums uses."""
    kept = []
    monkeypatch.setattr(slicers, "stored", lambda df: kept.append(df._jdf.queryExecution()) or df)
    monkeypatch.setattr(slicers, "publish", lambda *_: None)
    monkeypatch.setattr(slicers, "read_current", lambda *_: spark.createDataFrame([], "order_year int"))
    monkeypatch.setattr(slicers, "selection_cube", lambda *_: None)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        slicers.slicer_selection_cube(spark, odd)
        after_joins, _, _ = kept[0].executedPlan().toString().partition("SortMergeJoin")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Exchange" not in after_joins
    scans = [line for line in kept[0].optimizedPlan().toString().splitlines() if "Relation [" in line and "order_purchase_timestamp" in line]
    assert len(scans) == 1
