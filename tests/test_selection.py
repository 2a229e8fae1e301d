"""Positions found by counting, against sorting in Python."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from marketlens.operators import selection
from marketlens.operators.selection import quantiles, select_positions


@pytest.fixture(scope="module")
def rows():
    """Values with nulls, negative ones, and one that a third of all rows share; made up for the test."""
    rng = random.Random(4)
    return [(None if i % 19 == 0 else 7 if i % 3 == 0 else rng.randint(-40, 90_000), i % 2, f"{rng.getrandbits(64):016x}") for i in range(900)]


@pytest.mark.parametrize("few", [1, 10, 5_000])
def test_every_position_equals_a_sorted_list(spark, rows, monkeypatch, few):
    monkeypatch.setattr(selection, "FEW_ROWS", few)
    df = spark.createDataFrame(rows, "a bigint, b bigint, id string")
    at = [1, 2, 290, 300, 450, 700, 852, 853, 901]
    counts, found = select_positions(df, {"a": F.col("a"), "b": -F.col("b")}, "id", lambda name, n: {i: i for i in at})
    a = sorted((a, key) for a, _, key in rows if a is not None)
    b = sorted((-b, key) for _, b, key in rows)
    assert counts == {"a": len(a), "b": 900}
    assert found == {("a", i): a[i - 1] for i in at if i <= len(a)} | {("b", i): b[i - 1] for i in at if i <= 900}


def test_equal_rows_and_no_rows(spark, monkeypatch):
    monkeypatch.setattr(selection, "FEW_ROWS", 2)
    df = spark.createDataFrame([(5, "x")] * 9 + [(6, "xy")] * 9 + [(None, "z")], "a bigint, id string")
    counts, found = select_positions(df, {"a": F.col("a")}, "id", lambda _, n: {"low": 9, "high": 10, "out": 0})
    assert (counts, found) == ({"a": 18}, {("a", "low"): (5, "x"), ("a", "high"): (6, "xy")})
    assert select_positions(df.where("a IS NULL"), {"a": F.col("a")}, "id", lambda _, n: {"x": 1}) == ({"a": 0}, {})


def test_quantiles_are_interpolated(spark, rows):
    values = sorted(a / 100 for a, *_ in rows if a is not None)
    found = quantiles(spark.createDataFrame(rows, "a bigint, b bigint, id string"), {"a": F.col("a")}, "id", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, {"a": 100})
    assert [found["a", q] for q in ("p25", "p50", "p75")] == pytest.approx(statistics.quantiles(values, n=4, method="inclusive"))


def test_each_group_has_its_own_order(spark, rows, monkeypatch):
    monkeypatch.setattr(selection, "FEW_ROWS", 5)
    df = spark.createDataFrame(rows, "a bigint, b bigint, id string").withColumn("g", F.when(F.col("b") == 1, F.lit("odd")))
    counts, found = select_positions(df, {"a": F.col("a")}, "id", lambda _, n: {"middle": n // 2}, "g")
    for b, name in ((1, "odd"), (0, None)):
        expected = sorted((a, key) for a, parity, key in rows if a is not None and parity == b)
        assert counts["a", name] == len(expected) and found[("a", name), "middle"] == expected[len(expected) // 2 - 1]
