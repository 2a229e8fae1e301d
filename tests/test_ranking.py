"""Distributed ranking against sorting in Python, on small built inputs with a
hot group, nulls and ties, over several buckets."""

import random

import pytest
from pyspark.sql import functions as F

from marketlens.operators.ranking import global_rank, interpolated_quantiles, rows_at_positions
from marketlens.operators.sequence import with_previous


def _rows(n=600, seed=7):
    """Rows made up for the test."""
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # one group holds about a third of all rows; some values are null or tied
        g = "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"g{rnd.randint(1, 20)}")
        v = None if i % 23 == 0 else rnd.randint(0, 30)
        out.append((g, v, f"id{i:05d}", float(rnd.randint(1, 100))))
    return out


def _sort_key(r):
    # ascending, nulls first, as Spark orders
    return tuple((x is not None, x) for x in r)


def test_global_rank_with_running_sum(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v int, id string, w double")
    out = global_rank(df, [F.col("v"), F.col("id")], running={"cum": F.col("w")}, partitions=7).collect()
    expected = sorted(rows, key=lambda r: _sort_key((r[1], r[2])))
    cum = 0.0
    want = {}
    for pos, r in enumerate(expected, 1):
        cum += r[3]
        want[r[2]] = (pos, cum)
    assert len(out) == len(rows)
    for r in out:
        assert (r["rank"], r["n"]) == (want[r["id"]][0], len(rows))
        assert r["cum"] == pytest.approx(want[r["id"]][1])


def test_grouped_rank_spreads_hot_group(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v int, id string, w double")
    out = global_rank(df, [F.col("v"), F.col("id")], group="g", partitions=6).collect()
    by_group = {}
    for r in rows:
        by_group.setdefault(r[0], []).append(r)
    want = {}
    for g, members in by_group.items():
        for pos, r in enumerate(sorted(members, key=lambda r: _sort_key((r[1], r[2]))), 1):
            want[r[2]] = (pos, len(members))
    assert {r["id"]: (r["rank"], r["n"]) for r in out} == want


def test_rows_at_positions_and_quantiles(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v int, id string, w double")
    picked = rows_at_positions(
        df, [F.col("v"), F.col("id")], lambda n: {"first": F.lit(1), "mid": F.floor(n / 2) + 1, "last": n}, partitions=5
    ).collect()
    ordered = sorted(rows, key=lambda r: _sort_key((r[1], r[2])))
    got = {r["position_name"]: r["id"] for r in picked}
    assert got == {"first": ordered[0][2], "mid": ordered[len(rows) // 2][2], "last": ordered[-1][2]}

    values = sorted(r[1] for r in rows if r[1] is not None)
    q = interpolated_quantiles(df, "v", "id", {"p25": 0.25, "p95": 0.95}, partitions=5).collect()[0]
    for name, frac in (("p25", 0.25), ("p95", 0.95)):
        pos = frac * (len(values) - 1)
        lo = int(pos)
        hi = min(lo + 1, len(values) - 1)
        assert q[name] == pytest.approx(values[lo] + (values[hi] - values[lo]) * (pos - lo))


def test_with_previous_matches_lag(spark):
    rows = [(r[0], r[2], i) for i, r in enumerate(_rows(300))]
    df = spark.createDataFrame(rows, "g string, id string, t int")
    out = {r["id"]: r["prev_t"] for r in with_previous(df, "g", ["t", "id"], ["t"]).collect()}
    last = {}
    want = {}
    for g, id_, t in sorted(rows, key=lambda r: (r[2], r[1])):
        want[id_] = last.get(g)
        last[g] = t
    assert out == want
