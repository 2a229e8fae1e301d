"""Vector codes and hard negatives against plain loops over small made-up tables."""

import math
import random

import pytest
from pyspark.sql import functions as F

from marketlens.llm import hard_negatives, vector_codes

VECTORS = "vec_id long, label int, embedding array<float>, code string, summary string"


def usable(vector):
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


@pytest.fixture(scope="module")
def vectors(spark):
    """Clustered vectors with equal ones among them, and unusable ones: nulls, missing and infinite components, another length."""
    rng = random.Random(11)
    centres = [[rng.gauss(0, 1) for _ in range(10)] for _ in range(6)]
    rows = []
    for i in range(300):
        centre = centres[i % 6]
        rows.append((i, rng.choice([i % 6, i % 3, None]), [round(x + rng.gauss(0, 0.4), 1 if i % 2 else 4) for x in centre], "x", "y"))
    rows += [(300 + i, 1, rows[7][2], None, None) for i in range(40)]
    rows += [(400, 1, None, None, None), (401, 1, [None] * 10, None, None), (402, 2, [math.nan] * 10, None, None)]
    rows += [(403, 2, [math.inf] + [0.0] * 9, None, None), (404, 1, [1.0] * 4, None, None), (405, 1, [], None, None), (406, 0, [0.0] * 10, None, None)]
    return spark.createDataFrame(rows, VECTORS).repartition(5)


def whole_rows(vectors):
    rows = [row for row in vectors.orderBy("vec_id").collect() if usable(row.embedding) and len(row.embedding) == 10]
    return [(row.vec_id, row.label, [math.floor(256 * x) for x in row.embedding]) for row in rows]


def slow_codes(rows, parts, entries, rounds):
    """Codes by their definition: every part is compared with every entry."""
    length = len(rows[0][2])
    sizes = [length // parts + (i < length % parts) for i in range(parts)]
    cuts = [(sum(sizes[:i]), sum(sizes[: i + 1])) for i in range(parts)]
    books = [[values[a:b] for _, _, values in rows[:entries]] for a, b in cuts]
    far = lambda x, y: sum((p - q) ** 2 for p, q in zip(x, y, strict=True))

    def assign():
        return [[min((far(values[a:b], entry), i) for i, entry in enumerate(book)) for (a, b), book in zip(cuts, books, strict=True)] for _, _, values in rows]

    for _ in range(rounds):
        found = assign()
        for part, (a, b) in enumerate(cuts):
            for i in range(len(books[part])):
                members = [values[a:b] for (_, _, values), code in zip(rows, found, strict=True) if code[part][1] == i]
                if members:
                    books[part][i] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    return books, {row[0]: ([i for _, i in code], sum(d for d, _ in code)) for row, code in zip(rows, assign(), strict=True)}


@pytest.mark.parametrize(("parts", "entries"), [(5, 16), (3, 9)])
def test_codes_equal_a_full_comparison(vectors, parts, entries):
    codes, books = vector_codes.compress(vectors, "label", parts=parts, entries=entries)
    expected_books, expected = slow_codes(whole_rows(vectors), parts, entries, 2)
    assert [book.tolist() for book in books] == expected_books
    assert {row.vec_id: (row.code, row.error) for row in codes.collect()} == expected


def test_few_and_no_vectors_can_be_coded(spark, vectors):
    codes, books = vector_codes.compress(vectors.where("vec_id < 3"), parts=5)
    assert [row.error for row in codes.collect()] == [0, 0, 0] and books[0].shape == (3, 2)
    codes, books = vector_codes.compress(vectors.where("vec_id >= 1000"), "label")
    assert codes.count() == 0 and codes.columns == ["vec_id", "label", "code", "error"] and len(books) == 16


def slow_negatives(rows, is_anchor, positives, negatives):
    found = set()
    rows = [row for row in rows if row[1] is not None]
    for anchor, label, values in rows:
        if is_anchor(anchor):
            score = lambda other: sum(a * b for a, b in zip(values, other, strict=True))
            ranked = sorted((-score(other), i, other_label) for i, other_label, other in rows if i != anchor)
            for s, positive, _ in [x for x in ranked if x[2] == label][:positives]:
                near = [x for x in ranked if x[2] != label and 50 * -s <= 100 * -x[0] <= 95 * -s][:negatives]
                found |= {(anchor, positive, rank, x[1], -s, -x[0]) for rank, x in enumerate(near, 1)}
    return found


@pytest.mark.parametrize("anchors", [hard_negatives.ANCHORS, 20])
def test_hard_negatives_equal_a_full_search(vectors, monkeypatch, anchors):
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    monkeypatch.setattr(hard_negatives, "TILE", 7)
    found = [tuple(row) for row in hard_negatives.mine(vectors, F.col("vec_id") % 5 == 0).collect()]
    expected = slow_negatives(whole_rows(vectors), lambda i: i % 5 == 0, 5, 3)
    assert len(found) == len(expected) > 100 and set(found) == expected


def test_tables_without_anchors_give_no_negatives(vectors):
    assert hard_negatives.mine(vectors, F.col("vec_id") < 0).count() == 0
    assert hard_negatives.mine(vectors.where("false"), F.col("vec_id") > 0).count() == 0


def test_bounds_rule_out_far_clusters():
    """Rows that point away from all anchors never reach exact scoring."""
    import numpy as np

    rng = np.random.default_rng(2)
    values = np.repeat([[300], [-300]], 500, axis=0) + rng.integers(-50, 50, (1000, 32))
    make = lambda rows: hard_negatives.Anchors(rows, rows * 0, values[rows].astype(float), hard_negatives.summaries(values[rows]), np.full((len(rows), 1), -np.inf), np.full((len(rows), 1), np.inf))
    tile = hard_negatives.Tile(make(np.arange(20)), True, 5)
    tile.look(make(np.arange(20, 100)))
    assert set(tile.hopeful(make(np.arange(100, 1000)))) <= set(range(400))
