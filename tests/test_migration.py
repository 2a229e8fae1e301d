"""Moves between segments against segments scored separately for each review day."""

import collections

import pytest

from marketlens.functions.times import parse_time
from marketlens.plans.migration import segment_migration
from marketlens.plans.rfm import rfm_segments
from marketlens.plans.common import sales_lines
from marketlens.sources.tables import Tables

DAYS = ["2017-06-15", "2017-12-01", "2018-05-01"]


def test_moves_equal_separate_scores(spark, odd):
    given = Tables(spark, odd)
    scored = {}
    for day in DAYS:
        known = given.raw("purchases").where(parse_time("order_purchase_timestamp") < day)
        rows = rfm_segments(spark, Tables(spark, odd, _raw={"purchases": known})).select("customer_unique_id", "rfm_segment").collect()
        scored[day] = dict(map(tuple, rows))
    customers, revenue = collections.Counter(), collections.Counter()
    for before, after in zip(DAYS, DAYS[1:]):
        lines = sales_lines(given, timed=True).where(f"purchase_ts >= '{before}' AND purchase_ts < '{after}' AND revenue IS NOT NULL")
        spent = collections.Counter()
        for person, amount in lines.select("customer_unique_id", "revenue").collect():
            spent[person] += amount
        for person, segment in scored[after].items():
            move = (before, after, scored[before].get(person, "Unscored"), segment)
            customers[move] += 1
            revenue[move] += spent[person]
    found = {(str(a), str(b), x, y): (n, money) for a, b, x, y, n, money in segment_migration(spark, odd, DAYS).collect()}
    assert found == {move: (n, pytest.approx(float(revenue[move]))) for move, n in customers.items()}
