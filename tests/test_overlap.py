"""Stored sketches of customers against exact counts."""

import pytest
from pyspark.sql import functions as F

from marketlens.plans import overlap
from marketlens.sources.tables import Tables


def test_sketches_answer_for_any_two_periods(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.1"
    sketches = overlap.write_customer_sketches(spark, source, f"{scratch}/sketches")
    months = lambda year, first, last: [f"{year}-{month:02d}" for month in range(first, last + 1)]
    active = overlap.active_months(Tables(spark, source)).distinct().persist()
    for first, second in [(months(2017, 1, 12), months(2018, 1, 12)), (months(2017, 11, 11), months(2018, 3, 8)), (["1999-01"], months(2018, 1, 2))]:
        found = overlap.shared_customers(sketches, first, second).first()
        people = [active.where(F.col("month").isin(period)).select("customer_unique_id").distinct() for period in (first, second)]
        exact = [people[0].count(), people[1].count(), people[0].intersect(people[1]).count()]
        assert list(found) == pytest.approx(exact, rel=0.02, abs=2)
