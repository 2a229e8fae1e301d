"""Streamed cohort counts against those of the whole tables, whatever arrives first."""

from hypothesis import given
from hypothesis import strategies as st

from helpers import assert_same_rows
from marketlens.plans.cohorts import cohort_period_counts
from marketlens.streaming.cohorts import CUSTOMERS, add_to_counts, moved, stream_cohort_counts
from marketlens.streaming.incremental import result


@given(st.lists(st.sets(st.integers(0, 30), min_size=1), max_size=6))
def test_changes_add_up_to_the_last_state(batches):
    months, counts = [], {}
    for new in batches:
        for cohort, period, change in moved(months, new.difference(months)) if new.difference(months) else []:
            counts[cohort, period] = counts.get((cohort, period), 0) + change
        months = sorted({*months, *new})
    expected = {(months[0], month - months[0]): 1 for month in months}
    assert {place: n for place, n in counts.items() if n} == expected


def test_any_order_of_arrival_gives_the_same_table(spark, data_dir, scratch):
    """Purchases arrive in three parts, the latest months first; some come twice, and half of the buyers come last."""
    source, target = f"{data_dir}/sf0.001", f"{scratch}/cohort-source"
    purchases = sorted(spark.read.parquet(f"{source}/purchases.parquet").collect(), key=lambda row: row.order_purchase_timestamp or "", reverse=True)
    buyers = spark.read.parquet(f"{source}/buyers.parquet")
    third = len(purchases) // 3
    schema = spark.read.parquet(f"{source}/purchases.parquet").schema
    halves = buyers.where("customer_id < '8'"), buyers.where("customer_id >= '8'")
    arrivals = [(purchases[:third], halves[0]), (purchases[third : 2 * third] + purchases[:9], halves[0].limit(5)), (purchases[2 * third :], halves[1])]
    for orders, people in arrivals:
        spark.createDataFrame(orders, schema).coalesce(1).write.mode("append").parquet(f"{target}/purchases.parquet")
        people.coalesce(1).write.mode("append").parquet(f"{target}/buyers.parquet")
        found = stream_cohort_counts(spark, target, f"{scratch}/cohort-ck", f"{scratch}/cohort-out")
        assert_same_rows(found.toPandas(), cohort_period_counts(spark, target).toPandas())
    assert_same_rows(found.toPandas(), cohort_period_counts(spark, source).toPandas())


def test_a_batch_that_runs_again_is_counted_once(spark, scratch):
    """Made-up customers: two new ones, then one of them buys in an earlier month, and that batch runs twice."""
    base = f"{scratch}/cohort-batches"
    customers = lambda *rows: spark.createDataFrame(rows, "known array<int>, new array<int>")
    add_to_counts(spark, base)(customers(([], [5, 7]), ([], [5])), 0)
    for _ in range(2):
        add_to_counts(spark, base)(customers(([5, 7], [4])), 1)
    counts = {(r.cohort, r.period): r.customers for r in result(spark, base, CUSTOMERS, "").collect()}
    assert counts == {(5, 0): 1, (5, 2): 0, (4, 0): 1, (4, 1): 1, (4, 3): 1}
