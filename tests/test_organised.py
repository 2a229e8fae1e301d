"""Tables stored in buckets and by month: same results, fewer rows moved and files read."""

import pytest

from helpers import assert_same_rows
from marketlens.plans.flat import flat_table
from marketlens.plans.kpis import monthly_revenue_2017_2018, monthly_revenue_trend
from marketlens.plans.common import valid_orders
from marketlens.sources.organised import organise_tables
from marketlens.sources.tables import MissingTableError, Tables


@pytest.fixture(scope="module")
def organised(spark, odd):
    return organise_tables(spark, odd, "organised_test", 4)


@pytest.fixture
def no_broadcast(spark):
    """Tables as small as these would be sent to every task instead of being joined by key."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_results_stay_the_same(spark, odd, organised):
    for analysis in (monthly_revenue_2017_2018, monthly_revenue_trend):
        assert_same_rows(analysis(spark, organised).toPandas(), analysis(spark, odd).toPandas())
    a, b = flat_table(spark, organised), flat_table(spark, odd)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    with pytest.raises(MissingTableError):
        Tables(spark, "organised_elsewhere", "table").raw("sellers")


def test_joins_by_order_move_no_row(organised, no_broadcast):
    from marketlens.plans.flat import order_payments, order_reviews

    joined = organised.lines.join(valid_orders(organised), "order_id").join(order_payments(organised), "order_id", "left")
    assert "Exchange" not in plan(joined) and "SortMergeJoin" in plan(joined)
    assert "hashpartitioning(order_id" not in plan(joined.join(order_reviews(organised), "order_id", "left"))


def test_years_read_their_own_files(spark, organised):
    read = lambda df: {path.split("purchase_month=")[1][:4] for path in df.inputFiles() if "purchase_month=" in path}
    assert read(valid_orders(organised)) >= {"2016", "2017", "2018"}
    steps = plan(valid_orders(organised, years=(2017, 2017)))
    assert "PartitionFilters: [isnotnull(purchase_month" in steps and "GreaterThanOrEqual(order_purchase_timestamp,2017)" in steps
