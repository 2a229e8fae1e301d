"""Ids that move as bytes, and rows whose ids look like nothing else."""

from pyspark.sql import functions as F

from helpers import assert_same_rows
from marketlens.functions.ids import packed_id, unpacked_id
from marketlens.plans.cohorts import cohort_period_counts, customer_cohorts
from marketlens.plans.dashboard import executive_kpis
from marketlens.plans.flat import flat_lines
from marketlens.plans.rfm import rfm_base
from marketlens.sources.tables import Tables

# Made up for the test: a usual id, and texts that could be taken for one.
TEXTS = ["0123456789abcdef" * 2, "0123456789ABCDEF" * 2, "0123456789abcdef", "é" * 16, "g" * 32, "a" * 31, "\0" * 17, "", None]


def test_every_id_is_read_back(spark):
    ids = spark.createDataFrame([[text] for text in TEXTS], "id string").withColumn("packed", packed_id("id"))
    found = ids.select("id", unpacked_id("packed").alias("again"), F.length("packed").alias("size")).collect()
    assert [row.again for row in found] == TEXTS
    assert found[0].size == 16 and all(row.size > 16 for row in found[1:-1])
    assert ids.where("packed IS NOT NULL").select("packed").distinct().count() == len(TEXTS) - 1


def test_reporting_rows_move_ids_as_bytes(spark, odd):
    plan = flat_lines(Tables(spark, odd))._jdf.queryExecution().optimizedPlan().toString()
    assert "unhex" in plan.split("Join ")[-1]


def test_other_ids_give_the_same_rows(spark, odd):
    """Customers whose ids are no hex digits keep their segments' values, cohorts and lines."""
    given = Tables(spark, odd)
    other = lambda df: df.withColumn("customer_unique_id", F.concat(F.lit("Kunde "), "customer_unique_id"))
    renamed = Tables(spark, odd, _raw={"buyers": other(given.raw("buyers"))})
    for rows in (lambda t: rfm_base(spark, t), customer_cohorts, flat_lines):
        assert_same_rows(rows(renamed).toPandas(), other(rows(given)).toPandas())


def test_customers_values_move_few_rows(spark, odd):
    """Lines are added up per order before they meet it, and copies may stay where only the first month counts."""
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert "distinct" not in plan(rfm_base(spark, Tables(spark, odd)))
    assert "Aggregate [order_id" not in plan(customer_cohorts(Tables(spark, odd)))
    assert "Aggregate [order_id" not in plan(cohort_period_counts(spark, odd))


def test_totals_count_ids_as_bytes(spark, small):
    assert "unhex" in executive_kpis(spark, flat_lines(Tables(spark, small)).limit(9).localCheckpoint())._jdf.queryExecution().optimizedPlan().toString()
