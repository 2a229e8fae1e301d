"""Retention averages, matrices and curves against pandas over the cohort counts
(which are themselves checked against SQL)."""

import math

import pytest

from marketlens.operators.stored import stored
from marketlens.plans import cohorts
from marketlens.sources.tables import Tables


@pytest.fixture(scope="module")
def counts(spark, small):
    df = cohorts.cohort_period_counts(spark, small).toPandas()
    size = df[df["period_number"] == 0].set_index("cohort_month")["customers"]
    df["rate"] = 100.0 * df["customers"] / df["cohort_month"].map(size)
    return df


def _half_up(x, digits):
    q = 10**digits
    return math.floor(abs(x) * q + 0.5) / q * (1 if x >= 0 else -1)


def test_average_retention(spark, small, counts):
    recent = counts[counts["cohort_month"] >= "2017-01"]
    row = cohorts.avg_retention(spark, small).collect()[0]
    rounded = cohorts.avg_retention_rounded(spark, small).collect()[0]
    for k in (1, 3, 6):
        rates = recent.loc[recent["period_number"] == k, "rate"]
        assert row[f"m{k}"] == pytest.approx(_half_up(rates.mean(), 2) if len(rates) else 0.0, abs=1e-9)
        per_cohort = [_half_up(r, 2) for r in rates]
        want = _half_up(sum(per_cohort) / len(per_cohort), 2) if per_cohort else None
        assert rounded[f"avg_{k}mo_retention"] == pytest.approx(want, abs=0.0100001)


def test_matrices(spark, small, counts):
    wide = {r["cohort_month"]: r for r in cohorts.cohort_count_matrix(spark, small).collect()}
    rates = {r["cohort_month"]: r for r in cohorts.cohort_rate_matrix(spark, small).collect()}
    assert set(wide) == set(counts["cohort_month"])
    for row in counts.itertuples():
        if row.period_number <= 12:
            assert wide[row.cohort_month][f"p{row.period_number}"] == row.customers
            assert rates[row.cohort_month][f"p{row.period_number}"] == pytest.approx(row.rate)
    for month, r in wide.items():
        present = set(counts.loc[counts["cohort_month"] == month, "period_number"])
        for k in range(13):
            if k not in present:
                assert r[f"p{k}"] is None


def test_best_and_worst_curves(spark, small, counts):
    at3 = counts[(counts["cohort_month"] >= "2017-01") & (counts["period_number"] == 3)]
    best = at3.sort_values(["rate", "cohort_month"], ascending=[False, True]).head(3)["cohort_month"]
    worst = at3.sort_values(["rate", "cohort_month"], ascending=[True, True]).head(3)["cohort_month"]
    got = cohorts.best_worst_cohort_curves(spark, small).toPandas()
    labels = {cohorts.BEST_LABEL: set(best), cohorts.WORST_LABEL: set(worst)}
    for label, months in labels.items():
        part = got[got["label"] == label]
        assert set(part["cohort_month"]) == months
        want = counts[counts["cohort_month"].isin(months) & (counts["period_number"] <= 9)]
        assert len(part) == len(want)


def scans(df):
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return sum("Relation [" in line and "order_purchase_timestamp" in line for line in plan.splitlines())


def test_purchases_are_read_once(spark, odd):
    assert scans(cohorts.avg_retention_rounded(spark, odd)) == 1
    assert scans(cohorts.cohort_count_matrix(spark, odd)) == 1


def test_known_months_are_not_read_again(spark, odd):
    t = Tables(spark, odd)
    active = stored(cohorts.active_months(t))
    found = cohorts.customer_cohorts(t, active)
    assert scans(found) == scans(cohorts.avg_retention_rounded(spark, t, active=active)) == 0
    assert set(found.collect()) == set(cohorts.customer_cohorts(t).collect())
    assert cohorts.avg_retention_rounded(spark, t, active=active).first() == cohorts.avg_retention_rounded(spark, t).first()


def test_months_without_customer_count_for_no_cohort(spark, odd):
    """Months made up for the test: January to March 2017."""
    january = 2017 * 12 + 1
    active = spark.createDataFrame([(None, january), ("a", january), ("a", january + 1), ("b", january + 1), (None, january + 2)], "customer_unique_id string, _m int")
    found = {tuple(row) for row in cohorts._period_counts(Tables(spark, odd), active).collect()}
    assert found == {("2017-01", 0, 1), ("2017-01", 1, 1), ("2017-02", 0, 1)}
