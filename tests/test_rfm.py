"""RFM scores, segments and concentration measures against a brute-force
computation in Python from the per-customer base (itself checked against SQL)."""

import math

import pytest

from marketlens.plans import rfm


def _segment(r, f, m):
    if r == 5 and f == 5 and m == 5:
        return "Champions"
    if r >= 4 and f >= 4 and m >= 3:
        return "Loyal Customers"
    if r >= 3 and f >= 3 and m >= 3:
        return "Potential Loyalists"
    if r >= 4 and f <= 1 and m <= 2:
        return "New Customers"
    if r >= 3 and f <= 2 and m <= 3:
        return "Promising"
    if r <= 2 and f >= 4 and m >= 4:
        return "At Risk"
    if r <= 2 and f >= 3 and m >= 3:
        return "Needs Attention"
    if r <= 2 and f <= 2 and m <= 2:
        return "Hibernating"
    return "About to Sleep"


def _range_score(k, n):
    return 1 if n <= 1 else max(1, math.ceil(5 * (k - 1) / (n - 1)))


def _fifth(k, n):
    q, r = divmod(n, 5)
    big = r * (q + 1)
    return (k - 1) // (q + 1) + 1 if k <= big else r + (k - 1 - big) // q + 1


def _expected(base):
    n = len(base)
    orders = {
        "r": sorted(base, key=lambda b: (-b["recency"], b["customer_unique_id"])),
        "f": sorted(base, key=lambda b: (b["frequency"], b["customer_unique_id"])),
        "m": sorted(base, key=lambda b: (-1 if b["monetary"] is None else b["monetary"], b["customer_unique_id"])),
    }
    pos = {m: {b["customer_unique_id"]: k for k, b in enumerate(o, 1)} for m, o in orders.items()}
    money = sorted(b["monetary"] for b in base if b["monetary"] is not None)
    p = 0.8 * (len(money) - 1)
    lo = int(p)
    q80 = money[lo] + (money[min(lo + 1, len(money) - 1)] - money[lo]) * (p - lo)
    out = {}
    for b in base:
        c = b["customer_unique_id"]
        r, f, m = (_range_score(pos[x][c], n) for x in "rfm")
        fifths = (6 - _fifth(pos["r"][c], n), _fifth(pos["f"][c], n), _fifth(pos["m"][c], n))
        hv = int(b["monetary"] is not None and b["monetary"] >= q80 - 1e-9)
        out[c] = ((r, f, m), _segment(r, f, m), hv, fifths)
    return out


@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_scores_and_segments(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    base = [r.asDict() for r in rfm.rfm_base(spark, folder).collect()]
    want = _expected(base)
    seg = {r["customer_unique_id"]: r for r in rfm.rfm_segments(spark, folder).collect()}
    assert set(seg) == set(want)
    for c, (scores, label, hv, _) in want.items():
        row = seg[c]
        assert (row["r_score"], row["f_score"], row["m_score"]) == scores, c
        assert row["rfm_score"] == "".join(map(str, scores))
        assert row["rfm_segment"] == label
        assert row["is_high_value"] == hv
    fifths = {r["customer_unique_id"]: r for r in rfm.rfm_scores_equal_fifths(spark, folder).collect()}
    for c, (_, _, _, fs) in want.items():
        assert (fifths[c]["r_score"], fifths[c]["f_score"], fifths[c]["m_score"]) == fs, c


def test_pareto_and_lorenz(spark, small):
    base = [r.asDict() for r in rfm.rfm_base(spark, small).collect()]
    money = sorted((b["monetary"] or 0.0, b["customer_unique_id"]) for b in base)
    total = sum(m for m, _ in money)
    lorenz = sorted(rfm.lorenz_curve(spark, small).collect(), key=lambda r: r["position"])
    cum = 0.0
    for (m, _), row in zip(money, lorenz):
        cum += m
        assert row["cum_revenue_pct"] == pytest.approx(100 * cum / total, abs=1e-6)
    assert lorenz[-1]["cum_customers_pct"] == pytest.approx(100.0)

    n = len(base)
    keyed = sorted((-1 if b["monetary"] is None else b["monetary"], b["customer_unique_id"]) for b in base)
    threshold = keyed[int(n * 0.8)][0]
    top = [k for k, _ in keyed if k >= threshold]
    row = rfm.pareto_top20_share(spark, small).collect()[0]
    assert row["top20_pct_customers"] == len(top)
    assert row["total_customers"] == n
    assert row["top20_revenue_pct"] == pytest.approx(100 * sum(x for x in top if x > 0) / total, abs=0.01)
