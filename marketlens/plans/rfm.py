"""Recency / frequency / monetary scoring, segments and revenue concentration.

Scores come from each customer's position in three total orders.  Only the ends
of the score bands matter for that, and these are found by counting
(``operators/selection.py``): customers are neither sorted nor shuffled to be
scored.  The table of recency, frequency and monetary values is computed once and
stored; band ends, quantiles, scores and totals are all taken from it.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.money import as_double, mean_half_up, pct_half_up
from marketlens.functions.segments import rfm_code, segment_label
from marketlens.functions.times import days_floor, days_trunc
from marketlens.operators.joins import attach_row
from marketlens.operators.ranking import global_rank
from marketlens.operators.selection import around, interpolated, quantiles, select_positions
from marketlens.operators.stored import stored
from marketlens.plans.common import is_valid, orders, priced_lines, with_buyer, with_purchase_time
from marketlens.sources.tables import Tables, as_tables, packed, unpacked

SEGMENT_COLUMNS = [
    "customer_unique_id",
    "recency",
    "frequency",
    "monetary",
    "r_score",
    "f_score",
    "m_score",
    "rfm_score",
    "rfm_segment",
    "is_high_value",
]
HIGH_VALUE_QUANTILE = 0.8
BANDS = 5
MISSING_MONEY = -1  # money is never negative


def _base(t: Tables) -> DataFrame:
    """Per customer over valid timed orders with lines: recency (truncated days
    to the latest purchase of any order), frequency, exact monetary ``_m``."""
    t = packed(t)
    times = with_purchase_time(t.raw("purchases"))
    snapshot = times.agg(F.max("purchase_ts").alias("_snapshot"))  # copies don't change the latest time
    counted = times.where(is_valid() & F.col("purchase_ts").isNotNull()).select("order_id", "customer_id", "purchase_ts")
    paid = priced_lines(t).groupBy("order_id").agg(F.sum("revenue").alias("revenue"))
    sold = with_buyer(t.without_copies("purchases", counted).join(paid, "order_id"), t)
    per = sold.groupBy("customer_unique_id").agg(
        F.max("purchase_ts").alias("_last"),
        F.count("*").alias("frequency"),
        F.sum("revenue").cast(paid.schema["revenue"].dataType).alias("_m"),
    )
    per = unpacked(per)
    return attach_row(per, snapshot).select(
        "customer_unique_id",
        days_trunc("_last", "_snapshot").cast("int").alias("recency"),
        "frequency",
        as_double(F.col("_m")).alias("monetary"),
        "_m",
    )


def rfm_base(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Recency, frequency and monetary value per customer over valid orders."""
    return _base(as_tables(spark, source)).drop("_m")


def rfm_base_joined(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Recency (floored days), frequency, unrounded monetary per customer over
    all orders with lines, any status; snapshot = latest joined purchase."""
    t = as_tables(spark, source)
    o = with_buyer(orders(t).where(F.col("purchase_ts").isNotNull()), t)
    lines = priced_lines(t).join(o, "order_id", "inner")
    per = lines.groupBy("customer_unique_id").agg(
        F.max("purchase_ts").alias("_last"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("revenue").alias("_m"),
    )
    snapshot = per.agg(F.max("_last").alias("_snapshot"))
    return attach_row(per, snapshot).select(
        "customer_unique_id",
        days_floor("_last", "_snapshot").cast("int").alias("recency"),
        "frequency",
        as_double(F.col("_m")).alias("monetary"),
    )


def _sort_keys() -> dict[str, F.Column]:
    """Per metric, a whole number whose ascending order (ties by customer id) is the
    scoring order: recency descending, frequency and monetary value (in cents) ascending."""
    return {
        "r": -F.col("recency").cast("bigint"),
        "f": F.col("frequency").cast("bigint"),
        "m": money_key("_m"),
    }


def money_key(col: str) -> F.Column:
    """An exact sum of money in cents; a missing one sorts before every real one."""
    return F.coalesce((F.col(col) * 100).cast("bigint"), F.lit(MISSING_MONEY))


def _band_ends(n: int) -> dict[str, int]:
    """Last position of each score band but the last, by both rules."""
    # position k scores max(1, ceil(5(k-1)/(n-1))): score <= s  <=>  k <= floor(s(n-1)/5)+1
    by_range = {f"range{s}": s * (n - 1) // BANDS + 1 for s in range(1, BANDS)}
    # equal-count groups, larger ones first: group <= s  <=>  k <= s*q + min(s, r)
    q, r = divmod(n, BANDS)
    return by_range | {f"fifth{s}": s * q + min(s, r) for s in range(1, BANDS)}


def _scored(t: Tables) -> DataFrame:
    """Every customer with both score rules, segment and high-value flag."""
    return score_customers(stored(_base(t)))


def score_customers(base: DataFrame, group: str | None = None) -> DataFrame:
    """Both score rules, segment and high-value flag of the rows of a stored table with the columns of ``_base``.

    With the text column ``group``, of which there are few values, customers are scored within each of them.
    """
    keys = _sort_keys()
    known = {"known": (F.col("_m") * 100).cast("bigint")}  # customers with a monetary value
    wanted = lambda name, n: around({"high": HIGH_VALUE_QUANTILE}, n) if name in known else _band_ends(n)
    counts, ends = select_positions(base, keys | known, "customer_unique_id", wanted, group)
    groups = sorted({order[1] for order in counts}) if group else [None]
    order = lambda name, value: (name, value) if group else name

    def by_group(column: Callable[[str | None], F.Column]) -> F.Column:
        return F.coalesce(F.lit(None), *(F.when(F.col(group) == value, column(value)) for value in groups)) if group else column(None)

    def score(metric: str, rule: str) -> F.Column:
        """1 + the number of band ends that the customer comes after."""
        place = F.struct(keys[metric].alias("key"), F.col("customer_unique_id").alias("id"))

        def bands(value: str | None) -> F.Column:
            limits = [ends[at] for s in range(1, BANDS) if (at := (order(metric, value), f"{rule}{s}")) in ends]
            after = [(place > F.struct(F.lit(key).cast("bigint").alias("key"), F.lit(last).alias("id"))).cast("int") for key, last in limits]
            return sum(after, F.lit(1))

        return by_group(bands)

    def high(value: str | None) -> F.Column:
        """The least monetary value that counts as high."""
        at = order("known", value)
        if not counts[at]:
            return F.lit(None).cast("double")
        low, up = (ends[at, ("high", side)][0] / 100 for side in ("low", "high"))
        return F.lit(interpolated(low, up, HIGH_VALUE_QUANTILE, counts[at]))

    scored = base.select(
        "*",
        score("r", "range").alias("r_score"),
        score("f", "range").alias("f_score"),
        score("m", "range").alias("m_score"),
        (F.lit(BANDS + 1) - score("r", "fifth")).alias("r_fifth"),
        score("f", "fifth").alias("f_fifth"),
        score("m", "fifth").alias("m_fifth"),
        by_group(high).alias("_high"),
    )
    return scored.select(
        *([group] if group else []),
        "customer_unique_id",
        "recency",
        "frequency",
        "monetary",
        "_m",
        "r_score",
        "f_score",
        "m_score",
        rfm_code("r_score", "f_score", "m_score").alias("rfm_score"),
        segment_label("r_score", "f_score", "m_score").alias("rfm_segment"),
        F.when(F.col("monetary") >= F.col("_high"), 1).otherwise(0).alias("is_high_value"),
        F.col("r_fifth").cast("int").alias("r_fifth"),
        "f_fifth",
        "m_fifth",
    )


def rfm_segments(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Scores 1..5 by cutting ranks into equal ranges, segment labels and the
    high-value flag (monetary at or above its interpolated 0.80 quantile)."""
    return _scored(as_tables(spark, source)).select(*SEGMENT_COLUMNS)


def rfm_scores_equal_fifths(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Scores by equal-count fifths (the NTILE rule).

    The recency score is 6 minus the fifth when customers are ordered by
    recency descending, which gives the *oldest* customers the highest score;
    this reproduces the SQL form of the analysis deliberately.
    """
    out = _scored(as_tables(spark, source)).select(
        "customer_unique_id",
        "recency",
        "frequency",
        "monetary",
        F.col("r_fifth").alias("r_score"),
        F.col("f_fifth").alias("f_score"),
        F.col("m_fifth").alias("m_score"),
    )
    return out.select(
        "*",
        rfm_code("r_score", "f_score", "m_score").alias("rfm_score"),
        segment_label("r_score", "f_score", "m_score").alias("rfm_segment"),
    )


def rfm_segment_summary(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Per segment: customers, mean recency/frequency/monetary, revenue and share."""
    seg = _scored(as_tables(spark, source))
    total = seg.agg(F.sum("_m").alias("_all"))
    per = seg.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("recency").alias("_r"),
        F.count("recency").alias("_rn"),
        F.sum("frequency").alias("_f"),
        F.count("frequency").alias("_fn"),
        F.sum("_m").alias("_msum"),
        F.count("_m").alias("_mn"),
    )
    return attach_row(per, total).select(
        "rfm_segment",
        "customer_count",
        mean_half_up(F.col("_r"), F.col("_rn")).alias("avg_recency"),
        mean_half_up(F.col("_f"), F.col("_fn")).alias("avg_frequency"),
        mean_half_up(F.col("_msum"), F.col("_mn")).alias("avg_monetary"),
        as_double(F.col("_msum")).alias("total_revenue"),
        pct_half_up(F.col("_msum"), F.col("_all"), 2).alias("revenue_pct"),
    )


def money_at_share(rows: DataFrame, money: str, tiebreak: str, share: float) -> int | None:
    """Cents at the 1-based position floor(share * n) + 1 in ascending order (ties by ``tiebreak``)."""
    _, found = select_positions(rows, {"m": money_key(money)}, tiebreak, lambda _, n: {"at": math.floor(n * share) + 1})
    return found["m", "at"][0] if found else None


def pareto_top20_share(spark: SparkSession, source: str | Tables, share: float = 0.8) -> DataFrame:
    """Revenue share of customers at or above the nearest-rank 80th position."""
    base = stored(_base(as_tables(spark, source)).select("customer_unique_id", "_m"))
    top = money_key("_m") >= F.lit(money_at_share(base, "_m", "customer_unique_id", share)).cast("bigint")
    agg = base.agg(
        F.count_if(top).alias("top20_pct_customers"),
        F.count(F.lit(1)).alias("total_customers"),
        F.sum(F.when(top, F.col("_m"))).alias("_top"),
        F.sum("_m").alias("_all"),
    )
    return agg.select(
        "top20_pct_customers",
        "total_customers",
        pct_half_up(F.coalesce(F.col("_top"), F.lit(0)), F.col("_all"), 2).alias("top20_revenue_pct"),
        as_double(F.col("_all")).alias("total_revenue"),
    )


def pareto_share_interpolated(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Revenue share (%, 1 decimal) of customers flagged high value."""
    seg = _scored(as_tables(spark, source))
    agg = seg.agg(
        F.sum(F.when(F.col("is_high_value") == 1, F.col("_m"))).alias("_hv"),
        F.sum("_m").alias("_all"),
    )
    return agg.select(pct_half_up(F.coalesce(F.col("_hv"), F.lit(0)), F.col("_all"), 1).alias("hv_pct"))


def lorenz_curve(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Cumulative % of customers against cumulative % of revenue, ascending monetary.

    One row per customer: the running revenue comes from the bucketed
    ``global_rank``, never from a window over all customers in one task.
    """
    base = stored(_base(as_tables(spark, source)).select("customer_unique_id", "_m"))
    total = base.agg(F.sum("_m").alias("_all"))
    ranked = global_rank(
        base,
        [_sort_keys()["m"], F.col("customer_unique_id")],
        rank_col="position",
        running={"_cum": F.coalesce(F.col("_m"), F.lit(0).cast("decimal(28,2)"))},
    )
    return attach_row(ranked, total).select(
        "position",
        (F.col("position") * 100.0 / F.col("n")).alias("cum_customers_pct"),
        (F.col("_cum").cast("double") * 100.0 / F.col("_all").cast("double")).alias("cum_revenue_pct"),
    )


METRICS = ["recency", "frequency", "monetary"]
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def rfm_descriptive_stats(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of R, F and M.

    The three metrics are stacked into one long column, so that a single grouped aggregate serves all of them.
    """
    base = stored(_base(as_tables(spark, source)))
    metrics = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in METRICS])
    moments = base.select(F.inline(metrics)).groupBy("metric").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    keys = {"recency": F.col("recency").cast("bigint"), "frequency": F.col("frequency"), "monetary": (F.col("_m") * 100).cast("bigint")}
    found = quantiles(base, keys, "customer_unique_id", QUARTILES, {"monetary": 100})
    quartiles = spark.createDataFrame([(m, *(found.get((m, q)) for q in QUARTILES)) for m in METRICS], "metric string, p25 double, p50 double, p75 double")
    return moments.join(F.broadcast(quartiles), "metric", "left").select(
        "metric", "count", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def rfm_score_distribution(spark: SparkSession, source: str | Tables) -> DataFrame:
    """How many customers hold each score, segment and high-value flag."""
    seg = _scored(as_tables(spark, source))
    dims = ["r_score", "f_score", "m_score", "rfm_segment", "is_high_value"]
    pairs = F.explode(
        F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims])
    )
    return (
        seg.select(pairs.alias("_p"))
        .select("_p.dimension", "_p.value")
        .groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def rfm_scatter_points(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Recency, monetary value and segment of every scored customer: the points
    of the recency-against-spend chart, one row per customer."""
    return rfm_segments(spark, source).select("customer_unique_id", "recency", "monetary", "rfm_segment")
