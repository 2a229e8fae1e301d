"""Quality of documents by a regularised quadratic discriminant over text statistics.

Every document is reduced to a few statistics (word variety, repetition, capitals, signs, digits,
word length), transformed so that each is roughly bell-shaped and one odd word
can't condemn a short text. Each class of labelled documents is
described by its mean and a covariance shrunk towards the pooled variances, so that statistics that
hardly vary in clean text can't dominate. A score compares the two log densities: the squared
Mahalanobis distances, taken with Cholesky factors computed once per model, and the log determinants.

Class moments are aggregated by Spark over all labelled rows; nothing is sampled. Null and empty
texts have all statistics zero and are scored like others. Rows with a null label are ignored. If the
labels lack one of the classes, every score is the share of good rows, 0 without rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHRINKAGE = 0.2
LEAST_VARIANCE = 1e-3
SIZE = 12

WORD_BREAKS = np.array([9, 10, 11, 12, 13, 32])
LETTERS = np.r_[65:91, 97:123, 128:256]
SIGNS = np.setdiff1d(np.arange(33, 127), np.r_[LETTERS, 48:58, [44, 46]])


def statistics(text: str) -> list[float]:
    """Transformed statistics of a whole text."""
    words = text.split()
    if not words:
        return [0.0] * SIZE
    n = len(words)
    counts = Counter(words)
    codes = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    visible = int(codes.sum() - codes[WORD_BREAKS].sum())
    letters = int(codes[LETTERS].sum())
    signs = codes[SIGNS]
    repeated = sum(map(eq, words, words[1:]))
    capitals = sum(map(str.isupper, words))
    root = lambda part, whole: math.sqrt(part / (whole + 20))
    return [
        math.log1p(n),
        math.log(len(counts) / math.sqrt(n)),
        root(max(counts.values()) - 1, n),
        root(repeated, n),
        root(capitals, n),
        root(int(codes[65:91].sum()), letters),
        root(int(signs.sum()), visible),
        root(int(signs.max()), visible),
        root(int(codes[48:58].sum()), visible),
        root(int(codes[44] + codes[46]), n),
        math.log1p(visible / n),
        root(int(codes[10]), n),
    ]


def statistics_column(text: str | Column) -> Column:
    @F.arrow_udf("array<double>")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([statistics(x or "") for x in texts.to_pylist()], pa.list_(pa.float64()))

    return extract(text)


@dataclass
class QualityModel:
    """Means, inverse Cholesky factors and constants of the log densities of bad and good documents."""

    share: float
    means: np.ndarray | None = None
    factors: np.ndarray | None = None
    constants: np.ndarray | None = None

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of statistics."""
        if self.means is None:
            return np.full(len(values), self.share)
        logs = [c - 0.5 * np.square((values - m) @ f.T).sum(axis=1) for m, f, c in zip(self.means, self.factors, self.constants, strict=True)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))

    def score_column(self, values: str | Column) -> Column:
        @F.arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for rows in batches:
                yield pa.array(self.probabilities(rows.flatten().to_numpy().reshape(-1, SIZE)))

        return score(values)


def fit_quality(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> QualityModel:
    """Model learned from the columns `statistics`, as statistics_column gives them, and `quality` (0 or 1)."""
    x = [F.col("statistics")[i] for i in range(SIZE)]
    pairs = [(i, j) for i in range(SIZE) for j in range(i, SIZE)]
    moments = labelled.where("quality IS NOT NULL").groupBy((F.col("quality") > 0).alias("good")).agg(
        F.count("*").alias("n"), F.array(*map(F.avg, x)).alias("mean"), F.array(*(F.covar_pop(x[i], x[j]) for i, j in pairs)).alias("covariance")
    )
    found = {row.good: row for row in moments.collect()}
    counts = np.array([found[k].n if k in found else 0 for k in (False, True)])
    if not counts.all():
        return QualityModel(float(counts[1] / max(1, counts.sum())))
    covariances = np.zeros((2, SIZE, SIZE))
    for k in (0, 1):
        for (i, j), value in zip(pairs, found[bool(k)].covariance, strict=True):
            covariances[k, i, j] = covariances[k, j, i] = value
    pooled = np.einsum("k,kii->i", counts / counts.sum(), covariances) + LEAST_VARIANCE
    factors = np.linalg.cholesky((1 - shrinkage) * covariances + shrinkage * np.diag(pooled))
    constants = np.log(counts / counts.sum()) - np.log(np.einsum("kii->ki", factors)).sum(axis=1)
    return QualityModel(float(counts[1] / counts.sum()), np.array([found[k].mean for k in (False, True)]), np.linalg.inv(factors), constants)
