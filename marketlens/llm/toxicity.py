"""Toxicity of documents: boosted trees over a few dense text features, with calibrated scores.

Fitting first learns a lexicon from labelled documents: words and word beginnings that are much more
common in toxic documents than in others, each weighted by a cautious log ratio. Word beginnings
catch a stem under any ending. Every document is then reduced to dense features: density and
strength of lexicon words, how often they stand near a word of the second person, and rates of
capitals, punctuation and obfuscated spellings. Gradient-boosted trees turn the features into a
margin, and isotonic regression on rows the trees have not seen turns the margin into a probability.
Features of a labelled row use a lexicon learned without it, so the trees see what new texts look like.

The model is fitted on at most about `max_rows` labelled documents; scoring reads whole texts.
Null and empty texts have all features zero and are scored like others. Rows with a null label are
ignored. If the labels lack one of the classes, every score is the share of toxic rows, 0 without rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.stored import stored

MAX_ROWS = 10_000
FOLDS = 2
LEXICON_SIZE = 5_000
LEAST_DOCUMENTS = 3
LEAST_WEIGHT = 2.0
NEAR_WORDS = 5
CACHED_WORDS = 500_000

# Pronouns of the second person in English, German, French and Spanish.
SECOND_PERSON = set(
    "you your yours yourself du dich dir dein deine deinen ihr euch euer tu te toi ton ta tes vous votre vos tú ti usted ustedes vosotros".split()
)
# Digits and signs that stand for letters in obfuscated spellings.
LOOKALIKES = str.maketrans("013457@$", "oieastas")
LETTERS = re.compile(r"[^\W\d_]+")

Lexicon = dict[str, float]


def word_keys(word: str) -> list[str]:
    """The word between bars and its beginnings of 3 to 8 letters."""
    return [f"|{word}|", *(word[:i] for i in range(3, min(len(word), 8) + 1))]


def plain(token: str) -> str:
    """The letters of a lower-case token, with look-alike signs inside it read as letters."""
    core = token.strip(".,;:!?\"'()[]{}…*#%&$|-")
    return core if core.isalpha() else "".join(LETTERS.findall(core.translate(LOOKALIKES)))


def count_keys(labelled: DataFrame) -> DataFrame:
    """Toxic and other documents per fold and key, from columns `text`, `toxic` and `fold`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = defaultdict(Counter)
            for text, toxic, fold in zip(*(batch[c].to_pylist() for c in ("text", "toxic", "fold")), strict=True):
                words = {plain(token) for token in set((text or "").lower().split())}
                found[fold, toxic].update({key for word in words if word for key in word_keys(word)})
            for (fold, toxic), keys in found.items():
                n = len(keys)
                yield pa.RecordBatch.from_pydict({"fold": [fold] * n, "key": list(keys), "toxic": [v if toxic else 0 for v in keys.values()], "other": [0 if toxic else v for v in keys.values()]}, schema)

    schema = pa.schema([("fold", pa.int32()), ("key", pa.string()), ("toxic", pa.int64()), ("other", pa.int64())])
    counts = labelled.select("text", "toxic", "fold").mapInArrow(count, "fold int, key string, toxic long, other long")
    folds = [F.sum(F.when(F.col("fold") == i, F.col(c))).alias(f"{c}{i}") for i in range(FOLDS) for c in ("toxic", "other")]
    return counts.groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"), *folds).na.fill(0)


def weight(toxic: int, other: int, all_toxic: int, all_other: int) -> float:
    """Log ratio of a key's share in toxic and other documents, less one standard error."""
    ratio = math.log((toxic + 0.5) / (all_toxic + 1)) - math.log((other + 0.5) / (all_other + 1))
    return ratio - math.sqrt(1 / (toxic + 0.5) + 1 / (other + 0.5))


class Words(dict):
    """Weight of each token: above 0 in the lexicon, -1 for the second person; emptied when full."""

    def __init__(self, lexicon: Lexicon):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, token: str) -> float:
        word = plain(token)
        value = max((self.lexicon.get(key, 0.0) for key in word_keys(word)), default=0.0)
        value = -1.0 if value == 0 and word in SECOND_PERSON else value
        if len(self) > CACHED_WORDS:
            self.clear()
        self[token] = value
        return value


def features(text: str, words: Words) -> list[float]:
    tokens = text.lower().split()
    if not tokens:
        return [0.0] * 10
    n = len(tokens)
    weights = np.fromiter(map(words.__getitem__, tokens), np.float32, n)
    hits = np.flatnonzero(weights > 0)
    second = np.flatnonzero(weights < 0)
    near = 0
    if len(hits) and len(second):
        at = np.searchsorted(second, hits)
        gap = np.minimum(np.abs(hits - second[np.minimum(at, len(second) - 1)]), np.abs(hits - second[np.maximum(at - 1, 0)]))
        near = int((gap <= NEAR_WORDS).sum())
    codes = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    strange = sum(1 for i in hits.tolist() if not tokens[i].strip(".,;:!?\"'()").isalpha())
    strong = weights[hits]
    return [
        float(strong.sum()) / n,
        len(hits) / n,
        math.log1p(len(hits)),
        float(strong.max(initial=0)),
        float(np.sort(strong)[-2]) if len(hits) > 1 else 0.0,
        near / n,
        float(codes[65:91].sum()) / len(text),
        float(codes[33]) / n,
        float(codes[34:48].sum() + codes[58:65].sum()) / n,
        strange / n,
    ]


def feature_column(text: str | Column, lexicons: list[Lexicon], which: Column | None = None) -> Column:
    """Features of a text as an array, by the lexicon whose number `which` holds."""

    @F.arrow_udf("array<double>")
    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        words = [Words(x) for x in lexicons]
        for texts, numbers in batches:
            rows = [features(x or "", words[i]) for x, i in zip(texts.to_pylist(), numbers.to_pylist(), strict=True)]
            yield pa.array(rows, pa.list_(pa.float64()))

    return extract(text, F.lit(0) if which is None else which)


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    share: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def margins(self, df: DataFrame) -> DataFrame:
        """`df`, which has the column `toxicity_features`, with the trees' margin in its place."""
        found = self.trees.transform(df.withColumn("toxicity_features", array_to_vector("toxicity_features")))
        return found.withColumn("toxicity_margin", vector_to_array("toxicity_raw")[1]).drop("toxicity_features", "toxicity_raw", "toxicity_probability", "toxicity_label")

    def score(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """`documents` with the column `score`, the probability that the text is toxic, which replaces one of that name."""
        if self.trees is None:
            return documents.withColumn("score", F.lit(self.share))
        found = self.margins(documents.select(F.struct("*").alias("document"), feature_column(text, [self.lexicon]).alias("toxicity_features")))
        score = F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score")
        kept = [F.col("document")[name].alias(name) for name in documents.columns if name != "score"]
        return self.calibration.transform(found).select(*kept, score)


def fit_toxicity(labelled: DataFrame, max_rows: int = MAX_ROWS) -> ToxicityModel:
    """Model learned from the columns `text` and `toxic` (0 or 1); texts decide which rows are sampled."""
    labelled = labelled.select(F.coalesce("text", F.lit("")).alias("text"), (F.col("toxic") > 0).cast("int").alias("toxic")).where("toxic IS NOT NULL")
    share = min(1.0, max_rows / max(1, labelled.count()))
    order = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    labelled = labelled.where(order < share * 1_000_000).withColumn("part", order % 10).withColumn("fold", (order % FOLDS).cast("int"))
    labelled = stored(labelled)
    totals = {(r.toxic, r.fold): r["count"] for r in labelled.groupBy("toxic", "fold").count().collect()}
    toxic, other = (sum(n for (label, _), n in totals.items() if label == x) for x in (1, 0))
    if not toxic or not other:
        return ToxicityModel({}, toxic / max(1, toxic + other))
    counts = count_keys(labelled).where(F.col("toxic") >= LEAST_DOCUMENTS)
    counts = counts.orderBy(F.desc((F.col("toxic") + 0.5) / (F.col("other") + 0.5)), "key").limit(LEXICON_SIZE * 2).collect()

    def lexicon(without: int | None) -> Lexicon:
        left = lambda r, c: r[c] - (0 if without is None else r[f"{c}{without}"])
        rest = [n - (0 if without is None else totals.get((label, without), 0)) for label, n in ((1, toxic), (0, other))]
        found = {r.key: weight(left(r, "toxic"), left(r, "other"), *rest) for r in counts}
        return dict(sorted(((k, w) for k, w in found.items() if w >= LEAST_WEIGHT), key=lambda x: (-x[1], x[0]))[:LEXICON_SIZE])

    rows = labelled.select("part", F.col("toxic").cast("double").alias("label"), feature_column("text", [lexicon(i) for i in range(FOLDS)], F.col("fold")).alias("toxicity_features"))
    rows = stored(rows.coalesce(4))
    trees = GBTClassifier(featuresCol="toxicity_features", labelCol="label", predictionCol="toxicity_label", maxIter=15, maxDepth=3, stepSize=0.3, seed=7)
    trees.setRawPredictionCol("toxicity_raw").setProbabilityCol("toxicity_probability")
    trees = trees.fit(rows.where("part < 7").withColumn("toxicity_features", array_to_vector("toxicity_features")))
    model = ToxicityModel(lexicon(None), toxic / (toxic + other), trees)
    model.calibration = IsotonicRegression(featuresCol="toxicity_margin", labelCol="label", predictionCol="score").fit(model.margins(rows.where("part >= 7")))
    return model
