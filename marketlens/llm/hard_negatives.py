"""Hard negatives for contrastive training: vectors near an anchor, but of another label and less near than its positives.

Scores are exact inner products of whole-number components. An anchor's positives are its best-scoring rows of the
same label; a negative of a positive is a row of another label whose score lies within a share of the positive's.

Each vector is stored with the mean and deviation of its segments: of the whole vector, of 4 segments and of 16. For two
segments of length n the inner product lies within n * (mean * mean ± deviation * deviation). Rows whose bounds can't
reach what an anchor still looks for are dropped, first by the coarse segments, then by the finer ones; only the rest
are scored exactly. What an anchor looks for rises with the rows a task has seen.

Anchors are compared with all rows in blocks of at most about ANCHORS, which are sent to every task; the rows themselves
are never shuffled. Rows with a null label or vec_id, or with a vector that is null, empty, of another length than most or
holds a null or non-finite component, take no part. Ties go to the smaller vec_id. Anchors without a row that
qualifies have no row in the result, and an empty table gives none.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.stored import stored
from marketlens.llm.vectors import lists, matrix, scaled

ANCHORS = 20_000
TILE = 256
SEGMENTS = (1, 4, 16)
ROUNDING = 1e-5
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def summary_widths(length: int) -> list[int]:
    return [2 * min(count, length) + 1 for count in SEGMENTS]


def summaries(values: np.ndarray) -> np.ndarray:
    """Means and deviations of each row's segments, scaled so that the product of two rows' summaries bounds theirs from above.

    Every level ends with a small share of the row's length, which makes up for rounding.
    """
    found = []
    for count in SEGMENTS:
        segments = np.array_split(values.astype(np.float64), min(count, values.shape[1]), axis=1)
        roots = [math.sqrt(segment.shape[1]) for segment in segments]
        found += [segment.mean(axis=1) * root for segment, root in zip(segments, roots, strict=True)]
        found += [segment.std(axis=1) * root for segment, root in zip(segments, roots, strict=True)]
        found.append(np.linalg.norm(values, axis=1) * math.sqrt(ROUNDING))
    return np.stack(found, axis=1).astype(np.float32)


@dataclass
class Anchors:
    """Vectors to search for, each with one or more ranges of scores that it looks for."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    summaries: np.ndarray
    least: np.ndarray
    most: np.ndarray

    def part(self, rows: np.ndarray) -> Anchors:
        return Anchors(*(getattr(self, name)[rows] for name in self.__dataclass_fields__))


class Tile:
    """Some anchors and the best rows seen so far for each of their ranges."""

    def __init__(self, anchors: Anchors, same_label: bool, count: int):
        self.anchors, self.same_label, self.count = anchors, same_label, count
        self.floor = anchors.least.astype(np.float64)
        self.best = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))  # range, score, vec_id

    def hopeful(self, rows: Anchors) -> np.ndarray:
        """Numbers of the rows that no bound rules out for all anchors."""
        kept = np.flatnonzero(np.isin(rows.labels, self.anchors.labels)) if self.same_label else np.arange(len(rows.ids))
        start, least, most = 0, self.floor.min(axis=1)[:, None], self.anchors.most.max(axis=1)[:, None]
        for width in summary_widths(self.anchors.values.shape[1]):
            own, other = self.anchors.summaries[:, start : start + width], rows.summaries[kept, start : start + width]
            possible = own @ other.T >= least
            if not self.same_label:
                signs = np.where(np.arange(width) < width // 2, 1, -1).astype(np.float32)
                possible &= (own * signs) @ other.T <= most
            kept, start = kept[possible.any(axis=0)], start + width
        return kept

    def look(self, rows: Anchors) -> None:
        """Compares the anchors with further rows."""
        kept = self.hopeful(rows)
        scores = self.anchors.values @ rows.values[kept].T
        scores[(self.anchors.labels[:, None] == rows.labels[kept]) != self.same_label] = np.nan
        scores[self.anchors.ids[:, None] == rows.ids[kept]] = np.nan
        ranges = self.floor.shape[1]
        found = [self.best]
        for i in range(ranges):
            anchor, row = np.nonzero((scores >= self.floor[:, i, None]) & (scores <= self.anchors.most[:, i, None]))
            found.append((anchor * ranges + i, scores[anchor, row], rows.ids[kept[row]]))
        if sum(len(part[0]) for part in found[1:]):
            wanted, score, ids = (np.concatenate(part) for part in zip(*found, strict=True))
            order = np.lexsort((ids, -score, wanted))
            wanted, score, ids = wanted[order], score[order], ids[order]
            place = np.arange(len(wanted)) - np.searchsorted(wanted, wanted)
            last = place == self.count - 1
            self.floor.reshape(-1)[wanted[last]] = score[last]
            self.best = tuple(part[place < self.count] for part in (wanted, score, ids))


def best_of_partition(anchors: Anchors, same_label: bool, count: int) -> Callable:
    """Function that returns a partition's best rows for each range of each anchor."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.argsort(anchors.labels, kind="stable")
        tiles = [Tile(anchors.part(order[i : i + TILE]), same_label, count) for i in range(0, len(order), TILE)]
        for batch in batches:
            rows = as_anchors(batch)
            for tile in tiles:
                tile.look(rows)
        for tile in tiles:
            wanted, score, ids = tile.best
            anchor, number = np.divmod(wanted, tile.floor.shape[1])
            columns = {"anchor_id": tile.anchors.ids[anchor], "number": number, "vec_id": ids, "score": score.astype(np.int64)}
            yield pa.RecordBatch.from_pydict(columns)

    return search


def as_anchors(rows: pa.RecordBatch | pa.Table) -> Anchors:
    """Stored rows, looking for any score."""
    ids, labels = (rows[name].to_numpy() if isinstance(rows, pa.Table) else rows[name].to_numpy(zero_copy_only=False) for name in ("vec_id", "label"))
    any_score = np.full((len(ids), 1), np.inf)
    return Anchors(ids, labels, matrix(rows["values"]).astype(np.float64), matrix(rows["summary"]), -any_score, any_score)


def best_rows(rows: DataFrame, anchors: Anchors, same_label: bool, count: int) -> DataFrame:
    """`anchor_id`, `number` of the range, `vec_id`, `score` and `rank` of the best `count` rows."""
    found = rows.mapInArrow(best_of_partition(anchors, same_label, count), "anchor_id long, number long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "number").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """The best `negatives` rows of other labels for each of an anchor's best `positives` rows of its own label.

    A negative's score is between `least` and `most` percent of the positive's. Reads the columns vec_id, label and
    embedding and those of `is_anchor`; further columns are ignored. `rank` counts from 1.
    """
    spark = vectors.sparkSession
    whole, length = scaled(vectors.where("label IS NOT NULL").withColumn("is_anchor", is_anchor), "label", "is_anchor")
    if not length:
        return spark.createDataFrame([], MINED)
    summary = F.arrow_udf(lambda values: lists(summaries(matrix(values))), "array<float>")
    rows = stored(whole.withColumn("summary", summary("values")))
    blocks = max(1, math.ceil(rows.where("is_anchor").count() / ANCHORS))
    in_block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    parts = []
    for block in range(blocks):
        anchors = as_anchors(rows.where(F.col("is_anchor") & (in_block == block)).select("vec_id", "label", "values", "summary").toArrow())
        found = stored(best_rows(rows, anchors, True, positives).selectExpr("anchor_id", "rank - 1 AS number", "vec_id AS positive_id", "score AS positive_score"))
        table = found.toArrow()  # at most `positives` rows an anchor of this block
        place = np.argsort(anchors.ids)[np.searchsorted(np.sort(anchors.ids), table["anchor_id"].to_numpy())]
        score = table["positive_score"].to_numpy()
        anchors.least, anchors.most = np.full((len(anchors.ids), positives), np.inf), np.full((len(anchors.ids), positives), -np.inf)
        anchors.least[place, table["number"].to_numpy()] = -(-least * score // 100)
        anchors.most[place, table["number"].to_numpy()] = most * score // 100
        near = best_rows(rows, anchors, False, negatives).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
        parts.append(stored(near.join(found, ["anchor_id", "number"])))
    return reduce(DataFrame.union, parts).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
