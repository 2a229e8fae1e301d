"""Approximate nearest neighbours by cosine along shifted Hilbert curves.

Vectors are projected to a few random directions, shifted by a random amount and placed on a Hilbert
curve, which keeps near points mostly near. One curve misses neighbours across its folds, so several
are used, each with projections and a shift of its own. Every curve is cut into key ranges of about
RANGE_ROWS vectors, however large the table is. A query is compared with all vectors of its own range and of
the ranges before and after it. For this, vectors travel as one byte a component; the best SPARE times as many
as asked for are then ranked by the exact cosine of the original vectors, in double precision.

The index (directions, scales, range limits) is fitted on at most about SAMPLE vectors and holds every
row. Vectors with more structure need fewer curves: the sample also tells how many of them find TARGET of its own
neighbours, and the others are left out. Ranges that hold more rows than others, as when very many vectors
are equal, are split into parts by id, so no task gets a whole range. A table of up to RANGE_ROWS vectors is
searched whole.

Vectors that are null, zero, hold null or non-finite components, or differ in length from most take no
part. Ties go to the smaller id. A query with fewer candidates than asked for gets them all.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketlens.llm.hilbert import hilbert_keys
from marketlens.llm.stored import hint_small, stored

CURVES = 8
RANGE_ROWS = 2_560
TARGET = 0.97
PROBES = 500
SPARE = 4
SAMPLE = 10_000
DIRECTIONS = 8
BITS = 7
PART_ROWS = 4_000
FOUND = "query_id long, vec_id long, near float"


def matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


@dataclass
class CurveIndex:
    """Directions, scales and shifts of each curve, and the keys at which its ranges begin."""

    directions: np.ndarray
    means: np.ndarray
    scales: np.ndarray
    shifts: np.ndarray
    limits: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, curves: int, ranges: int, seed: int = 5) -> CurveIndex:
        random = np.random.default_rng(seed)
        size = sample.shape[1]
        directions = np.stack([np.linalg.qr(random.normal(size=(size, min(size, DIRECTIONS))))[0] for _ in range(curves)])
        projected = np.einsum("ni,cij->cnj", unit(sample), directions)
        index = cls(directions, projected.mean(axis=1), projected.std(axis=1) + 1e-9, random.uniform(0, 1, (curves, directions.shape[2])), [])
        # limits are different keys of the sample, so each range holds vectors and its neighbours are the nearest on the curve
        index.limits = [np.unique(np.quantile(keys, np.arange(1, ranges) / ranges, method="higher")) for keys in index.keys(sample)]
        return index

    def keys(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Each curve's key for every vector; cells span nine standard deviations, and points beyond stay at the edge."""
        found = []
        for directions, mean, scale, shift in zip(self.directions, self.means, self.scales, self.shifts, strict=True):
            place = ((unit(vectors) @ directions - mean) / scale + 4 + shift) / 9
            found.append(hilbert_keys(np.clip(place * (1 << BITS), 0, (1 << BITS) - 1), BITS))
        return found

    def needed(self, sample: np.ndarray, count: int) -> CurveIndex:
        """The first curves that find TARGET of the `count` nearest vectors of some of the sample, or all."""
        places = [np.searchsorted(limits, keys, side="right") for limits, keys in zip(self.limits, self.keys(sample), strict=True)]
        asked = np.arange(min(PROBES, len(sample)))
        near = unit(sample[asked]) @ unit(sample).T
        near[asked, asked] = -np.inf
        best = np.argsort(-near, axis=1, kind="stable")[:, :count]
        found = np.zeros(best.shape, bool)
        for used, place in enumerate(places, 1):
            found |= np.abs(place[best] - place[asked, None]) <= 1
            if found.mean() >= TARGET:
                break
        return CurveIndex(*(x[:used] for x in (self.directions, self.means, self.scales, self.shifts, self.limits)))

    def ranges_column(self, vectors: str | Column) -> Column:
        """Number of the range that a vector falls into, on each curve."""

        @F.arrow_udf("array<int>")
        def place(batch: pa.Array) -> pa.Array:
            found = [np.searchsorted(limits, keys, side="right") for limits, keys in zip(self.limits, self.keys(matrix(batch)), strict=True)]
            return pa.array(np.stack(found, axis=1).tolist(), pa.list_(pa.int32()))

        return place(vectors)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def dots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of paired rows, added from left to right, so that equal vectors give equal results."""
    return np.cumsum(a * b, axis=-1)[..., -1]


def packed(vectors: pa.Array) -> pa.Array:
    """Each vector's direction, one byte a component, and the factor that brings it back to length one."""
    rows = unit(matrix(vectors))
    scale = np.abs(rows).max(axis=1) / 127
    codes = np.round(rows / scale[:, None]).astype(np.int8)
    return pa.StructArray.from_arrays([pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(scale.astype(np.float32))], ["code", "scale"])


def unpacked(codes: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(codes.to_pylist()), np.int8).reshape(len(codes), -1).astype(np.float32)


def cosine(a: pa.Array, b: pa.Array) -> pa.Array:
    a, b = matrix(a), matrix(b)
    return pa.array(dots(a, b) / (np.sqrt(dots(a, a)) * np.sqrt(dots(b, b))))


def best_in_part(count: int):
    """Function that compares one part's queries with its vectors and keeps each query's best."""

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not len(queries) or not len(vectors):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "near": pa.array([], pa.float32())})
        vectors = vectors.sort_by("vec_id")
        ids, rows, scale = vectors["vec_id"].to_numpy(), unpacked(vectors["code"]), vectors["scale"].to_numpy()
        asked, wanted = queries["query_id"].to_numpy(), unpacked(queries["wanted"])
        parts = []
        for i in range(0, len(asked), 500):
            near = (wanted[i : i + 500] @ rows.T) * scale  # products of whole numbers are exact, so equal vectors tie
            near[asked[i : i + 500, None] == ids] = -np.inf
            top = np.argsort(-near, axis=1, kind="stable")[:, :count] if len(ids) <= 4 * count else top_columns(near, count)
            score = np.take_along_axis(near, top, axis=1)
            real = score > -np.inf
            parts.append((np.repeat(asked[i : i + 500, None], top.shape[1], axis=1)[real], ids[top][real], score[real]))
        return pa.table(dict(zip(("query_id", "vec_id", "near"), map(np.concatenate, zip(*parts, strict=True)), strict=True)))

    return search


def top_columns(near: np.ndarray, count: int) -> np.ndarray:
    """Columns of the largest values of each row, the leftmost on ties."""
    least = -np.partition(-near, count - 1, axis=1)[:, count - 1 : count]
    order = np.where(near > least, 0, np.where(near == least, 1, 2)).astype(np.int8)
    return np.argsort(order, axis=1, kind="stable")[:, :count]


def nearest(vectors: DataFrame, is_query: Column, count: int = 5, curves: int = CURVES, range_rows: int = RANGE_ROWS) -> DataFrame:
    """`query_id`, `rank` from 1, `vec_id` and `score` of the vectors nearest to each row for which `is_query` holds.

    Reads the columns vec_id and embedding, an array of numbers; further columns are ignored.
    """
    spark = vectors.sparkSession
    usable = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')) AND exists(embedding, x -> x != 0)"
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("is_query")).where(f"vec_id IS NOT NULL AND {usable}")
    lengths = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    if not lengths:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, rows = lengths[0]
    vectors = vectors.where(F.size("embedding") == size)
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) <= 1_000_000 * SAMPLE / rows).select("embedding").toArrow()
    sample = matrix(sample["embedding"].combine_chunks())
    index = CurveIndex.fit(sample, curves, max(1, rows // range_rows)).needed(sample, count)

    directions = F.arrow_udf(packed, "struct<code: binary, scale: float>")("embedding").alias("direction")
    placed = stored(vectors.select("vec_id", "is_query", directions, index.ranges_column("embedding").alias("ranges")))
    entries = placed.select("vec_id", "direction.*", "is_query", F.posexplode("ranges").alias("curve", "range"))
    asking = entries.where("is_query").withColumn("range", F.explode(F.expr("array(range - 1, range, range + 1)")))
    parts = lambda df, name: df.groupBy("curve", "range").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias(name))
    split = stored(parts(entries, "parts").join(parts(asking, "query_parts"), ["curve", "range"]))
    split = hint_small(split, split.count())
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    keys = ["curve", "range", "part", "query_part"]
    entries = entries.join(split, ["curve", "range"]).withColumn("part", own("parts")).withColumn("query_part", every("query_parts"))
    asking = asking.join(split, ["curve", "range"]).withColumn("query_part", own("query_parts")).withColumn("part", every("parts"))
    asking = asking.select(*keys, "vec_id", "code").toDF(*(f"asked_{key}" for key in keys), "query_id", "wanted")
    asking = asking.groupBy(*asking.columns[: len(keys)])
    found = asking.cogroup(entries.select(*keys, "vec_id", "code", "scale").groupBy(*keys)).applyInArrow(best_in_part(SPARE * count), FOUND)

    by_query = Window.partitionBy("query_id")
    close = found.distinct().withColumn("place", F.row_number().over(by_query.orderBy(F.desc("near"), "vec_id"))).where(F.col("place") <= SPARE * count)
    wanted = vectors.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("wanted"))
    close = close.select("query_id", "vec_id").join(vectors.select("vec_id", "embedding"), "vec_id").join(wanted, "query_id")
    scored = close.select("query_id", "vec_id", F.arrow_udf(cosine, "double")("wanted", "embedding").alias("score")).distinct()
    ranked = scored.withColumn("rank", F.row_number().over(by_query.orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
