"""Compression of vectors to short codes, one codebook entry for each part of a vector.

Vectors are turned into whole numbers and cut into `parts` parts of equal length (if the length doesn't
divide, the first parts are one longer). The codebook of each part starts as that part of the vectors of
smallest vec_id. Each round assigns every part to the nearest entry, by squared distance with ties to the
lower index, and moves each entry to the floor of the mean of its parts; an entry without parts stays.

Finding the nearest entry rests on a few fixed pivots. Every part's distance to the pivots is computed
once and stored. The distance of an entry to the same pivots then gives a lower bound of its distance to
the part. Entries are tried in the order of that bound, and those whose bound is above the best distance
found so far are never evaluated. Evaluations are exact, so the pivots change the work but not the result.

Only the codebooks pass through Spark's driver. Vectors that are null or empty, hold null or non-finite
components or differ in length from most are left out. Repeated rows are coded each. An empty table gives
no codes and empty codebooks; with fewer vectors than entries the codebooks are that much smaller.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.stored import stored
from marketlens.llm.vectors import lists, matrix, scaled

PIVOTS = 4
#: Places, in the order of the lower bounds, at which the best distance is brought up to date.
WAVES = (0, 1, 4, 12, 64, 256)


def cut(values: np.ndarray, parts: int) -> np.ndarray:
    """Rows cut into parts, as an array of row, part and component; shorter parts end in a zero."""
    pieces = np.array_split(values.astype(np.int64), parts, axis=1)
    width = pieces[0].shape[1]
    return np.stack([np.pad(piece, ((0, 0), (0, width - piece.shape[1]))) for piece in pieces], axis=1)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.square(a - b).sum(axis=-1)


def choose_pivots(entries: np.ndarray) -> np.ndarray:
    """PIVOTS entries of one part's codebook that lie far apart."""
    chosen = [0]
    while len(chosen) < min(PIVOTS, len(entries)):
        chosen.append(int(distances(entries[:, None], entries[chosen]).min(axis=1).argmax()))
    return entries[chosen]


def nearest_entries(values: np.ndarray, near: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry and the squared distance to it; `near` holds the parts' distances to the pivots."""
    count = len(entries)
    entry_near = np.sqrt(distances(entries[:, None], pivots)).astype(np.float32)
    bound = np.zeros((len(values), count), np.float32)
    for own, other in zip(near.T, entry_near.T, strict=True):
        rounding = 1e-6 * (own[:, None] + other)
        np.maximum(bound, np.abs(own[:, None] - other) - rounding, out=bound)
    order = np.argsort(bound, axis=1)
    bound = np.square(np.take_along_axis(bound, order, axis=1).astype(np.float64)) * (1 - 1e-6)
    best = np.full(len(values), np.iinfo(np.int64).max)  # distance and index in one number, so that ties go to the lower index
    for start, end in zip(WAVES, (*WAVES[1:], count), strict=True):
        row, place = np.nonzero(bound[:, start:end] <= (best // count)[:, None])
        entry = order[row, start + place]
        np.minimum.at(best, row, distances(values[row], entries[entry]) * count + entry)
    return best % count, best // count


def assigned(batch: pa.RecordBatch, codebooks: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts, codes and squared distances of a batch of stored vectors."""
    values = cut(matrix(batch["values"]), len(codebooks))
    near = matrix(batch["near"]).reshape(len(values), len(codebooks), -1)
    found = [nearest_entries(values[:, i], near[:, i], codebooks[i], pivots[i]) for i in range(len(codebooks))]
    return values, np.stack([codes for codes, _ in found], axis=1), np.stack([far for _, far in found], axis=1)


def pivot_distances(pivots: np.ndarray) -> Callable:
    def measure(values: pa.Array) -> pa.Array:
        near = np.sqrt(distances(cut(matrix(values), len(pivots))[:, :, None], pivots))
        return lists(near.reshape(len(values), -1).astype(np.float32))

    return F.arrow_udf(measure, "array<float>")


def part_sums(codebooks: np.ndarray, pivots: np.ndarray) -> Callable:
    """Function that adds up, over a partition, the parts assigned to each entry."""
    parts, count, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, count, width + 1), np.int64)
        for batch in batches:
            values, codes, _ = assigned(batch, codebooks, pivots)
            for i in range(parts):
                np.add.at(sums[i], codes[:, i], np.pad(values[:, i], ((0, 0), (0, 1)), constant_values=1))
        place = np.arange(sums.size)
        yield pa.RecordBatch.from_pydict({"place": place, "total": sums.reshape(-1)})

    return add


def compress(vectors: DataFrame, *keep: str, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, list[np.ndarray]]:
    """vec_id, the columns `keep`, `code` (one entry index a part) and `error` (summed squared distances), and the codebooks.

    Reads the columns vec_id, embedding and `keep`; further columns are ignored.
    """
    whole, length = scaled(vectors, *keep)
    first = matrix(whole.orderBy("vec_id", "values").limit(entries).select("values").toArrow()["values"]) if length else np.zeros((0, parts))
    codebooks = cut(first, parts).swapaxes(0, 1)
    kinds = [f"`{name}` {kind}" for name, kind in whole.drop("values").dtypes]
    schema = ", ".join([*kinds, "code array<int>", "error long"])
    if not len(first):
        return vectors.sparkSession.createDataFrame([], schema), list(codebooks)
    pivots = np.stack([choose_pivots(book) for book in codebooks])
    measured = stored(whole.withColumn("near", pivot_distances(pivots)("values")))
    for _ in range(rounds):
        totals = measured.mapInArrow(part_sums(codebooks, pivots), "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
        sums = totals.orderBy("place").toArrow()["total"].to_numpy().reshape(parts, len(first), -1)  # as large as the codebooks
        members = sums[:, :, -1:]
        codebooks = np.where(members > 0, sums[:, :, :-1] // np.maximum(members, 1), codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, codes, far = assigned(batch, codebooks, pivots)
            columns = [batch[name] for name in ("vec_id", *keep)]
            yield pa.RecordBatch.from_arrays([*columns, lists(codes.astype(np.int32)), pa.array(far.sum(axis=1))], names=["vec_id", *keep, "code", "error"])

    widths = [len(piece) for piece in np.array_split(np.arange(length), parts)]
    return measured.mapInArrow(encode, schema), [book[:, :width] for book, width in zip(codebooks, widths, strict=True)]
