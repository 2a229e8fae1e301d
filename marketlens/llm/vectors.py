"""Tables of vectors as whole numbers, for operators that must give the same result on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256
#: Scaled components beyond this are set to it, so that products and sums of squares stay exact.
LARGEST = 1 << 22


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of an array."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), len(flat) // max(1, len(vectors)))


def lists(values: np.ndarray) -> pa.Array:
    """Rows of an array as lists."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.reshape(-1))


def scaled(vectors: DataFrame, *keep: str) -> tuple[DataFrame, int]:
    """vec_id, the columns `keep` and `values`, floor(256 * component) of `embedding`, and how many values a row has.

    Rows with a null vec_id or vector, or with a null or non-finite component, are left out, and so are
    vectors whose length isn't the commonest one.
    """
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    kept = vectors.where(f"vec_id IS NOT NULL AND size(embedding) > 0 AND {finite}")
    lengths = kept.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = lengths["length"] if lengths else 0
    values = f"transform(embedding, x -> int(greatest(-{LARGEST}, least({LARGEST}, floor({SCALE} * double(x))))))"
    return kept.where(F.size("embedding") == length).select("vec_id", *keep, F.expr(values).alias("values")), length
