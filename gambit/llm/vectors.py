"""Integer vectors and exact inner products, shared by the searches over embeddings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXACT_FLOAT = 2.0 ** 53


def integer_vectors(table: DataFrame, scale: int, *others: str) -> DataFrame:
    """``(vec_id, *others, v)`` with every component x turned into floor(scale * x).

    Vectors that are null or hold null or non-finite components are left out.
    """
    x = F.transform(table["embedding"], lambda c: c.cast("double"))
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return table.where(finite).select(table["vec_id"].cast("long").alias("vec_id"), *[table[c].cast("long").alias(c) for c in others],
                                      F.transform(x, lambda c: F.floor(c * scale).cast("long")).alias("v"))


def by_length(vectors: pa.ChunkedArray | pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrix of the vectors of each length."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for n in np.unique(lengths):
        at = np.flatnonzero(lengths == n)
        yield at, vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(at), n)


def products_are_exact_in_float(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether no sum of products of the rows of ``a`` and ``b`` can lose a digit in floating point."""
    return float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1]) < EXACT_FLOAT


def top(q: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k highest scores of each ``q``, best first, ties by smaller id."""
    order = np.lexsort((ids, -scores, q))
    q, ids, scores = q[order], ids[order], scores[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q, side="left")
    return q[rank < k], ids[rank < k], scores[rank < k]
