"""Exact top-k search by inner product, pruned with segment statistics.

Vectors are cut into equal segments.  The inner product of two segments of length ``n`` is at
most ``n * (m1 * m2 + d1 * d2)`` with their means ``m`` and deviations ``d`` (Cauchy-Schwarz on
what is left after the mean); with fixed lengths this is the same as a lower bound on their
distance.  Bounds are taken from coarse segments to fine ones; only pairs that still can reach
the query's threshold get an exact product.

Queries are stored in blocks of bounded size in the shared folder.  Each task reads them there, one
after the other, for its own rows.  The threshold of a query is its k-th best exact score among the
rows that the task has compared before, so it never cuts a result.

Edge cases: vectors that are null or hold null or non-finite values take no part; vectors of
different lengths are not compared; equal scores are ordered by id; a query with fewer than
k partners returns them all; repeated ids are separate candidates, but never of themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gambit.functions.materialize import materialize
from gambit.llm.shared_blocks import read_block, stored_blocks
from gambit.llm.tables import read_table
from gambit.llm.vectors import by_length, integer_vectors, products_are_exact_in_float, top

SCALE = 1024
PAIRS = 1 << 16
#: Rows that a task holds while it goes through the queries.
HELD = 1 << 16


def segment_statistics(v: np.ndarray, segments: int) -> np.ndarray:
    """Per row the scaled means and deviations of its segments: dot products of these are bounds."""
    parts = np.array_split(v, segments, axis=1)
    roots = np.sqrt([p.shape[1] for p in parts])
    means = np.stack([p.mean(axis=1) for p in parts], axis=1)
    spread = np.stack([p.std(axis=1) for p in parts], axis=1)
    return np.concatenate([means * roots, spread * roots], axis=1)


def _levels(dim: int) -> list[int]:
    return [n for n in (2, 8) if 4 * n <= dim]


def pair_products(a: np.ndarray, b: np.ndarray, q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Products of the rows ``a[q]`` and ``b[r]``, some pairs at a time."""
    parts = [np.einsum("ij,ij->i", a[q[i:i + PAIRS]], b[r[i:i + PAIRS]]) for i in range(0, len(q), PAIRS)]
    return np.concatenate(parts) if parts else np.empty(0, a.dtype)


def exact_products(a: np.ndarray, b: np.ndarray, q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Integer products of row pairs, in floating point where no sum can lose a digit."""
    if products_are_exact_in_float(a, b):
        a, b = a.astype(np.float64), b.astype(np.float64)
    return pair_products(a, b, q, r).astype(np.int64)


class QueryBlock:
    """A block of query vectors of one length with their score thresholds."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.floor = np.full(len(ids), np.iinfo(np.int64).min)
        self.statistics = {n: segment_statistics(vectors, n) for n in _levels(vectors.shape[1])}

    def survivors(self, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, row of ``v``) whose bounds reach the query's threshold."""
        if not self.statistics:
            q, r = np.indices((len(self.ids), len(v))).reshape(2, -1)
            return q, r
        q = r = None
        for n, own in self.statistics.items():
            theirs = segment_statistics(v, n)
            bound = own @ theirs.T if q is None else pair_products(own, theirs, q, r)
            floor = self.floor[:, None] if q is None else self.floor[q]
            possible = bound + 1e-9 * np.abs(bound) + 1 >= floor
            q, r = np.nonzero(possible) if q is None else (q[possible], r[possible])
        return q, r

    def best(self, ids: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Up to k best ``(query row, id, score)`` per query among the given vectors."""
        q, r = self.survivors(v)
        other = self.ids[q] != ids[r]
        q, r = q[other], r[other]
        scores = exact_products(self.vectors, v, q, r)
        reach = scores >= self.floor[q]
        return top(q[reach], ids[r[reach]], scores[reach], self.k)

    def raise_floor(self, q: np.ndarray, scores: np.ndarray) -> None:
        """Lift the thresholds of queries that already have k results, given best first."""
        last = np.flatnonzero(np.bincount(q, minlength=len(self.ids)) >= self.k)
        ends = np.searchsorted(q, last, side="right") - 1
        self.floor[last] = np.maximum(self.floor[last], scores[ends])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, block: int = 2048) -> DataFrame:
    """``query_id, rank, vec_id, score`` for the k largest inner products of every query.

    ``block`` bounds the queries read at once and the rows compared in one step.
    """
    files = stored_blocks(queries, block)
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def search(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        ids = table["vec_id"].to_numpy()
        rows = {v.shape[1]: (ids[at], v) for at, v in by_length(table["v"])}
        for name in files:
            asked = read_block(name)
            for at, own in by_length(asked["v"]):
                theirs, v = rows.get(own.shape[1], (ids[:0], own[:0]))
                queries_ = QueryBlock(asked["vec_id"].to_numpy()[at], own, k)
                best = (np.empty(0, np.int64),) * 3
                for start in range(0, len(v), block):
                    found = queries_.best(theirs[start:start + block], v[start:start + block])
                    best = top(*map(np.concatenate, zip(best, found, strict=True)), k)
                    queries_.raise_floor(best[0], best[2])
                yield pa.RecordBatch.from_arrays([pa.array(queries_.ids[best[0]]), pa.array(best[1]), pa.array(best[2])], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= HELD:
                yield from search(held)
                held, n = [], 0
        if n:
            yield from search(held)

    found = vectors.select("vec_id", "v").mapInArrow(run, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_report(spark, folder: str) -> DataFrame:
    """The ten best partners of every vector whose id is divisible by 100."""
    vectors = materialize(integer_vectors(read_table(spark, folder, "embeddings"), SCALE))
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
