"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints sum the XXH64 bits of all word shingles of a text.  Links between
fingerprints come from an inverted index over byte positions: two 64-bit fingerprints at
most ``d`` bits apart differ in at most ``d`` of their eight bytes, so they share at least
``8 - d`` bytes at the same positions.  A posting therefore collects the fingerprints that
agree on ``8 - d`` positional bytes, the guaranteed minimum, and its members are verified by
their bit distance.

Edge cases: a text without words has fingerprint zero and is linked like any other; a text
with fewer words than a shingle is one shingle; every row gives one row, and a group in which no
document has an id has a null name.  Removal goes by row: of repeated rows one stays, and texts that share
an id, or have none, are documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gambit.functions.materialize import materialize
from gambit.llm.components import components
from gambit.llm.tables import read_table, unused_name

SEED = 42
CHUNK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of the lower-cased (A-Z) white-space separated words of ``text``."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    ends = ends[-n:]
    ones = np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):
        cuts = zip(starts[at:min(at + CHUNK, n)].tolist(), ends[at:at + CHUNK].tolist(), strict=True)
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in cuts], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keys`` of every row and ``fp``, the fingerprint as a signed 64-bit number."""
    names = [*keys, "fp"]
    schema = pa.schema([(name, pa.int64()) for name in names])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch.column(len(keys)).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(prints.view(np.int64))], schema=schema)

    text = F.coalesce(docs["text"].cast("binary"), F.lit(b"")).alias("text")
    return docs.select(*[docs[k].cast("long").alias(k) for k in keys], text).mapInArrow(compute, ", ".join(f"{n} long" for n in names))


def _byte_masks(free: int) -> list[int]:
    """Masks that keep all but ``free`` of the eight bytes, as signed 64-bit numbers."""
    masks = [sum(0xFF << 8 * k for k in range(8) if k not in out) for out in combinations(range(8), free)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _near(prints: np.ndarray, flips: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sorted distinct ``prints`` that differ by one of ``flips``; smaller one first.

    Each fingerprint looks up its possible neighbours, so work and links grow with the
    posting, not with its square.
    """
    left, right = [], []
    for flip in flips:
        other = prints ^ flip
        there = prints[np.minimum(np.searchsorted(prints, other), len(prints) - 1)] == other
        pairs = there & (prints < other)
        left.append(prints[pairs])
        right.append(other[pairs])
    return np.concatenate(left), np.concatenate(right)


def links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """All pairs ``(a, b)`` of distinct fingerprints ``fp`` at most ``max_bits`` bits apart."""
    if not 1 <= max_bits <= 3:
        raise ValueError("the positional index is selective for one to three differing bits")
    masks = _byte_masks(max_bits)
    keys: Column = F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks])
    postings = (prints.select("fp", F.posexplode(keys).alias("bytes", "key"))
                .groupBy("bytes", "key").agg(F.collect_list("fp").alias("fps"))
                .where(F.size("fps") > 1).select("fps"))
    bits = [1 << k for k in range(64)]
    flips = np.array([sum(c) for n in range(1, max_bits + 1) for c in combinations(bits, n)], np.uint64).view(np.int64)
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            pairs = [few_or_many(np.sort(fps.values.to_numpy())) for fps in column]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([p[k] for p in pairs] or [np.empty(0, np.int64)])) for k in (0, 1)],
                schema=schema)

    def few_or_many(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(fps) > 64:
            return _near(fps, flips)
        a, b = np.triu_indices(len(fps), 1)
        close = np.bitwise_count((fps[a] ^ fps[b]).view(np.uint64)) <= max_bits
        return fps[a[close]], fps[b[close]]

    return postings.mapInArrow(verify, "a long, b long").distinct()


def _with_first(prints: DataFrame, order: Column, max_bits: int) -> DataFrame:
    """``prints`` with ``first``, the smallest ``order`` reachable over near-duplicate links."""
    groups = materialize(prints.groupBy("fp").agg(F.min(order).alias("first")))
    roots = materialize(components(links(groups, max_bits)))
    rooted = groups.join(roots, groups.fp == roots.node, "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = materialize(rooted.where("root is not null").groupBy("root").agg(F.min("first").alias("smallest")))
    named = materialize(rooted.join(smallest, "root").select("fp", F.col("smallest").alias("first")))
    return prints.join(named, "fp")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fp, component_id)``: the smallest id reachable over near-duplicate links."""
    prints = materialize(fingerprints(docs, shingle_words))
    return _with_first(prints, F.col("doc_id"), max_bits).select("doc_id", "fp", F.col("first").alias("component_id"))


def one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with exactly one row of each near-duplicate group: one with the smallest id, null last."""
    row = unused_name(docs, "row")
    rows = materialize(docs.withColumn(row, F.monotonically_increasing_id()))
    prints = materialize(fingerprints(rows, shingle_words, ("doc_id", row)))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(row).alias("row"))
    extra = _with_first(prints, order, max_bits).where(F.col(row) != F.col("first.row")).select(row)
    return rows.join(extra, row, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def near_duplicate_report(spark, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
