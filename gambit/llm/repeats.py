"""Removing byte strings that already occurred, within or across documents.

A byte goes if some string of ``length`` bytes around it also starts earlier: in a document
with a smaller id, or earlier in the same one.  Positions with the same q-gram share a bucket, and a
bucket that is still ambiguous is refined by longer strings around its q-gram, round by round.
Buckets are named by 64-bit hashes of these strings, computed from the text anew each round, so
that a text can name its buckets without a global sort; equal hashes count as equal strings.

Only starts that matter are handled one by one.  All windows of a text are grouped into blocks
around the smallest q-gram they hold; equal windows have equal q-grams at equal places.  A
block that occurred before as a whole repeats with all its windows, a block whose bucket holds
nothing else has no repeat, and only blocks that agree in part are cut into smaller ones
and refined, down to single windows.

Edge cases: a null text is empty; texts shorter than ``length`` lose nothing; every row gives one
row: rows that share an id follow each other in the order of a hash of their texts, those without an id come last.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gambit.functions.materialize import materialize
from gambit.llm.tables import id_and_bytes, read_table

GRAM = 32
#: Bytes hashed at a time, and blocks combined at a time before they leave a task.
CHUNK, COMBINED = 1 << 19, 1 << 20
#: Different blocks of one bucket that a task sends to the bucket's own partition.
BUCKET_SHARE = 32
ORDINARY, AMBIGUOUS, REPEATED, SPREAD = range(4)
FIELDS = ("bucket", "block", "doc_id", "anchor", "first", "last", "state")
BLOCK_SCHEMA = "bucket long, block long, doc_id long, anchor int, first int, last int, state int"
BLOCK_ARROW = pa.schema([(n, pa.int64() if n in FIELDS[:3] else pa.int32()) for n in FIELDS])


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One identifier from two, in order."""
    x = a * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x += b
    x *= np.uint64(0xC2B2AE3D27D4EB4F)
    x ^= x >> np.uint64(32)
    return x


class Buckets:
    """Bucket identifiers of the strings of a byte buffer."""

    def __init__(self, data: bytes):
        ids, size = np.frombuffer(data, np.uint8).astype(np.uint64), 1
        while size < GRAM:
            ids, size = mix(ids[:-size], ids[size:]), 2 * size
        self.grams = ids
        self.doubled = mix(ids[:-GRAM], ids[GRAM:])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Identifiers of strings of two to six q-grams' length, by their ends and middle."""
        size, d = 2 * GRAM, self.doubled
        middle = mix(d[start], d[start + (length - size) // 2])
        return mix(middle, d[start + length - size]) + np.asarray(length).astype(np.uint64)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while 2 * done <= width:
        values, done = np.minimum(values[:-done], values[done:]), 2 * done
    rest = width - done
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def pieces(texts: Iterable[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Texts in groups of about CHUNK bytes as (text, offset, part); parts overlap by a window."""
    group, size = [], 0
    for k, text in enumerate(texts):
        for at in range(0, len(text) - length + 1, CHUNK):
            part = text[at:at + CHUNK + length - 1]
            group.append((k, at, part))
            size += len(part)
            if size >= CHUNK:
                yield group
                group, size = [], 0
    if group:
        yield group


def first_blocks(ids: np.ndarray, texts: list[bytes], length: int) -> Iterator[np.ndarray]:
    """Blocks of consecutive windows with the same smallest q-gram, its anchor."""
    for group in pieces(texts, length):
        owner, offset = np.array([(k, at) for k, at, _ in group]).T
        sizes = np.array([len(part) for *_, part in group])
        begins = np.cumsum(sizes) - sizes
        found = Buckets(b"".join(part for *_, part in group))
        places = np.arange(len(found.grams), dtype=np.uint64)
        # High bits order the q-grams, low bits hold their places: the leftmost smallest wins.
        ordered = (found.grams & ~np.uint64(4 * CHUNK - 1)) | places
        anchors = (sliding_min(ordered, length - GRAM + 1) & np.uint64(4 * CHUNK - 1)).astype(np.int64)
        piece = np.repeat(np.arange(len(group)), sizes)[:len(anchors)]
        valid = np.arange(len(anchors)) <= (begins + sizes - length)[piece]
        starts = np.flatnonzero(valid & np.concatenate([[True], (np.diff(anchors) != 0) | (np.diff(piece) != 0)]))
        ends = np.minimum(np.concatenate([starts[1:], [len(anchors)]]) - 1, (begins + sizes - length)[piece[starts]])
        anchor, piece = anchors[starts], piece[starts]
        block = mix(found.of(starts, ends - starts + length), (anchor - starts).astype(np.uint64))
        shift = offset[piece] - begins[piece]
        yield np.stack([found.grams[anchor].view(np.int64), block.view(np.int64), ids[owner[piece]],
                        anchor + shift, starts + shift, ends + shift])


def finer_blocks(ids: np.ndarray, texts: list[bytes], blocks: list[list[dict]], width: int, length: int) -> Iterator[np.ndarray]:
    """The given blocks cut into parts of ``width`` windows at fixed distances from the anchor."""
    rows = [(k, b["anchor"], b["first"], b["last"]) for k, own in enumerate(blocks) for b in own]
    for at in range(0, len(rows), CHUNK // 128):
        group = rows[at:at + CHUNK // 128]
        owner, anchor, first, last = np.array(group, np.int64).T
        found = Buckets(b"".join(texts[k][a:b + length] for k, _, a, b in group))
        sizes = last - first + length
        shift = np.cumsum(sizes) - sizes - first  # from places in the text to places in the buffer
        nearest, farthest = (anchor - last) // width, (anchor - first) // width
        n = farthest - nearest + 1
        row = np.repeat(np.arange(len(group)), n)
        part = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + nearest[row]
        end = anchor[row] - width * part
        begin = np.maximum(first[row], end - width + 1)
        stop = np.minimum(last[row], end)
        bucket = found.of(end + shift[row], length - width + 1)
        block = mix(found.of(begin + shift[row], stop - begin + length), (anchor[row] - begin).astype(np.uint64))
        yield np.stack([bucket.view(np.int64), block.view(np.int64), ids[owner[row]], anchor[row], begin, stop])


def combined(parts: list[np.ndarray]) -> pa.RecordBatch:
    """Blocks of one task, decided as far as the task can tell.

    Later copies of a block are repeats wherever the first one is.  A bucket with very many
    different blocks is ambiguous; most of them are marked so here and spread, so that no
    partition has to take in all blocks of a frequent bucket.
    """
    rows = np.concatenate(parts, axis=1)
    bucket, block, doc, _, first, _ = rows
    order = np.lexsort((first, doc, block, bucket))
    rows = rows[:, order]
    bucket, block = rows[0], rows[1]
    new_bucket = np.concatenate([[True], bucket[1:] != bucket[:-1]])
    new_block = new_bucket | np.concatenate([[True], block[1:] != block[:-1]])
    nth = np.cumsum(new_block)
    group = np.cumsum(new_bucket) - 1
    nth -= nth[new_bucket][group] - 1
    many = (np.maximum.reduceat(nth, np.flatnonzero(new_bucket)) > BUCKET_SHARE)[group]
    state = np.where(many, np.where(nth > BUCKET_SHARE, SPREAD, AMBIGUOUS), ORDINARY)
    state[~new_block] = REPEATED
    away = state >= REPEATED
    bucket[away] = mix(rows[2, away].view(np.uint64), rows[4, away].astype(np.uint64)).view(np.int64)
    # Back in document order, in which neighbouring rows are alike and take less room in a shuffle.
    back = np.argsort(order)
    columns = [*rows[:, back], state[back]]
    return pa.RecordBatch.from_arrays([pa.array(c).cast(t.type) for c, t in zip(columns, BLOCK_ARROW, strict=True)], schema=BLOCK_ARROW)


def _emit(made: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0
    for part in made:
        waiting.append(part)
        size += part.shape[1]
        if size >= COMBINED:
            yield combined(waiting)
            waiting, size = [], 0
    if size:
        yield combined(waiting)


def _decided(blocks: DataFrame) -> DataFrame:
    """Blocks that repeat an earlier one (``repeated``) and those still ambiguous."""
    bucket = Window.partitionBy("bucket")
    nth = F.row_number().over(Window.partitionBy("bucket", "block").orderBy("doc_id", "first"))
    ambiguous = (F.min("block").over(bucket) != F.max("block").over(bucket)) | (F.max(F.col("state") == AMBIGUOUS).over(bucket))
    decided = blocks.select("doc_id", "anchor", "first", "last", "state", nth.alias("nth"), ambiguous.alias("ambiguous"))
    settled = F.col("state") >= REPEATED
    return materialize(decided.select(
        "doc_id", "anchor", "first", "last",
        F.when(settled, F.col("state") == REPEATED).otherwise(F.col("nth") > 1).alias("repeated"),
        (settled | F.col("ambiguous")).alias("open")).where("repeated or open").drop("open"))


def repeated_blocks(docs: DataFrame, length: int = 100, widths: tuple[int, ...] = (8, 1)) -> DataFrame:
    """``(doc_id, first, last)``: runs of window starts whose windows also start earlier.

    ``docs`` has unique ids and texts as bytes.
    """
    if not 3 * GRAM <= length <= 4 * GRAM:
        raise ValueError("the length must be three to four q-grams")

    def first_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _emit(part for b in batches for part in first_blocks(_ids(b), b.column(1).to_pylist(), length))

    found = _decided(docs.mapInArrow(first_level, BLOCK_SCHEMA))
    repeated = found.where("repeated")
    for width in widths:
        def next_level(batches: Iterator[pa.RecordBatch], width: int = width) -> Iterator[pa.RecordBatch]:
            return _emit(part for b in batches for part in finer_blocks(
                _ids(b), b.column(1).to_pylist(), b.column(2).to_pylist(), width, length))

        still_open = (found.where("not repeated").groupBy("doc_id")
                      .agg(F.collect_list(F.struct("anchor", "first", "last")).alias("blocks")))
        found = _decided(docs.join(still_open, "doc_id").select("doc_id", "text", "blocks").mapInArrow(next_level, BLOCK_SCHEMA))
        repeated = repeated.unionByName(found.where("repeated"))
    return repeated.select("doc_id", "first", "last")


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(0).to_numpy(zero_copy_only=False)


def runs(blocks: list[dict] | None, length: int) -> list[tuple[int, int]]:
    """Merged byte ranges covered by the windows of the given blocks."""
    out: list[tuple[int, int]] = []
    for first, last in sorted((b["first"], b["last"]) for b in blocks or ()):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], last + length)
        else:
            out.append((first, last + length))
    return out


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``(doc_id, n_bytes, removed, kept)``: removed byte ranges and the bytes that are left."""
    texts, keys = id_and_bytes(docs), None
    if not texts.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        # Keys in the order of the documents take the place of ids that don't tell rows apart.
        order = F.col("doc_id").asc_nulls_last(), F.xxhash64("text")
        numbered = materialize(texts.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("key", F.monotonically_increasing_id()))
        texts, keys = numbered.select(F.col("key").alias("doc_id"), "text"), numbered.select("key", F.col("doc_id").alias("id"))
    blocks = repeated_blocks(texts, length).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("blocks"))
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()),
                        ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts_, found = (c.to_pylist() for c in batch.columns)
            gone = [runs(own, length) for own in found]
            kept = [b"".join(text[a:b] for a, b in zip([0, *[e for _, e in own]], [*[s for s, _ in own], len(text)], strict=True))
                    for text, own in zip(texts_, gone, strict=True)]
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array([len(t) for t in texts_], pa.int64()),
                pa.array([[{"start": a, "end": b} for a, b in own] for own in gone], schema.field("removed").type),
                pa.array(kept, pa.binary())], schema=schema)

    left = (texts.join(blocks, "doc_id", "left").select("doc_id", "text", "blocks")
            .mapInArrow(cut, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"))
    return left if keys is None else left.join(keys, left["doc_id"] == keys["key"]).select(F.col("id").alias("doc_id"), *left.columns[1:])


def repeat_report(spark, folder: str) -> DataFrame:
    """What repeated strings take from every document, with a digest of the rest."""
    left = without_repeats(read_table(spark, folder, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return left.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
