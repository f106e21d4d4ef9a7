"""Finding and removing benchmark passages in documents.

A generalised suffix automaton of the normalised benchmark items runs over the words of
every document and follows the longest run of words shared with any item.  Runs as long
as a window mark the words they cover.

Edge cases: a null or empty text has no words and no overlap; an item without words is
never found; an item shorter than a window is searched as a whole; repeated items count
once per id; an item with a null id marks words but is not listed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit.llm.shared_blocks import read_block, stored_blocks
from gambit.llm.suffix_automaton import WindowAutomaton
from gambit.llm.tables import id_and_bytes, read_table, rows_of

WORD = re.compile(rb"[0-9a-zA-Z\x80-\xff]+")
# A-Z become a-z; every other ASCII byte that is no letter or digit separates words.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters and digits and of non-ASCII characters."""
    return text.translate(FOLD).split()


#: Bytes of text that a task holds while it goes through several blocks of the benchmark.
HELD = 128 << 20
_automata: dict[tuple[str, int], WindowAutomaton] = {}


def _automaton(name: str, window: int) -> WindowAutomaton:
    """The automaton of one stored block; a worker process keeps the last one."""
    if (name, window) not in _automata:
        _automata.clear()
        _automata[name, window] = WindowAutomaton(((k, words_of(t)) for k, t in rows_of(read_block(name))), window)
    return _automata[name, window]


class Benchmark:
    """Benchmark items as blocks in the shared folder, each searched by an automaton of its own."""

    def __init__(self, items: DataFrame, window: int, block_bytes: int):
        texts = id_and_bytes(items, "item_id")
        self.window, self.files = window, stored_blocks(texts, block_bytes, F.octet_length("text"))

    def scan(self, texts: list[bytes]) -> list[tuple[int, list[tuple[int, int]], set]]:
        """Per text: number of words, merged word spans found in the benchmark, item ids."""
        results = [(0, [], set())] * len(texts)
        for name in self.files:
            automaton = _automaton(name, self.window)
            for k, text in enumerate(texts):
                words = words_of(text)
                spans, ids = automaton.scan(words)
                _, before, known = results[k]
                results[k] = len(words), merged(before + spans) if spans else before, known | ids
        return results

    def scanned(self, batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list]]:
        """Each batch with what ``scan`` finds in a text column.

        With several blocks, batches are held back and searched together, so that a task builds
        each automaton once for all the texts it can hold.
        """
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.column(column).nbytes
            if len(self.files) == 1 or size >= HELD:
                yield from self._together(held, column)
                held, size = [], 0
        if held:
            yield from self._together(held, column)

    def _together(self, held: list[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list]]:
        found = self.scan([t or b"" for batch in held for t in batch.column(column).cast(pa.large_binary()).to_pylist()])
        at = 0
        for batch in held:
            yield batch, found[at:at + batch.num_rows]
            at += batch.num_rows


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def benchmark_overlaps(docs: DataFrame, items: DataFrame, window: int = 10,
                       block_bytes: int = 8 << 20) -> DataFrame:
    """Per document: ``n_words``, the covered word ``spans`` and the ``item_ids`` found.

    ``block_bytes`` is about the benchmark text that one automaton holds; a larger benchmark
    is searched block by block.
    """
    benchmark = Benchmark(items, window, block_bytes)
    schema = "doc_id long, n_words long, spans array<struct<start: long, end: long>>, item_ids array<long>"
    arrow = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()),
                       ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                       ("item_ids", pa.list_(pa.int64()))])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in benchmark.scanned(batches, 1):
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0),
                "n_words": [n for n, _, _ in found],
                "spans": [[{"start": a, "end": b} for a, b in spans] for _, spans, _ in found],
                "item_ids": [sorted(x for x in items if x is not None) for _, _, items in found],
            }, schema=arrow)

    return id_and_bytes(docs).mapInArrow(search, schema)


def without_benchmark(docs: DataFrame, items: DataFrame, window: int = 10,
                      max_coverage: float = 0.8, block_bytes: int = 8 << 20) -> DataFrame:
    """``docs`` with benchmark passages cut out of their texts.

    A document whose words are covered to more than ``max_coverage`` is left out whole.
    All columns are kept; ``n_chars``, if there, follows the new text.
    """
    benchmark = Benchmark(items, window, block_bytes)
    at = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in benchmark.scanned(batches, at):
            column = batch.column(at)
            texts = column.cast(pa.large_binary()).to_pylist()
            kept, changed = [], list(texts)
            for k, (n, spans, _) in enumerate(found):
                if spans:
                    changed[k] = cut_words(texts[k], spans)
                kept.append(sum(b - a for a, b in spans) <= max_coverage * n)
            new = pa.array(changed, pa.large_binary()).cast(pa.large_string()).cast(column.type)
            columns = [new if k == at else c for k, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema).filter(pa.array(kept, pa.bool_()))

    cleaned = docs.mapInArrow(clean, docs.schema)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def cut_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the words in ``spans`` and what stands between them."""
    places = [m.span() for m in WORD.finditer(text)]
    out, last = [], 0
    for start, end in spans:
        out.append(text[last:places[start][0]])
        last = places[end - 1][1]
    return b"".join([*out, text[last:]])


def contamination_report(spark, folder: str) -> DataFrame:
    """Overlap of every document with the benchmark, as counts and a digest of the item ids."""
    found = benchmark_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    names = F.array_sort(F.transform("item_ids", lambda x: x.cast("string")))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"),
                        F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))
