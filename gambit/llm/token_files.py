"""Token ids as Arrow files of equal-length sequences.

Each file is an Arrow IPC stream with a footer, whose record batches hold fixed-size lists:
``tokens`` (one sequence a row, in the narrowest unsigned type that holds the vocabulary),
``mask`` (true for real tokens, false for the padding of a file's last sequence), and as
ordinary lists the ``doc_ids`` that end in the sequence with the positions ``doc_ends`` of
their end tokens.  A memory-mapped file gives any sequence and its mask without copying:
row ``n`` is row ``n % BATCH`` of batch ``n // BATCH``.

Files follow each other in ascending document order; a document may run over several
sequences but never over two files.

Edge cases: a null or empty text is just its end token; repeated and null ids are documents of
their own, null ids first; an empty table gives no files.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gambit.functions.materialize import materialize
from gambit.llm.tables import read_table
from gambit.session import work_folder

BATCH = 64
CACHED_PIECES = 600_000
#: Documents encoded together.
TOGETHER = 128
#: A space belongs to the word after it: before it, a byte-level tokenizer always splits.
BEFORE_SPACE = re.compile(r"(?<=\S)(?= )|(?= \S)")
SPACE = "\u0120"  # how byte-level vocabularies write a space
ODD_SPACE = re.compile(r"\s (?:\s|$)")


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, remembering the ids of frequent pieces.

    Such a tokenizer never merges across a space that starts a word, so a text's ids are those
    of its pieces joined.  Texts with the tokenizer's added tokens are encoded whole, and so is
    every text if the tokenizer changes or splits texts in another way.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.type = np.dtype(np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}  # ids of a word after a space
        self.spaced = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.spaced[[n for token, n in self.tokenizer.get_vocab().items() if token.startswith(SPACE)]] = True
        self.by_piece = self._splits_at_spaces()

    def _splits_at_spaces(self) -> bool:
        """Whether the tokenizer is plain byte-level BPE, without normaliser or added leading space."""
        kind = type(self.tokenizer.pre_tokenizer).__name__
        return (kind == "ByteLevel" and self.tokenizer.normalizer is None
                and not self.tokenizer.pre_tokenizer.add_prefix_space and self.tokenizer.pre_tokenizer.use_regex)

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.type).tobytes() for e in found]

    def _pieces(self, text: str) -> list[str]:
        """The start of a text, then its other pieces without the space that each begins with."""
        if not self.by_piece or any(token in text for token in self.added):
            return [text]
        if ODD_SPACE.search(text):
            first, *rest = BEFORE_SPACE.split(text)
            return [first, *[piece[1:] for piece in rest]]
        return text.split(" ")

    def _learn(self, words: set[str]) -> None:
        """Encode new words as one text: each starts with the token that has its space."""
        plain = [w for w in words if w and " " not in w and not w[0].isspace() and not w[-1].isspace()]
        odd = list(words.difference(plain))
        self.known.update(zip(odd, self._whole([" " + w for w in odd]), strict=True))
        if plain:
            ids, = self._whole([" " + " ".join(plain)])
            size = self.type.itemsize
            starts = (np.flatnonzero(self.spaced[np.frombuffer(ids, self.type)]) * size).tolist()
            cuts = zip(starts, [*starts[1:], len(ids)], strict=True)
            self.known.update(zip(plain, [ids[a:b] for a, b in cuts], strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of some texts; their new words go to the tokenizer together."""
        split = [self._pieces(text) for text in texts]
        starts = self._whole([pieces.pop(0) for pieces in split])
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > CACHED_PIECES:
            self.known.clear()
            new = set().union(*split)
        self._learn(new)
        known = self.known
        return [start + b"".join([known[word] for word in words]) for start, words in zip(starts, split, strict=True)]


class SequenceWriter:
    """Lays documents end to end and writes them as sequences of ``length`` tokens."""

    def __init__(self, sink: pa.NativeFile, length: int, token_type: np.dtype):
        self.length, self.type = length, token_type
        self.schema = pa.schema([("tokens", pa.list_(pa.from_numpy_dtype(token_type), length)), ("mask", pa.list_(pa.bool_(), length)),
                                 ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int32()))])
        self.file = pa.ipc.new_file(sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.ends: list[tuple[int | None, int]] = []
        self.n_waiting = self.n_tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n_tokens += len(ids)
        self.ends.append((doc_id, self.n_waiting - 1))
        if self.n_waiting >= BATCH * self.length:
            self._write(self.n_waiting // (BATCH * self.length) * BATCH)

    def _write(self, rows: int) -> None:
        """Write the first ``rows`` waiting sequences, padding the last if tokens run out."""
        ids = np.concatenate(self.waiting)
        size = rows * self.length
        now, rest = ids[:size], ids[size:]
        mask = np.arange(size) < len(now)
        tokens = np.concatenate([now, np.zeros(size - len(now), self.type)])
        cut = next((k for k, (_, at) in enumerate(self.ends) if at >= size), len(self.ends))
        ended, self.ends = self.ends[:cut], [(doc, at - size) for doc, at in self.ends[cut:]]
        places = np.array([at for _, at in ended], np.int64)
        offsets = pa.array(np.searchsorted(places, np.arange(rows + 1) * self.length), pa.int32())
        batch = pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(tokens), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length),
            pa.ListArray.from_arrays(offsets, pa.array([doc for doc, _ in ended], pa.int64())),
            pa.ListArray.from_arrays(offsets, pa.array(places % self.length, pa.int32()))], schema=self.schema)
        for at in range(0, rows, BATCH):
            self.file.write_batch(batch.slice(at, BATCH))
        self.waiting, self.n_waiting = [rest], len(rest)

    def close(self) -> None:
        if self.n_waiting:
            self._write(-(-self.n_waiting // self.length))
        self.file.close()


def documents_in(source: pa.NativeFile) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document's id and tokens, end token included, from one file, batch by batch."""
    open_part: list[np.ndarray] = []
    reader = pa.ipc.open_file(source)
    for n in range(reader.num_record_batches):
        batch = reader.get_batch(n)
        tokens, mask = (batch.column(k).flatten().to_numpy(zero_copy_only=False) for k in (0, 1))
        length = len(tokens) // max(1, batch.num_rows)
        row = np.repeat(np.arange(batch.num_rows), batch.column("doc_ids").value_lengths().to_numpy())
        ends = row * length + batch.column("doc_ends").flatten().to_numpy()
        last = 0
        for doc_id, end in zip(batch.column("doc_ids").flatten().to_pylist(), ends.tolist(), strict=True):
            yield doc_id, np.concatenate([*open_part, tokens[last:end + 1]])
            open_part, last = [], end + 1
        open_part.append(tokens[last:int(mask.sum())])


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Encode ``docs`` into files under ``path``; returns ``(part, file, n_docs, n_tokens)``.

    Only the listed files count: a repeated or failed task may leave others behind.
    """
    schema = pa.schema([("part", pa.int64()), ("file", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, writer, n_docs = TaskContext.get().partitionId(), None, 0
        encoder = _encoder(tokenizer_file)
        end = np.array([end_id], encoder.type)
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                some = batch.slice(at, TOGETHER)
                if writer is None:
                    files, folder = pafs.FileSystem.from_uri(path)
                    files.create_dir(folder)
                    name = f"part-{part:06d}-{uuid.uuid4().hex}.arrow"
                    sink = files.open_output_stream(f"{folder}/{name}")
                    writer = SequenceWriter(sink, length, encoder.type)
                encoded = encoder.encode([text or "" for text in some.column(1).to_pylist()])
                for doc_id, ids in zip(some.column(0).to_pylist(), encoded, strict=True):
                    writer.add(doc_id, np.concatenate([np.frombuffer(ids, encoder.type), end]))
                n_docs += some.num_rows
        if writer:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "file": f"{path}/{name}", "n_docs": n_docs, "n_tokens": writer.n_tokens}], schema=schema)

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return materialize(ordered.mapInArrow(write, "part long, file string, n_docs long, n_tokens long"))


_encoders: dict[str, PieceEncoder] = {}


def _encoder(path: str) -> PieceEncoder:
    """One encoder per worker process, so that tasks share its known pieces."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def read_tokens(files: DataFrame, per_document: Callable[[np.ndarray], int]) -> DataFrame:
    """``doc_id, start, n_tokens, value`` of every document in the listed files.

    ``start`` counts the tokens of all documents before it; ``value`` is what
    ``per_document`` makes of its tokens.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("first", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    schema = pa.schema([(n, pa.int64()) for n in ("doc_id", "start", "n_tokens", "value")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, name = pafs.FileSystem.from_uri(row["file"])
                start, out = row["first"], []
                with store.open_input_file(name) as source:
                    for doc_id, ids in documents_in(source):
                        out.append((doc_id, start, len(ids), per_document(ids)))
                        start += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], schema=schema)

    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.select("file", "first").repartition(parts, "file").mapInArrow(read, "doc_id long, start long, n_tokens long, value long")


def crc32_of(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def token_report(spark, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write every document's tokens, read the files back and return position, length and checksum.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_tokens(read_table(spark, folder, "documents"), work_folder(spark, "tokens"), tokenizer_file)
    return read_tokens(files, crc32_of).select("doc_id", "start", "n_tokens", F.col("value").alias("ids_crc32"))
