"""Document quality by co-training of two views.

One classifier sees the text's content (character classes, their transitions, repetition), the
other only page metadata (source, language, length and layout).  Both start from the labelled
documents.  In each round, each labels the unlabelled documents it is surest of for the other
one to learn from.  At the end both are calibrated on labelled documents kept aside, and the
calibrated views are combined into one score.

The labelled documents are a bounded sample.  The unlabelled ones are all others: their features
are stored once, and each round judges them and sums up the Newton steps where they are stored.

Edge cases: null source, language and text are values of their own; an empty text is scored by
its metadata and an empty content; without labels of both kinds every document scores alike and
is kept.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit.functions.materialize import materialize
from gambit.llm.logistic import Logistic, fit, fit_by_sums, newton_sums, sigmoid
from gambit.llm.samples import labelled_documents
from gambit.llm.tables import read_table

#: Byte classes: 0 other, 1 space, 2 line end, 3 lower case, 4 upper case, 5 digit, 6 punctuation, 7 not ASCII.
CLASS = np.zeros(256, np.uint8)
for _at in range(33, 127):
    CLASS[_at] = 3 if chr(_at).islower() else 4 if chr(_at).isupper() else 5 if chr(_at).isdigit() else 6
CLASS[32], CLASS[[10, 13]], CLASS[128:] = 1, 2, 7
MARKS = np.flatnonzero(CLASS == 6)
N_CONTENT = 64 + len(MARKS) + 4
SOURCES, LANGUAGES = 32, 8
N_METADATA = SOURCES + LANGUAGES + 4
#: Steps of certainty that are told apart.
STEPS = 4096

Views = tuple[np.ndarray, np.ndarray]


def content_features(text: bytes) -> np.ndarray:
    """Shares of class transitions and of each punctuation mark, and how much the text repeats."""
    out = np.zeros(N_CONTENT, np.float32)
    if len(text) > 1:
        codes = np.frombuffer(text, np.uint8)
        kinds = CLASS[codes]
        out[:64] = np.bincount(kinds[:-1] * 8 + kinds[1:], minlength=64) / len(text)
        out[64:64 + len(MARKS)] = np.bincount(codes, minlength=256)[MARKS] / len(text)
        np.sqrt(out, out=out)
        words, lines = text.split(), text.split(b"\n")
        n = max(1, len(words))
        same = sum(map(bytes.__eq__, words, words[1:]))
        out[-4:] = same / n, len(set(words)) / n ** 0.8, len(set(lines)) / len(lines), len(text) / n / 10
    return out


def metadata_features(source: str | None, lang: str | None, text: bytes) -> np.ndarray:
    """Hashed source and language, length, number of lines and how long they are."""
    out = np.zeros(N_METADATA, np.float32)
    out[zlib.crc32(repr(source).encode()) % SOURCES] = 1
    out[SOURCES + zlib.crc32(repr(lang).encode()) % LANGUAGES] = 1
    lines = text.count(b"\n") + 1
    size = np.log1p(len(text))
    out[-4:] = size, np.log(lines), np.log1p(len(text) / lines), size * size / 10
    return out


@dataclass(frozen=True)
class QualityModel:
    """Both views with their calibrations, and how the calibrated views are weighed."""

    content: Logistic
    metadata: Logistic
    calibration: tuple[Logistic, Logistic]
    combination: Logistic

    def score(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        logits = self.content.logit(content), self.metadata.logit(metadata)
        views = [c.logit(x[:, None]) for c, x in zip(self.calibration, logits, strict=True)]
        return sigmoid(self.combination.logit(np.stack(views, axis=1)))


@dataclass(frozen=True)
class Handover:
    """What one view labels for the other: logits and, by class, the least certainty (see ``_certainty``)."""

    teacher: Logistic
    least: tuple[float, float]


def _certainty(logit: np.ndarray, turn: np.ndarray, number: int) -> np.ndarray:
    """Steps of a 64th of the logit, and in their order by ``turn`` within a step, another one each round."""
    return np.floor(np.clip(logit * 64, 0, STEPS - 1)) + turn * 97.0 ** number % 1


def _handed(views: Views, turn: np.ndarray, rounds: list[tuple[Handover, Handover]]) -> list[np.ndarray]:
    """For each view the labels it was handed in ``rounds``: 0, 1, or -1 for none."""
    given = [np.full(len(turn), -1) for _ in views]
    for number, handovers in enumerate(rounds):
        for view, pupil, handover in zip(views, given[::-1], handovers, strict=True):
            logit = handover.teacher.logit(view)
            for label, sign in ((1, 1), (0, -1)):
                pupil[(pupil < 0) & (_certainty(sign * logit, turn, number) >= handover.least[label])] = label
    return given


def _added_up(pool: DataFrame, numbers: Callable[[Views, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``numbers``, a row of ``size``, over all of ``pool``."""
    schema = pa.schema([("at", pa.int32()), ("value", pa.float64())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += numbers(_stored_views(batch), batch.column("turn").to_numpy())
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(total[at])], schema=schema)

    got = pool.mapInArrow(add, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(size)
    out[got.column("at").to_numpy()] = got.column("value").to_numpy()
    return out


def _stored_views(rows: pa.RecordBatch | pa.Table) -> Views:
    return tuple(np.frombuffer(b"".join(rows.column(c).to_pylist()), np.float32).reshape(-1, n).astype(np.float64)
                 for c, n in (("content", N_CONTENT), ("metadata", N_METADATA)))


def co_train(views: Views, labels: np.ndarray, pool: DataFrame, rounds: int = 4, share: float = 0.05,
             sure: float = 0.95) -> QualityModel:
    """Fit both views on labelled rows and on ``pool(content, metadata, turn)``, the unlabelled ones.

    In a round each view hands over up to ``share`` of the unlabelled rows per class, the ones
    it is surest of and at least ``sure`` about.  Who was handed what follows from the models of
    the rounds so far, so a round stores nothing.
    """
    aside = np.arange(len(labels)) % 4 == 0
    taught, y = [v[~aside] for v in views], labels[~aside]
    models = [fit(v, y) for v in taught]
    n_pool = pool.count() if len(set(y.tolist())) == 2 else 0
    if n_pool:
        moments = _added_up(pool, lambda views, _: np.concatenate([f(v).sum(axis=0) for v in views for f in (np.positive, np.square)]),
                            2 * (N_CONTENT + N_METADATA))
        parts = np.split(moments, np.cumsum([N_CONTENT, N_CONTENT, N_METADATA]))
        standard = [_standard(v, *both, n_pool) for v, both in zip(taught, (parts[:2], parts[2:]), strict=True)]
    least, most = int(np.ceil(64 * np.log(sure / (1 - sure)))), max(1, int(share * n_pool))
    handed: list[tuple[Handover, Handover]] = []
    for number in range(rounds if n_pool else 0):
        def certainties(views: Views, turn: np.ndarray, models=tuple(models), handed=tuple(handed), number=number) -> np.ndarray:
            given, out = _handed(views, turn, handed), []
            for model, view, pupil in zip(models, views, given[::-1], strict=True):
                logit = model.logit(view)[pupil < 0]
                out += [np.bincount(_certainty(sign * logit, turn[pupil < 0], number).astype(int), minlength=STEPS) for sign in (-1, 1)]
            return np.concatenate(out)

        counts = _added_up(pool, certainties, 4 * STEPS).reshape(2, 2, STEPS)
        handed.append(tuple(Handover(m, tuple(_cut(n, least, most) for n in by_class)) for m, by_class in zip(models, counts, strict=True)))

        def sums(models: list[Logistic], handed=tuple(handed)) -> list[np.ndarray]:
            def of_pool(views: Views, turn: np.ndarray) -> np.ndarray:
                given = _handed(views, turn, handed)
                return np.concatenate([newton_sums(m, v[g >= 0], g[g >= 0]) for m, v, g in zip(models, views, given, strict=True)])

            sizes = [1 + len(m.weights) + len(m.weights) ** 2 for m in models]
            pooled = np.split(_added_up(pool, of_pool, sum(sizes)), sizes[:1])
            return [p + newton_sums(m, v, y) for p, m, v in zip(pooled, models, taught, strict=True)]

        models = fit_by_sums(standard if number == 0 else models, sums)
    logits = [m.logit(v[aside])[:, None] for m, v in zip(models, views, strict=True)]
    calibration = tuple(fit(x, labels[aside], ridge=1e-2) for x in logits)
    calibrated = np.hstack([c.logit(x)[:, None] for c, x in zip(calibration, logits, strict=True)])
    return QualityModel(*models, calibration, fit(calibrated, labels[aside], ridge=1e-2))


def _standard(taught: np.ndarray, sums: np.ndarray, squares: np.ndarray, n_pool: int) -> Logistic:
    """A model without weights, standardised over the taught rows and the pool."""
    n = len(taught) + n_pool
    centre = (taught.sum(axis=0) + sums) / n
    scale = np.sqrt(np.maximum(0, (np.square(taught).sum(axis=0) + squares) / n - centre ** 2))
    scale[scale < 1e-6] = 1.0
    return Logistic(centre, scale, np.zeros(len(centre) + 1))


def _cut(counts: np.ndarray, least: int, most: int) -> float:
    """The certainty that about ``most`` rows reach, at least ``least``; ``counts`` are rows by step."""
    above = np.cumsum(counts[::-1])[::-1]
    full = np.flatnonzero(above > most)
    if not len(full) or full[-1] < least:
        return float(least)
    step = full[-1]
    return step + 1 - (most - above[step] + counts[step]) / counts[step]


def _features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    texts = [t or b"" for t in batch.column("text").cast(pa.large_binary()).to_pylist()]
    source, lang = batch.column("source").to_pylist(), batch.column("lang").to_pylist()
    return (np.array([content_features(t) for t in texts]).reshape(-1, N_CONTENT),
            np.array([metadata_features(*row) for row in zip(source, lang, texts, strict=True)]).reshape(-1, N_METADATA))


def learn_quality(docs: DataFrame, labels: DataFrame, labelled: int = 12_000) -> QualityModel:
    """Fit the model on about so many labelled documents and on all unlabelled ones."""
    rows = docs.select("doc_id", "text", "source", "lang")
    schema = pa.schema([("id", pa.int64()), ("label", pa.int32()), ("turn", pa.float64()), ("content", pa.binary()), ("metadata", pa.binary())])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = [[row.tobytes() for row in view] for view in _features(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), batch.column("_label").cast(pa.int32()),
                                              batch.column("turn"), *[pa.array(v, pa.binary()) for v in both]], schema=schema)

    def featured(rows: DataFrame) -> DataFrame:
        turn = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 12) / float(1 << 52)
        return rows.withColumn("turn", turn).mapInArrow(compute, "id long, label int, turn double, content binary, metadata binary")

    got = featured(labelled_documents(rows, labels, "quality", labelled)).orderBy("id", "turn").toArrow()
    known = labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").alias("id")).distinct()
    pool = materialize(featured(rows.withColumn("_label", F.lit(-1))).join(known, "id", "left_anti").select("turn", "content", "metadata"))
    return co_train(_stored_views(got), got.column("label").to_numpy(), pool)


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)``: the chance that a document is of good quality."""
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(model.score(*_features(batch)))], schema=schema)

    return docs.select("doc_id", "text", "source", "lang").mapInArrow(score, "doc_id long, score double")


def good_documents(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(*_features(batch)) >= least))

    return docs.mapInArrow(keep, docs.schema)


def quality_report(spark, folder: str) -> DataFrame:
    """Quality score of every document, and whether it is kept."""
    docs = read_table(spark, folder, "documents")
    model = learn_quality(docs, read_table(spark, folder, "labels"))
    return quality_scores(docs, model).withColumn("kept", F.col("score") >= 0.5)
