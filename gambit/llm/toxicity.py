"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts to Latin ones, digits
and symbols inside words to the letters they stand for.  An Aho-Corasick automaton then finds
all lexicon entries (whole words and word beginnings) and all exception phrases in one pass.
Entries inside an exception phrase don't count; the rest add up by weight, are normalised by
the text's length and turned into a probability.

The lexicon, the exceptions and the calibration are learned from a bounded sample of labelled
documents, on separate parts of it.  Only the text enters a score.

Edge cases: a null or empty text has no entries and gets the score of a text without any;
without labels of both kinds the lexicon is empty and all scores are equal, and without any labels all
texts count as clean; repeated rows get the same score.  Lexicon and exceptions hold the 5,000 most telling entries each.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit.functions.materialize import materialize
from gambit.llm.logistic import Logistic, fit
from gambit.llm.samples import labelled_documents
from gambit.llm.tables import read_table

#: Letters of other scripts that look like Latin ones, and what they look like.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y",
    "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ո": "n", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v",
    "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ɡ": "g",
}
#: Digits and symbols written for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i"}
FULL_WIDTH = {chr(0xFF41 + k): chr(97 + k) for k in range(26)}
FOLD = str.maketrans(LOOK_ALIKES | SUBSTITUTES | FULL_WIDTH)
WORD = re.compile(r"[^\W_]+(?:[@$!][^\W_]+)*")
STEMS = range(4, 8)


def folded(text: str) -> str:
    """The words of ``text`` in folded form, each with a space before and after it."""
    return f" {' '.join(WORD.findall(text.lower())).translate(FOLD)} "


@dataclass(frozen=True)
class Lexicon:
    """Entries start with a space (a word begins); those of whole words also end with one."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        found.make_automaton()
        return found


def hits(automaton: ahocorasick.Automaton, text: str) -> dict[int, float]:
    """Largest weight found at each word start of a folded text, outside exception phrases."""
    best: dict[int, float] = {}
    excused = []
    if len(automaton):
        for end, (length, weight) in automaton.iter(text):
            start = end + 1 - length
            if weight is None:
                excused.append((start, end))
            elif weight > best.get(start, 0.0):
                best[start] = weight
    for first, last in excused:
        for start in [s for s in best if first <= s < last]:
            del best[start]
    return best


def features(automaton: ahocorasick.Automaton, text: str) -> tuple[float, ...]:
    """Weight of all hits, the same by length, and the strongest hit."""
    text = folded(text)
    weights = hits(automaton, text).values()
    total = sum(weights)
    return np.log1p(total), np.log1p(100 * total / (10 + text.count(" "))), max(weights, default=0.0)


def _counted(terms_of, sample: DataFrame) -> DataFrame:
    """``(term, toxic, clean)``: documents of either label that hold each term."""
    schema = pa.schema([("term", pa.string()), ("toxic", pa.int64()), ("clean", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter(), Counter()
            for text, label in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                seen[label].update(terms_of(folded(text)))
            clean, toxic = seen
            terms = list(clean.keys() | toxic.keys())
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array([toxic[t] for t in terms], pa.int64()),
                                              pa.array([clean[t] for t in terms], pa.int64())], schema=schema)

    counts = sample.select("text", "_label").mapInArrow(count, "term string, toxic long, clean long")
    return counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def entries_of(text: str) -> Iterable[str]:
    """All possible entries of a folded text: its words and their beginnings."""
    words = set(text.split())
    return {f" {w} " for w in words if len(w) > 2} | {f" {w[:n]}" for w in words for n in STEMS if len(w) > n}


def learn_lexicon(sample: DataFrame, min_docs: int = 4, min_weight: float = 2.0, size: int = 5000) -> Lexicon:
    """Entries much more frequent in toxic documents; phrases around them known from clean ones only.

    A weight is the log of how many times more often toxic documents hold the entry.
    """
    totals = sample.agg(F.count_if(F.col("_label") == 1).alias("toxic"), F.count_if(F.col("_label") == 0).alias("clean")).first()
    weight = F.log((F.col("toxic") + 0.5) / (totals.toxic + 1)) - F.log((F.col("clean") + 0.5) / (totals.clean + 1))
    chosen = (_counted(entries_of, sample).where(F.col("toxic") >= min_docs).select("term", "toxic", weight.alias("weight"))
              .where(F.col("weight") >= min_weight).orderBy(F.desc(F.col("weight") * F.col("toxic")), "term").limit(size))
    lexicon = Lexicon({row.term: row.weight for row in chosen.collect()})
    built: list[ahocorasick.Automaton] = []  # one for each task, made where it runs

    def phrases_of(text: str) -> Iterable[str]:
        if not built:
            built.append(lexicon.automaton())
        phrases = set()
        for start in hits(built[0], text):
            end = text.index(" ", start + 1)
            before, after = text.rfind(" ", 0, start), text.find(" ", end + 1)
            phrases |= {text[before:end + 1]} if start and before >= 0 else set()
            phrases |= {text[start:after + 1]} if after > 0 else set()
        return phrases

    excused = (_counted(phrases_of, sample).where("toxic = 0 and clean > 1").orderBy(F.desc("clean"), "term").limit(size))
    return Lexicon(lexicon.weights, frozenset(row.term for row in excused.collect()))


def learn(docs: DataFrame, labels: DataFrame, sample_size: int = 20_000) -> tuple[Lexicon, Logistic]:
    """Lexicon and calibration from about ``sample_size`` labelled documents.

    The lexicon comes from three quarters of them, the calibration from the rest, where the
    lexicon meets texts it has not seen.
    """
    chosen = labelled_documents(docs.select("doc_id", "text"), labels, "toxic", sample_size).where("text is not null").dropDuplicates(["text"])
    sample = materialize(chosen.select("text", "_label", (F.pmod(F.xxhash64("text"), F.lit(4)) == 0).alias("calibrates")))
    lexicon = learn_lexicon(sample.where("not calibrates"))
    rows = _with_features(sample.where("calibrates").select(F.col("_label").cast("long").alias("doc_id"), "text"), lexicon).collect()
    rows = rows or [(0, 0.0, 0.0, 0.0)]  # one clean text without entries
    return lexicon, fit(np.array([r[1:] for r in rows]).reshape(-1, 3), np.array([r[0] for r in rows]))


def _with_features(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and the three features of its text."""
    names = ["total", "density", "strongest"]
    schema = pa.schema([("doc_id", pa.int64()), *[(n, pa.float64()) for n in names]])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            values = np.array([features(automaton, text or "") for text in batch.column(1).to_pylist()]).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(v) for v in values.T]], schema=schema)

    return docs.mapInArrow(compute, "doc_id long, total double, density double, strongest double")


def toxicity(docs: DataFrame, lexicon: Lexicon, model: Logistic) -> DataFrame:
    """``(doc_id, score)``: the chance that a text is toxic, from 0 to 1."""
    found = _with_features(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), lexicon)
    logit = F.lit(float(model.weights[-1]))
    for name, centre, scale, weight in zip(("total", "density", "strongest"), model.centre, model.scale, model.weights, strict=False):
        z = (F.col(name) - float(centre)) / float(scale)
        logit = logit + F.greatest(F.lit(-10.0), F.least(F.lit(10.0), z)) * float(weight)
    return found.select("doc_id", (1 / (1 + F.exp(-logit))).alias("score"))


def toxicity_report(spark, folder: str) -> DataFrame:
    """Scores of all documents, learned from four fifths of the labelled ids; the rest is held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lexicon, model = learn(docs, labels.where(~held_out))
    return toxicity(docs, lexicon, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
