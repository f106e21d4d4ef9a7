"""Secrets in texts: clear ones on sight, weak ones only beside the other part of a credential.

A credential has several parts: an access identifier, a secret, and often the endpoint they are
for.  Access keys, assigned secrets and long hexadecimal strings are reported wherever they stand.
A user name, an address or a random-looking string alone says little, so these are candidates: they are linked
by an interval join with the other parts of their text, and reported only if a complementary part
(a secret for an identifier or endpoint, one of these for a secret) stands in the same scope.
A scope is what lies within ``reach`` characters of a candidate and in the same block of lines.

Matches of one kind don't overlap, those of different kinds may.  Places count characters.

Edge cases: a null or empty text has no spans; every row gives one row, so repeated and null ids
are documents of their own; other columns are not read.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gambit.functions.materialize import materialize
from gambit.llm.tables import read_table

ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LOGIN = re.compile(r"""\b(?:user(?:_?name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]+""", re.I | re.A)
ENDPOINT = re.compile(r"""[A-Za-z][A-Za-z0-9+.-]{1,19}://[^\s"'<>]+""")
KEY = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
SHORTEST_ASSIGNED = 6
#: All kinds in their order where spans start together; the first three need no other part.
KINDS = ("assign", "access", "hex", "key", "login", "endpoint")
SECRET = ("assign", "hex", "key")
BLOCK_END = re.compile(r"\n[ \t\r]*\n")
PART = "array<struct<start: int, `end`: int, kind: int, block: int>>"


def parts(text: str) -> Iterator[tuple[int, int, int]]:
    """``(start, end, kind)`` of all clear secrets and candidates, kind by kind."""
    clear = []
    if ":" in text or "=" in text:
        clear = [(*m.span(), 0) for m in ASSIGNED.finditer(text) if len(m[1]) >= SHORTEST_ASSIGNED]
        yield from ((*m.span(), 4) for m in LOGIN.finditer(text))
    if "AKIA" in text:
        clear += [(*m.span(), 1) for m in ACCESS.finditer(text)]
    clear += [(*m.span(), 2) for m in HEX.finditer(text)]
    yield from clear
    if "://" in text:
        yield from ((*m.span(), 5) for m in ENDPOINT.finditer(text))
    known = sorted(clear)
    for match in KEY.finditer(text):
        start, end = match.span()
        if looks_random(match[0]) and not overlaps(known, start, end):
            yield start, end, 3


def looks_random(word: str) -> bool:
    """Upper and lower case and digits mixed, as names and words rarely are."""
    return any("0" <= c <= "9" for c in word) and word != word.lower() and word != word.upper()


def overlaps(spans: list[tuple[int, int, int]], start: int, end: int) -> bool:
    """Whether one of the sorted spans, few of which overlap each other, meets ``start`` to ``end``."""
    at = bisect(spans, (end,))
    return any(spans[k][1] > start for k in range(max(0, at - len(KINDS)), at))


def _scanned(docs: DataFrame) -> DataFrame:
    """``(row, doc_id, parts)`` for every row of ``docs``."""
    item = pa.struct([(n, pa.int32()) for n in ("start", "end", "kind", "block")])
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("parts", pa.list_(item))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(2).to_pylist():
                own = list(parts(text or ""))
                ends = [m.start() for m in BLOCK_END.finditer(text)] if own else []
                found.append([{"start": a, "end": b, "kind": k, "block": bisect(ends, a)} for a, b, k in own])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, schema.field(2).type)], schema=schema)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    return materialize(rows.mapInArrow(scan, f"row long, doc_id long, parts {PART}"))


def _is_secret(kind: Column) -> Column:
    return kind.isin([KINDS.index(k) for k in SECRET])


def _linked(found: DataFrame, reach: int) -> DataFrame:
    """The candidates with a complementary part in their scope.

    Places are dealt to cells of ``reach`` characters, so that a long text with many parts is
    joined cell by cell.
    """
    secret = F.exists("parts", lambda p: _is_secret(p["kind"]))
    other = F.exists("parts", lambda p: ~_is_secret(p["kind"]))
    each = (found.where(secret & other).select("row", F.explode("parts").alias("part"))
            .select("row", "part.*").withColumn("secret", _is_secret(F.col("kind"))))
    cells = F.explode(F.sequence(F.floor((F.col("start") - reach) / reach), F.floor((F.col("end") + reach) / reach)))
    weak = each.where(F.col("kind") >= 3).withColumn("cell", cells)
    beside = each.select(F.col("row").alias("row2"), F.col("block").alias("block2"), F.col("start").alias("start2"), F.col("end").alias("end2"),
                         F.col("secret").alias("secret2"), F.explode(F.sequence(F.floor(F.col("start") / reach), F.floor(F.col("end") / reach))).alias("cell2"))
    near = ((F.col("row") == F.col("row2")) & (F.col("cell") == F.col("cell2")) & (F.col("block") == F.col("block2")) & (F.col("secret") != F.col("secret2"))
            & (F.col("start2") <= F.col("end") + reach) & (F.col("end2") >= F.col("start") - reach))
    return weak.join(beside, near, "left_semi").select("row", "start", "end", "kind").distinct()


def credential_spans(docs: DataFrame, reach: int = 200) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs``: ``start``, ``end`` and ``kind`` of what is reported."""
    found = _scanned(docs)
    by_place = F.sort_array(F.collect_list(F.struct("start", "kind", "end")))
    linked = _linked(found, reach).groupBy(F.col("row").alias("linked_row")).agg(by_place.alias("linked"))
    clear = F.transform(F.filter("parts", lambda p: p["kind"] < 3), lambda p: F.struct(p["start"].alias("start"), p["kind"].alias("kind"), p["end"].alias("end")))
    spans = F.sort_array(F.concat(clear, F.coalesce("linked", F.array().cast("array<struct<start: int, kind: int, `end`: int>>"))))
    names = F.array(*map(F.lit, KINDS))
    return found.join(linked, found["row"] == F.col("linked_row"), "left").select("doc_id", F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.get(names, s["kind"]).alias("kind"))).alias("spans"))


def _as_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def credential_report(spark, folder: str) -> DataFrame:
    """Number of clear secrets of each kind in every document, a digest of their places, and all reported spans."""
    found = credential_spans(read_table(spark, folder, "documents"))

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    clear = F.filter("spans", lambda s: s["kind"].isin(*KINDS[:3]))
    return found.select("doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
                        F.sha2(_as_text(clear).cast("binary"), 256).alias("base_sha256"), _as_text(F.col("spans")).alias("spans"))
