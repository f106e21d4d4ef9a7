"""Document operators against brute force on small made-up rows, odd ones included."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from gambit.functions.materialize import materialize
from gambit.llm import (decontamination, mixing, quality, repeats, sharding, simhash, token_files, topk, toxicity,
                        url_filter)
from gambit.llm.vectors import integer_vectors

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _copies int"
WORDS = "the river stone walks under quiet light over seven hills and down again while Óscar counts 12 boats".split()


def sentence(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: random ones, copies, near copies, a passage in many, empty, null and very long ones."""
    rng = random.Random(5)
    passage = sentence(rng, 60)
    out = [sentence(rng, rng.randint(1, 120)) for _ in range(60)]
    out += [out[3]] * 4 + [out[7] + " end", out[7].upper()] + [f"{sentence(rng, 9)}\n{passage} {sentence(rng, 5)}" for _ in range(12)]
    return [*out, None, "", " \n\t ", "a", "x" * 5000, "one two  three \n four", sentence(rng, 30_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None if k % 7 == 0 else "en", None if k % 5 == 0 else f"s{k % 3}", len(t or ""), k) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_benchmark_overlaps(spark, docs, texts):
    long_, short = " ".join(texts[10].split()[:14]), "Óscar, counts"
    items = spark.createDataFrame([(1, long_), (2, short), (3, None), (4, "..."), (1, long_), (None, texts[11])], "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items.collect():
        words = word.findall(lower(text))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k:k + 10]), set()).add(item)
    for block_bytes in (1 << 20, 20):
        for row in decontamination.benchmark_overlaps(docs, items, block_bytes=block_bytes).collect():
            words, hit, found = word.findall(lower(texts[row.doc_id])), set(), set()
            for window, ids in windows.items():
                for k in range(len(words) - len(window) + 1):
                    if tuple(words[k:k + len(window)]) == window:
                        hit |= set(range(k, k + len(window)))
                        found |= ids
            assert {i for s in row.spans for i in range(s.start, s.end)} == hit
            assert (row.n_words, row.item_ids) == (len(words), sorted(found - {None}))
    clean = decontamination.without_benchmark(docs, items)
    assert clean.columns == docs.columns
    assert not decontamination.benchmark_overlaps(clean, items).where("size(item_ids) > 0 and n_words > 40").count()
    assert decontamination.benchmark_overlaps(empty(spark), items).count() == 0


def test_near_duplicate_groups(spark, docs, texts):
    def expected(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        hashes = [xxh64_intdigest(" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {k: expected(t) for k, t in enumerate(texts)}
    group = dict.fromkeys(prints)
    for start in prints:
        if group[start] is None:
            reached, group[start] = [start], start
            while reached:
                a = reached.pop()
                for b in prints:
                    if group[b] is None and (prints[a] ^ prints[b]).bit_count() <= 2:
                        group[b] = start
                        reached.append(b)
    got = simhash.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.fp % (1 << 64), r.component_id) for r in got} == {k: (prints[k], group[k]) for k in prints}
    assert {r.doc_id for r in simhash.one_per_group(docs).collect()} == set(group.values())
    assert simhash.near_duplicate_groups(empty(spark)).count() == 0


def test_one_row_stays_of_each_group_when_ids_repeat(spark):
    rng = random.Random(8)
    a, b, c = (sentence(rng, 80) for _ in range(3))
    rows = [(1, a), (1, a), (2, a), (2, b), (3, c), (3, c), (None, c)]
    docs = spark.createDataFrame([(k, t, "en", "s", 0, 0) for k, t in rows], SCHEMA).repartition(3)
    assert sorted((r.doc_id, r.text) for r in simhash.one_per_group(docs).collect()) == [(1, a), (2, b), (3, c)]


def test_mixing_counts_copies_by_row_when_ids_repeat(spark):
    rows = [(1, "a " * 10, "en", "small", 0, 0), (1, "b " * 9000, "en", "large", 0, 0), (2, "c " * 3000, "en", "large", 0, 0)]
    got = Counter(r.text[0] for r in mixing.mixed_documents(spark.createDataFrame(rows, SCHEMA), weights=(1, 3), total_share=0.5).collect())
    assert got["a"] == 2


def test_links_of_a_dense_posting(spark):
    prints = [a << 8 | b for a in range(0, 256, 3) for b in (0, 1, 7)]
    links = simhash.links(spark.createDataFrame([(p,) for p in prints], "fp long"))
    expected = {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2}
    assert {tuple(sorted(r)) for r in links.collect()} == expected


def test_repeats(spark, docs, texts):
    seen, expected = set(), {}
    for k, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        expected[k] = bytes(c for c, g in zip(data, gone) if not g)
    got = repeats.without_repeats(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == expected
    twice = repeats.without_repeats(docs.union(docs)).collect()
    assert len(twice) == 2 * len(texts)
    short = {k: 2 * len((t or "").encode()) for k, t in enumerate(texts) if len((t or "").encode()) < 100}
    assert sum(len(r.kept) for r in twice) == sum(short.get(k, len(kept)) for k, kept in expected.items())
    assert repeats.without_repeats(empty(spark)).count() == 0


def test_nearest_vectors(spark):
    rng = random.Random(3)
    rows = [(k, [rng.uniform(-1, 1) for _ in range(32)]) for k in range(500)]
    rows += [(k, rows[5][1]) for k in range(500, 540)] + [(600, None), (601, [math.nan] * 32), (602, [None] * 32), (603, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = integer_vectors(table, topk.SCALE)
    got = {tuple(r) for r in topk.nearest(vectors, vectors.where("vec_id % 100 = 0"), block=4).collect()}
    whole = {k: np.floor(np.array(v) * 1024).astype(int) for k, v in rows if k < 600}
    expected = set()
    for q in (k for k in whole if k % 100 == 0):
        best = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:10]
        expected |= {(q, n + 1, k, -score) for n, (score, k) in enumerate(best)}
    assert got == expected


@pytest.mark.parametrize("length", [8, 2048])
def test_tokens_come_back_whole(spark, docs, texts, scratch_dir, length):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    extra = docs.union(spark.createDataFrame([(900, "a<|endoftext|> b\n \n c   d ", None, None, 0, 0)], SCHEMA))
    files = token_files.write_tokens(extra, f"file://{scratch_dir}/tokens-{length}", path, length=length)
    got = {r.doc_id: (r.start, r.n_tokens, r.value) for r in token_files.read_tokens(files, token_files.crc32_of).collect()}
    tokenizer, start = Tokenizer.from_file(path), 0
    for k, text in sorted({**dict(enumerate(texts)), 900: "a<|endoftext|> b\n \n c   d "}.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert got[k] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_mixing_reaches_targets(spark, docs):
    rows = mixing.taken_words(docs, block_words=16).toPandas()
    assert (rows.taken <= 2 * rows["size"]).all()
    by_source = rows.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"))
    assert (abs(by_source.target - by_source.taken) <= 40).all()
    assert abs(by_source.target.sum() - 1.5 * rows["size"].sum()) < 1
    again = mixing.taken_words(docs, block_words=16).toPandas()
    assert rows.set_index("doc_id").taken.sort_index().equals(again.set_index("doc_id").taken.sort_index())
    assert mixing.mixed_documents(docs).columns == docs.columns and mixing.taken_words(empty(spark)).count() == 0


def test_small_sources_reach_their_targets(spark):
    sizes = {f"big{k}": 40_000 for k in range(3)} | {f"small{k:02}": 20 + 13 * k for k in range(30)}
    rows = [(k, "w " * n, "en", source, 0, 0) for k, (source, n) in enumerate(sizes.items())]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixing.taken_words(docs).collect()
    assert len(got) == len(sizes) and all(abs(r.taken - r.target) <= 0.5 for r in got)
    assert {r.source for r in mixing.mixed_documents(docs).select("source").collect()} == set(sizes)


def test_excess_over_two_passes_goes_to_the_others(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), (None, 1000)], "source string, size long")
    assert {r.source: r.target for r in mixing.source_targets(sizes).collect()} == pytest.approx({"a": 200, "b": 2950 / 3, None: 5900 / 3})


def test_shards_fit(spark, docs, texts):
    limit = 3000
    copies = docs.where("doc_id = 1").withColumn("_copies", F.explode(F.sequence(F.lit(1), F.lit(300))))
    rows = sharding.sharded(materialize(docs.union(copies)), limit).collect()
    held = Counter()
    for row in rows:
        held[row.shard] += row.n_bytes
    assert len(rows) == len(texts) + 300 and all(held[r.shard] == r.shard_bytes for r in rows)
    assert all(r.shard_bytes <= limit or r.shard_bytes == r.n_bytes for r in rows)
    names = sorted(r for r in held if len(r) < sharding.ADDRESS_BITS)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert sharding.sharded(empty(spark)).count() == 0


def test_url_rules_and_models(spark):
    rng = random.Random(1)
    rows = [(k, f"https://{rng.choice(['good-news', 'win-cash'])}{k}.net/{k}") for k in range(300)]
    rows += [(1000 + k, f"http://good-news{k}.org/{k}") for k in range(200)] + [(2000 + k, f"http://win-cash{k}.com/de/{k}") for k in range(200)]
    rows += [(1, None), (2, ""), (3, "no scheme"), (4, "HTTP://WWW.Example.ORG/es/a?b#c"), (5, "http://notexample.org?x=/fr/")]
    got = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()
    assert len(got) == len(rows)
    odd = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got if r.host == "" or "example" in r.host}
    assert odd[4] == ("www.example.org", "/es/a", "example.org/es/", "block") and odd[5][:3] == ("notexample.org", "", None)
    judged = [r for r in got if r.host.endswith(".net")]
    assert sum((r.verdict == "allow") == r.host.startswith("good") for r in judged) > 0.95 * len(judged)


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(2)
    insults = ["blorptard", "snivelgit"]  # made up for the test
    rows = [(k, sentence(rng, 40) + (f" {rng.choice(insults)} {sentence(rng, 9)}" if k % 4 == 0 else "")) for k in range(400)]
    docs = spark.createDataFrame([*rows, (900, None), (901, ""), (902, f"{sentence(rng, 30)} Bl0rpt@rd!!"), (903, "ѕnivelgit")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(300)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.toxicity(docs, *toxicity.learn(docs, labels)).collect()}
    assert all((scores[k] >= 0.5) == (k % 4 == 0) for k in range(300, 400))
    assert scores[902] > 0.5 and scores[903] > 0.5 and scores[900] == scores[901] < 0.5


def test_an_exception_phrase_excuses_its_entries():
    found = toxicity.Lexicon({" trash ": 3.0}, frozenset([" trash can "])).automaton()
    assert toxicity.hits(found, toxicity.folded("the trash can")) == {}
    assert toxicity.hits(found, toxicity.folded("you TRASH")) == {4: 3.0}


def test_quality_of_held_out_documents(spark):
    rng = random.Random(4)
    rows = [(k, sentence(rng, 50) if k % 3 else " | ".join(WORDS[:9]) * 4, "en", f"s{k % 4}", 0, 0) for k in range(600)]
    docs = spark.createDataFrame([*rows, (900, None, None, None, None, None), (901, "", None, None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(300)], "doc_id long, quality int")
    model = quality.learn_quality(docs, labels)
    scores = {r.doc_id: r.score for r in quality.quality_scores(docs, model).collect()}
    assert all((scores[k] >= 0.5) == (k % 3 > 0) for k in range(300, 600)) and len(scores) == 602
    assert quality.good_documents(docs, model).where(F.col("doc_id") < 600).count() == 400


def test_quality_learns_from_rare_sources_of_a_large_table(spark):
    texts = F.when(F.col("id") % 3 > 0, F.lit(" ".join(WORDS))).otherwise(F.lit(" | ".join(WORDS[:9])))
    rare = F.col("id").isin(30_000, 30_003, 30_006)
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), texts.alias("text"), F.lit("en").alias("lang"),
                                      F.when(rare, "rare").otherwise("common").alias("source"))
    labels = spark.range(300).select(F.col("id").alias("doc_id"), (F.col("id") % 3 > 0).cast("int").alias("quality"))
    model = quality.learn_quality(docs, labels)
    at = zlib.crc32(repr("rare").encode()) % quality.SOURCES
    assert model.metadata.weights[at] < 0
