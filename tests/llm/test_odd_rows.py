"""Document operators on empty tables, missing labels, repeated and null ids and clashing column names."""

import random
import time
from glob import glob

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gambit.llm import decontamination, mixing, quality, repeats, simhash, suffix_automaton, topk, toxicity, url_filter
from gambit.llm.vectors import integer_vectors

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, _row int"
LABELS = "doc_id long, quality int, toxic int"
WORDS = "the river stone walks under quiet light over seven hills and down again while Ann counts 12 boats".split()


def table(spark, rows):
    """Documents from ``(doc_id, text, source)``."""
    return spark.createDataFrame([(k, t, "en", s, len(t or ""), 7, 8) for k, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(20, 60))) for _ in range(40)]
    return [(k // 2 if k < 30 else None, t, f"s{k % 3}") for k, t in enumerate(texts)] + [(50, "", "s0"), (51, None, None), (52, " \n", "s1")]


def test_scores_without_labels(spark, rows):
    docs, labels = table(spark, rows), spark.createDataFrame([], LABELS)
    scores = toxicity.toxicity(docs, *toxicity.learn(docs, labels)).collect()
    assert len(scores) == len(rows) and len({r.score for r in scores}) == 1 and scores[0].score < 0.5
    model = quality.learn_quality(docs, labels)
    assert {r.score for r in quality.quality_scores(docs, model).collect()} == {0.5}
    assert quality.good_documents(docs, model).count() == len(rows)
    none = docs.limit(0)
    assert toxicity.toxicity(none, *toxicity.learn(none, labels)).count() == 0
    assert quality.quality_scores(none, quality.learn_quality(none, labels)).count() == 0


def test_empty_tables(spark, scratch_dir):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert url_filter.judge_urls(pages).count() == 0
    vectors = integer_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), topk.SCALE)
    assert topk.nearest(vectors, vectors).count() == 0


def test_every_row_stays_whatever_its_id(spark, rows):
    docs = table(spark, rows).repartition(4)
    ids = sorted((k for k, _, _ in rows), key=str)
    assert sorted((r.doc_id for r in simhash.near_duplicate_groups(docs).collect()), key=str) == ids
    left = repeats.without_repeats(docs).collect()
    assert sorted((r.doc_id for r in left), key=str) == ids
    assert sum(r.n_bytes for r in left) == sum(len((t or "").encode()) for _, t, _ in rows)


def test_columns_of_any_name_keep_their_values(spark, rows):
    docs = table(spark, rows)
    for kept in (simhash.one_per_group(docs), mixing.mixed_documents(docs)):
        assert kept.columns == docs.columns
        assert {(r["row"], r["_row"]) for r in kept.collect()} == {(7, 8)}


def test_a_mix_is_balanced_in_every_stretch(spark, rows):
    rng = random.Random(1)
    docs = table(spark, [(k, " ".join(rng.choices(WORDS, k=16)), f"s{k % 2 + (k % 10 == 0)}") for k in range(3000)])
    counts = mixing.slot_counts(mixing.source_targets(docs.select("source", F.lit(16).alias("size"))), 16)
    slots = {r.slot: r.source for r in mixing.schedule(counts).collect()}
    places = 1 << (len(slots) - 1).bit_length()
    share = {r.source: r.slots * 1.0 for r in counts.collect()}
    for width in (64, 256, 1024):
        for start in range(0, places, width):
            here = [slots[s] for s in range(start, start + width) if s in slots]
            assert all(abs(here.count(source) - n * width / places) <= 1 for source, n in share.items())
    mixed = [r.source for r in mixing.mixed_documents(docs, block_words=16).collect()]
    for start in range(0, len(mixed) - 300, 300):
        assert all(abs(mixed[start:start + 300].count(source) / 300 - n / len(slots)) < 0.05 for source, n in share.items())
    wordless = mixing.mixed_documents(table(spark, rows)).where("trim(coalesce(text, '')) in ('', '\\n')")
    assert wordless.count() == 3


def test_a_long_url_takes_linear_time(spark):
    pages = spark.createDataFrame([(k, f"https://www.example.net/{'path-7/' * n}") for k, n in enumerate((10, 15_000))], "page_id long, url string")
    codes = pages.select(url_filter._codes(F.col("url")).alias("codes"))
    codes.collect()
    started = time.time()
    short, long_ = (r.codes for r in codes.collect())
    assert time.time() - started < 2 and len(long_) > 100_000 and short[:80] == long_[:80]
    classes = [r.c for r in pages.select(url_filter._classes(F.col("url")).alias("c")).collect()][0]
    padded = [0, 0, 0, *classes]
    assert short == [sum(padded[k + 3 - n] * 32 ** n for n in range(4)) for k in range(len(classes))]


def test_a_task_builds_each_automaton_once(spark, monkeypatch):
    items = spark.createDataFrame([(k, " ".join(WORDS[k:k + 11])) for k in range(3)], "item_id long, text string")
    benchmark = decontamination.Benchmark(items, 10, 70)
    built = []
    monkeypatch.setattr(decontamination, "WindowAutomaton", lambda *a: built.append(1) or suffix_automaton.WindowAutomaton(*a))
    batches = table(spark, [(k, " ".join(WORDS), "s") for k in range(50)]).select("doc_id", "text").toArrow().to_batches(max_chunksize=5)
    found = [ids for _, rows in benchmark.scanned(iter(batches), 1) for *_, ids in rows]
    assert len(benchmark.files) > 1 and len(built) == len(benchmark.files) and found == [{0, 1, 2}] * 50


def test_the_pipeline_on_a_small_corpus(spark, rows, scratch_dir):
    rng = random.Random(2)
    item = " ".join(rng.choices(WORDS, k=30))
    texts = [" ".join(rng.choices(WORDS, k=80)) for _ in range(60)]
    texts += [texts[0], texts[1], f"{texts[2]} {item} {texts[3]}", item]
    folder = f"{scratch_dir}/corpus"
    table(spark, [(k, t, f"s{k % 2}") for k, t in enumerate(texts)]).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], LABELS).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    tables = f"{spark.conf.get('spark.checkpoint.dir')}/cut-*"
    before = set(glob(tables))
    shards = corpus_pipeline.run(spark, folder).collect()
    assert set(glob(tables)) == before
    assert {r.doc_id for r in shards} <= set(range(63)) - {60, 61} and len({r.doc_id for r in shards}) > 40
    assert not any(item in r.text for r in shards) and all(r.shard is not None for r in shards)

    none = f"{scratch_dir}/no-corpus"
    table(spark, rows).limit(0).write.parquet(f"{none}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{none}/{name}.parquet")
    assert corpus_pipeline.run(spark, none).count() == 0
