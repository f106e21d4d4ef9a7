"""From raw documents to shards of a training corpus.

Each stage takes the documents the one before it kept and returns documents again, with the
same columns; the last one adds the shard of each.  Between stages the documents are written
as Parquet, so a stage never depends on how an earlier one was computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gambit.functions.materialize import cut_scope, written
from gambit.llm import decontamination, mixing, quality, sharding, simhash
from gambit.llm.tables import read_table
from gambit.session import work_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the co-trained quality classifier rejects."""
    return quality.good_documents(docs, quality.learn_quality(docs, read_table(spark, folder, "labels")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.one_per_group(docs, shingle_words=3, max_bits=2)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages out of texts; drop documents that are little else."""
    return decontamination.without_benchmark(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixing.mixed_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document the shard that it is to be stored in."""
    return sharding.sharded(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark", remove_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table in ``folder``.

    Each stage's documents stay under ``spark.checkpoint.dir``; what it stored on the way to them
    is removed once they are written.
    """
    docs, work = read_table(spark, folder, "documents"), work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        with cut_scope():
            docs = written(stage(spark, docs, folder), f"{work}/{number}")
    return docs
