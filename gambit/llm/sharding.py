"""Sharding documents by extendible hashing.

Every row has an address of hash bits.  A directory of address prefixes starts with one
bucket; a bucket over the byte limit is split on its next bit, and only those buckets are,
until every shard fits.  Splitting happens several bits at a time: one aggregation counts the
bytes below a prefix, and the shortest prefixes that fit become shards.

Edge cases: null and empty texts take no bytes; repeated rows differ in the second half of
their addresses, so they can be split as well; a row larger than the limit gets a shard of
its own, the only kind that exceeds the limit; an empty table has no shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit.functions.materialize import materialize
from gambit.llm.tables import read_table

STEP = 12
ADDRESS_BITS = 128


def _addressed(docs: DataFrame) -> DataFrame:
    """``doc`` (the row), ``_bytes`` and ``_address``: 64 bits of its id and text, 64 of its place."""
    bits = [F.lpad(F.bin(h), 64, "0") for h in (F.xxhash64("doc_id", "text"), F.xxhash64(F.monotonically_increasing_id()))]
    return docs.select(F.struct("*").alias("doc"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("_bytes"),
                       F.concat(*bits).alias("_address"))


def directory(sized: DataFrame, limit: int) -> list[tuple[int, DataFrame]]:
    """Per splitting round: prefix length, and ``(_prefix, shard, shard_bytes)``.

    ``sized`` has ``_address`` and ``_bytes``.  A prefix whose shard is null is still too
    large and is resolved by the next round.
    """
    open_rows, rounds = sized.where(F.col("_bytes") <= limit), []
    for depth in range(0, ADDRESS_BITS, STEP):
        deep = min(depth + STEP, ADDRESS_BITS)
        below = open_rows.groupBy(F.substring("_address", 1, deep).alias("_prefix")).agg(F.sum("_bytes").alias("n"))
        levels = F.sequence(F.lit(depth), F.lit(deep))
        above = (below.select("_prefix", "n", F.explode(levels).alias("level"))
                 .withColumn("shard", F.expr("substring(_prefix, 1, level)")))
        fits = above.groupBy("shard").agg(F.sum("n").alias("shard_bytes")).where(F.col("shard_bytes") <= limit)
        # The shortest fitting prefix above each counted one; none fits: split on.
        shortest = above.join(fits, "shard").groupBy("_prefix").agg(F.min(F.struct("level", "shard", "shard_bytes")).alias("s"))
        entries = materialize(below.select("_prefix").join(shortest, "_prefix", "left")
                              .select("_prefix", "s.shard", "s.shard_bytes"))
        rounds.append((deep, entries))
        too_large = entries.where("shard is null").select("_prefix")
        if too_large.isEmpty():
            break
        open_rows = open_rows.withColumn("_prefix", F.substring("_address", 1, deep)).join(too_large, "_prefix", "left_semi").drop("_prefix")
    return rounds


def sharded(docs: DataFrame, limit: int = 64 << 20) -> DataFrame:
    """``docs`` with ``shard`` (its hash-prefix bits), ``n_bytes`` and ``shard_bytes``.

    Rows are told apart by their place in the table, so ``docs`` should be a stored table.
    """
    rows = _addressed(docs)
    rounds = directory(materialize(rows.select("_address", "_bytes")), limit)
    own = F.col("_bytes") > limit
    shard, size = F.when(own, F.col("_address")), F.when(own, F.col("_bytes"))
    for k, (deep, entries) in enumerate(rounds):
        named = entries.select(F.col("_prefix").alias(f"_prefix{k}"), F.col("shard").alias(f"_shard{k}"), F.col("shard_bytes").alias(f"_size{k}"))
        rows = rows.join(named, F.substring("_address", 1, deep) == F.col(f"_prefix{k}"), "left")
        shard, size = F.coalesce(shard, f"_shard{k}"), F.coalesce(size, f"_size{k}")
    return rows.select(*[F.col("doc").getField(c).alias(c) for c in docs.columns if c not in ("shard", "n_bytes", "shard_bytes")],
                       shard.alias("shard"), F.col("_bytes").alias("n_bytes"), size.alias("shard_bytes"))


def write_shards(docs: DataFrame, path: str, limit: int = 64 << 20) -> None:
    """Write each shard of ``docs`` to a folder of its own under ``path``."""
    sharded(docs, limit).repartition("shard").write.partitionBy("shard").parquet(path)


def shard_report(spark, folder: str) -> DataFrame:
    """The shard of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return sharded(docs).select("doc_id", "shard", "n_bytes", "shard_bytes")
