"""Mixing document sources to target weights with a low-discrepancy schedule.

Each source's documents, shuffled by hash and laid end to end, are cut into blocks of equal word
counts.  A source gets as many slots of the mix as its target needs, at least one: the r-th is
filled with its r-th block, after the last block the next pass begins, and the last slot takes
only the words still missing.  So every source reaches its target to the word, however small.

The slots of all sources are numbered one source after the other, and the bit-reversed number
(the van der Corput sequence) is the slot's place in the mix.  Numbers in an aligned stretch of
places are evenly spaced, so in every such stretch each source has its share of slots to within one.

Edge cases: null sources form one source, null texts have no words; documents without words
take up no room in any block, and a mix of documents holds each of them once, at its start; repeated ids
are separate documents; an empty table gives an empty mix.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gambit.functions.materialize import materialize
from gambit.llm.tables import read_table, unused_name

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = 1.5,
                   max_passes: float = 2.0) -> DataFrame:
    """``(source, source_size, target)`` from ``sizes(source, size)``.

    Sources in code point order, null last, take the weights in turn and share
    ``total_share`` of all words.  No target exceeds ``max_passes`` times its source; what is
    cut off goes to the others by weight.  The windows hold one row per source.
    """
    if total_share > max_passes:
        raise ValueError("the sources cannot fill the requested total")
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    by_source = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                 .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
                 .withColumn("cap", max_passes * F.col("source_size")))
    # Sources reach their caps in the order of cap / weight.  ``level`` is the words per unit
    # of weight left for a source and those after it once the earlier ones are capped; it
    # rises as long as capping frees words and peaks at the level where all is handed out.
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = total_share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    leveled = by_source.withColumn("level", left / F.sum("weight").over(later))
    return leveled.select("source", "source_size",
                          F.least("cap", F.max("level").over(everything) * F.col("weight")).alias("target"))


def slot_counts(targets: DataFrame, block_words: int) -> DataFrame:
    """How each source with a target fills its slots.

    ``block``: words in a block; ``blocks``: blocks in a pass; ``slots``: slots that the target
    takes; ``last_words``: words in the last of them.
    """
    last = F.greatest(F.lit(1), F.round("target").cast("long")) - 1
    return (targets.where("target > 0").withColumn("last", last)
            .withColumn("block", F.ceil(F.col("source_size") / F.ceil(F.col("source_size") / block_words)))
            .withColumn("blocks", F.ceil(F.col("source_size") / F.col("block")))
            .selectExpr("source", "block", "blocks", "last div source_size * blocks + last % source_size div block + 1 as slots",
                        "last % source_size % block + 1 as last_words"))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = 1.5,
        max_passes: float = 2.0, block_words: int = 256, row_key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The sized documents with their targets, and the mix itself.

    The mix has one row per slot and document piece: ``slot`` (numbers in the order of the mix,
    with gaps), ``row_id`` (joins the sized documents), ``pass`` (how often its source was used up before),
    ``from_word`` and ``n_words`` of the piece.
    Blocks hold at most ``block_words`` words; at larger inputs choose a larger block, since the
    schedule has one row per slot.  ``row_key`` names a column of distinct numbers to use as ``row_id``.
    """
    row_id = F.col(row_key) if row_key else F.monotonically_increasing_id()
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                        F.xxhash64("doc_id", "text").alias("shuffle"), row_id.alias("row_id"))
    sized = materialize(sized)
    targets = materialize(source_targets(sized, weights, total_share, max_passes))
    counts = materialize(slot_counts(targets, block_words))
    n_docs, = sized.agg(F.count("*")).first()

    # Where each document starts in its shuffled source: running sums over hash ranges, then
    # within a range, so that no task orders a whole source.
    range_bits = max(1, (n_docs // 256).bit_length())
    ranged = sized.where("size > 0").withColumn("range", F.shiftrightunsigned("shuffle", 64 - range_bits))
    before_range = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (ranged.groupBy("source", "range").agg(F.sum("size").alias("words"))
              .select("source", "range", F.coalesce(F.sum("words").over(before_range), F.lit(0)).alias("range_start")).alias("w")
              .join(counts.alias("c"), F.col("w.source").eqNullSafe(F.col("c.source"))).select("w.*", F.col("c.block").alias("length")))
    before = Window.partitionBy("source", "range").orderBy("shuffle", "row_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (ranged.withColumn("in_range", F.coalesce(F.sum("size").over(before), F.lit(0))).alias("d")
              .join(ranges.alias("r"), F.col("d.source").eqNullSafe(F.col("r.source")) & (F.col("d.range") == F.col("r.range")))
              .select("d.source", "row_id", "size", "length", (F.col("range_start") + F.col("in_range")).alias("start")))
    pieces = (placed.select("*", F.explode(F.expr("sequence(start div length, (start + size - 1) div length)")).alias("block"))
              .withColumn("from_word", F.greatest(F.lit(0), F.col("block") * F.col("length") - F.col("start")))
              .withColumn("in_block", F.greatest(F.lit(0), F.col("start") - F.col("block") * F.col("length")))
              .withColumn("n_words", F.least(F.col("size") - F.col("from_word"), F.col("length") - F.col("in_block"))))

    mixed = (pieces.hint("merge").alias("p")
             .join(schedule(counts).alias("s"), F.col("p.source").eqNullSafe(F.col("s.source")) & (F.col("p.block") == F.col("s.block")))
             .select("slot", "row_id", "pass", "from_word", F.least("n_words", F.col("words") - F.col("in_block")).alias("n_words")))
    return (sized.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
            .select("d.doc_id", "d.row_id", "d.size", "t.source_size", "t.target"),
            mixed.where("n_words > 0"))


def schedule(counts: DataFrame) -> DataFrame:
    """``(slot, source, pass, block, words)``: the source's block that fills each slot, and how many of its words."""
    total, = counts.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()
    bits = max(1, (total - 1).bit_length())
    upto = F.sum("slots").over(Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0))
    # A source owns a run of the numbers.  Runs are dealt out in parts.
    runs = counts.withColumn("end", upto).withColumn("first", F.col("end") - F.col("slots"))
    points = (runs.select("*", F.explode(F.expr("sequence(first, end - 1, 4096)")).alias("part"))
              .repartition(int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source", "part")
              .select("source", F.explode(F.expr("sequence(part, least(end, part + 4096) - 1)")).alias("point")))
    slots = (points.withColumn("slot", F.conv(F.reverse(F.lpad(F.bin("point"), bits, "0")), 2, 10).cast("long"))
             .withColumn("stretch", F.shiftright("slot", (bits + 1) // 2)))
    # The rank of a slot among its source's: slots in earlier stretches, then within its own.
    earlier = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (slots.groupBy("source", "stretch").agg(F.count("*").alias("n"))
                 .select("source", "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")).alias("b")
                 .join(counts.alias("c"), F.col("b.source").eqNullSafe(F.col("c.source")))
                 .select("b.*", "block", "blocks", "slots", "last_words"))
    within = F.row_number().over(Window.partitionBy("source", "stretch").orderBy("slot"))
    # Merge joins: what explode() makes is far larger than its estimate, too large to broadcast.
    ranked = (slots.withColumn("within", within).hint("merge").alias("a")
              .join(stretches.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source")) & (F.col("a.stretch") == F.col("b.stretch")))
              .withColumn("rank", F.col("before") + F.col("within") - 1))
    words = F.when(F.col("rank") == F.col("slots") - 1, F.col("last_words")).otherwise(F.col("b.block"))
    return ranked.select("slot", "a.source", F.expr("rank div blocks as pass"), (F.col("rank") % F.col("blocks")).alias("block"), words.alias("words"))


def taken_words(docs: DataFrame, **options) -> DataFrame:
    """Every document with its size, its source's size and target, the words the mix takes and its first slot."""
    sized, mixed = mix(docs, **options)
    taken = mixed.groupBy("row_id").agg(F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot"))
    return sized.join(taken, "row_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot")


def mixed_documents(docs: DataFrame, max_passes: float = 2.0, **options) -> DataFrame:
    """``docs`` repeated or left out as the mix takes them, rounded to whole documents.

    Every partition, and so every file written from the result, is a random part of the mix in the
    order of the mix, so the sources stay balanced all the way through a file.  A copy stands
    where the mix first takes words of the document in that pass.
    """
    row = unused_name(docs, "row")
    rows = materialize(docs.withColumn(row, F.monotonically_increasing_id()))
    sized, mixed = mix(rows, row_key=row, max_passes=max_passes, **options)
    slots = F.array(*[F.min(F.when(F.col("pass") == k, F.col("slot"))) for k in range(math.ceil(max_passes))])
    taken = mixed.groupBy("row_id").agg(F.sum("n_words").alias("taken"), slots.alias("slots"))
    n_copies = F.when(F.col("size") == 0, 1).otherwise(F.round(F.coalesce("taken", F.lit(0)) / F.col("size")).cast("int"))
    copies = (sized.join(taken, "row_id", "left").withColumn("copies", n_copies).where("copies > 0")
              .select("row_id", F.explode(F.slice(F.coalesce("slots", F.array(F.lit(-1).cast("long"))), 1, F.col("copies"))).alias("slot")))
    return (rows.alias("d").join(copies.alias("c"), F.col(f"d.{row}") == F.col("c.row_id"))
            .select(F.struct(*[F.col(f"d.`{c}`") for c in docs.columns]).alias("doc"), F.col("c.slot").alias("slot"), F.col("c.row_id").alias("row_id"))
            .sortWithinPartitions("slot", "row_id").select("doc.*"))


def mixture_report(spark, folder: str) -> DataFrame:
    """How many words the standard mix takes from every document."""
    return taken_words(read_table(spark, folder, "documents"))
