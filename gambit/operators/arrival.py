"""Order of arrival of incoming reports: reports overtaken by later-numbered ones.

A report is late when another report of its tournament with a larger sequence
number arrived strictly earlier.  Both the earliest such arrival and the number of
such reports are range questions over the reports in order of their numbers, answered with
power-of-two blocks: the reports after position ``s`` (counted from 0 in each tournament) are
the union of at most one block per level, namely block ``(s >> level) + 1`` on
every level where bit ``level`` of ``s`` is 0.  Every report also lies in one block
per level, so the whole work is aggregations and joins keyed by (tournament, level,
block); no report is paired with another, and a tournament with a large share of
the reports is spread over many blocks and tasks.

Counting the reports of a block that arrived before a given time uses one global
sort of (block, arrival) rows, range-partitioned so that large blocks span several
tasks, with running counts inside each task and per-task offsets added afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gambit import TOURNAMENT as T
from gambit.functions.materialize import written
from gambit.functions.ordinal import ordinal
from gambit.session import work_folder

BLOCK_KEY = [T, "level", "block"]


def distinct_reports(reports: DataFrame) -> DataFrame:
    """One row per (tournament_id, seq): copies of a report are kept once."""
    return reports.groupBy(T, "seq").agg(F.min("received_at").alias("received_at"))


def _levels(rows: DataFrame) -> DataFrame:
    """Position of every report in its tournament by seq, and the levels it needs.

    Numbers are given out over all tournaments, so those of a small one lie far apart; positions
    need only as many levels as the tournament has reports for.
    """
    total = rows.where("seq is not null").groupBy(T).agg(F.count(F.lit(1)).alias("n"))
    return (ordinal(rows.where("seq is not null"), [T], "seq", "offset").join(total, T)
            .withColumn("offset", F.col("offset") - 1)
            .withColumn("depth", F.ceil(F.log2("n")).cast("int")).drop("n"))


def _member_blocks(rows: DataFrame) -> DataFrame:
    """Each report in its block on every level."""
    return (rows.withColumn("level", F.explode(F.sequence(F.lit(0), F.col("depth"))))
            .withColumn("block", F.expr("shiftright(offset, level)")))


def _above_blocks(rows: DataFrame) -> DataFrame:
    """The blocks that together hold every larger seq of the tournament."""
    return (rows.withColumn("level", F.explode(F.sequence(F.lit(0), F.col("depth"))))
            .where(F.expr("shiftright(offset, level)").bitwiseAND(1) == 0)
            .withColumn("block", F.expr("shiftright(offset, level)") + 1))


def _running_counts(batches):
    """Members seen before each row of one task's sorted rows, across its batches."""
    seen = 0
    for pdf in batches:
        member = pdf["is_member"].astype("int64")
        pdf["before"] = member.cumsum() - member + seen
        seen += int(member.sum())
        yield pdf


def _count_earlier(members: DataFrame, asks: DataFrame, folder: str) -> DataFrame:
    """For every ask (tournament_id, seq, level, block, received_at), the members of
    that block that arrived strictly before it."""
    spark = members.sparkSession
    rows = (members.select(*BLOCK_KEY, "received_at", F.lit(True).alias("is_member"),
                           F.lit(None).cast("long").alias("seq"))
            .unionByName(asks.select(*BLOCK_KEY, "received_at", F.lit(False).alias("is_member"),
                                     "seq")))
    # Asks sort before members arriving at the same time, so ties are not counted.
    order = [*BLOCK_KEY, "received_at", "is_member"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = (rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                   .withColumn("part", F.spark_partition_id()))
    schema = StructType([*sorted_rows.schema.fields, StructField("before", LongType())])
    counted = written(sorted_rows.mapInPandas(_running_counts, schema), f"{folder}/sorted")
    # Members before each task: the members of all earlier tasks (one row per task).
    per_part = counted.groupBy("part").agg(F.sum(F.col("is_member").cast("long")).alias("n"))
    offsets = per_part.select(
        "part", (F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("offset"))
    ranked = (counted.join(F.broadcast(offsets), "part")
              .withColumn("before", F.col("before") + F.coalesce("offset", F.lit(0))))
    # The block's rows are contiguous in the sort, so its first row holds the smallest count.
    start = ranked.groupBy(*BLOCK_KEY).agg(F.min("before").alias("start"))
    return (ranked.where(~F.col("is_member")).join(start, BLOCK_KEY)
            .select(T, "seq", (F.col("before") - F.col("start")).alias("earlier")))


def out_of_order_reports(reports: DataFrame) -> DataFrame:
    """Reports that arrived after a later-numbered report of their tournament.

    One row per late report: tournament_id, seq, received_at, overtaken_by (reports
    with a larger seq that arrived strictly earlier) and lag_us (microseconds between
    the earliest of those arrivals and this report's).
    """
    spark = reports.sparkSession
    folder = work_folder(spark, "arrival")
    rows = written(_levels(distinct_reports(reports)), f"{folder}/reports")
    members = _member_blocks(rows)
    first_in_block = members.groupBy(*BLOCK_KEY).agg(F.min("received_at").alias("first"))
    asks = _above_blocks(rows)
    earliest = (asks.join(first_in_block, BLOCK_KEY)
                .groupBy(T, "seq").agg(F.min("first").alias("earliest")))
    late = (rows.join(earliest, [T, "seq"])
            .where(F.col("earliest") < F.col("received_at")))
    late_asks = asks.join(late.select(T, "seq"), [T, "seq"], "left_semi")
    # Few reports are late: only the blocks they ask for are sorted and counted.
    asked = members.join(late_asks.select(*BLOCK_KEY).distinct(), BLOCK_KEY, "left_semi")
    counts = (_count_earlier(asked, late_asks, folder)
              .groupBy(T, "seq").agg(F.sum("earlier").alias("overtaken_by")))
    micros = F.unix_micros("received_at") - F.unix_micros("earliest")
    return (late.join(counts, [T, "seq"])
            .select(T, "seq", "received_at", F.col("overtaken_by").cast("long"),
                    micros.cast("long").alias("lag_us")))


# Reference SQL (DuckDB): every pair of reports of a tournament compared directly.
OUT_OF_ORDER_REPORTS_SQL = """
WITH r AS (SELECT tournament_id, seq, min(received_at) AS received_at
           FROM reports GROUP BY 1, 2)
SELECT a.tournament_id, a.seq, a.received_at,
       CAST(count(*) AS BIGINT) AS overtaken_by,
       CAST(epoch_us(a.received_at) - epoch_us(min(b.received_at)) AS BIGINT) AS lag_us
FROM r a JOIN r b ON b.tournament_id = a.tournament_id AND b.seq > a.seq
                 AND b.received_at < a.received_at
GROUP BY a.tournament_id, a.seq, a.received_at
"""
