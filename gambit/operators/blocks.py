"""Pairing searches over fields of any length, in blocks of bounded size.

A search segment may end in one very long bracket: after its first round, half of a huge
field has the same score.  Such a bracket is cut into blocks that are searched at the same
time.  Each player takes the earliest partner it has not met, so a block depends on those
below it only through the few players that they leave over.  A block finds these by starting
a little early, on copies of the last players below it.  Then every block's start is compared
with what the block below really left; blocks that started from other players are searched
again from the right ones, until all agree.  The result is the one of a single search.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit import TOURNAMENT as T
from gambit.functions.materialize import materialize, spread_groups
from gambit.operators import search

cloudpickle.register_pickle_by_value(search)

BLOCK_PLAYERS = 4096
EARLY_PLAYERS = 128
KEY = [T, "segment", "block"]


def _blocks(players: DataFrame, segments: DataFrame, size: int) -> DataFrame:
    """Add block, next_start (position where the next block starts) and goes_on to every player.

    A block has at least 4R + 4 players (R: most opponents that anybody in the tournament
    has met), so only the last one of a bracket can need backtracking.  Short brackets below
    the last one of a segment belong to its first block.
    """
    whole = (segments.groupBy(T, "segment")
             .agg(F.max("bracket_start").alias("_start"), F.max("bracket_end").alias("_end"),
                  F.greatest(F.lit(size), 4 * F.max("degree") + 4).alias("_size")))
    last = F.greatest(F.floor((F.col("_end") - F.col("_start")) / F.col("_size")) - 1, F.lit(0))
    block = F.greatest(F.least(F.floor((F.col("pos") - F.col("_start")) / F.col("_size")), last), F.lit(0))
    return (players.join(whole, [T, "segment"])
            .withColumn("block", block.cast("long"))
            .withColumn("goes_on", F.col("block") < last)
            .withColumn("next_start", F.col("_start") + (F.col("block") + 1) * F.col("_size"))
            .drop("_start", "_end", "_size"))


def _search(rows: DataFrame) -> DataFrame:
    rows = rows.select(*KEY, "early", "goes_on", "pos", "id", "bracket_end", "opponents")
    return materialize(spread_groups(rows, *KEY).groupBy(*KEY)
                       .applyInArrow(search.search_block, search.SEARCH_DDL))


def search_segments(players: DataFrame, segments: DataFrame, size: int = BLOCK_PLAYERS,
                    early: int = EARLY_PLAYERS) -> DataFrame:
    """First rematch-free pairing of every segment: tournament_id, segment, pair_no, id1, id2, solved.

    ``players``: tournament_id, segment, pos, id, bracket_end, opponents.  ``segments``: one row
    per bracket with tournament_id, segment, bracket_start, bracket_end, degree.  A segment
    without a pairing gives one row with solved false and no pair.
    """
    placed = _blocks(players, segments, size)
    near_next = F.col("goes_on") & (F.col("pos") >= F.col("next_start") - early)
    copies = F.when(near_next, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    found = _search(placed.withColumn("early", F.explode(copies))
                    .withColumn("block", F.col("block") + F.col("early").cast("long")))
    while True:
        due = found.select(T, "segment", (F.col("block") + 1).alias("block"), F.col("remained").alias("due"))
        wrong = found.join(due, KEY).where(F.col("came") != F.col("due")).select(*KEY, "due")
        if wrong.isEmpty():
            break
        left_over = (wrong.select(*KEY, F.explode("due").alias("id"))
                     .join(placed.drop("segment", "block"), [T, "id"]).withColumn("early", F.lit(True)))
        again = placed.join(wrong, KEY, "left_semi").withColumn("early", F.lit(False))
        found = materialize(found.join(wrong, KEY, "left_anti")
                            .unionByName(_search(again.unionByName(left_over))))
    pairs = found.select(T, "segment", "first_pair", "solved", F.posexplode_outer("pairs").alias("_at", "_pair"))
    return pairs.select(T, "segment", (F.col("first_pair") + F.col("_at")).alias("pair_no"),
                        "_pair.id1", "_pair.id2", "solved")
