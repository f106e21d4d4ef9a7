"""Fallback pairings for tournaments the bracket search gives up on.

The bracket search keeps score brackets intact and fails when the top of the field
cannot be paired inside them.  The repair drops the brackets: each search segment
(see ``pairing._segments``) is paired as a whole in standings order, every player
taking the nearest partner it has not met, so score differences stay small.  A
segment that still has no rematch-free pairing is merged with the segment below it.
That segment ends in a bracket of at least 4R + 4 players (R: most opponents any
player has met), and by Dirac's theorem any even set of at least 2R + 2 of them has a
rematch-free pairing, so the merged run is always solvable.  Only a tournament that
is one small segment (fewer than 4R + 4 players) can stay without a pairing.

Long runs are searched in blocks (see ``gambit.operators.blocks``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gambit import TOURNAMENT as T
from gambit.functions.materialize import materialize
from gambit.operators.blocks import search_segments
from gambit.operators.pairing import NO_VALID_PAIRING, Round, _segments, most_opponents, opponents_of, round_outcome

REPAIRED = "repaired"
UNPAIRABLE = "no_rematch_free_pairing"


def _pair_units(members: DataFrame, opponents: DataFrame) -> DataFrame:
    """Pair every unit in standings order with no bracket limits."""
    units = (members.groupBy(T, F.col("unit").alias("segment"))
             .agg(F.min("pos").alias("bracket_start"), (F.max("pos") + 1).alias("bracket_end"),
                  F.max("degree").alias("degree")))
    rows = (members.select(T, F.col("unit").alias("segment"), "pos", "id")
            .join(units.select(T, "segment", "bracket_end"), [T, "segment"])
            .join(opponents, [T, "id"], "left"))
    return search_segments(rows, units).withColumnRenamed("segment", "unit")


def repaired_pairings_of(rnd: Round) -> DataFrame:
    """Pairs for every tournament whose bracket search failed.

    Columns: tournament_id, board, id1, id2, wins1, wins2, gap (score difference),
    status ('repaired', or 'no_rematch_free_pairing' with no pairs).  The bye player
    chosen for the round, if any, sits on board 0 paired with themself.
    """
    failed = round_outcome(rnd).where(F.col("status") == NO_VALID_PAIRING).select(T)
    brackets = rnd.brackets().join(failed, T, "left_semi")
    segments = _segments(brackets, most_opponents(rnd.met))
    members = materialize(brackets.join(segments.select(T, "bracket", "segment", "degree"), [T, "bracket"])
                          .withColumn("unit", F.col("segment")))
    opponents = materialize(opponents_of(members, rnd.met))
    first = _pair_units(members, opponents)
    # A failed segment joins the one below it; runs of failures chain downwards.
    outcome = (members.select(T, "segment").distinct()
               .join(first.groupBy(T, F.col("unit").alias("segment"))
                     .agg(F.bool_and("solved").alias("solved")), [T, "segment"]))
    by_segment = Window.partitionBy(T).orderBy("segment")
    joins_below = (~F.col("solved") & (F.col("segment") > 0)).cast("int")
    units = (outcome.withColumn("unit", F.sum(1 - joins_below).over(
                 by_segment.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - 1)
             .withColumn("redo", F.max((~F.col("solved")).cast("int"))
                         .over(Window.partitionBy(T, "unit")) == 1))
    kept = (first.join(units.where(~F.col("redo")).select(T, F.col("segment").alias("unit")),
                       [T, "unit"], "left_semi"))
    redo = (members.drop("unit").join(units.where(F.col("redo")).select(T, "segment", "unit"),
                                      [T, "segment"]))
    second = _pair_units(redo, opponents)
    pairs = kept.unionByName(second)
    unpaired = pairs.where(~F.col("solved")).select(T).distinct()
    wins = rnd.table.select(T, "id", "wins")
    w1 = wins.select(T, F.col("id").alias("id1"), F.col("wins").alias("wins1"))
    w2 = wins.select(T, F.col("id").alias("id2"), F.col("wins").alias("wins2"))
    boards = (pairs.where(F.col("solved")).join(unpaired, T, "left_anti")
              .select(T, F.col("pair_no").alias("board"), "id1", "id2"))
    byes = (rnd.bye.join(failed, T, "left_semi").join(unpaired, T, "left_anti")
            .select(T, F.lit(0).cast("long").alias("board"), F.col("id").alias("id1"),
                    F.col("id").alias("id2")))
    placed = (boards.unionByName(byes).join(w1, [T, "id1"], "left").join(w2, [T, "id2"], "left")
              .select(T, "board", "id1", "id2", "wins1", "wins2",
                      F.abs(F.col("wins1") - F.col("wins2")).alias("gap"),
                      F.lit(REPAIRED).alias("status")))
    none = unpaired.select(T, *[F.lit(None).cast("long").alias(c)
                                for c in ("board", "id1", "id2", "wins1", "wins2", "gap")],
                           F.lit(UNPAIRABLE).alias("status"))
    return placed.unionByName(none)


def repaired_pairings(players: DataFrame, matches: DataFrame) -> DataFrame:
    return repaired_pairings_of(Round(players, matches))
