"""Checks of a produced next round: coverage, rematches, score gaps, feasibility."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit import TOURNAMENT as T
from gambit.functions.columns import count_where
from gambit.functions.materialize import spread_groups
from gambit.operators import search
from gambit.operators.pairing import (FIRST_ROUND, PAIRED, Round, next_round_of,
                                      round_outcome)


def pairing_check_of(rnd: Round, boards: DataFrame) -> DataFrame:
    """Per paired or first-round tournament: boards, byes, missing and repeated
    players, rematches, and whether the round is valid."""
    rnd_status = round_outcome(rnd).where(F.col("status").isin(PAIRED, FIRST_ROUND))
    checked = rnd_status.select(T)
    rows = boards.where(F.col("board").isNotNull()).join(checked, T, "left_semi")
    # Each player's boards are held against those it has met; a rematch counts at its smaller id.
    seats = (rows.select(T, "board", F.explode(F.array_distinct(F.array("id1", "id2"))).alias("id"),
                         F.greatest("id1", "id2").alias("larger"))
             .groupBy(T, "id").agg(F.count(F.lit(1)).alias("seats"), F.collect_list("larger").alias("larger")))
    again = F.size(F.filter("larger", lambda other: (other != F.col("id")) & F.array_contains("opponents", other)))
    coverage = (rnd.table.select(T, "id", "opponents").join(checked, T, "left_semi")
                .join(seats, [T, "id"], "full_outer")
                .groupBy(T)
                .agg(count_where(F.col("seats").isNull()).alias("missing"),
                     count_where(F.col("seats") > 1).alias("repeated"),
                     F.sum(F.when(F.col("seats").isNotNull() & F.col("opponents").isNotNull(), again)).alias("rematches")))
    counts = rows.groupBy(T).agg(F.count(F.lit(1)).alias("boards"),
                                 count_where(F.col("id1") == F.col("id2")).alias("byes"))
    out = (rnd_status.select(T, "players").join(counts, T, "left").join(coverage, T, "left")
           .select(T, *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ["boards", "byes", "missing", "repeated", "rematches"]], "players"))
    valid = ((F.col("missing") == 0) & (F.col("repeated") == 0) & (F.col("rematches") == 0)
             & (F.col("byes") == F.col("players") % 2))
    return out.withColumn("valid", valid).drop("players")


def pairing_check(players: DataFrame, matches: DataFrame) -> DataFrame:
    rnd = Round(players, matches)
    return pairing_check_of(rnd, next_round_of(rnd))


def pairing_float_stats_of(rnd: Round, boards: DataFrame) -> DataFrame:
    """Score gaps of the non-bye boards of every paired tournament."""
    wins = rnd.table.select(T, "id", "wins")
    w1 = wins.select(T, F.col("id").alias("id1"), F.col("wins").alias("w1"))
    w2 = wins.select(T, F.col("id").alias("id2"), F.col("wins").alias("w2"))
    games = (boards.where((F.col("status") == PAIRED) & (F.col("id1") != F.col("id2")))
             .join(w1, [T, "id1"]).join(w2, [T, "id2"])
             .withColumn("gap", F.abs(F.col("w1") - F.col("w2"))))
    stats = games.groupBy(T).agg(F.count(F.lit(1)).alias("pairs"),
                                 count_where(F.col("gap") > 0).alias("floats"),
                                 F.max("gap").alias("max_gap"),
                                 F.sum("gap").cast("long").alias("total_gap"))
    paired = boards.where(F.col("status") == PAIRED).select(T).distinct()
    return (paired.join(stats, T, "left")
            .select(T, *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                         for c in ["pairs", "floats", "max_gap", "total_gap"]]))


def pairing_float_stats(players: DataFrame, matches: DataFrame) -> DataFrame:
    rnd = Round(players, matches)
    return pairing_float_stats_of(rnd, next_round_of(rnd))


def pairing_feasibility(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Whether each ready tournament's field (bye removed) has any rematch-free
    pairing at all, next to the status the bracket search reached.

    A field of at least 2R + 2 players, R being the most opponents any player has
    met, always has one (Dirac's theorem); only smaller fields are searched.
    """
    rnd = Round(players, matches)
    per_player = rnd.field().select(T, "id", "opponents")
    sizes = (per_player.groupBy(T)
             .agg(F.count(F.lit(1)).alias("players"),
                  F.max(F.coalesce(F.size("opponents"), F.lit(0))).alias("degree")))
    small = sizes.where(F.col("players") < 2 * F.col("degree") + 2).select(T)
    searched = (spread_groups(per_player.join(small, T, "left_semi"), T)
                .groupBy(T).applyInArrow(search.feasibility, search.FEASIBILITY_DDL))
    status = round_outcome(rnd).where(F.col("status").isin(PAIRED, "no_valid_pairing"))
    return (status.select(T, F.col("status").alias("search_status"))
            .join(sizes, T, "left").join(searched, T, "left")
            .select(T, F.coalesce("players", F.lit(0)).cast("long").alias("players"),
                    F.coalesce("feasible", F.col("players") >= 2 * F.col("degree") + 2,
                               F.lit(True)).alias("feasible"),
                    "search_status"))
