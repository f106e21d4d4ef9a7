"""Round-by-round histories: the round in which each stored result was played.

Every player plays at most once per round, so a player's results, taken in match-id
order, fall in strictly increasing rounds.  The round of a result is therefore the
smallest number that is above the round of each side's previous result: start every
result at the larger of its two sides' positions in their own histories (exactly the
round number when nobody missed a round), then raise it to one more than either
side's previous result until no round changes.  A late entrant's first result thus
lands in the round where it was actually paired rather than in round 1.

Tasks go through many tournaments at once, result by result.  Only those with more than
``IN_TASK`` results are spread over tasks and need passes: each is a join or an aggregation keyed
by result or by (tournament, player), written as a table under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gambit import TOURNAMENT as T
from gambit.functions.materialize import materialize, written
from gambit.functions.whole import in_tasks
from gambit.operators.records import match_rows
from gambit.operators.search import each_tournament
from gambit.session import work_folder

# Most results of a tournament that one task takes, and about how many it takes at once.
IN_TASK = 1_000_000
AT_ONCE = 200_000


def _sides(results: DataFrame) -> DataFrame:
    """(tournament_id, row, player, place): place is the result's position in the
    player's history; a self-match counts once, a NULL side not at all."""
    players = F.array_distinct(F.array("winner_pid", "loser_pid"))
    sides = (results.select("*", F.explode(players).alias("player")).where(F.col("player").isNotNull()))
    history = Window.partitionBy(T, "player").orderBy(F.col("id").asc_nulls_last(), "winner_pid", "loser_pid")
    return (sides.withColumn("place", F.row_number().over(history))
            .withColumn("previous", F.lag("row").over(history)))


def rounds_in_order(table: pa.Table) -> pa.Table:
    """Add round and in_step to all results of some tournaments, each in the order of its players' histories."""
    winners, losers = table["winner_pid"].to_pylist(), table["loser_pid"].to_pylist()
    rounds, in_step = [], []
    for _, a, b in each_tournament(table):
        seen: dict[int, tuple[int, int]] = {}  # last round and number of results of each player
        for sides in zip(winners[a:b], losers[a:b]):
            before = [seen.get(p, (0, 0)) for p in sides if p is not None]
            now = max(before)[0] + 1 if before else None
            rounds.append(now)
            in_step.append(bool(before) and all(n == now - 1 for _, n in before))
            seen.update({p: (now, seen.get(p, (0, 0))[1] + 1) for p in sides if p is not None})
    return (table.select([T, "id", "winner_pid", "loser_pid"]).append_column("round", pa.array(rounds, pa.int64()))
            .append_column("in_step", pa.array(in_step, pa.bool_())))


def round_reconstruction(matches: DataFrame, in_task: int = IN_TASK) -> DataFrame:
    """Each distinct result with the round it was played in.

    Columns: tournament_id, id, winner_pid, loser_pid, round, and ``in_step`` (true
    when both sides had played exactly round - 1 earlier results, i.e. nobody skipped
    a round).  Results are ordered by match id within a player's history; rows with a
    NULL id come after that player's numbered results.
    """
    # Few tournaments have so many results, so their ids can go to every task.
    large = materialize(matches.groupBy(T).agg(F.count("*").alias("n")).where(F.col("n") > in_task).select(T))
    some = not large.isEmpty()
    small = matches.join(F.broadcast(large), T, "left_anti") if some else matches
    found = in_tasks(match_rows(small.repartition(T)), [F.col("id").asc_nulls_last(), "winner_pid", "loser_pid"], rounds_in_order,
                     f"{T} long, id long, winner_pid long, loser_pid long, round long, in_step boolean", AT_ONCE)
    return found.unionByName(_in_passes(matches.join(F.broadcast(large), T, "left_semi"))) if some else found


def _in_passes(matches: DataFrame) -> DataFrame:
    """``round_reconstruction`` with every tournament spread over tasks."""
    spark = matches.sparkSession
    folder = work_folder(spark, "rounds")
    results = written(match_rows(matches).withColumn("row", F.monotonically_increasing_id()),
                      f"{folder}/results")
    sides = written(_sides(results), f"{folder}/sides")
    links = sides.where(F.col("previous").isNotNull()).select("row", "previous")
    rounds = written(sides.groupBy("row").agg(F.max("place").alias("round"),
                                              F.min("place").alias("low")),
                     f"{folder}/pass-0")
    for n in count(1):
        pushed = (links.join(rounds.select(F.col("row").alias("previous"),
                                           F.col("round").alias("before")), "previous")
                  .groupBy("row").agg((F.max("before") + 1).alias("floor")))
        raised = (rounds.join(pushed, "row", "left")
                  .select("row", F.greatest("round", F.coalesce("floor", F.lit(0))).alias("round"),
                          "low", (F.col("floor") > F.col("round")).alias("moved")))
        step = written(raised, f"{folder}/pass-{n}")
        rounds = step.drop("moved")
        if step.where(F.col("moved")).isEmpty():
            break
    return (results.join(rounds, "row", "left")
            .select(T, "id", "winner_pid", "loser_pid", F.col("round").cast("long"),
                    (F.col("round").isNotNull() & (F.col("low") == F.col("round")))
                    .alias("in_step")))
