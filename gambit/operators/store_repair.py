"""Bringing a damaged store back to valid keys, known players, usable flags and safe id marks.

Exact repeats are dropped without a note.  Everything else that changes is listed, one line
per table, tournament, id and issue; ``rows`` counts the differing rows concerned:

- players: ``null_key`` (no id, removed), ``merged`` (differing rows of one id become one),
  ``flag_set`` (a bye flag was not true although a bye is stored, or had no value);
- matches, the first that applies: ``null_key``, ``unknown_player`` (a side that is not
  registered), ``repeated_key`` (several differing rows left under one id); all removed;
- id_marks: ``mark_raised`` (missing, or below a stored id, so that new ids would collide).

Repairing a repaired store lists nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gambit import TOURNAMENT as T
from gambit.functions.materialize import materialize
from gambit.functions.whole import TASK_ROWS, deal_out
from gambit.operators.integrity import id_mark_check
from gambit.operators.records import RECORDS_CTES


@dataclass
class Repair:
    """The repaired tables, the list of repairs and the rows taken out, with their issue."""

    players: DataFrame
    matches: DataFrame
    id_marks: DataFrame
    repairs: DataFrame
    removed: DataFrame


def _judged(rows: DataFrame) -> DataFrame:
    """Distinct player rows (``player`` true) with what their key becomes, and distinct results with the issue that removes them.

    ``n`` counts the rows of the player's key, ``at`` numbers them; ``merged_name`` (of several rows), ``merged_flag`` and ``bye`` (a kept
    result is the player's bye) are the same on all of them.  Every group is one player or one match id, so a huge
    tournament can be spread; rows that are dealt out by tournament stay where they are.
    """
    key = Window.partitionBy(T, "pid")
    player, name, flag = F.col("player"), F.col("name"), F.col("had_bye")
    # Each result stands at both of its sides; a missing side stands at the result's own id, where nobody is looked up.
    side = F.explode(F.when(player, F.array(F.struct("id", F.lit(True).alias("real"), F.lit(0).alias("side")))).otherwise(F.array(*[
        F.struct(F.coalesce(pid, "id").alias("id"), F.col(pid).isNotNull().alias("real"), F.lit(n).alias("side"))
        for n, pid in enumerate(("winner_pid", "loser_pid"))])))
    sides = (rows.withColumn("_side", side).withColumn("pid", F.col("_side.id"))
             .withColumn("_known", F.coalesce(F.max(player & F.col("id").isNotNull()).over(key), F.lit(False))))
    unknown = ~player & F.col("_side.real") & ~F.col("_known")
    judged = (sides.groupBy(*rows.columns).agg(F.max(unknown).alias("_unknown"))
              .withColumn("issue", F.when(F.col("id").isNull(), "null_key").when(F.col("_unknown"), "unknown_player")))
    left = F.count(F.when(~player & F.col("issue").isNull(), 1)).over(Window.partitionBy(T, "id"))
    judged = judged.withColumn("issue", F.coalesce("issue", F.when(~player & (left > 1), "repeated_key")))
    # A bye stands with the rows of its player.
    bye = ~player & F.col("issue").isNull() & F.col("loser_pid").isNull()
    stored = F.when(player, 1)
    merged_flag = (F.when(F.max(F.when(player, flag)).over(key), True)
                   .when(F.count(stored).over(key) == F.count(F.when(player, flag)).over(key), False))
    return (judged.withColumn("pid", F.when(player | ~bye, F.col("id")).otherwise(F.col("winner_pid")))
            .withColumn("n", F.count(stored).over(key)).withColumn("merged_name", F.when(F.col("n") > 1, F.min(F.when(player, name)).over(key)))
            .withColumn("merged_flag", merged_flag).withColumn("bye", F.max(bye).over(key))
            .withColumn("at", F.row_number().over(key.orderBy(F.desc("player"), "name", "had_bye")))
            .drop("pid", "_unknown"))


def _raised_marks(id_marks: DataFrame, players: DataFrame, matches: DataFrame) -> DataFrame:
    """Marks of every tournament, at least the largest stored id, with whether they were raised."""
    checked = id_mark_check(id_marks, players, matches).groupBy(T).agg(
        F.max("max_player_id").alias("_player"), F.max("max_match_id").alias("_match"), (~F.min("ok")).alias("raised"))
    marks = id_marks.groupBy(T).agg(F.max("last_player_id").alias("_p"), F.max("last_match_id").alias("_m"))
    return (marks.join(checked, T, "full_outer")
            .select(T, F.coalesce(F.greatest("_p", "_player"), F.lit(0)).alias("last_player_id"),
                    F.coalesce(F.greatest("_m", "_match"), F.lit(0)).alias("last_match_id"),
                    F.coalesce("raised", F.lit(False)).alias("raised")))


def repair_store(players: DataFrame, matches: DataFrame, id_marks: DataFrame, in_task: int = TASK_ROWS) -> Repair:
    """Tournaments of at most ``in_task`` rows are dealt out once and repaired where they are; larger ones are spread."""
    rows = (players.select(T, "id", "name", "had_bye", F.lit(True).alias("player"))
            .unionByName(matches.select(T, "id", "winner_pid", "loser_pid", F.lit(False).alias("player")), allowMissingColumns=True))
    # Few tournaments have so many rows, so their ids can go to every task.
    large = materialize(rows.groupBy(T).agg(F.count("*").alias("n")).where(F.col("n") > in_task).select(T))
    n = players.count() + matches.count()
    judged = _judged(deal_out(rows.join(F.broadcast(large), T, "left_anti"), n, T).distinct())
    if not large.isEmpty():
        judged = judged.unionByName(_judged(rows.join(F.broadcast(large), T, "left_semi").distinct()))
    judged = materialize(judged)
    stored, results = judged.where("player"), judged.where("not player").select(T, "id", "winner_pid", "loser_pid", "issue")
    kept = results.where(F.col("issue").isNull()).drop("issue")
    has_bye = F.coalesce("merged_flag", F.lit(False)) | F.col("bye")
    flagged = (stored.where("id is not null and at = 1")
               .select(T, "id", F.when(F.col("n") > 1, F.col("merged_name")).otherwise(F.col("name")).alias("name"), has_bye.alias("had_bye"),
                       (~F.col("merged_flag").eqNullSafe(has_bye)).alias("flag_set")))
    marks = materialize(_raised_marks(id_marks, players, matches))

    issue = F.when(F.col("id").isNull(), "null_key").when(F.col("n") > 1, "merged")
    removed = (stored.select(T, "id", "name", "had_bye", issue.alias("issue")).withColumn("source", F.lit("players"))
               .unionByName(results.withColumn("source", F.lit("matches")), allowMissingColumns=True)
               .where(F.col("issue").isNotNull()))
    one = F.lit(1).cast("long").alias("rows")
    repairs = (removed.groupBy("source", T, "id", "issue").agg(F.count(F.lit(1)).alias("rows"))
               .unionByName(flagged.where("flag_set").select(F.lit("players").alias("source"), T, "id",
                                                             F.lit("flag_set").alias("issue"), one))
               .unionByName(marks.where("raised").select(F.lit("id_marks").alias("source"), T,
                                                         F.lit(None).cast("long").alias("id"),
                                                         F.lit("mark_raised").alias("issue"), one)))
    return Repair(flagged.select(T, "id", "name", "had_bye"), kept, marks.drop("raised"), repairs, removed)


# Reference SQL (DuckDB) for the list of repairs.
STORE_REPAIRS_SQL = RECORDS_CTES + """,
d AS (SELECT DISTINCT tournament_id, id, name, had_bye FROM players),
j AS (SELECT m.*, CASE WHEN m.id IS NULL THEN 'null_key'
                       WHEN (m.winner_pid IS NOT NULL AND w.id IS NULL)
                         OR (m.loser_pid IS NOT NULL AND l.id IS NULL) THEN 'unknown_player' END AS issue
      FROM m LEFT JOIN p w ON w.tournament_id = m.tournament_id AND w.id = m.winner_pid
      LEFT JOIN p l ON l.tournament_id = m.tournament_id AND l.id = m.loser_pid),
k AS (SELECT *, count(*) OVER (PARTITION BY tournament_id, id) AS n FROM j WHERE issue IS NULL),
b AS (SELECT DISTINCT tournament_id, winner_pid AS id FROM k WHERE n = 1 AND loser_pid IS NULL),
tops AS (SELECT coalesce(x.tournament_id, y.tournament_id) AS tournament_id, x.top AS top_player, y.top AS top_match
         FROM (SELECT tournament_id, max(id) AS top FROM players WHERE id IS NOT NULL GROUP BY 1) x
         FULL JOIN (SELECT tournament_id, max(id) AS top FROM matches WHERE id IS NOT NULL GROUP BY 1) y
         ON x.tournament_id = y.tournament_id)
SELECT 'players' AS source, tournament_id, id, CASE WHEN id IS NULL THEN 'null_key' ELSE 'merged' END AS issue,
       count(*) AS rows
FROM d GROUP BY tournament_id, id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'matches', tournament_id, id, issue, count(*) FROM j WHERE issue IS NOT NULL GROUP BY tournament_id, id, issue
UNION ALL
SELECT 'matches', tournament_id, id, 'repeated_key', count(*) FROM k WHERE n > 1 GROUP BY tournament_id, id
UNION ALL
SELECT 'players', p.tournament_id, p.id, 'flag_set', 1
FROM p LEFT JOIN b ON b.tournament_id = p.tournament_id AND b.id = p.id
WHERE p.had_bye IS NULL OR (NOT p.had_bye AND b.id IS NOT NULL)
UNION ALL
SELECT 'id_marks', t.tournament_id, NULL, 'mark_raised', 1
FROM tops t LEFT JOIN id_marks i ON i.tournament_id = t.tournament_id
WHERE i.tournament_id IS NULL OR i.last_player_id < t.top_player OR i.last_match_id < t.top_match
"""
