"""How standings change when a report batch is applied."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit import TOURNAMENT as T
from gambit.functions.materialize import materialize
from gambit.functions.ordinal import ordinal
from gambit.operators.ingest import REPORTS_CTES, accepted_matches, judge_reports
from gambit.operators.records import player_records, side_totals


def standings_movement(reports: DataFrame, players: DataFrame, matches: DataFrame,
                       id_marks: DataFrame) -> DataFrame:
    """Place, wins and matches of every player before and after the batch, for the
    tournaments that have at least one accepted report.

    Accepted reports get unused match ids, so they add to the stored records and never repeat them.
    """
    accepted = materialize(accepted_matches(judge_reports(reports, players, matches, id_marks)))
    gained = side_totals(accepted).select(T, "id", F.col("wins").alias("_wins"), F.col("matches").alias("_matches"))
    reach = F.shiftright("id", 12).alias("_range")
    rows = materialize(player_records(players, matches).join(gained, [T, "id"], "left").fillna(0)
                       .select(T, reach, "id", F.col("wins").alias("wins_before"), (F.col("wins") + F.col("_wins")).alias("wins_after"),
                               F.col("matches").alias("matches_before"), (F.col("matches") + F.col("_matches")).alias("matches_after")))
    # Picked out by ranges of ids, so that no task gets all players of a huge tournament.
    touched = rows.select(T, "_range").distinct().join(accepted.select(T).distinct(), T)
    moved = rows.join(touched, [T, "_range"], "left_semi").drop("_range")
    for when in ("before", "after"):
        moved = ordinal(moved, [T], "id", f"place_{when}", coarse=[-F.col(f"wins_{when}")])
    return moved.select(T, "id", "place_before", "place_after", "wins_before", "wins_after", "matches_before", "matches_after")


# Reference SQL (DuckDB): standings before and after the accepted reports.
STANDINGS_MOVEMENT_SQL = REPORTS_CTES + """,
touched AS (SELECT DISTINCT tournament_id FROM judged WHERE status = 'accepted'),
m2 AS (SELECT * FROM m
       UNION SELECT tournament_id, match_id, winner_pid, loser_pid FROM judged
             WHERE status = 'accepted'),
byes AS (SELECT DISTINCT tournament_id, winner_pid AS id FROM judged
         WHERE status = 'accepted' AND loser_pid IS NULL),
s2 AS (
  SELECT tournament_id, pid AS id, sum(w) AS wins, count(*) AS matches FROM (
    SELECT tournament_id, winner_pid AS pid, 1 AS w FROM m2 WHERE winner_pid IS NOT NULL
    UNION ALL
    SELECT tournament_id, loser_pid AS pid, 0 AS w FROM m2 WHERE loser_pid IS NOT NULL) x
  GROUP BY tournament_id, pid),
bef AS (
  SELECT r.tournament_id, r.id, r.wins, r.matches,
         row_number() OVER (PARTITION BY r.tournament_id ORDER BY r.wins DESC, r.id) AS place
  FROM r WHERE r.tournament_id IN (SELECT tournament_id FROM touched)),
aft AS (
  SELECT tournament_id, id, wins, matches,
         row_number() OVER (PARTITION BY tournament_id ORDER BY wins DESC, id) AS place
  FROM (SELECT p.tournament_id, p.id, CAST(coalesce(s2.wins, 0) AS BIGINT) AS wins,
               CAST(coalesce(s2.matches, 0) AS BIGINT) AS matches
        FROM p LEFT JOIN s2 ON s2.tournament_id = p.tournament_id AND s2.id = p.id
        WHERE p.tournament_id IN (SELECT tournament_id FROM touched)) x)
SELECT bef.tournament_id, bef.id, CAST(bef.place AS BIGINT) AS place_before,
       CAST(aft.place AS BIGINT) AS place_after, bef.wins AS wins_before, aft.wins AS wins_after,
       bef.matches AS matches_before, aft.matches AS matches_after
FROM bef JOIN aft ON aft.tournament_id = bef.tournament_id AND aft.id = bef.id
"""
