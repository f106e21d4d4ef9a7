"""Who met whom: head-to-head records, opponent lists, match histories, rematches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit import TOURNAMENT as T
from gambit.functions.columns import both_sides, count_where, high_id, low_id
from gambit.operators.records import RECORDS_CTES, match_rows, registered_players


def games(matches: DataFrame) -> DataFrame:
    """Distinct match rows with two different, non-null sides (byes and self-matches out)."""
    return match_rows(matches).where(
        F.col("winner_pid").isNotNull() & F.col("loser_pid").isNotNull()
        & (F.col("winner_pid") != F.col("loser_pid")))


def met_pairs(matches: DataFrame) -> DataFrame:
    """Distinct unordered pairs (tournament_id, lo, hi) named together on a match row."""
    both = matches.where(F.col("winner_pid").isNotNull() & F.col("loser_pid").isNotNull())
    return both.select(T, low_id("winner_pid", "loser_pid").alias("lo"),
                       high_id("winner_pid", "loser_pid").alias("hi")).distinct()


def head_to_head(matches: DataFrame) -> DataFrame:
    """For every pair that has met: games won by the smaller id and by the larger."""
    g = games(matches).select(T, low_id("winner_pid", "loser_pid").alias("player_a"),
                              high_id("winner_pid", "loser_pid").alias("player_b"), "winner_pid")
    return (g.groupBy(T, "player_a", "player_b")
            .agg(count_where(F.col("winner_pid") == F.col("player_a")).alias("a_wins"),
                 count_where(F.col("winner_pid") == F.col("player_b")).alias("b_wins")))


def recorded_rematches(matches: DataFrame) -> DataFrame:
    """Pairs that met on two or more distinct match rows, with those rows' ids."""
    g = games(matches).select(T, low_id("winner_pid", "loser_pid").alias("player_a"),
                              high_id("winner_pid", "loser_pid").alias("player_b"), "id")
    return (g.groupBy(T, "player_a", "player_b")
            .agg(F.count(F.lit(1)).alias("meetings"),
                 F.sort_array(F.collect_list("id")).alias("match_ids"))
            .where(F.col("meetings") >= 2))


def directed_games(matches: DataFrame) -> DataFrame:
    """Both directions of every game: (tournament_id, id, opponent)."""
    return both_sides(games(matches), [T], "winner_pid", "loser_pid", ("id", "opponent"))


def opponents_met(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Each player's distinct opponents so far (ascending), and their number."""
    met = (directed_games(matches).groupBy(T, "id")
           .agg(F.sort_array(F.collect_set("opponent")).alias("opponents")))
    empty = F.array().cast("array<bigint>")
    return (registered_players(players).select(T, "id")
            .join(met, [T, "id"], "left")
            .select(T, "id", F.coalesce("opponents", empty).alias("opponents"))
            .withColumn("opponent_count", F.size("opponents").cast("long")))


def player_match_history(players: DataFrame, matches: DataFrame) -> DataFrame:
    """One line per registered player and distinct match row naming them."""
    w, l = F.col("winner_pid"), F.col("loser_pid")

    def line(pid, opp, result):
        return F.struct(pid.alias("id"), opp.alias("opponent"), F.lit(result).alias("result"))

    entries = F.when(w == l, F.array(line(w, w, "self"))).otherwise(
        F.filter(F.array(
            F.when(w.isNotNull() & l.isNotNull(), line(w, l, "win")),
            F.when(w.isNotNull() & l.isNull(), line(w, l, "bye")),
            F.when(l.isNotNull(), line(l, w, "loss"))), lambda e: e.isNotNull()))
    lines = (match_rows(matches)
             .select(T, F.col("id").alias("match_id"), F.explode(entries).alias("e"))
             .select(T, "e.id", "match_id", "e.opponent", "e.result"))
    return lines.join(registered_players(players).select(T, "id"), [T, "id"])


def shared_names(players: DataFrame) -> DataFrame:
    """Names held by two or more players of one tournament (compared exactly)."""
    held = (players.where(F.col("id").isNotNull() & F.col("name").isNotNull())
            .select(T, "name", "id").distinct())
    return (held.groupBy(T, "name")
            .agg(F.count(F.lit(1)).alias("players"), F.sort_array(F.collect_list("id")).alias("ids"))
            .where(F.col("players") >= 2))


# Reference SQL (DuckDB) for the history views above.
GAMES_CTES = RECORDS_CTES + """,
gm AS (SELECT * FROM m WHERE winner_pid IS NOT NULL AND loser_pid IS NOT NULL
       AND winner_pid <> loser_pid)
"""

HEAD_TO_HEAD_SQL = GAMES_CTES + """
SELECT tournament_id, least(winner_pid, loser_pid) AS player_a,
       greatest(winner_pid, loser_pid) AS player_b,
       CAST(sum(CASE WHEN winner_pid < loser_pid THEN 1 ELSE 0 END) AS BIGINT) AS a_wins,
       CAST(sum(CASE WHEN winner_pid > loser_pid THEN 1 ELSE 0 END) AS BIGINT) AS b_wins
FROM gm GROUP BY 1, 2, 3
"""

RECORDED_REMATCHES_SQL = GAMES_CTES + """
SELECT tournament_id, least(winner_pid, loser_pid) AS player_a,
       greatest(winner_pid, loser_pid) AS player_b, CAST(count(*) AS BIGINT) AS meetings,
       coalesce(list(id ORDER BY id) FILTER (WHERE id IS NOT NULL), []) AS match_ids
FROM gm GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

OPPONENTS_MET_SQL = GAMES_CTES + """,
d AS (SELECT tournament_id, winner_pid AS id, loser_pid AS opp FROM gm
      UNION SELECT tournament_id, loser_pid AS id, winner_pid AS opp FROM gm)
SELECT p.tournament_id, p.id,
       coalesce((SELECT list(opp ORDER BY opp) FROM d
                 WHERE d.tournament_id = p.tournament_id AND d.id = p.id), []) AS opponents,
       CAST((SELECT count(*) FROM d WHERE d.tournament_id = p.tournament_id AND d.id = p.id)
            AS BIGINT) AS opponent_count
FROM p
"""

PLAYER_MATCH_HISTORY_SQL = RECORDS_CTES + """,
lines AS (
  SELECT tournament_id, winner_pid AS id, id AS match_id, winner_pid AS opponent, 'self' AS result
  FROM m WHERE winner_pid = loser_pid
  UNION ALL
  SELECT tournament_id, winner_pid, id, loser_pid, 'win' FROM m
  WHERE winner_pid IS NOT NULL AND loser_pid IS NOT NULL AND winner_pid <> loser_pid
  UNION ALL
  SELECT tournament_id, winner_pid, id, NULL, 'bye' FROM m
  WHERE winner_pid IS NOT NULL AND loser_pid IS NULL
  UNION ALL
  SELECT tournament_id, loser_pid, id, winner_pid, 'loss' FROM m
  WHERE loser_pid IS NOT NULL AND (winner_pid IS NULL OR winner_pid <> loser_pid))
SELECT l.tournament_id, l.id, l.match_id, l.opponent, l.result
FROM lines l JOIN p ON p.tournament_id = l.tournament_id AND p.id = l.id
"""

SHARED_NAMES_SQL = """
SELECT tournament_id, name, CAST(count(*) AS BIGINT) AS players, list(id ORDER BY id) AS ids
FROM (SELECT DISTINCT tournament_id, name, id FROM players
      WHERE id IS NOT NULL AND name IS NOT NULL) x
GROUP BY tournament_id, name HAVING count(*) >= 2
"""
