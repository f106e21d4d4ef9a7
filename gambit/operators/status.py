"""Round state of each tournament and the decisions taken before pairing.

All per-tournament figures come from a first grouping by (tournament_id, wins), which
is small and combined map-side, so a huge tournament never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit import TOURNAMENT as T
from gambit.functions.columns import count_where
from gambit.operators.records import RECORDS_CTES, match_rows, player_table

FIRST_ROUND = "first_round"
INCOMPLETE_ROUND = "incomplete_round"
WINNER_DECIDED = "winner_decided"
NO_BYE_CANDIDATE = "no_bye_candidate"
READY = "ready"


def tournament_figures(table: DataFrame) -> DataFrame:
    """Per tournament: players, least and largest matches, top wins and its holders,
    and how many players may still receive a bye (stored flag false)."""
    by_score = (table.groupBy(T, "wins")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.min("matches").alias("min_m"),
                     F.max("matches").alias("max_m"),
                     count_where(F.col("had_bye") == F.lit(False)).alias("open_byes")))
    return (by_score.groupBy(T)
            .agg(F.sum("n").cast("long").alias("players"),
                 F.min("min_m").alias("min_matches"),
                 F.max("max_m").alias("rounds"),
                 F.max("wins").alias("top_wins"),
                 F.max_by("n", "wins").alias("top_holders"),
                 F.sum("open_byes").cast("long").alias("open_byes")))


def status_of(figures: DataFrame) -> DataFrame:
    """Add ``status``: the first rule that applies, in the order of the constants above."""
    status = (F.when(F.col("rounds") == 0, F.lit(FIRST_ROUND))
              .when(F.col("min_matches") != F.col("rounds"), F.lit(INCOMPLETE_ROUND))
              .when(F.col("top_holders") == 1, F.lit(WINNER_DECIDED))
              .when((F.col("players") % 2 == 1) & (F.col("open_byes") == 0), F.lit(NO_BYE_CANDIDATE))
              .otherwise(F.lit(READY)))
    return figures.withColumn("status", status)


def round_status_from(table: DataFrame) -> DataFrame:
    return status_of(tournament_figures(table))


def round_status(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Per tournament with players: status, players, rounds (largest matches value)."""
    return (round_status_from(player_table(players, matches))
            .select(T, "status", "players", "rounds"))


def overall_winner_from(table: DataFrame, status: DataFrame) -> DataFrame:
    decided = (status.where(F.col("status") == WINNER_DECIDED)
               .select(T, F.col("top_wins").alias("wins")))
    return table.join(decided, [T, "wins"]).select(T, "id", "name", "wins", "matches")


def overall_winner(players: DataFrame, matches: DataFrame) -> DataFrame:
    """The sole leader of every tournament whose round is complete."""
    table = player_table(players, matches)
    return overall_winner_from(table, round_status_from(table))


def select_bye_from(table: DataFrame, status: DataFrame) -> DataFrame:
    odd_ready = (status.where((F.col("status") == READY) & (F.col("players") % 2 == 1))
                 .select(T))
    pick = (table.where(F.col("had_bye") == F.lit(False))
            .groupBy(T)
            .agg(F.min(F.struct("wins", "id", "name")).alias("p")))
    return pick.join(odd_ready, T).select(T, "p.id", "p.name", "p.wins")


def select_bye(players: DataFrame, matches: DataFrame) -> DataFrame:
    """The bye player of every odd-sized ready tournament: fewest wins, then smallest id."""
    table = player_table(players, matches)
    return select_bye_from(table, round_status_from(table))


def missing_results(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Players with fewer matches than the most in their (incomplete) tournament."""
    table = player_table(players, matches)
    waiting = (round_status_from(table).where(F.col("status") == INCOMPLETE_ROUND)
               .select(T, "rounds"))
    return (table.join(waiting, T)
            .where(F.col("matches") < F.col("rounds"))
            .select(T, "id", "name", "matches",
                    (F.col("rounds") - F.col("matches")).alias("behind")))


def tournament_summary(tournaments: DataFrame, players: DataFrame, matches: DataFrame) -> DataFrame:
    """One overview line per tournament found in players or matches."""
    table = player_table(players, matches)
    status = round_status_from(table).select(T, "players", "rounds", "status")
    rows = (match_rows(matches).groupBy(T)
            .agg(F.count(F.lit(1)).alias("match_rows"),
                 count_where(F.col("loser_pid").isNull() & F.col("winner_pid").isNotNull())
                 .alias("byes")))
    ids = players.select(T).union(matches.select(T)).distinct()
    titles = tournaments.select(T, "title")
    return (ids.join(titles, T, "left").join(status, T, "left").join(rows, T, "left")
            .select(T, "title",
                    F.coalesce("players", F.lit(0)).cast("long").alias("players"),
                    F.coalesce("match_rows", F.lit(0)).cast("long").alias("match_rows"),
                    F.coalesce("byes", F.lit(0)).cast("long").alias("byes"),
                    F.coalesce("rounds", F.lit(0)).cast("long").alias("rounds"),
                    "status"))


# Reference SQL (DuckDB): round state per tournament on top of the player records.
STATUS_CTES = RECORDS_CTES + """,
g AS (
  SELECT tournament_id, CAST(count(*) AS BIGINT) AS players, min(matches) AS min_matches,
         max(matches) AS rounds, max(wins) AS top_wins,
         sum(CASE WHEN had_bye = false THEN 1 ELSE 0 END) AS open_byes
  FROM r GROUP BY tournament_id),
st AS (
  SELECT g.*, (SELECT count(*) FROM r WHERE r.tournament_id = g.tournament_id
                 AND r.wins = g.top_wins) AS top_holders
  FROM g),
rs AS (
  SELECT st.*, CASE WHEN rounds = 0 THEN 'first_round'
                    WHEN min_matches <> rounds THEN 'incomplete_round'
                    WHEN top_holders = 1 THEN 'winner_decided'
                    WHEN players % 2 = 1 AND open_byes = 0 THEN 'no_bye_candidate'
                    ELSE 'ready' END AS status
  FROM st)
"""

ROUND_STATUS_SQL = STATUS_CTES + "SELECT tournament_id, status, players, rounds FROM rs"

OVERALL_WINNER_SQL = STATUS_CTES + """
SELECT r.tournament_id, r.id, r.name, r.wins, r.matches
FROM r JOIN rs ON r.tournament_id = rs.tournament_id AND r.wins = rs.top_wins
WHERE rs.status = 'winner_decided'
"""

SELECT_BYE_SQL = STATUS_CTES + """
SELECT tournament_id, id, name, wins FROM (
  SELECT r.*, row_number() OVER (PARTITION BY r.tournament_id ORDER BY r.wins, r.id) AS k
  FROM r JOIN rs ON r.tournament_id = rs.tournament_id
  WHERE rs.status = 'ready' AND rs.players % 2 = 1 AND r.had_bye = false) t
WHERE k = 1
"""

MISSING_RESULTS_SQL = STATUS_CTES + """
SELECT r.tournament_id, r.id, r.name, r.matches, rs.rounds - r.matches AS behind
FROM r JOIN rs ON r.tournament_id = rs.tournament_id
WHERE rs.status = 'incomplete_round' AND r.matches < rs.rounds
"""

TOURNAMENT_SUMMARY_SQL = STATUS_CTES + """
SELECT i.tournament_id, t.title,
       CAST(coalesce(rs.players, 0) AS BIGINT) AS players,
       CAST(coalesce(mr.match_rows, 0) AS BIGINT) AS match_rows,
       CAST(coalesce(mr.byes, 0) AS BIGINT) AS byes,
       CAST(coalesce(rs.rounds, 0) AS BIGINT) AS rounds,
       rs.status
FROM (SELECT tournament_id FROM players UNION SELECT tournament_id FROM matches) i
LEFT JOIN tournaments t ON t.tournament_id = i.tournament_id
LEFT JOIN rs ON rs.tournament_id = i.tournament_id
LEFT JOIN (SELECT tournament_id, count(*) AS match_rows,
                  sum(CASE WHEN loser_pid IS NULL AND winner_pid IS NOT NULL THEN 1 ELSE 0 END) AS byes
           FROM m GROUP BY tournament_id) mr ON mr.tournament_id = i.tournament_id
"""

FINISHED_SQL = STATUS_CTES + """
SELECT rs.tournament_id, r.id AS winner_id, r.name AS winner_name, r.wins AS winner_wins,
       (SELECT count(*) FROM players x WHERE x.tournament_id = rs.tournament_id) AS player_rows,
       (SELECT count(*) FROM matches x WHERE x.tournament_id = rs.tournament_id) AS match_rows
FROM rs JOIN r ON r.tournament_id = rs.tournament_id AND r.wins = rs.top_wins
WHERE status = 'winner_decided' AND rs.tournament_id NOT IN (
  SELECT tournament_id FROM registrations UNION SELECT tournament_id FROM reports
  UNION SELECT tournament_id FROM withdrawals UNION SELECT tournament_id FROM purge_requests)
"""
