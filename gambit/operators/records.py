"""Per-player records: the views every standing, status and pairing builds on.

A player is a distinct non-null ``(tournament_id, id)`` of the player table; a key
stored on several rows keeps its least non-null name (code-point order) and a bye flag
that is true if any row is true, else NULL if any row is NULL, else false.  Match rows
count once when repeated exactly; rows that differ all count, even under one match id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gambit import TOURNAMENT as T
from gambit.functions.columns import count_where, merged_flag, zero_if_null
from gambit.functions.ordinal import ordinal
from gambit.functions.whole import deal_out


def registered_players(players: DataFrame) -> DataFrame:
    """One row per player: tournament_id, id, name, had_bye."""
    return (players.where(F.col("id").isNotNull())
            .groupBy(T, "id")
            .agg(F.min("name").alias("name"), merged_flag("had_bye").alias("had_bye")))


def match_rows(matches: DataFrame) -> DataFrame:
    """Distinct match rows: exact repeats (replayed writes) are kept once."""
    return matches.select(T, "id", "winner_pid", "loser_pid").distinct()


def appearances(matches: DataFrame) -> DataFrame:
    """One row per side of every distinct match row, NULL sides kept.

    Columns: tournament_id, match_id, side ('winner' or 'loser'), pid.
    """
    sides = F.explode(F.array(
        F.struct(F.lit("winner").alias("side"), F.col("winner_pid").alias("pid")),
        F.struct(F.lit("loser").alias("side"), F.col("loser_pid").alias("pid"))))
    return (match_rows(matches)
            .select(T, F.col("id").alias("match_id"), sides.alias("s"))
            .select(T, "match_id", "s.side", "s.pid"))


def side_totals(matches: DataFrame) -> DataFrame:
    """Per named id: wins (rows won, byes included) and matches (sides held)."""
    return (appearances(matches).where(F.col("pid").isNotNull())
            .groupBy(T, F.col("pid").alias("id"))
            .agg(count_where(F.col("side") == "winner").alias("wins"),
                 F.count(F.lit(1)).alias("matches")))


def player_records(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Every player with wins and matches played, zeros included.

    A bye is one win and one match; a self-match one win and two matches; a row with
    a NULL winner one match for its loser.  Ids that are not registered count for nobody.
    """
    return (registered_players(players).select(T, "id")
            .join(side_totals(matches), [T, "id"], "left")
            .select(T, "id", zero_if_null("wins"), zero_if_null("matches")))


def player_table(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Players with name, bye flag, wins and matches: the input of standings and pairing."""
    return (registered_players(players)
            .join(side_totals(matches), [T, "id"], "left")
            .select(T, "id", "name", "had_bye", zero_if_null("wins"), zero_if_null("matches")))


def player_table_with_opponents(players: DataFrame, matches: DataFrame) -> DataFrame:
    """The rows of ``player_table`` with ``opponents``, the other ids that each player has met, and
    ``registered``: ids that only results name have a row too, with registered false.

    Players and results are dealt out once, by tournament and range of ids: the rows of most
    tournaments stay together, those of a huge one are spread, and a result between two ranges goes to both.
    """
    w, l = F.col("winner_pid"), F.col("loser_pid")
    ranges = [F.shiftright(c, 12) for c in (w, l)]
    results = (matches.select(T, F.explode(F.array_distinct(F.array(*ranges))).alias("_range"), F.col("id").alias("match"), w, l)
               .where("_range is not null"))
    stored = players.where(F.col("id").isNotNull()).select(T, F.shiftright("id", 12).alias("_range"), "id", "name", "had_bye")
    # Exact repeats of a result count once.
    rows = deal_out(stored.unionByName(results, allowMissingColumns=True), players.count() + matches.count(), T, "_range").distinct()

    def side(pid, opponent, won):
        return F.when(F.shiftright(pid, 12) == F.col("_range"), F.struct(pid.alias("id"), opponent.alias("opponent"), F.lit(won).alias("won")))

    player = F.struct(F.col("id"), F.lit(None).cast("long").alias("opponent"), F.lit(None).cast("int").alias("won"))
    sides = F.when(F.col("id").isNotNull(), F.array(player)).otherwise(F.array(side(w, l, 1), side(l, w, 0)))
    registered, flag = F.col("won").isNull(), F.col("had_bye")
    return (rows.select(T, "_range", "name", "had_bye", F.explode(sides).alias("_side")).where("_side is not null")
            .select(T, "_range", "name", "had_bye", "_side.*").groupBy(T, "_range", "id")
            .agg(F.min("name").alias("name"),
                 F.when(F.max(flag), True).when(count_where(registered) == F.count(flag), False).alias("had_bye"),
                 F.coalesce(F.sum("won"), F.lit(0)).alias("wins"), F.count("won").alias("matches"),
                 F.collect_set(F.when(F.col("opponent") != F.col("id"), F.col("opponent"))).alias("opponents"),
                 F.max(registered).alias("registered"))
            .drop("_range"))


def win_counts(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Wins of every player, zeros included; a bye is a win."""
    won = (match_rows(matches).where(F.col("winner_pid").isNotNull())
           .groupBy(T, F.col("winner_pid").alias("id")).agg(F.count(F.lit(1)).alias("wins")))
    return (registered_players(players).select(T, "id")
            .join(won, [T, "id"], "left").select(T, "id", zero_if_null("wins")))


def match_counts(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Matches played by every player, zeros included; a bye is one match."""
    return player_records(players, matches).select(T, "id", "matches")


def standings(players: DataFrame, matches: DataFrame) -> DataFrame:
    return standings_from(player_table(players, matches))


def standings_from(table: DataFrame) -> DataFrame:
    """Every player with name, wins and matches, numbered by wins descending then id.

    ``place`` is computed with a two-level numbering so a huge tournament is spread
    over many tasks instead of one.
    """
    placed = ordinal(table, [T], "id", "place", coarse=[-F.col("wins")])
    return placed.select(T, "place", "id", "name", "wins", "matches")


def leaders_top_k(players: DataFrame, matches: DataFrame, k: int = 3) -> DataFrame:
    """The first ``k`` places of each tournament's standings."""
    if k < 1:
        raise ValueError("k must be a positive integer")
    best = Window.partitionBy(T).orderBy(F.desc("wins"), "id")
    return (player_table(players, matches).withColumn("place", F.row_number().over(best))
            .where(F.col("place") <= k)
            .select(T, F.col("place").cast("long").alias("place"), "id", "name", "wins", "matches"))


def players_with_wins(players: DataFrame, matches: DataFrame, k: int = 1) -> DataFrame:
    """Players of each tournament with exactly ``k`` wins."""
    if k < 0:
        raise ValueError("k must be non-negative")
    return win_counts(players, matches).where(F.col("wins") == k).select(T, "id")


def bye_candidates(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Players whose stored bye flag is false, with their wins (a NULL flag is no candidate)."""
    flags = registered_players(players).where(F.col("had_bye") == F.lit(False)).select(T, "id")
    return flags.join(win_counts(players, matches), [T, "id"]).select(T, "id", "wins")


def win_groups(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Players grouped by win count: tournament_id, wins, players, ids (ascending)."""
    return (win_counts(players, matches)
            .groupBy(T, "wins")
            .agg(F.count(F.lit(1)).alias("players"), F.sort_array(F.collect_list("id")).alias("ids")))


def score_histogram(players: DataFrame, matches: DataFrame) -> DataFrame:
    """How many players, in how many tournaments, stand at each (matches, wins)."""
    return (player_records(players, matches)
            .groupBy("matches", "wins")
            .agg(F.count(F.lit(1)).alias("players"), F.countDistinct(T).alias("tournaments")))


def player_names(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Every id named in the match log, with whether it is registered and its name."""
    named = (matches.select(T, F.explode(F.array("winner_pid", "loser_pid")).alias("id"))
             .where(F.col("id").isNotNull()).distinct())
    known = registered_players(players).select(T, "id", "name", F.lit(True).alias("registered"))
    return (named.join(known, [T, "id"], "left")
            .select(T, "id", F.coalesce("registered", F.lit(False)).alias("registered"), "name"))


def player_count_report(tournaments: DataFrame, players: DataFrame) -> DataFrame:
    """Registered players of every catalogued tournament, 0 when it has none."""
    counts = (players.where(F.col("id").isNotNull()).groupBy(T)
              .agg(F.countDistinct("id").alias("players")))
    return (tournaments.select(T).distinct()
            .join(counts, T, "left").select(T, zero_if_null("players")))


# Reference SQL (DuckDB) stating what the queries above return, over tables registered
# as views under their own names.  The CTEs define players (p), distinct match rows (m),
# per-id totals (s) and player records (r).
RECORDS_CTES = """
WITH p AS (
  SELECT tournament_id, id, min(name) AS name,
         CASE WHEN bool_or(had_bye) THEN true
              WHEN count(*) > count(had_bye) THEN NULL ELSE false END AS had_bye
  FROM players WHERE id IS NOT NULL GROUP BY tournament_id, id),
m AS (SELECT DISTINCT tournament_id, id, winner_pid, loser_pid FROM matches),
s AS (
  SELECT tournament_id, pid AS id, sum(w) AS wins, count(*) AS matches FROM (
    SELECT tournament_id, winner_pid AS pid, 1 AS w FROM m WHERE winner_pid IS NOT NULL
    UNION ALL
    SELECT tournament_id, loser_pid AS pid, 0 AS w FROM m WHERE loser_pid IS NOT NULL) x
  GROUP BY tournament_id, pid),
r AS (
  SELECT p.tournament_id, p.id, p.name, p.had_bye,
         CAST(coalesce(s.wins, 0) AS BIGINT) AS wins,
         CAST(coalesce(s.matches, 0) AS BIGINT) AS matches
  FROM p LEFT JOIN s ON p.tournament_id = s.tournament_id AND p.id = s.id)
"""

APPEARANCES_SQL = RECORDS_CTES + """
SELECT tournament_id, id AS match_id, 'winner' AS side, winner_pid AS pid FROM m
UNION ALL
SELECT tournament_id, id AS match_id, 'loser' AS side, loser_pid AS pid FROM m
"""

WIN_COUNTS_SQL = RECORDS_CTES + "SELECT tournament_id, id, wins FROM r"

MATCH_COUNTS_SQL = RECORDS_CTES + "SELECT tournament_id, id, matches FROM r"

PLAYER_RECORDS_SQL = RECORDS_CTES + "SELECT tournament_id, id, wins, matches FROM r"

STANDINGS_SQL = RECORDS_CTES + """
SELECT tournament_id,
       CAST(row_number() OVER (PARTITION BY tournament_id ORDER BY wins DESC, id) AS BIGINT) AS place,
       id, name, wins, matches
FROM r
"""

LEADERS_TOP_K_SQL = RECORDS_CTES + """
SELECT * FROM (
  SELECT tournament_id,
         CAST(row_number() OVER (PARTITION BY tournament_id ORDER BY wins DESC, id) AS BIGINT) AS place,
         id, name, wins, matches
  FROM r) t
WHERE place <= 3
"""

PLAYERS_WITH_WINS_SQL = RECORDS_CTES + "SELECT tournament_id, id FROM r WHERE wins = 1"

BYE_CANDIDATES_SQL = RECORDS_CTES + "SELECT tournament_id, id, wins FROM r WHERE had_bye = false"

WIN_GROUPS_SQL = RECORDS_CTES + """
SELECT tournament_id, wins, CAST(count(*) AS BIGINT) AS players, list(id ORDER BY id) AS ids
FROM r GROUP BY tournament_id, wins
"""

SCORE_HISTOGRAM_SQL = RECORDS_CTES + """
SELECT matches, wins, CAST(count(*) AS BIGINT) AS players,
       CAST(count(DISTINCT tournament_id) AS BIGINT) AS tournaments
FROM r GROUP BY matches, wins
"""

PLAYER_NAMES_SQL = RECORDS_CTES + """
SELECT n.tournament_id, n.id, p.id IS NOT NULL AS registered, p.name
FROM (SELECT DISTINCT tournament_id, id FROM (
        SELECT tournament_id, winner_pid AS id FROM matches
        UNION ALL SELECT tournament_id, loser_pid AS id FROM matches) x
      WHERE id IS NOT NULL) n
LEFT JOIN p ON n.tournament_id = p.tournament_id AND n.id = p.id
"""

PLAYER_COUNT_REPORT_SQL = """
SELECT t.tournament_id, CAST(coalesce(c.players, 0) AS BIGINT) AS players
FROM (SELECT DISTINCT tournament_id FROM tournaments) t
LEFT JOIN (SELECT tournament_id, count(DISTINCT id) AS players FROM players
           WHERE id IS NOT NULL GROUP BY tournament_id) c
  ON t.tournament_id = c.tournament_id
"""
