"""Integrity checks of the store: keys, dangling ids, bye flags, id marks, catalogue."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit import TOURNAMENT as T
from gambit.functions.columns import count_where, zero_if_null
from gambit.functions.materialize import materialize
from gambit.operators.records import RECORDS_CTES, match_rows, registered_players


def _key_groups(df: DataFrame, source: str, value_cols: list[str]) -> DataFrame:
    """Rows and distinct rows per (tournament_id, id); NULL ids form one group."""
    # Dealt out by key, so that both groupings find their rows in one place.
    copies = df.select(T, "id", *value_cols).repartition(T, "id").groupBy(T, "id", *value_cols).agg(F.count(F.lit(1)).alias("copies"))
    return (copies.groupBy(T, "id")
            .agg(F.sum("copies").cast("long").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.lit(source).alias("source"), T, "id", "rows", "distinct_rows"))


def key_groups(players: DataFrame, matches: DataFrame) -> DataFrame:
    return (_key_groups(players, "players", ["name", "had_bye"])
            .unionByName(_key_groups(matches, "matches", ["winner_pid", "loser_pid"])))


def copy_counts(df: DataFrame, source: str) -> DataFrame:
    """Rows of a table before and after keeping exact repeats once (NULLs compare equal)."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
            .agg(F.sum("_copies").cast("long").alias("rows_before"),
                 F.count(F.lit(1)).alias("rows_after"))
            .select(F.lit(source).alias("source"), "rows_before", "rows_after"))


def key_violations(players: DataFrame, matches: DataFrame) -> DataFrame:
    """NULL keys and keys stored on more than one row; distinct_rows 1 means pure copies."""
    return key_groups(players, matches).where(F.col("id").isNull() | (F.col("rows") > 1))


def reference_violations(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Distinct match rows naming an id that is not registered in that tournament."""
    known = registered_players(players).select(T, "id")
    sides = matches.select(T, F.explode(F.array("winner_pid", "loser_pid")).alias("id")).where("id is not null")
    # Stored, so that results stay in place while their unknown ids, mostly few, go to them.
    unknown = materialize(sides.distinct().join(known, [T, "id"], "left_anti"))
    judged = matches.select(T, F.col("id").alias("match_id"), "winner_pid", "loser_pid")
    for side in ("winner", "loser"):
        judged = judged.join(unknown.select(T, F.col("id").alias(f"{side}_pid"), F.lit(True).alias(f"_{side}")), [T, f"{side}_pid"], "left")
    return (judged.select(T, "match_id", "winner_pid", "loser_pid",
                          *[F.coalesce(f"_{side}", F.lit(False)).alias(f"bad_{side}") for side in ("winner", "loser")])
            .where(F.col("bad_winner") | F.col("bad_loser")).distinct())


def bye_flag_drift(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Players whose stored flag disagrees with their bye rows, or with several byes."""
    byes = (match_rows(matches)
            .where(F.col("loser_pid").isNull() & F.col("winner_pid").isNotNull())
            .groupBy(T, F.col("winner_pid").alias("id"))
            .agg(F.count(F.lit(1)).alias("bye_rows")))
    flagged = (registered_players(players).select(T, "id", "had_bye")
               .join(byes, [T, "id"], "left")
               .select(T, "id", "had_bye", zero_if_null("bye_rows")))
    has = F.col("had_bye") == F.lit(True)
    drift = ((has & (F.col("bye_rows") == 0))
             | (~F.coalesce(has, F.lit(False)) & (F.col("bye_rows") > 0))
             | (F.col("bye_rows") > 1))
    return flagged.where(drift)


def id_mark_check(id_marks: DataFrame, players: DataFrame, matches: DataFrame) -> DataFrame:
    """Id high-water marks against the largest stored ids of every tournament."""
    top_player = (players.where(F.col("id").isNotNull()).groupBy(T)
                  .agg(F.max("id").alias("max_player_id")))
    top_match = (matches.where(F.col("id").isNotNull()).groupBy(T)
                 .agg(F.max("id").alias("max_match_id")))
    marks = id_marks.select(T, "last_player_id", "last_match_id", F.lit(True).alias("marked"))
    joined = (top_player.join(top_match, T, "full_outer").join(marks, T, "left"))
    ok = (F.col("marked").isNotNull()
          & (F.col("max_player_id").isNull() | (F.col("last_player_id") >= F.col("max_player_id")))
          & (F.col("max_match_id").isNull() | (F.col("last_match_id") >= F.col("max_match_id"))))
    return joined.select(T, "last_player_id", "max_player_id", "last_match_id", "max_match_id",
                         F.coalesce(ok, F.lit(False)).alias("ok"))


def suspicious_results(matches: DataFrame) -> DataFrame:
    """Distinct match rows that cannot be real games: no winner, or winner = loser."""
    issue = (F.when(F.col("winner_pid").isNull(), F.lit("null_winner"))
             .when(F.col("winner_pid") == F.col("loser_pid"), F.lit("self_match")))
    return (match_rows(matches)
            .select(T, F.col("id").alias("match_id"), "winner_pid", "loser_pid", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def catalogue_coverage(tournaments: DataFrame, players: DataFrame, matches: DataFrame,
                       registrations: DataFrame, reports: DataFrame,
                       purge_requests: DataFrame, id_marks: DataFrame) -> DataFrame:
    """Tournaments with data but no catalogue entry, and catalogued ones without players."""
    def rows(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(T).agg(F.count(F.lit(1)).alias(name))

    counted = [rows(players, "player_rows"), rows(matches, "match_rows"),
               rows(registrations, "registration_rows"), rows(reports, "report_rows")]
    ids = reduce(DataFrame.union, [tournaments.select(T), players.select(T), matches.select(T),
                                   registrations.select(T), reports.select(T),
                                   purge_requests.select(T), id_marks.select(T)]).distinct()
    listed = tournaments.select(T, F.lit(True).alias("listed")).distinct()
    out = ids.join(listed, T, "left")
    for df in counted:
        out = out.join(df, T, "left")
    out = out.select(T, F.coalesce("listed", F.lit(False)).alias("listed"),
                     zero_if_null("player_rows"), zero_if_null("match_rows"),
                     zero_if_null("registration_rows"), zero_if_null("report_rows"))
    return out.where(~F.col("listed") | (F.col("player_rows") == 0))


def store_audit(players: DataFrame, matches: DataFrame) -> DataFrame:
    """One line per tournament with any integrity problem, counted by kind."""
    keys = key_groups(players, matches)
    key_counts = (keys.groupBy(T)
                  .agg(count_where((F.col("source") == "players") & F.col("id").isNotNull()
                                   & (F.col("rows") > 1)).alias("repeated_player_keys"),
                       F.sum(F.when((F.col("source") == "players") & F.col("id").isNull(),
                                    F.col("rows")).otherwise(0)).cast("long").alias("null_player_ids"),
                       count_where((F.col("source") == "matches") & F.col("id").isNotNull()
                                   & (F.col("rows") > 1)).alias("repeated_match_keys"),
                       F.sum(F.when((F.col("source") == "matches") & F.col("id").isNull(),
                                    F.col("rows")).otherwise(0)).cast("long").alias("null_match_ids")))
    dangling = reference_violations(players, matches).groupBy(T).agg(
        F.count(F.lit(1)).alias("dangling_rows"))
    odd_rows = match_rows(matches).groupBy(T).agg(
        count_where(F.col("winner_pid") == F.col("loser_pid")).alias("self_matches"),
        count_where(F.col("winner_pid").isNull()).alias("null_winners"))
    drift = bye_flag_drift(players, matches).groupBy(T).agg(F.count(F.lit(1)).alias("flag_drift"))
    out = (key_counts.join(dangling, T, "left").join(odd_rows, T, "left").join(drift, T, "left"))
    counts = ["repeated_player_keys", "null_player_ids", "repeated_match_keys", "null_match_ids",
              "dangling_rows", "self_matches", "null_winners", "flag_drift"]
    out = out.select(T, *[zero_if_null(c) for c in counts])
    return out.where(reduce(lambda a, b: a | b, [F.col(c) > 0 for c in counts]))


# Reference SQL (DuckDB) for the checks above.
KEY_GROUPS_CTES = """
WITH kg AS (
  SELECT 'players' AS source, tournament_id, id, CAST(count(*) AS BIGINT) AS rows,
         CAST(count(DISTINCT (name, had_bye)) AS BIGINT) AS distinct_rows
  FROM (SELECT tournament_id, id, name, had_bye FROM players) x GROUP BY tournament_id, id
  UNION ALL
  SELECT 'matches' AS source, tournament_id, id, CAST(count(*) AS BIGINT) AS rows,
         CAST(count(DISTINCT (winner_pid, loser_pid)) AS BIGINT) AS distinct_rows
  FROM matches GROUP BY tournament_id, id)
"""

STORE_COMPACTION_SQL = """
SELECT 'players' AS source, CAST((SELECT count(*) FROM players) AS BIGINT) AS rows_before,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM players) x) AS BIGINT) AS rows_after
UNION ALL
SELECT 'matches', CAST((SELECT count(*) FROM matches) AS BIGINT),
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM matches) x) AS BIGINT)
"""

KEY_VIOLATIONS_SQL = KEY_GROUPS_CTES + "SELECT * FROM kg WHERE id IS NULL OR rows > 1"

INTEGRITY_CTES = RECORDS_CTES + """,
rv AS (
  SELECT m.tournament_id, m.id AS match_id, m.winner_pid, m.loser_pid,
         m.winner_pid IS NOT NULL AND pw.id IS NULL AS bad_winner,
         m.loser_pid IS NOT NULL AND pl.id IS NULL AS bad_loser
  FROM m
  LEFT JOIN p pw ON pw.tournament_id = m.tournament_id AND pw.id = m.winner_pid
  LEFT JOIN p pl ON pl.tournament_id = m.tournament_id AND pl.id = m.loser_pid),
bf AS (
  SELECT p.tournament_id, p.id, p.had_bye, CAST(coalesce(b.n, 0) AS BIGINT) AS bye_rows
  FROM p LEFT JOIN (SELECT tournament_id, winner_pid AS id, count(*) AS n FROM m
                    WHERE loser_pid IS NULL AND winner_pid IS NOT NULL
                    GROUP BY tournament_id, winner_pid) b
    ON b.tournament_id = p.tournament_id AND b.id = p.id),
drift AS (
  SELECT * FROM bf
  WHERE (had_bye IS TRUE AND bye_rows = 0) OR (had_bye IS NOT TRUE AND bye_rows > 0)
     OR bye_rows > 1)
"""

REFERENCE_VIOLATIONS_SQL = INTEGRITY_CTES + "SELECT * FROM rv WHERE bad_winner OR bad_loser"

BYE_FLAG_DRIFT_SQL = INTEGRITY_CTES + "SELECT tournament_id, id, had_bye, bye_rows FROM drift"

ID_MARK_CHECK_SQL = """
WITH tp AS (SELECT tournament_id, max(id) AS max_player_id FROM players
            WHERE id IS NOT NULL GROUP BY tournament_id),
tm AS (SELECT tournament_id, max(id) AS max_match_id FROM matches
       WHERE id IS NOT NULL GROUP BY tournament_id),
ids AS (SELECT tournament_id FROM tp UNION SELECT tournament_id FROM tm)
SELECT ids.tournament_id, k.last_player_id, tp.max_player_id, k.last_match_id, tm.max_match_id,
       coalesce(k.tournament_id IS NOT NULL
                AND (tp.max_player_id IS NULL OR k.last_player_id >= tp.max_player_id)
                AND (tm.max_match_id IS NULL OR k.last_match_id >= tm.max_match_id), false) AS ok
FROM ids
LEFT JOIN tp ON tp.tournament_id = ids.tournament_id
LEFT JOIN tm ON tm.tournament_id = ids.tournament_id
LEFT JOIN id_marks k ON k.tournament_id = ids.tournament_id
"""

SUSPICIOUS_RESULTS_SQL = """
SELECT tournament_id, id AS match_id, winner_pid, loser_pid,
       CASE WHEN winner_pid IS NULL THEN 'null_winner' ELSE 'self_match' END AS issue
FROM (SELECT DISTINCT tournament_id, id, winner_pid, loser_pid FROM matches) m
WHERE winner_pid IS NULL OR winner_pid = loser_pid
"""

CATALOGUE_COVERAGE_SQL = """
WITH ids AS (
  SELECT tournament_id FROM tournaments UNION SELECT tournament_id FROM players
  UNION SELECT tournament_id FROM matches UNION SELECT tournament_id FROM registrations
  UNION SELECT tournament_id FROM reports UNION SELECT tournament_id FROM purge_requests
  UNION SELECT tournament_id FROM id_marks),
c AS (
  SELECT ids.tournament_id,
         EXISTS (SELECT 1 FROM tournaments t WHERE t.tournament_id = ids.tournament_id) AS listed,
         (SELECT count(*) FROM players x WHERE x.tournament_id = ids.tournament_id) AS player_rows,
         (SELECT count(*) FROM matches x WHERE x.tournament_id = ids.tournament_id) AS match_rows,
         (SELECT count(*) FROM registrations x WHERE x.tournament_id = ids.tournament_id)
           AS registration_rows,
         (SELECT count(*) FROM reports x WHERE x.tournament_id = ids.tournament_id) AS report_rows
  FROM ids)
SELECT tournament_id, listed, CAST(player_rows AS BIGINT) AS player_rows,
       CAST(match_rows AS BIGINT) AS match_rows,
       CAST(registration_rows AS BIGINT) AS registration_rows,
       CAST(report_rows AS BIGINT) AS report_rows
FROM c WHERE NOT listed OR player_rows = 0
"""

STORE_AUDIT_SQL = INTEGRITY_CTES.replace("WITH p AS", KEY_GROUPS_CTES.strip() + ",\np AS", 1) + """
, ids AS (SELECT tournament_id FROM players UNION SELECT tournament_id FROM matches),
a AS (
  SELECT ids.tournament_id,
    (SELECT count(*) FROM kg WHERE kg.tournament_id = ids.tournament_id AND source = 'players'
       AND id IS NOT NULL AND rows > 1) AS repeated_player_keys,
    (SELECT count(*) FROM players x WHERE x.tournament_id = ids.tournament_id AND x.id IS NULL)
       AS null_player_ids,
    (SELECT count(*) FROM kg WHERE kg.tournament_id = ids.tournament_id AND source = 'matches'
       AND id IS NOT NULL AND rows > 1) AS repeated_match_keys,
    (SELECT count(*) FROM matches x WHERE x.tournament_id = ids.tournament_id AND x.id IS NULL)
       AS null_match_ids,
    (SELECT count(*) FROM rv WHERE rv.tournament_id = ids.tournament_id
       AND (bad_winner OR bad_loser)) AS dangling_rows,
    (SELECT count(*) FROM m WHERE m.tournament_id = ids.tournament_id
       AND m.winner_pid = m.loser_pid) AS self_matches,
    (SELECT count(*) FROM m WHERE m.tournament_id = ids.tournament_id
       AND m.winner_pid IS NULL) AS null_winners,
    (SELECT count(*) FROM drift d WHERE d.tournament_id = ids.tournament_id) AS flag_drift
  FROM ids)
SELECT tournament_id, CAST(repeated_player_keys AS BIGINT) AS repeated_player_keys,
       CAST(null_player_ids AS BIGINT) AS null_player_ids,
       CAST(repeated_match_keys AS BIGINT) AS repeated_match_keys,
       CAST(null_match_ids AS BIGINT) AS null_match_ids,
       CAST(dangling_rows AS BIGINT) AS dangling_rows,
       CAST(self_matches AS BIGINT) AS self_matches,
       CAST(null_winners AS BIGINT) AS null_winners,
       CAST(flag_drift AS BIGINT) AS flag_drift
FROM a
WHERE repeated_player_keys + null_player_ids + repeated_match_keys + null_match_ids
      + dangling_rows + self_matches + null_winners + flag_drift > 0
"""
