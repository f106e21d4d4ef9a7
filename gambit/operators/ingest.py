"""Incoming batches: sign-ups, results and bye requests, purge requests.

Batches may hold retried copies (same ``seq``), which count once.  New ids continue
from the larger of the stored high-water mark and the largest stored id, so an id is
never handed out twice even after deletes.  Positions inside a tournament's batch are
numbered with the two-level ``ordinal`` so one busy tournament does not become one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gambit import TOURNAMENT as T
from gambit.functions.columns import low_id, high_id
from gambit.functions.materialize import materialize
from gambit.functions.ordinal import ordinal
from gambit.operators.history import met_pairs
from gambit.operators.records import RECORDS_CTES, player_records, registered_players

ACCEPTED = "accepted"
UNKNOWN_PLAYER = "unknown_player"
ALREADY_HAD_BYE = "already_had_bye"

DONE = "done"
HAS_RESULTS = "has_results"
BAD_SCOPE = "bad_scope"


def distinct_batch(batch: DataFrame) -> DataFrame:
    """Drop retried copies: rows with the same sequence number are the same row."""
    return batch.dropDuplicates([T, "seq"])


def _start(stored: DataFrame, marks: DataFrame, mark_col: str) -> DataFrame:
    """Per tournament: the larger of the mark and the largest stored id (0 if neither)."""
    top = stored.where(F.col("id").isNotNull()).groupBy(T).agg(F.max("id").alias("_top"))
    return (top.join(marks.select(T, mark_col), T, "full_outer")
            .select(T, F.greatest(F.coalesce("_top", F.lit(0)),
                                  F.coalesce(mark_col, F.lit(0))).cast("long").alias("start")))


def _number(batch: DataFrame, arrival: bool, time_col: str, coarse: Sequence[Column] = ()) -> DataFrame:
    """Number a tournament's rows from 1, by seq or by arrival (time, then seq)."""
    if arrival:
        # In units of 2**14 microseconds, so that rows are counted by quarter hours and not one by one.
        return ordinal(batch, [T], F.shiftright(F.unix_micros(F.col(time_col)), 14), "k", coarse=coarse, tiebreak=[time_col, "seq"])
    return ordinal(batch, [T], "seq", "k", coarse=coarse)


def registration_intake(registrations: DataFrame, players: DataFrame,
                        id_marks: DataFrame, arrival: bool = False) -> DataFrame:
    """New player rows for a sign-up batch: each gets the next unused id of its
    tournament in ascending seq (or arrival order); names are kept exactly as received."""
    batch = distinct_batch(registrations).select(T, "seq", "name", "received_at")
    numbered = _number(batch, arrival, "received_at")
    start = _start(players, id_marks, "last_player_id")
    return (numbered.join(start, T, "left")
            .select(T, "seq", (F.coalesce("start", F.lit(0)) + F.col("k")).cast("long").alias("id"),
                    "name", F.lit(False).alias("had_bye")))


def judge_reports(reports: DataFrame, players: DataFrame, matches: DataFrame,
                  id_marks: DataFrame, arrival: bool = False) -> DataFrame:
    """Status of every distinct report and the match id of accepted ones.

    'unknown_player': both sides NULL or a named side not registered.  A bye request
    (NULL loser) is 'already_had_bye' when a stored row of the player has the flag set
    or an earlier request of the batch was accepted for them.  Everything else,
    rematches and self-matches included, is 'accepted'; accepted rows are numbered in
    ascending seq after the tournament's match high-water mark.  With ``arrival`` the
    rows are judged and numbered by (received_at, seq) instead, as a stream sees them.
    """
    batch = distinct_batch(reports).select(T, "seq", "winner_pid", "loser_pid", "received_at")
    known = registered_players(players).select(T, "id", "had_bye")
    winners = known.select(T, F.col("id").alias("winner_pid"), F.lit(True).alias("w_known"),
                           F.col("had_bye").alias("w_flag"))
    losers = known.select(T, F.col("id").alias("loser_pid"), F.lit(True).alias("l_known"))
    # Whether a player may have a bye is the same for all their requests: the first one decides.
    order = F.struct("received_at", "seq") if arrival else F.struct("seq")
    first = (batch.where(F.col("loser_pid").isNull() & F.col("winner_pid").isNotNull())
             .groupBy(T, "winner_pid").agg(F.min(order).alias("_request"))
             .select(T, "_request.seq", F.lit(True).alias("_first")))
    judged = (batch.join(first, [T, "seq"], "left")
              .join(winners, [T, "winner_pid"], "left").join(losers, [T, "loser_pid"], "left"))
    w, l = F.col("winner_pid"), F.col("loser_pid")
    unknown = ((w.isNull() & l.isNull())
               | (w.isNotNull() & F.col("w_known").isNull())
               | (l.isNotNull() & F.col("l_known").isNull()))
    status = (F.when(unknown, F.lit(UNKNOWN_PLAYER))
              .when(l.isNull() & (F.coalesce("w_flag", F.lit(False)) | F.col("_first").isNull()),
                    F.lit(ALREADY_HAD_BYE))
              .otherwise(F.lit(ACCEPTED)))
    judged = judged.select(T, "seq", "winner_pid", "loser_pid", "received_at",
                           status.alias("status"))
    return (with_match_ids(judged, matches, id_marks, arrival)
            .select(T, "seq", "winner_pid", "loser_pid", "status", "match_id"))


def with_match_ids(judged: DataFrame, matches: DataFrame, id_marks: DataFrame, arrival: bool) -> DataFrame:
    """Judged reports with ``match_id``: the next unused ids for accepted ones, NULL for the rest."""
    accepted = F.col("status") == ACCEPTED
    # Accepted rows come first, so refused ones take no number from them.  Stored, as it is read twice to number them.
    numbered = _number(materialize(judged), arrival, "received_at", coarse=[(~accepted).cast("int")])
    start = _start(matches, id_marks, "last_match_id")
    return (numbered.join(start, T, "left")
            .select(*judged.columns, F.when(accepted, F.coalesce("start", F.lit(0)) + F.col("k")).cast("long").alias("match_id")))


def judge_withdrawals(withdrawals: DataFrame, players: DataFrame) -> DataFrame:
    """Status of every distinct request to leave: 'unknown_player' if nobody registered is named."""
    known = registered_players(players).select(T, F.col("id").alias("player_id"), F.lit(True).alias("_known"))
    status = F.when(F.col("_known").isNull(), F.lit(UNKNOWN_PLAYER)).otherwise(F.lit(ACCEPTED))
    return (distinct_batch(withdrawals).join(known, [T, "player_id"], "left")
            .select(T, "seq", "player_id", "requested_at", status.alias("status")))


def accepted_matches(judged: DataFrame) -> DataFrame:
    """Accepted reports as match rows (a bye request becomes a row with NULL loser)."""
    return (judged.where(F.col("status") == ACCEPTED)
            .select(T, F.col("match_id").alias("id"), "winner_pid", "loser_pid"))


def accepted_byes(judged: DataFrame) -> DataFrame:
    return (judged.where((F.col("status") == ACCEPTED) & F.col("loser_pid").isNull())
            .select(T, F.col("winner_pid").alias("id")).distinct())


def players_after_byes(players: DataFrame, judged: DataFrame) -> DataFrame:
    """Stored player rows with had_bye set for players whose bye was accepted."""
    hits = accepted_byes(judged).withColumn("_hit", F.lit(True))
    return (players.join(hits, [T, "id"], "left")
            .select(T, "id", "name",
                    F.when(F.col("_hit"), F.lit(True)).otherwise(F.col("had_bye")).alias("had_bye")))


def refusal_summary(judged: DataFrame) -> DataFrame:
    return judged.groupBy(T, "status").agg(F.count(F.lit(1)).alias("reports"))


def rematch_flags(reports: DataFrame, matches: DataFrame) -> DataFrame:
    """For each incoming result with two named sides, whether they already met."""
    batch = (distinct_batch(reports)
             .where(F.col("winner_pid").isNotNull() & F.col("loser_pid").isNotNull())
             .select(T, "seq", "winner_pid", "loser_pid",
                     low_id("winner_pid", "loser_pid").alias("lo"),
                     high_id("winner_pid", "loser_pid").alias("hi")))
    seen = met_pairs(matches).withColumn("met", F.lit(True))
    return (batch.join(seen, [T, "lo", "hi"], "left")
            .select(T, "seq", "winner_pid", "loser_pid",
                    F.coalesce("met", F.lit(False)).alias("met")))


def report_batch_duplicates(reports: DataFrame) -> DataFrame:
    """Results or bye requests sent more than once, as retries or under new seqs."""
    return (reports.groupBy(T, "winner_pid", "loser_pid")
            .agg(F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_set("seq")).alias("seqs"))
            .where(F.col("rows") > 1))


def late_entries(registrations: DataFrame, players: DataFrame, matches: DataFrame) -> DataFrame:
    """Sign-ups for tournaments that have already played a round."""
    rounds = (player_records(players, matches).groupBy(T)
              .agg(F.max("matches").alias("rounds")).where(F.col("rounds") >= 1))
    return (distinct_batch(registrations).select(T, "seq", "name")
            .join(rounds, T).select(T, "seq", "name", "rounds"))


def duplicate_signups(registrations: DataFrame, players: DataFrame) -> DataFrame:
    """Sign-ups whose exact name is already held in the tournament or sent again."""
    batch = distinct_batch(registrations).where(F.col("name").isNotNull()).select(T, "seq", "name")
    stored = (players.where(F.col("id").isNotNull() & F.col("name").isNotNull())
              .groupBy(T, "name").agg(F.countDistinct("id").alias("stored_matches")))
    sent = batch.groupBy(T, "name").agg((F.count(F.lit(1)) - 1).alias("batch_matches"))
    return (batch.join(stored, [T, "name"], "left").join(sent, [T, "name"])
            .select(T, "seq", "name",
                    F.coalesce("stored_matches", F.lit(0)).cast("long").alias("stored_matches"),
                    F.col("batch_matches").cast("long").alias("batch_matches"))
            .where((F.col("stored_matches") > 0) | (F.col("batch_matches") > 0)))


def judge_purges(purge_requests: DataFrame, players: DataFrame, matches: DataFrame) -> DataFrame:
    """Outcome of every purge request, applied in ascending seq per tournament.

    'matches' removes all results ('done'); 'players' removes all players ('done')
    unless results remain at that moment ('has_results'); anything else is
    'bad_scope'.  player_rows and match_rows count the stored rows a request removes.
    """
    requests = distinct_batch(purge_requests).select(T, "seq", "scope")
    scope = F.lower(F.trim(F.col("scope")))
    stored_players = players.groupBy(T).agg(F.count(F.lit(1)).alias("_player_rows"))
    stored_matches = matches.groupBy(T).agg(F.count(F.lit(1)).alias("_match_rows"))
    # First purge of each kind per tournament: grouped minima joined back, so a
    # tournament with many requests is combined map-side rather than in one task.
    first_match_purge = (requests.where(scope == "matches").groupBy(T)
                         .agg(F.min("seq").alias("_first_match_purge")))
    judged = (requests.withColumn("_scope", scope)
              .join(stored_players, T, "left").join(stored_matches, T, "left")
              .join(first_match_purge, T, "left"))
    results_left = ((F.coalesce("_match_rows", F.lit(0)) > 0)
                    & (F.col("_first_match_purge").isNull()
                       | (F.col("_first_match_purge") > F.col("seq"))))
    status = (F.when(F.col("_scope") == "matches", F.lit(DONE))
              .when((F.col("_scope") == "players") & results_left, F.lit(HAS_RESULTS))
              .when(F.col("_scope") == "players", F.lit(DONE))
              .otherwise(F.lit(BAD_SCOPE)))
    judged = judged.withColumn("status", status)
    first_player_purge = (judged.where((F.col("_scope") == "players") & (F.col("status") == DONE))
                          .groupBy(T).agg(F.min("seq").alias("_first_player_purge")))
    judged = judged.join(first_player_purge, T, "left")
    removes_players = (F.col("_scope") == "players") & (F.col("seq") == F.col("_first_player_purge"))
    removes_matches = (F.col("_scope") == "matches") & (F.col("seq") == F.col("_first_match_purge"))
    return judged.select(
        T, "seq", "scope", "status",
        F.when(removes_players, F.coalesce("_player_rows", F.lit(0))).otherwise(0)
        .cast("long").alias("player_rows"),
        F.when(removes_matches, F.coalesce("_match_rows", F.lit(0))).otherwise(0)
        .cast("long").alias("match_rows"))


def purged_tournaments(purges: DataFrame, table: str) -> DataFrame:
    """Tournaments that lose all their rows in ``table`` ('players' or 'matches')."""
    removed = F.col("player_rows" if table == "players" else "match_rows")
    return purges.where(removed > 0).select(T).distinct()


def purged_store(purges: DataFrame, players: DataFrame, matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Players and matches after the 'done' purges; flags and other tournaments untouched."""
    return (players.join(purged_tournaments(purges, "players"), T, "left_anti"),
            matches.join(purged_tournaments(purges, "matches"), T, "left_anti"))


# Reference SQL (DuckDB) for the batch operators above.
REGISTRATION_INTAKE_SQL = """
WITH b AS (SELECT tournament_id, seq, min(name) AS name FROM registrations
           GROUP BY tournament_id, seq),
top AS (SELECT tournament_id, max(id) AS top FROM players WHERE id IS NOT NULL
        GROUP BY tournament_id),
st AS (SELECT coalesce(top.tournament_id, k.tournament_id) AS tournament_id,
              greatest(coalesce(top.top, 0), coalesce(k.last_player_id, 0)) AS start
       FROM top FULL OUTER JOIN id_marks k ON k.tournament_id = top.tournament_id)
SELECT b.tournament_id, b.seq,
       CAST(coalesce(st.start, 0)
            + row_number() OVER (PARTITION BY b.tournament_id ORDER BY b.seq) AS BIGINT) AS id,
       b.name, false AS had_bye
FROM b LEFT JOIN st ON st.tournament_id = b.tournament_id
"""

def _reports_ctes(order: str) -> str:
    """CTEs judging the distinct reports in the given order (``seq`` or arrival)."""
    return RECORDS_CTES + """,
rb AS (SELECT tournament_id, seq, min(winner_pid) AS winner_pid, min(loser_pid) AS loser_pid,
             min(received_at) AS received_at
      FROM reports GROUP BY tournament_id, seq),
j AS (
  SELECT rb.*, pw.id IS NOT NULL AS wk, coalesce(pw.had_bye, false) AS wf,
         pl.id IS NOT NULL AS lk
  FROM rb
  LEFT JOIN p pw ON pw.tournament_id = rb.tournament_id AND pw.id = rb.winner_pid
  LEFT JOIN p pl ON pl.tournament_id = rb.tournament_id AND pl.id = rb.loser_pid),
u AS (
  SELECT *, (winner_pid IS NULL AND loser_pid IS NULL) OR (winner_pid IS NOT NULL AND NOT wk)
            OR (loser_pid IS NOT NULL AND NOT lk) AS unknown
  FROM j),
k AS (SELECT *, loser_pid IS NULL AND NOT unknown AND NOT wf AS byeok FROM u),
sj AS (
  SELECT tournament_id, seq, winner_pid, loser_pid, received_at,
         CASE WHEN unknown THEN 'unknown_player'
              WHEN loser_pid IS NULL AND (wf OR row_number() OVER (
                     PARTITION BY tournament_id, winner_pid, byeok ORDER BY {order}) > 1)
                THEN 'already_had_bye'
              ELSE 'accepted' END AS status
  FROM k),
mtop AS (SELECT tournament_id, max(id) AS top FROM matches WHERE id IS NOT NULL
         GROUP BY tournament_id),
mst AS (SELECT coalesce(mtop.tournament_id, mk.tournament_id) AS tournament_id,
               greatest(coalesce(mtop.top, 0), coalesce(mk.last_match_id, 0)) AS start
        FROM mtop FULL OUTER JOIN id_marks mk ON mk.tournament_id = mtop.tournament_id),
judged AS (
  SELECT sj.tournament_id, sj.seq, sj.winner_pid, sj.loser_pid, sj.status,
         CASE WHEN sj.status = 'accepted' THEN CAST(coalesce(mst.start, 0) + row_number() OVER (
                PARTITION BY sj.tournament_id, sj.status = 'accepted' ORDER BY {order}) AS BIGINT)
         END AS match_id
  FROM sj LEFT JOIN mst ON mst.tournament_id = sj.tournament_id)
""".format(order=order)


REPORTS_CTES = _reports_ctes("seq")

# The same judgement in arrival order, as a stream of reports sees it.
ARRIVAL_REPORTS_CTES = _reports_ctes("received_at, seq")

REPORT_INTAKE_SQL = REPORTS_CTES + "SELECT * FROM judged"

REPORT_STREAM_SQL = ARRIVAL_REPORTS_CTES + "SELECT * FROM judged"

# The store once the arrival-order judgement is applied: players p2, match rows m2,
# records r2.
UPDATED_STORE_CTES = ARRIVAL_REPORTS_CTES + """,
m2 AS (SELECT * FROM m
       UNION ALL SELECT tournament_id, match_id, winner_pid, loser_pid FROM judged
       WHERE status = 'accepted'),
p2 AS (SELECT p.tournament_id, p.id, p.name,
              CASE WHEN ab.id IS NOT NULL THEN true ELSE p.had_bye END AS had_bye
       FROM p LEFT JOIN (SELECT DISTINCT tournament_id, winner_pid AS id FROM judged
                         WHERE status = 'accepted' AND loser_pid IS NULL) ab
         ON ab.tournament_id = p.tournament_id AND ab.id = p.id),
s2 AS (
  SELECT tournament_id, pid AS id, sum(w) AS wins, count(*) AS matches FROM (
    SELECT tournament_id, winner_pid AS pid, 1 AS w FROM m2 WHERE winner_pid IS NOT NULL
    UNION ALL
    SELECT tournament_id, loser_pid AS pid, 0 AS w FROM m2 WHERE loser_pid IS NOT NULL) x
  GROUP BY tournament_id, pid),
r2 AS (
  SELECT p2.tournament_id, p2.id, p2.name, p2.had_bye,
         CAST(coalesce(s2.wins, 0) AS BIGINT) AS wins,
         CAST(coalesce(s2.matches, 0) AS BIGINT) AS matches
  FROM p2 LEFT JOIN s2 ON p2.tournament_id = s2.tournament_id AND p2.id = s2.id)
"""

LIVE_STANDINGS_STREAM_SQL = UPDATED_STORE_CTES + """
SELECT tournament_id,
       CAST(row_number() OVER (PARTITION BY tournament_id ORDER BY wins DESC, id) AS BIGINT) AS place,
       id, name, wins, matches
FROM r2
"""

ROUND_STATUS_STREAM_SQL = UPDATED_STORE_CTES + """,
g AS (
  SELECT tournament_id, CAST(count(*) AS BIGINT) AS players, min(matches) AS min_matches,
         max(matches) AS rounds, max(wins) AS top_wins,
         sum(CASE WHEN had_bye = false THEN 1 ELSE 0 END) AS open_byes
  FROM r2 GROUP BY tournament_id)
SELECT tournament_id,
       CASE WHEN rounds = 0 THEN 'first_round'
            WHEN min_matches <> rounds THEN 'incomplete_round'
            WHEN (SELECT count(*) FROM r2 WHERE r2.tournament_id = g.tournament_id
                    AND r2.wins = g.top_wins) = 1 THEN 'winner_decided'
            WHEN players % 2 = 1 AND open_byes = 0 THEN 'no_bye_candidate'
            ELSE 'ready' END AS status,
       players, rounds
FROM g
"""

REGISTRATION_STREAM_SQL = REGISTRATION_INTAKE_SQL.replace(
    "min(name) AS name FROM registrations",
    "min(name) AS name, min(received_at) AS received_at FROM registrations").replace(
    "PARTITION BY b.tournament_id ORDER BY b.seq", "PARTITION BY b.tournament_id ORDER BY b.received_at, b.seq")

LIVE_PLAYER_COUNT_STREAM_SQL = """
SELECT t.tournament_id,
       CAST(coalesce(s.n, 0) + coalesce(g.n, 0) AS BIGINT) AS players
FROM (SELECT DISTINCT tournament_id FROM tournaments) t
LEFT JOIN (SELECT tournament_id, count(DISTINCT id) AS n FROM players WHERE id IS NOT NULL
           GROUP BY tournament_id) s ON s.tournament_id = t.tournament_id
LEFT JOIN (SELECT tournament_id, count(DISTINCT seq) AS n FROM registrations
           GROUP BY tournament_id) g ON g.tournament_id = t.tournament_id
"""

REFUSAL_SUMMARY_SQL = REPORTS_CTES + """
SELECT tournament_id, status, CAST(count(*) AS BIGINT) AS reports
FROM judged GROUP BY tournament_id, status
"""

REMATCH_FLAGS_SQL = """
WITH b AS (SELECT tournament_id, seq, min(winner_pid) AS winner_pid, min(loser_pid) AS loser_pid
           FROM reports GROUP BY tournament_id, seq),
met AS (SELECT DISTINCT tournament_id, least(winner_pid, loser_pid) AS lo,
               greatest(winner_pid, loser_pid) AS hi
        FROM matches WHERE winner_pid IS NOT NULL AND loser_pid IS NOT NULL)
SELECT b.tournament_id, b.seq, b.winner_pid, b.loser_pid, met.lo IS NOT NULL AS met
FROM b LEFT JOIN met ON met.tournament_id = b.tournament_id
  AND met.lo = least(b.winner_pid, b.loser_pid) AND met.hi = greatest(b.winner_pid, b.loser_pid)
WHERE b.winner_pid IS NOT NULL AND b.loser_pid IS NOT NULL
"""

REPORT_BATCH_DUPLICATES_SQL = """
SELECT tournament_id, winner_pid, loser_pid, CAST(count(*) AS BIGINT) AS rows,
       list(DISTINCT seq ORDER BY seq) AS seqs
FROM reports GROUP BY tournament_id, winner_pid, loser_pid HAVING count(*) > 1
"""

LATE_ENTRIES_SQL = RECORDS_CTES + """
SELECT b.tournament_id, b.seq, b.name, g.rounds
FROM (SELECT tournament_id, seq, min(name) AS name FROM registrations GROUP BY 1, 2) b
JOIN (SELECT tournament_id, max(matches) AS rounds FROM r GROUP BY 1) g
  ON g.tournament_id = b.tournament_id
WHERE g.rounds >= 1
"""

DUPLICATE_SIGNUPS_SQL = """
WITH b AS (SELECT tournament_id, seq, min(name) AS name FROM registrations GROUP BY 1, 2),
c AS (
  SELECT b.tournament_id, b.seq, b.name,
         (SELECT count(DISTINCT id) FROM players x WHERE x.tournament_id = b.tournament_id
            AND x.id IS NOT NULL AND x.name = b.name) AS stored_matches,
         (SELECT count(*) FROM b b2 WHERE b2.tournament_id = b.tournament_id
            AND b2.name = b.name AND b2.seq <> b.seq) AS batch_matches
  FROM b WHERE b.name IS NOT NULL)
SELECT tournament_id, seq, name, CAST(stored_matches AS BIGINT) AS stored_matches,
       CAST(batch_matches AS BIGINT) AS batch_matches
FROM c WHERE stored_matches > 0 OR batch_matches > 0
"""

PURGE_CTES = """
WITH q AS (SELECT tournament_id, seq, min(scope) AS scope FROM purge_requests GROUP BY 1, 2),
pr AS (SELECT tournament_id, count(*) AS n FROM players GROUP BY 1),
mr AS (SELECT tournament_id, count(*) AS n FROM matches GROUP BY 1),
a AS (
  SELECT q.*, lower(trim(q.scope)) AS sc, coalesce(pr.n, 0) AS prn, coalesce(mr.n, 0) AS mrn,
         min(CASE WHEN lower(trim(q.scope)) = 'matches' THEN q.seq END)
           OVER (PARTITION BY q.tournament_id) AS fm
  FROM q LEFT JOIN pr ON pr.tournament_id = q.tournament_id
  LEFT JOIN mr ON mr.tournament_id = q.tournament_id),
b AS (
  SELECT *, CASE WHEN sc = 'matches' THEN 'done'
                 WHEN sc = 'players' AND mrn > 0 AND (fm IS NULL OR fm > seq) THEN 'has_results'
                 WHEN sc = 'players' THEN 'done'
                 ELSE 'bad_scope' END AS status
  FROM a),
c AS (
  SELECT *, min(CASE WHEN sc = 'players' AND status = 'done' THEN seq END)
              OVER (PARTITION BY tournament_id) AS fp
  FROM b)
"""

PURGE_IMPACT_SQL = PURGE_CTES + """
SELECT tournament_id, seq, status,
       CAST(CASE WHEN sc = 'players' AND seq = fp THEN prn ELSE 0 END AS BIGINT) AS player_rows,
       CAST(CASE WHEN sc = 'matches' AND seq = fm THEN mrn ELSE 0 END AS BIGINT) AS match_rows
FROM c
"""

PURGE_INTAKE_SQL = PURGE_CTES + "SELECT tournament_id, seq, scope, status FROM c"


def store_after_reports(reports: DataFrame, players: DataFrame, matches: DataFrame,
                        id_marks: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Players and matches once a report batch is applied, and the judged batch."""
    judged = judge_reports(reports, players, matches, id_marks)
    return (players_after_byes(players, judged),
            matches.unionByName(accepted_matches(judged)), judged)
