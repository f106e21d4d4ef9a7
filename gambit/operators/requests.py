"""Sign-ups, results and purges of one batch, applied in the order they arrived.

Only purges take anything away, so everything else follows from how many purges came before it
(its ``epoch``).  A purge of players does nothing while results remain, and whether a report left
a result depends on the purges before it.  That chain is short: for each purge it needs the latest
sign-up epoch among the reports that arrived just before.  One fold over a tournament's purges
settles it; sign-ups and reports are judged by joins, however many there are.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gambit import TOURNAMENT as T
from gambit.functions.materialize import materialize
from gambit.operators import ingest
from gambit.operators.records import registered_players


class Applied(NamedTuple):
    """The judged requests and the store they leave."""
    requests: DataFrame
    quarantine: DataFrame
    players: DataFrame
    matches: DataFrame
    new_players: DataFrame
    new_matches: DataFrame


def _epoch(at: str) -> Column:
    """How many purges came before a sign-up or report; at equal times the purge comes last."""
    return F.coalesce(F.array_size(F.filter("purged_at", lambda p: p < F.col(at))), F.lit(0))


def _reports(reports: DataFrame, times: DataFrame, people: DataFrame) -> DataFrame:
    """Distinct reports with ``epoch``, ``since`` and what speaks against them but for purges.

    ``since`` is the earliest epoch of the players named: they are all there as long as no purge
    of players has come after it.
    """
    batch = (ingest.distinct_batch(reports).select(T, "seq", "winner_pid", "loser_pid", "received_at")
             .join(times, T, "left").withColumn("epoch", _epoch("received_at")).drop("purged_at"))
    for side in ("winner", "loser"):
        known = people.select(T, F.col("id").alias(f"{side}_pid"), F.struct("joined_at", "since", "had_bye").alias(side))
        batch = batch.join(known, [T, f"{side}_pid"], "left")
    there = [F.col(f"{s}_pid").isNull() | (F.col(s).isNotNull() & F.coalesce(F.col(f"{s}.joined_at") <= F.col("received_at"), F.lit(True)))
             for s in ("winner", "loser")]
    named = F.coalesce("winner_pid", "loser_pid").isNotNull()
    batch = materialize(batch.select(T, "seq", "winner_pid", "loser_pid", "received_at", "epoch",
                                     F.least("winner.since", "loser.since").alias("since"),
                                     F.coalesce("winner.had_bye", F.lit(False)).alias("flag"), (named & there[0] & there[1]).alias("known")))
    # Of a player's bye requests only the first since the sign-up can be accepted.
    first = (batch.where("known and loser_pid is null").groupBy(T, "winner_pid")
             .agg(F.min(F.struct("received_at", "seq")).alias("request"))
             .select(T, "request.seq", F.lit(True).alias("first")))
    had_bye = F.col("loser_pid").isNull() & (F.col("flag") | F.col("first").isNull())
    return batch.join(first, [T, "seq"], "left").withColumn("had_bye", had_bye).drop("flag", "first")


def _cleared(purges: DataFrame, reports: DataFrame, matches: DataFrame) -> DataFrame:
    """Per tournament the numbers of the purges that removed its players, and of the last one of its results."""
    left = (reports.where("known and not had_bye").groupBy(T, (F.col("epoch") + 1).alias("n")).agg(F.max("since").alias("since")))
    steps = (purges.join(left, [T, "n"], "left").groupBy(T)
             .agg(F.sort_array(F.collect_list(F.struct("n", "scope", "since"))).alias("steps"),
                  F.max(F.when(F.col("scope") == "matches", F.col("n"))).alias("emptied"))
             .join(matches.select(T).distinct().withColumn("stored", F.lit(True)), T, "left"))

    def apply(state: Column, purge: Column) -> Column:
        alive = purge["since"] >= F.coalesce(F.array_max(state["cleared"]), F.lit(0))
        results = state["results"] | F.coalesce(alive, F.lit(False))
        clears = (purge["scope"] == "players") & ~results
        return F.struct(F.when(purge["scope"] == "matches", F.lit(False)).otherwise(results).alias("results"),
                        F.when(clears, F.array_append(state["cleared"], purge["n"])).otherwise(state["cleared"]).alias("cleared"))

    start = F.struct(F.coalesce("stored", F.lit(False)).alias("results"), F.array().cast("array<int>").alias("cleared"))
    return steps.select(T, "emptied", F.aggregate("steps", start, apply)["cleared"].alias("cleared"))


def _gone(since: str, until: Column | None = None) -> Column:
    """Whether a purge removed a player of epoch ``since``, by the epoch ``until`` or at all."""
    purged = F.exists("cleared", lambda n: (n > F.col(since)) & (F.lit(True) if until is None else n <= until))
    return F.coalesce(purged, F.lit(False))


def apply_requests(registrations: DataFrame, reports: DataFrame, purge_requests: DataFrame,
                   players: DataFrame, matches: DataFrame, id_marks: DataFrame) -> Applied:
    """Judge every request on the store that the earlier ones of its tournament left.

    Requests take effect by arrival; at equal times sign-ups come first, then reports, then purges,
    each by ``seq``.  Retried copies count once.  Ids go on from the store before the batch, and
    purges free none.  ``requests`` has tournament_id, kind, seq, status and id (of the new player
    or match).  Expects a tournament's purge requests, not its other rows, to fit a task.
    """
    number = F.row_number().over(Window.partitionBy(T).orderBy("requested_at", "seq"))
    purges = materialize(ingest.distinct_batch(purge_requests)
                         .select(T, "seq", "requested_at", F.lower(F.trim("scope")).alias("scope"), number.alias("n")))
    times = materialize(purges.groupBy(T).agg(F.collect_list("requested_at").alias("purged_at")))

    signed_up = ingest.distinct_batch(registrations).select(T, "seq", "received_at")
    joined = materialize(ingest.registration_intake(registrations, players, id_marks, arrival=True).join(signed_up, [T, "seq"])
                         .join(times, T, "left").withColumn("since", _epoch("received_at")).drop("purged_at"))
    people = (registered_players(players).select(T, "id", "had_bye", F.lit(None).cast("timestamp").alias("joined_at"), F.lit(0).alias("since"))
              .unionByName(joined.select(T, "id", "had_bye", F.col("received_at").alias("joined_at"), "since")))

    sent = materialize(_reports(reports, times, people))
    cleared = materialize(_cleared(purges, sent, matches))
    status = (F.when(~F.col("known") | _gone("since", F.col("epoch")), F.lit(ingest.UNKNOWN_PLAYER))
              .when(F.col("had_bye"), F.lit(ingest.ALREADY_HAD_BYE)).otherwise(F.lit(ingest.ACCEPTED)))
    judged = materialize(ingest.with_match_ids(sent.join(cleared, T, "left").withColumn("status", status), matches, id_marks, True))
    done = (F.when(F.col("scope") == "matches", F.lit(ingest.DONE))
            .when(F.col("scope") == "players", F.when(F.array_contains("cleared", F.col("n")), F.lit(ingest.DONE)).otherwise(F.lit(ingest.HAS_RESULTS)))
            .otherwise(F.lit(ingest.BAD_SCOPE)))
    purged = purges.join(cleared, T).select(T, "seq", done.alias("status"))

    rows = [df.select(T, F.lit(kind).alias("kind"), "seq", state.alias("status"), new_id.cast("long").alias("id"))
            for kind, df, state, new_id in (("registration", joined, F.lit(ingest.ACCEPTED), F.col("id")),
                                            ("report", judged, F.col("status"), F.col("match_id")),
                                            ("purge", purged, F.col("status"), F.lit(None)))]
    requests = materialize(rows[0].unionByName(rows[1]).unionByName(rows[2]))

    everybody = players.withColumn("since", F.lit(0)).unionByName(joined.select(T, "id", "name", "had_bye", "since"))
    staying = everybody.join(cleared, T, "left").where(~_gone("since"))
    accepted = judged.where("match_id is not null").select(T, F.col("match_id").alias("id"), "winner_pid", "loser_pid", "epoch")
    results = matches.withColumn("epoch", F.lit(0)).unionByName(accepted).join(cleared, T, "left")
    return Applied(requests, requests.where(~F.col("status").isin(ingest.ACCEPTED, ingest.DONE)).drop("id"),
                   ingest.players_after_byes(staying, judged),
                   results.where(F.col("emptied").isNull() | (F.col("epoch") >= F.col("emptied"))).select(*matches.columns),
                   joined, accepted)
