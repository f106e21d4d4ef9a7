"""Jobs that read one published snapshot and publish the next.

Each job reads the current snapshot with declared schemas, computes its changes with
the operators, writes them to new folders and publishes them together as one snapshot
(see ``gambit.sources.snapshots``).  A batch already published is not applied again.  Jobs that take in a batch
read and rewrite only the sections of the store that hold the batch's tournaments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit import TOURNAMENT as T
from gambit.functions.materialize import cleans_cuts, materialize
from gambit.operators import ingest, integrity, pairing, records
from gambit.operators.requests import apply_requests
from gambit.operators.status import overall_winner
from gambit.operators.store_repair import repair_store
from gambit.sources.schemas import ID_MARKS, TABLES
from gambit.sources.snapshots import Snapshot, SnapshotStore, batch_key


def _marks_after(marks: DataFrame, new_ids: DataFrame, column: str) -> DataFrame:
    """Advance one id mark per tournament to the largest id handed out."""
    other = "last_match_id" if column == "last_player_id" else "last_player_id"
    top = new_ids.groupBy(T).agg(F.max("id").alias("_new"))
    return (marks.join(top, T, "full_outer")
            .select(T, F.greatest(F.coalesce(column, F.lit(0)), F.coalesce("_new", F.lit(0)))
                    .cast("long").alias(column),
                    F.coalesce(other, F.lit(0)).cast("long").alias(other))
            .select(*[f.name for f in ID_MARKS.fields]))


def tournaments_of(batch: DataFrame) -> DataFrame:
    return materialize(batch.select(T).distinct())


def players_with_byes(store: SnapshotStore, snap: Snapshot, judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tournaments that gave byes, and the players of their sections with the flags set."""
    named = tournaments_of(ingest.accepted_byes(judged))
    return named, ingest.players_after_byes(store.read("players", snap, named), judged)


@cleans_cuts
def registration_intake_job(spark: SparkSession, store: SnapshotStore,
                            registrations: DataFrame) -> Snapshot:
    """Append a sign-up batch to the player store and advance the player id marks."""
    key = batch_key("registrations", registrations)
    done = store.published_batch(key)
    if done is not None:
        return done
    snap, named = store.current(), tournaments_of(registrations)
    players, marks = (store.read(name, snap, named) for name in ("players", "id_marks"))
    new_players = materialize(ingest.registration_intake(registrations, players, marks))
    return store.publish(key, based_on=snap,
                         append={"players": new_players.select(*TABLES["players"].fieldNames()),
                                 "registered": new_players},
                         update={"id_marks": (named, _marks_after(marks, new_players, "last_player_id"))})


@cleans_cuts
def report_intake_job(spark: SparkSession, store: SnapshotStore, reports: DataFrame) -> Snapshot:
    """Judge a report batch, append accepted results, set bye flags, quarantine the rest."""
    key = batch_key("reports", reports)
    done = store.published_batch(key)
    if done is not None:
        return done
    snap, named = store.current(), tournaments_of(reports)
    players, matches, marks = (store.read(name, snap, named) for name in ("players", "matches", "id_marks"))
    judged = materialize(ingest.judge_reports(reports, players, matches, marks))
    new_matches = ingest.accepted_matches(judged)
    quarantine = judged.where(F.col("status") != ingest.ACCEPTED).drop("match_id")
    return store.publish(key, based_on=snap,
                         append={"matches": new_matches, "judged": judged,
                                 "quarantine": quarantine},
                         update={"players": players_with_byes(store, snap, judged),
                                 "id_marks": (named, _marks_after(marks, new_matches, "last_match_id"))})


@cleans_cuts
def purge_intake_job(spark: SparkSession, store: SnapshotStore, requests: DataFrame) -> Snapshot:
    """Delete all results or all players of the requested tournaments.

    Player deletes are refused while results remain; bye flags and id marks stay.
    """
    key = batch_key("purges", requests)
    done = store.published_batch(key)
    if done is not None:
        return done
    snap, named = store.current(), tournaments_of(requests)
    judged = materialize(ingest.judge_purges(requests, store.read("players", snap, named), store.read("matches", snap, named)))
    update = {}
    for name in ("players", "matches"):
        emptied = materialize(ingest.purged_tournaments(judged, name))
        update[name] = emptied, store.read(name, snap, emptied).join(emptied, T, "left_anti")
    return store.publish(key, based_on=snap, update=update, replace={"purges": judged})


@cleans_cuts
def apply_requests_job(spark: SparkSession, store: SnapshotStore, registrations: DataFrame, reports: DataFrame,
                       purge_requests: DataFrame) -> Snapshot:
    """Apply sign-ups, results and purges together, each on the store that the earlier ones left.

    Players, results and id marks change in one snapshot, so a stopped run has changed nothing.
    """
    batch = {"registrations": registrations, "reports": reports, "purges": purge_requests}
    key = " ".join(batch_key(kind, rows) for kind, rows in batch.items())
    done = store.published_batch(key)
    if done is not None:
        return done
    snap = store.current()
    named = tournaments_of(registrations.select(T).union(reports.select(T)).union(purge_requests.select(T)))
    players, matches, marks = (store.read(name, snap, named) for name in ("players", "matches", "id_marks"))
    after = apply_requests(registrations, reports, purge_requests, players, matches, marks)
    marks = _marks_after(_marks_after(marks, after.new_players, "last_player_id"), after.new_matches, "last_match_id")
    return store.publish(key, based_on=snap, append={"applied": after.requests, "request_quarantine": after.quarantine},
                         update={"players": (named, after.players), "matches": (named, after.matches), "id_marks": (named, marks)})


@cleans_cuts
def store_compaction_job(spark: SparkSession, store: SnapshotStore) -> Snapshot:
    """Rewrite players and matches without exact repeats, one folder for each section."""
    snap = store.current()
    players, matches = store.read("players", snap), store.read("matches", snap)
    counts = (integrity.copy_counts(players, "players")
              .unionByName(integrity.copy_counts(matches, "matches")))
    return store.publish(f"compaction@{snap.version}", based_on=snap,
                         update={"players": (None, players.distinct()), "matches": (None, matches.distinct())},
                         replace={"compaction": counts})


@cleans_cuts
def standings_publish_job(spark: SparkSession, store: SnapshotStore) -> Snapshot:
    """Write the standings of the current snapshot, replacing the previous table whole."""
    snap = store.current()
    table = records.standings(store.read("players", snap), store.read("matches", snap))
    return store.publish(f"standings@{snap.version}", based_on=snap,
                         replace={"standings": table})


@cleans_cuts
def store_audit_job(spark: SparkSession, store: SnapshotStore) -> Snapshot:
    """Write the integrity audit next to the snapshot it checked."""
    snap = store.current()
    audit = integrity.store_audit(store.read("players", snap), store.read("matches", snap))
    return store.publish(f"audit@{snap.version}", based_on=snap, replace={"audit": audit})


@cleans_cuts
def next_round_job(spark: SparkSession, store: SnapshotStore,
                   seed: int = pairing.DEFAULT_SEED) -> Snapshot:
    """Write the next round's pairings and a status row for every tournament.

    Players who have withdrawn (see ``withdrawal_intake_job``) take no part.
    """
    snap = store.current()
    players = store.read("players", snap)
    if "withdrawn" in snap.tables:
        players = players.join(store.read("withdrawn", snap), [T, "id"], "left_anti")
    rnd = pairing.Round(players, store.read("matches", snap))
    rows = materialize(pairing.next_round_of(rnd, seed))
    return store.publish(f"next_round@{snap.version}", based_on=snap,
                         replace={"pairings": rows.where(F.col("board").isNotNull()).drop("status"),
                                  "round_status": pairing.round_outcome(rnd),
                                  "next_round": rows})


@cleans_cuts
def report_then_pair_job(spark: SparkSession, store: SnapshotStore,
                         reports: DataFrame) -> Snapshot:
    """Round turnover: take in a report batch, publish, then pair from the new store."""
    report_intake_job(spark, store, reports)
    return next_round_job(spark, store)


@cleans_cuts
def withdrawal_intake_job(spark: SparkSession, store: SnapshotStore, withdrawals: DataFrame) -> Snapshot:
    """Record who has left a running tournament; quarantine requests that name nobody registered.

    The players, their results and their flags stay in the store.
    """
    key = batch_key("withdrawals", withdrawals)
    done = store.published_batch(key)
    if done is not None:
        return done
    snap = store.current()
    judged = materialize(ingest.judge_withdrawals(withdrawals, store.read("players", snap)))
    left = judged.where(F.col("status") == ingest.ACCEPTED).select(T, F.col("player_id").alias("id")).distinct()
    return store.publish(key, based_on=snap,
                         append={"withdrawn": left,
                                 "withdrawal_quarantine": judged.where(F.col("status") != ingest.ACCEPTED)})


def withdraw_then_pair_job(spark: SparkSession, store: SnapshotStore, withdrawals: DataFrame) -> Snapshot:
    """Take in requests to leave, then pair the next round from the players who remain."""
    withdrawal_intake_job(spark, store, withdrawals)
    return next_round_job(spark, store)


@cleans_cuts
def archive_finished_job(spark: SparkSession, store: SnapshotStore, waiting: list[DataFrame]) -> Snapshot:
    """Move tournaments that have a winner, and that no ``waiting`` request names, into the archive.

    Their players, results and final standings go to tables of their own in the snapshot that leaves
    them out of the live ones, so a stopped run has moved nothing and a rerun moves nothing twice.
    """
    snap = store.current()
    players, matches = store.read("players", snap), store.read("matches", snap)
    finished = overall_winner(players, matches)
    for requests in waiting:
        finished = finished.join(requests.select(T).distinct(), T, "left_anti")
    for name, rows in (("player_rows", players), ("match_rows", matches)):
        finished = finished.join(rows.groupBy(T).agg(F.count("*").alias(name)), T)
    finished = materialize(finished.select(T, F.col("id").alias("winner_id"), F.col("name").alias("winner_name"),
                                           F.col("wins").alias("winner_wins"), "player_rows", "match_rows"))
    moved = finished.select(T)
    gone = {name: store.read(name, snap, moved).join(moved, T, "left_semi") for name in ("players", "matches")}
    return store.publish(f"archive@{snap.version}", based_on=snap,
                         append={"archived_players": gone["players"], "archived_matches": gone["matches"],
                                 "archived_standings": records.standings(gone["players"], gone["matches"]), "archived": finished},
                         update={name: (moved, store.read(name, snap, moved).join(moved, T, "left_anti")) for name in gone})


@cleans_cuts
def store_repair_job(spark: SparkSession, store: SnapshotStore) -> Snapshot:
    """Publish repaired players, matches and id marks together, with the list of repairs.

    Nothing is published if the repaired tables still have invalid keys or unknown players.
    """
    snap = store.current()
    repair = repair_store(store.read("players", snap), store.read("matches", snap), store.read("id_marks", snap))
    for check in (integrity.key_violations, integrity.reference_violations):
        if not check(repair.players, repair.matches).isEmpty():
            raise RuntimeError(f"{check.__name__} finds problems in the repaired store")
    return store.publish(f"repair@{snap.version}", based_on=snap,
                         update={"players": (None, repair.players), "matches": (None, repair.matches),
                                 "id_marks": (None, repair.id_marks)},
                         replace={"repairs": repair.repairs},
                         append={"repair_quarantine": repair.removed})
