"""Jobs over one store folder, each returning the rows it has published.

Every call takes the store in ``root`` as its starting snapshot, runs the job on a new store
under the session's work folder and reads the result from the published snapshot.  To keep
one store across jobs, call ``gambit.plans.jobs`` with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gambit.plans import jobs
from gambit.session import work_folder
from gambit.sources.snapshots import SnapshotStore
from gambit.sources.tables import Tables


def new_store(spark: SparkSession, root: str, name: str) -> SnapshotStore:
    return SnapshotStore(spark, f"{work_folder(spark, name)}/store", base=root)


def registration_intake(spark: SparkSession, root: str) -> DataFrame:
    """Append the waiting sign-ups to the players; returns the new players."""
    store = new_store(spark, root, "registration-intake")
    jobs.registration_intake_job(spark, store, Tables(spark, root).registrations)
    return store.read("registered")


def report_intake(spark: SparkSession, root: str) -> DataFrame:
    """Take in the waiting reports; returns every report with what became of it."""
    store = new_store(spark, root, "report-intake")
    jobs.report_intake_job(spark, store, Tables(spark, root).reports)
    return store.read("judged")


def purge_intake(spark: SparkSession, root: str) -> DataFrame:
    """Delete what the purge requests ask for; returns every request with its outcome."""
    store = new_store(spark, root, "purge-intake")
    jobs.purge_intake_job(spark, store, Tables(spark, root).purge_requests)
    return store.read("purges").select("tournament_id", "seq", "scope", "status")


def apply_requests(spark: SparkSession, root: str) -> DataFrame:
    """Apply all waiting sign-ups, reports and purges by arrival; returns every request with its outcome."""
    store, t = new_store(spark, root, "requests"), Tables(spark, root)
    jobs.apply_requests_job(spark, store, t.registrations, t.reports, t.purge_requests)
    return store.read("applied")


def report_then_pair(spark: SparkSession, root: str) -> DataFrame:
    """Take in the waiting reports, then pair the next round from the updated store."""
    store = new_store(spark, root, "report-then-pair")
    jobs.report_then_pair_job(spark, store, Tables(spark, root).reports)
    return store.read("next_round")


def next_round(spark: SparkSession, root: str) -> DataFrame:
    """Pair the next round of every tournament and store pairings and statuses."""
    store = new_store(spark, root, "next-round")
    jobs.next_round_job(spark, store)
    return store.read("next_round")


def standings_publish(spark: SparkSession, root: str) -> DataFrame:
    """Write the standings table."""
    store = new_store(spark, root, "standings")
    jobs.standings_publish_job(spark, store)
    return store.read("standings")


def store_audit(spark: SparkSession, root: str) -> DataFrame:
    """Write the integrity audit next to the snapshot it checked."""
    store = new_store(spark, root, "audit")
    jobs.store_audit_job(spark, store)
    return store.read("audit")


def store_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite players and matches without exact repeats; returns the row counts."""
    store = new_store(spark, root, "compaction")
    jobs.store_compaction_job(spark, store)
    return store.read("compaction")


def withdraw_then_pair(spark: SparkSession, root: str) -> DataFrame:
    """Take out the players who asked to leave, then pair the next round of those who remain."""
    store = new_store(spark, root, "withdraw-then-pair")
    jobs.withdraw_then_pair_job(spark, store, Tables(spark, root).withdrawals)
    return store.read("next_round")


def store_repair(spark: SparkSession, root: str) -> DataFrame:
    """Repair keys, references, bye flags and id marks; returns the list of repairs."""
    store = new_store(spark, root, "repair")
    jobs.store_repair_job(spark, store)
    return store.read("repairs")


def archive_finished(spark: SparkSession, root: str) -> DataFrame:
    """Archive the tournaments that are over; returns them with their winners and the rows moved."""
    store, t = new_store(spark, root, "archive"), Tables(spark, root)
    jobs.archive_finished_job(spark, store, [t.registrations, t.reports, t.withdrawals, t.purge_requests])
    return store.read("archived")
