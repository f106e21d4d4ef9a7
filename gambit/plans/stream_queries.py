"""Stream runs over one store folder, each returning its final table.

Every call takes the store in ``root`` as its starting snapshot, streams the incoming
table of ``root`` to completion into a new store under the session's work folder, and
returns the table the stream keeps current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gambit.session import work_folder
from gambit.sources.snapshots import SnapshotStore
from gambit.streaming import intake


def _run(spark: SparkSession, root: str, name: str, start) -> SnapshotStore:
    folder = work_folder(spark, name)
    store = SnapshotStore(spark, f"{folder}/store", base=root)
    query = start(spark, root, store, f"{folder}/checkpoint")
    query.awaitTermination()
    return store


def registration_stream(spark: SparkSession, root: str) -> DataFrame:
    store = _run(spark, root, "registration-stream", intake.registration_stream)
    return store.read("registered").select("tournament_id", "seq", "id", "name", "had_bye")


def _reports(spark: SparkSession, root: str) -> SnapshotStore:
    return _run(spark, root, "report-stream", intake.report_stream)


def report_stream(spark: SparkSession, root: str) -> DataFrame:
    return _reports(spark, root).read("judged").select(
        "tournament_id", "seq", "winner_pid", "loser_pid", "status", "match_id")


def live_standings_stream(spark: SparkSession, root: str) -> DataFrame:
    return _reports(spark, root).read("live_standings")


def round_status_stream(spark: SparkSession, root: str) -> DataFrame:
    return _reports(spark, root).read("live_round_status")


def pairing_on_completion_stream(spark: SparkSession, root: str) -> DataFrame:
    return _reports(spark, root).read("live_next_round")


def live_player_count_stream(spark: SparkSession, root: str) -> DataFrame:
    store = _run(spark, root, "signup-count-stream", intake.signup_count_stream)
    return intake.live_player_counts(store)
