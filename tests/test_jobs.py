"""Jobs publish snapshots: results equal the pure operators, reruns add nothing twice."""

import tempfile

from pyspark.sql import functions as F

from gambit.operators import ingest, pairing
from gambit.plans import jobs
from gambit.sources.snapshots import SnapshotStore
from gambit.sources.tables import Tables
from tests.oracle import data_dir


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def new_store(spark):
    return SnapshotStore(spark, tempfile.mkdtemp(prefix="store-"), base=data_dir("odd"))


def test_registration_intake_publishes_and_reruns(spark):
    store = new_store(spark)
    t = Tables(spark, data_dir("odd"))
    first = jobs.registration_intake_job(spark, store, t.registrations)
    again = jobs.registration_intake_job(spark, store, t.registrations)
    assert first.version == again.version == 1
    expected = ingest.registration_intake(t.registrations, t.players, t.id_marks)
    assert rows(store.read("registered")) == rows(expected)
    players = store.read("players")
    assert players.count() == t.players.count() + expected.count()
    marks = store.read("id_marks")
    handed = expected.groupBy("tournament_id").agg(F.max("id").alias("top"))
    low = handed.join(marks, "tournament_id", "left").where(
        F.coalesce(F.col("last_player_id"), F.lit(-1)) < F.col("top"))
    assert low.count() == 0
    stored = t.players.where(F.col("id").isNotNull()).select("tournament_id", "id")
    assert expected.join(stored, ["tournament_id", "id"], "left_semi").count() == 0


def test_report_intake_then_pairing(spark):
    store = new_store(spark)
    t = Tables(spark, data_dir("odd"))
    jobs.report_intake_job(spark, store, t.reports)
    snap = jobs.report_intake_job(spark, store, t.reports)
    assert snap.version == 1
    judged = ingest.judge_reports(t.reports, t.players, t.matches, t.id_marks)
    accepted = judged.where(F.col("status") == "accepted").count()
    assert store.read("matches").count() == t.matches.count() + accepted
    assert store.read("quarantine").count() == judged.count() - accepted
    flagged = store.read("players").where(F.col("had_bye")).select("tournament_id", "id").distinct()
    byes = ingest.accepted_byes(judged)
    assert byes.join(flagged, ["tournament_id", "id"], "left_anti").count() == 0
    jobs.next_round_job(spark, store)
    direct = pairing.next_round(ingest.players_after_byes(t.players, judged),
                                t.matches.unionByName(ingest.accepted_matches(judged)))
    assert rows(store.read("next_round")) == rows(direct)


def test_purge_intake_keeps_flags_and_other_tournaments(spark):
    store = new_store(spark)
    t = Tables(spark, data_dir("odd"))
    snap = jobs.purge_intake_job(spark, store, t.purge_requests)
    judged = store.read("purges", snap)
    done = judged.where(F.col("status") == "done")
    cleared = done.where(F.lower(F.trim("scope")) == "matches").select("tournament_id")
    assert store.read("matches").join(cleared, "tournament_id", "left_semi").count() == 0
    touched = judged.select("tournament_id").distinct()
    before = t.players.join(touched, "tournament_id", "left_anti")
    after = store.read("players").join(touched, "tournament_id", "left_anti")
    assert rows(before) == rows(after)


def test_compaction_round_trip(spark):
    store = new_store(spark)
    t = Tables(spark, data_dir("odd"))
    snap = jobs.store_compaction_job(spark, store)
    assert rows(store.read("players", snap)) == rows(t.players.distinct())
    assert rows(store.read("matches", snap)) == rows(t.matches.distinct())
    counts = {r.source: r for r in store.read("compaction", snap).collect()}
    assert counts["players"].rows_before == t.players.count()
    assert counts["matches"].rows_after == t.matches.distinct().count()


def test_jobs_remove_their_intermediate_tables(spark):
    import glob
    import os
    folder = spark.conf.get("spark.checkpoint.dir")
    before = set(glob.glob(os.path.join(folder, "cut-*")))
    store = new_store(spark)
    t = Tables(spark, data_dir("odd"))
    jobs.report_then_pair_job(spark, store, t.reports)
    assert set(glob.glob(os.path.join(folder, "cut-*"))) == before
    assert store.current().version == 2
