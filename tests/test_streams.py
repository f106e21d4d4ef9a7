"""Streams give the batch result, whatever the micro-batch boundaries, and survive restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gambit.operators import ingest, pairing, records, status
from gambit.plans import stream_queries as sq
from gambit.sources.snapshots import SnapshotStore
from gambit.sources.tables import Tables
from gambit.streaming import intake
from tests.oracle import assert_same, data_dir, duck


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def split_source(spark, table, parts):
    """Copy a table into a folder as several files cut by arrival time."""
    folder = tempfile.mkdtemp(prefix="source-")
    df = Tables(spark, data_dir("sf0.001")).__getattr__(table)
    bounds = df.select(F.percentile_approx(F.unix_micros("received_at"),
                                           [i / parts for i in range(1, parts)]).alias("b")
                       ).collect()[0].b
    edges = [None] + list(bounds) + [None]
    for i in range(parts):
        t = F.unix_micros("received_at")
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (t > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (t <= edges[i + 1])
        df.where(cond).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
        for f in os.listdir(os.path.join(folder, f"part{i}")):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, f"part{i}", f),
                        os.path.join(folder, f"{table}-{i:02d}.parquet"))
    return folder


def run(spark, start, source, store, checkpoint, per_trigger=None):
    q = start(spark, source, store, checkpoint, per_trigger)
    q.awaitTermination()


def test_registration_stream_matches_batch_and_restarts(spark):
    t = Tables(spark, data_dir("sf0.001"))
    source = split_source(spark, "registrations", 4)
    work = tempfile.mkdtemp(prefix="stream-")
    store = SnapshotStore(spark, f"{work}/store", base=data_dir("sf0.001"))
    run(spark, intake.registration_stream, source, store, f"{work}/ck", 1)
    run(spark, intake.registration_stream, source, store, f"{work}/ck", 1)
    got = store.read("registered").select("tournament_id", "seq", "id", "name", "had_bye")
    want = ingest.registration_intake(t.registrations, t.players, t.id_marks, arrival=True)
    assert rows(got) == rows(want)
    assert got.count() == got.select("tournament_id", "id").distinct().count()


def test_report_stream_matches_batch(spark):
    t = Tables(spark, data_dir("sf0.001"))
    source = split_source(spark, "reports", 3)
    work = tempfile.mkdtemp(prefix="stream-")
    store = SnapshotStore(spark, f"{work}/store", base=data_dir("sf0.001"))
    run(spark, intake.report_stream, source, store, f"{work}/ck", 1)
    judged = store.read("judged").select("tournament_id", "seq", "winner_pid", "loser_pid",
                                         "status", "match_id")
    want = ingest.judge_reports(t.reports, t.players, t.matches, t.id_marks, arrival=True)
    assert rows(judged) == rows(want)
    players = ingest.players_after_byes(t.players, want)
    matches = t.matches.unionByName(ingest.accepted_matches(want))
    assert rows(store.read("live_standings")) == rows(records.standings(players, matches))
    assert rows(store.read("live_round_status")) == rows(status.round_status(players, matches))
    touched = want.where(F.col("status") == "accepted").select("tournament_id").distinct()
    expected_round = pairing.next_round(players, matches).join(touched, "tournament_id", "left_semi")
    assert rows(store.read("live_next_round")) == rows(expected_round)


def test_signup_counts(spark):
    t = Tables(spark, data_dir("sf0.001"))
    source = split_source(spark, "registrations", 3)
    work = tempfile.mkdtemp(prefix="stream-")
    store = SnapshotStore(spark, f"{work}/store", base=data_dir("sf0.001"))
    run(spark, intake.signup_count_stream, source, store, f"{work}/ck", 1)
    got = {r.tournament_id: r.players for r in intake.live_player_counts(store).collect()}
    stored = {r.tournament_id: r.players for r in records.player_count_report(
        t.tournaments, t.players).collect()}
    signups = {r.tournament_id: r.n for r in ingest.distinct_batch(t.registrations)
               .groupBy("tournament_id").agg(F.count("*").alias("n")).collect()}
    assert got == {k: v + signups.get(k, 0) for k, v in stored.items()}

STREAM_CASES = [
    (sq.registration_stream, ingest.REGISTRATION_STREAM_SQL),
    (sq.report_stream, ingest.REPORT_STREAM_SQL),
    (sq.live_standings_stream, ingest.LIVE_STANDINGS_STREAM_SQL),
    (sq.round_status_stream, ingest.ROUND_STATUS_STREAM_SQL),
    (sq.live_player_count_stream, ingest.LIVE_PLAYER_COUNT_STREAM_SQL),
]


@pytest.mark.parametrize("query,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_stream_query_matches_reference_sql(spark, query, sql):
    root = data_dir("odd")
    assert_same(query(spark, root), duck(root), sql)


def test_tables_stored_as_folders_are_streamed_whole(spark, scratch_dir):
    single = data_dir("sf0.001")
    root = os.path.join(scratch_dir, "folders")
    for name in os.listdir(single):
        table = name.removesuffix(".parquet")
        if table in ("tournaments", "players", "matches", "id_marks", "registrations"):
            spark.read.parquet(os.path.join(single, name)).repartition(3).write.parquet(os.path.join(root, name))
    assert rows(sq.live_player_count_stream(spark, root)) == rows(sq.live_player_count_stream(spark, single))
    assert sq.registration_stream(spark, root).count() == sq.registration_stream(spark, single).count()


def test_a_new_checkpoint_on_an_old_store_loses_nothing(spark, scratch_dir):
    store = SnapshotStore(spark, os.path.join(scratch_dir, "kept-store"), base=data_dir("sf0.001"))
    sign_ups = Tables(spark, data_dir("sf0.001")).registrations.dropDuplicates(["tournament_id", "seq"])
    for n in (0, 1):
        source = os.path.join(scratch_dir, f"half-{n}")
        sign_ups.where(F.col("seq") % 2 == n).write.parquet(os.path.join(source, "registrations.parquet"))
        intake.registration_stream(spark, source, store, os.path.join(scratch_dir, f"checkpoint-{n}")).awaitTermination()
    assert store.read("registered").count() == sign_ups.count()
