"""Job queries change a store of their own: the published snapshot holds the change."""

import pytest

from gambit.operators.status import FINISHED_SQL
from gambit.operators.store_repair import STORE_REPAIRS_SQL, repair_store
from gambit.plans import job_queries, jobs
from gambit.session import work_folder
from gambit.sources.schemas import ID_MARKS, MATCHES, PLAYERS, WITHDRAWALS
from gambit.sources.snapshots import SnapshotStore
from gambit.sources.tables import Tables
from tests.fixtures import case_store
from tests.oracle import assert_same, data_dir, duck


def test_sign_ups_are_published_once(spark):
    root = data_dir("sf0.001")
    store = job_queries.new_store(spark, root, "test")
    before = store.read("players").count()
    sign_ups = Tables(spark, root).registrations
    jobs.registration_intake_job(spark, store, sign_ups)
    added = store.read("registered").count()
    assert added and store.read("players").count() == before + added
    jobs.registration_intake_job(spark, store, sign_ups)
    assert store.read("players").count() == before + added
    assert job_queries.registration_intake(spark, root).count() == added


def test_reports_purges_and_tables_are_published(spark):
    root = data_dir("sf0.001")
    judged = job_queries.report_intake(spark, root)
    assert judged.where("status = 'accepted'").count() and judged.where("status <> 'accepted'").count()
    assert job_queries.purge_intake(spark, root).columns == ["tournament_id", "seq", "scope", "status"]
    assert job_queries.standings_publish(spark, root).count()
    assert job_queries.store_audit(spark, root).columns
    assert job_queries.store_compaction(spark, root).count() == 2


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_store_repairs(spark, folder):
    root = data_dir(folder)
    store = job_queries.new_store(spark, root, "repair-test")
    jobs.store_repair_job(spark, store)
    assert assert_same(store.read("repairs"), duck(root), STORE_REPAIRS_SQL)
    assert store.read("repair_quarantine").count()
    jobs.store_repair_job(spark, store)
    assert store.read("repairs").isEmpty()


def test_large_tournaments_are_repaired_alike(spark):
    players = spark.createDataFrame([(1, 1, "b", None), (1, 1, "a", False), (1, 2, "c", False), (1, None, "d", False), (1, 3, "e", True)], PLAYERS)
    results = [(1, 2, None), (2, 1, 9), (3, 1, 2), (3, 2, 1), (None, 1, 2), (4, None, 2), (5, 1, 3), (5, 1, 3), (6, 3, 3)]
    matches = spark.createDataFrame([(1, *r) for r in results], MATCHES)
    marks = spark.createDataFrame([(1, 3, 2)], ID_MARKS)
    for in_task in (1000, 0):
        repair = repair_store(players, matches, marks, in_task)
        assert {tuple(r) for r in repair.repairs.collect()} == {
            ("players", 1, 1, "merged", 2), ("players", 1, None, "null_key", 1), ("players", 1, 1, "flag_set", 1), ("players", 1, 2, "flag_set", 1),
            ("matches", 1, 2, "unknown_player", 1), ("matches", 1, 3, "repeated_key", 2), ("matches", 1, None, "null_key", 1),
            ("id_marks", 1, None, "mark_raised", 1)}
        assert {tuple(r) for r in repair.players.collect()} == {(1, 1, "a", False), (1, 2, "c", True), (1, 3, "e", True)}
        assert sorted(r.id for r in repair.matches.collect()) == [1, 4, 5, 6]


def test_who_withdraws_is_not_paired_again(spark):
    players, matches = case_store(spark)
    asked = [(1, 1, 4), (1, 2, 4), (1, 2, 4), (1, 3, None), (2, 4, 99), (3, 5, 2), (12, 6, 1)]
    requests = spark.createDataFrame([(*r, None) for r in asked], WITHDRAWALS)
    store = SnapshotStore(spark, f"{work_folder(spark, 'withdrawals')}/store")
    store.publish("start", replace={"players": players, "matches": matches})
    jobs.next_round_job(spark, store)
    whole = {tuple(r) for r in store.read("next_round").collect()}
    jobs.withdraw_then_pair_job(spark, store, requests)
    rest = {tuple(r) for r in store.read("next_round").collect()}
    assert {r for r in rest if r[0] not in (1, 3, 12)} == {r for r in whole if r[0] not in (1, 3, 12)}
    # Of 1, 2 and 3 the loser 2 has the bye; of 1, 3, 4 and 5 the loser 4 meets the first winner.
    assert sorted(r[:3] + r[4:5] for r in rest if r[0] in (1, 3, 12)) == [(1, 1, 2, 2), (1, 2, 1, 3), (3, 1, 4, 1), (3, 2, 3, 5)]
    assert sorted(r.seq for r in store.read("withdrawal_quarantine").collect()) == [3, 4]
    assert store.read("players").count() == players.count()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_finished_tournaments_move_to_the_archive(spark, folder):
    root = data_dir(folder)
    store, t = job_queries.new_store(spark, root, "archive-test"), Tables(spark, root)
    waiting = [t.registrations, t.reports, t.withdrawals, t.purge_requests]
    jobs.archive_finished_job(spark, store, waiting)
    n_finished = assert_same(store.read("archived"), duck(root), FINISHED_SQL)
    for name in ("players", "matches"):
        live, archived = store.read(name), store.read(f"archived_{name}")
        assert live.unionByName(archived).exceptAll(t.__getattr__(name)).isEmpty()
        assert live.count() + archived.count() == t.__getattr__(name).count()
        assert live.join(archived, "tournament_id", "left_semi").isEmpty()
    jobs.archive_finished_job(spark, store, waiting)
    assert store.read("archived").count() == n_finished > 0
