"""Jobs read and rewrite only the sections that hold the tournaments of their batch."""

import pytest

from gambit.plans import jobs
from gambit.session import work_folder
from gambit.sources.schemas import MATCHES, PLAYERS, PURGE_REQUESTS, REGISTRATIONS, REPORTS
from gambit.sources.snapshots import SnapshotStore

PER_TOURNAMENT = 8


def divided_store(spark, n_tournaments):
    """A store of even tournaments, four players and four results each, in sections of some fifty rows."""
    players = [(t, i, f"Player {i}", False) for t in range(n_tournaments) for i in range(1, 5)]
    matches = [(t, k, 1 + k % 4, 1 + (k + 1) % 4) for t in range(n_tournaments) for k in range(1, 5)]
    store = SnapshotStore(spark, f"{work_folder(spark, 'sections')}/store", section_rows=50)
    store.publish("start", replace={"players": spark.createDataFrame(players, PLAYERS), "matches": spark.createDataFrame(matches, MATCHES)})
    jobs.store_compaction_job(spark, store)
    return store


def rewritten(store, job, batch):
    """Rows of the player and match folders that a job has added to the store."""
    before = store.current()
    after = job(store.spark, store, batch)
    new = {name: [p for p in after.tables[name] if p not in before.tables.get(name, [])] for name in ("players", "matches", "id_marks")}
    return {name: store.spark.read.parquet(*paths).count() if paths else 0 for name, paths in new.items()}


def contents(store, name):
    return sorted(tuple(r) for r in store.read(name).collect())


@pytest.mark.parametrize("n_tournaments", [60, 600])
def test_a_batch_costs_the_same_in_a_large_store(spark, n_tournaments):
    store = divided_store(spark, n_tournaments)
    assert len(store.current().tables["players"]) >= n_tournaments * PER_TOURNAMENT // 100
    players, matches = contents(store, "players"), contents(store, "matches")

    byes = spark.createDataFrame([(3, 1, 2, None, None), (3, 2, 2, None, None), (3, 3, 1, 4, None), (3, 4, None, 4, None)], REPORTS)
    rows = rewritten(store, jobs.report_intake_job, byes)
    assert rows["players"] < 150 and rows["matches"] == 3 and rows["id_marks"] == 1
    assert contents(store, "players") == sorted((t, i, n, (t, i) == (3, 2)) for t, i, n, _ in players)
    assert [r.status for r in store.read("judged").orderBy("seq").collect()] == ["accepted", "already_had_bye", "accepted", "accepted"]

    no_byes = spark.createDataFrame([(5, 1, 2, 1, None)], REPORTS)
    assert rewritten(store, jobs.report_intake_job, no_byes)["players"] == 0

    purges = spark.createDataFrame([(7, 1, "matches", None), (7, 2, "players", None), (9, 1, "players", None), (8, 1, "all", None)], PURGE_REQUESTS)
    rows = rewritten(store, jobs.purge_intake_job, purges)
    assert rows["players"] < 150 and rows["matches"] < 150 and rows["id_marks"] == 0
    assert {r[0] for r in contents(store, "players")} == {r[0] for r in players} - {7}
    assert [r for r in contents(store, "matches") if r[0] not in (3, 5)] == [r for r in matches if r[0] not in (3, 5, 7)]

    sign_ups = spark.createDataFrame([(7, 1, "Ann", None), (10**9, 1, "Bob", None)], REGISTRATIONS)
    assert rewritten(store, jobs.registration_intake_job, sign_ups)["players"] == 2
    assert {tuple(r) for r in store.read("registered").select("tournament_id", "id").collect()} == {(7, 1), (10**9, 1)}


def test_a_plain_store_is_divided_when_a_part_changes(spark):
    store = SnapshotStore(spark, f"{work_folder(spark, 'sections')}/store", section_rows=10)
    players = [(t, 1, "Ann", False) for t in range(40)]
    store.publish("start", replace={"players": spark.createDataFrame(players, PLAYERS)})
    jobs.purge_intake_job(spark, store, spark.createDataFrame([(4, 1, "players", None)], PURGE_REQUESTS))
    assert {r[0] for r in contents(store, "players")} == set(range(40)) - {4}
    assert len(store.current().tables["players"]) > 1 and store.read("matches").isEmpty()
