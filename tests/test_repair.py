"""Repaired pairings: complete, rematch-free, and given exactly when one exists."""

import pytest

from gambit.operators import checks, repair
from gambit.operators.pairing import NO_VALID_PAIRING, Round
from gambit.sources.tables import Tables
from tests.fixtures import case_store
from tests.oracle import data_dir


def _check(rnd, out, feasibility):
    field = {}
    for r in rnd.field().select("tournament_id", "id", "wins").collect():
        field.setdefault(r[0], {})[r[1]] = r[2]
    met = {(r[0], r[1], r[2]) for r in rnd.met.collect()}
    byes = {r[0]: r[1] for r in rnd.bye.collect()}
    rows = out.collect()
    by_t = {}
    for r in rows:
        by_t.setdefault(r["tournament_id"], []).append(r)
    for t, boards in by_t.items():
        if boards[0]["status"] == repair.UNPAIRABLE:
            assert len(boards) == 1 and feasibility[t] is False, t
            continue
        assert feasibility[t] is True, t
        seated = []
        for b in boards:
            if b["board"] == 0:
                assert b["id1"] == b["id2"] == byes[t]
                continue
            lo, hi = sorted((b["id1"], b["id2"]))
            assert (t, lo, hi) not in met, (t, lo, hi)
            assert b["gap"] == abs(field[t][b["id1"]] - field[t][b["id2"]])
            seated += [b["id1"], b["id2"]]
        assert sorted(seated) == sorted(field[t]), t
        assert sorted(b["board"] for b in boards) == list(
            range(0 if t in byes else 1, len(field[t]) // 2 + 1))
    return by_t


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repairs_cover_every_failed_tournament(spark, folder):
    t = Tables(spark, data_dir(folder))
    rnd = Round(t.players, t.matches)
    feasibility = {r["tournament_id"]: r["feasible"] for r in
                   checks.pairing_feasibility(t.players, t.matches).collect()
                   if r["search_status"] == NO_VALID_PAIRING}
    by_t = _check(rnd, repair.repaired_pairings_of(rnd), feasibility)
    assert set(by_t) == set(feasibility)


def test_hand_traced_failure_gets_a_pairing(spark):
    players, matches = case_store(spark)
    rnd = Round(players, matches)
    by_t = _check(rnd, repair.repaired_pairings_of(rnd), {8: True})
    assert set(by_t) == {8}
    assert sum(b["gap"] for b in by_t[8]) == 1
