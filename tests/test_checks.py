"""Checks of a produced round: good boards pass, and each kind of fault is found."""

import pytest
from pyspark.sql import functions as F

from gambit.operators import checks, pairing
from tests.fixtures import CASES, EXPECTED, case_store

BOARD = "tournament_id long, board long, id1 long, id2 long, status string"
GOOD = {"missing": 0, "repeated": 0, "rematches": 0, "valid": True}
# Deliberately wrong boards for cases 1 (four players) and 3 (five): the faults each one has.
FAULTS = [
    (1, [(2, 4)], {"missing": 2, "boards": 1}),
    (1, [(2, 4), (1, 3), (1, 3)], {"repeated": 2, "boards": 3}),
    (1, [(1, 2), (3, 4)], {"rematches": 2}),
    (1, [(2, 4), (1, 1), (3, 3)], {"byes": 2}),
    (3, [(2, 2), (4, 4), (3, 5)], {"missing": 1, "byes": 2}),
]


@pytest.fixture(scope="module")
def rnd(spark):
    return pairing.Round(*case_store(spark))


def _rows(spark, boards):
    return spark.createDataFrame([(t, n + 1, a, b, "paired") for t, pairs in boards.items() for n, (a, b) in enumerate(pairs)], BOARD)


def test_hand_traced_rounds_are_valid(spark, rnd):
    boards = {t: pairs for t, (status, pairs) in EXPECTED.items() if pairs}
    got = {r.tournament_id: r.asDict() for r in checks.pairing_check_of(rnd, _rows(spark, boards)).collect()}
    assert set(got) == set(boards)
    for t, pairs in boards.items():
        assert got[t] == {"tournament_id": t, "boards": len(pairs), "byes": sum(a == b for a, b in pairs), **GOOD}


@pytest.mark.parametrize("case, pairs, faults", FAULTS)
def test_faulty_boards_are_found(spark, rnd, case, pairs, faults):
    row = checks.pairing_check_of(rnd, _rows(spark, {case: pairs})).where(F.col("tournament_id") == case).first().asDict()
    assert not row["valid"] and {k: row[k] for k in faults} == faults


def test_score_gaps_of_hand_traced_rounds(spark, rnd):
    boards = {t: pairs for t, (status, pairs) in EXPECTED.items() if status == "paired"}
    got = {r[0]: tuple(r)[1:] for r in checks.pairing_float_stats_of(rnd, _rows(spark, boards)).collect()}
    expected = {}
    for t, pairs in boards.items():
        wins = [w for w, _ in CASES[t][1]]
        gaps = [abs(wins.count(a) - wins.count(b)) for a, b in pairs if a != b]
        expected[t] = len(gaps), sum(g > 0 for g in gaps), max(gaps), sum(gaps)
    assert got == expected and any(row[1] for row in got.values())


def test_first_round_seats_everyone_once(spark):
    sizes = {31: 2, 32: 7, 33: 12, 34: 101}
    rows = pairing.first_round_pairings(*case_store(spark, {t: (n, []) for t, n in sizes.items()})).collect()
    for t, n in sizes.items():
        boards = sorted((r.board, r.id1, r.id2) for r in rows if r.tournament_id == t)
        assert [b for b, *_ in boards] == list(range(1, (n + 1) // 2 + 1))
        assert sorted(i for _, a, b in boards for i in {a, b}) == list(range(1, n + 1))
        assert [b for b, x, y in boards if x == y] == [1] * (n % 2)
