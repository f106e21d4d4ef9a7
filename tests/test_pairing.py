"""Next-round pairing on hand-traced tournaments and on the sample stores."""

import random

import pytest
from pyspark.sql import functions as F

from gambit.functions.materialize import materialize
from gambit.operators import pairing, search
from gambit.operators.records import player_table_with_opponents
from gambit.sources.tables import Tables
from tests.fixtures import EXPECTED, case_store
from tests.oracle import data_dir


@pytest.fixture(scope="module")
def rounds(spark):
    players, matches = case_store(spark)
    rows = pairing.next_round(players, matches).collect()
    out = {}
    for r in rows:
        status, boards = out.setdefault(r.tournament_id, (r.status, {}))
        assert status == r.status
        if r.board is not None:
            boards[r.board] = (r.id1, r.id2, r.name1, r.name2)
    return out


@pytest.mark.parametrize("case", sorted(EXPECTED))
def test_hand_traced_case(rounds, case):
    status, boards = rounds[case]
    want_status, want_boards = EXPECTED[case]
    assert status == want_status
    got = [boards[b][:2] for b in sorted(boards)]
    assert sorted(boards) == list(range(1, len(boards) + 1))
    assert got == want_boards
    for id1, id2, name1, name2 in boards.values():
        assert name1 == f"Player {id1}"
        assert name2 == ("Give a Bye" if id1 == id2 else f"Player {id2}")


def test_brackets_are_even_and_ordered(spark):
    players, matches = case_store(spark)
    rows = pairing.balance_brackets(players, matches).collect()
    by_t = {}
    for r in rows:
        by_t.setdefault(r.tournament_id, []).append(r)
    for tid, rs in by_t.items():
        rs.sort(key=lambda r: r.pos)
        assert [r.pos for r in rs] == list(range(len(rs)))
        assert [(r.wins, r.id) for r in rs] == sorted((r.wins, r.id) for r in rs)
        sizes = {}
        for r in rs:
            sizes[r.bracket] = sizes.get(r.bracket, 0) + 1
        assert all(s % 2 == 0 for s in sizes.values()), (tid, sizes)
        assert [r.bracket for r in rs] == sorted(r.bracket for r in rs)


def test_no_players_gives_no_rows(spark):
    players, matches = case_store(spark, {})
    assert pairing.next_round(players, matches).count() == 0


def test_tournaments_do_not_affect_each_other(spark):
    players, matches = case_store(spark)
    whole = {tuple(r) for r in pairing.next_round(players, matches)
             .where(F.col("tournament_id") != 12).collect()}
    alone = set()
    for tid in [1, 3, 8, 9]:
        p = players.where(F.col("tournament_id") == tid)
        m = matches.where(F.col("tournament_id") == tid)
        alone |= {tuple(r) for r in pairing.next_round(p, m).collect()}
    assert alone <= whole


def _searched_whole(brackets, met):
    """What one sequential search over each whole tournament gives."""
    opponents, fields, expected = {}, {}, {}
    for r in met:
        if r.lo != r.hi:
            opponents.setdefault((r.tournament_id, r.lo), set()).add(r.hi)
            opponents.setdefault((r.tournament_id, r.hi), set()).add(r.lo)
    for r in brackets:
        fields.setdefault(r.tournament_id, []).append(r)
    for tid, rs in fields.items():
        rs.sort(key=lambda r: r.pos)
        ends = sorted({r.bracket: r.pos + 1 for r in rs}.values())
        found = search.pair_field([r.id for r in rs], ends, {r.id: opponents.get((tid, r.id), set()) for r in rs})
        expected[tid] = None if found is None else [(i + 1, a, b) for i, (a, b) in enumerate(found[0])]
    return expected


def _by_tournament(pairs):
    got = {}
    for r in pairs:
        got.setdefault(r.tournament_id, []).append((r.pair_no, r.id1, r.id2) if r.solved else None)
    return {k: None if v == [None] else sorted(v) for k, v in got.items()}


def test_segmented_search_equals_whole_tournament_search(spark):
    t = Tables(spark, data_dir("odd"))
    rnd = pairing.Round(t.players, t.matches)
    assert _by_tournament(rnd.pairs().collect()) == _searched_whole(rnd.brackets().collect(), rnd.met.collect())


@pytest.mark.parametrize("players, size, early, near", [(100_000, 4096, 128, 50_000), (600, 40, 2, 6)])
def test_long_brackets_are_searched_in_blocks(spark, players, size, early, near):
    """``near``: how far apart earlier opponents stand.  Close ones carry players over block ends,
    and with few early players blocks start wrong at first."""
    rng = random.Random(players)
    brackets = spark.createDataFrame([(1, k, 0 if k < 10 else 1, k, 0 if k < 10 else 1) for k in range(players)],
                                     "tournament_id long, id long, wins long, pos long, bracket long")
    met = {(1, k, k + rng.randint(1, near)) for k in range(players) for _ in range(3)}
    met = spark.createDataFrame(sorted(m for m in met if m[2] < players), "tournament_id long, lo long, hi long")
    got = pairing.pair_brackets_of(brackets, met, block_players=size, early_players=early)
    assert _by_tournament(got.collect()) == _searched_whole(brackets.collect(), met.collect())


def test_only_the_tournaments_asked_for_are_paired(spark):
    players, matches = case_store(spark)
    table = materialize(player_table_with_opponents(players, matches).where("registered").drop("registered"))
    every = {tuple(r) for r in pairing.next_round_of(pairing.Round.of(table)).collect()}
    cases = sorted({r[0] for r in every})[::2]
    only = spark.createDataFrame([(case,) for case in cases], "tournament_id long")
    rows = {tuple(r) for r in pairing.next_round_of(pairing.Round.of(table, only=only)).collect()}
    assert rows == {r for r in every if r[0] in cases}
