"""Strength fit against a direct maximisation, and prediction on held-out games."""

import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from gambit.operators import strength
from gambit.sources.schemas import MATCHES, PLAYERS, REPORTS
from gambit.sources.tables import Tables
from tests.oracle import data_dir


def _direct_fit(players, results):
    """Maximise the same likelihood with many minorise-maximise steps in numpy."""
    ids = sorted({(t, i) for t, i, _, _ in players if i is not None})
    ix = {v: k for k, v in enumerate(ids)}
    games = {(t, w, l) for t, _, w, l in results
             if w is not None and l is not None and w != l and (t, w) in ix and (t, l) in ix}
    games = [(t, w, l) for t, mid, w, l in set(results) if (t, w, l) in games]
    win = np.array([ix[(t, w)] for t, w, _ in games], dtype=int)
    lose = np.array([ix[(t, l)] for t, _, l in games], dtype=int)
    n = len(ids)
    wins = np.bincount(win, minlength=n).astype(float)
    g = np.ones(n)
    for _ in range(20000):
        s = 1 / (g[win] + g[lose])
        load = np.bincount(win, s, n) + np.bincount(lose, s, n) + 2 / (g + 1)
        new = (wins + 1) / load
        if np.abs(np.log(new) - np.log(g)).max() < 1e-12:
            break
        g = new
    return {v: g[k] for v, k in ix.items()}


@pytest.mark.parametrize("in_task", [1_000_000, 20, 0])
def test_strengths_equal_direct_maximisation(spark, monkeypatch, in_task):
    monkeypatch.setattr(strength, "IN_TASK", in_task)
    rng = random.Random(3)
    players, results = [], []
    for t in (1, 2):
        n = 9 if t == 1 else 4
        players += [(t, i, f"name {i}", False) for i in range(1, n + 1)]
        for mid in range(1, 25):
            w, l = rng.sample(range(1, n + 1), 2)
            results.append((t, mid, w, l))
    players.append((2, None, "no id", False))
    players.append((3, 1, "never played", False))
    results += [(1, 90, 1, None), (1, 91, 2, 2), (1, 92, 1, 42), (2, 93, None, None)]
    results += results[:4]  # replayed copies are one game
    expected = _direct_fit(players, results)
    got = strength.player_strength_model(spark.createDataFrame(players, PLAYERS),
                                         spark.createDataFrame(results, MATCHES)).collect()
    assert {(r["tournament_id"], r["id"]) for r in got} == set(expected)
    for r in got:
        assert abs(math.log(r["strength"]) - math.log(expected[(r["tournament_id"], r["id"])])) < 1e-4
    unplayed = [r for r in got if r["tournament_id"] == 3][0]
    assert unplayed["games"] == 0 and abs(unplayed["strength"] - 1.0) < 1e-9


def test_steps_of_a_large_tournament_send_only_strengths():
    rng = random.Random(5)
    pairs = sorted({tuple(sorted(rng.sample(range(30), 2))) for _ in range(90)})
    sides = [(7, a, b, b % 3, 1, a < b) for pair in pairs for a, b in (pair, pair[::-1])]
    blocks = {}
    for k in range(3):
        rows = [dict(zip(("tournament_id", "id", "opponent", "other", "games", "won"), s), block=k) for s in sides if s[1] % 3 == k]
        blocks[k] = strength.block_of_games(pa.Table.from_pylist([{**r, "won": int(r["won"])} for r in rows]))
    none = pa.table({"block": pa.array([], pa.int64())})
    sent = pa.concat_tables([strength.block_step(b, none) for b in blocks.values()])
    theirs = {k: dict(zip(b["ids"][0].as_py(), sent.filter((pc.field("block") == k) & (pc.field("source") == -1))["strengths"][0].as_py()))
              for k, b in blocks.items()}
    for r in sent.filter(pc.field("source") >= 0).to_pylist():
        # One number for each side of a game, in the order in which the block that gets them has its games.
        games = sorted((min(a, b), max(a, b), a, b) for _, a, b, *_ in sides if a % 3 == r["block"] and b % 3 == r["source"])
        assert r["strengths"] == [theirs[r["source"]][b] for *_, b in games]


def test_predictions_beat_a_coin_on_held_out_games(spark):
    rng = random.Random(17)
    truth = {i: rng.gauss(0, 1.2) for i in range(1, 41)}

    def play(mid):
        a, b = rng.sample(sorted(truth), 2)
        p = 1 / (1 + math.exp(truth[b] - truth[a]))
        return (1, mid, a, b) if rng.random() < p else (1, mid, b, a)

    train = [play(m) for m in range(1, 801)]
    held_out = [play(m) for m in range(801, 1201)]
    players = [(1, i, f"name {i}", False) for i in truth]
    reports = [(t, mid, w, l, None) for t, mid, w, l in held_out]
    scored = strength.result_prediction(spark.createDataFrame(players, PLAYERS),
                                        spark.createDataFrame(train, MATCHES),
                                        spark.createDataFrame(reports, REPORTS)).collect()
    assert len(scored) == len(held_out)
    hits = sum(r["favourite"] == r["winner_pid"] for r in scored) / len(scored)
    log_loss = -sum(math.log(r["p_reported"]) for r in scored) / len(scored)
    assert hits > 0.65
    assert log_loss < math.log(2) - 0.05


def test_calibration_counts_every_reported_game(spark):
    t = Tables(spark, data_dir("sf0.001"))
    rows = strength.strength_calibration(t.players, t.matches, t.reports).collect()
    known = {tuple(r) for r in t.players.select("tournament_id", "id").collect()}
    reports = {r.seq: r for r in t.reports.collect()}.values()
    games = [r for r in reports if r.winner_pid != r.loser_pid
             and {(r.tournament_id, r.winner_pid), (r.tournament_id, r.loser_pid)} <= known]
    assert sum(r.games for r in rows) == len(games)
    assert sum(r.wins for r in rows) == sum(r.winner_pid < r.loser_pid for r in games)
    assert all(r.band / 10 <= r.mean_chance <= (r.band + 1) / 10 for r in rows)


def test_equal_records_give_an_even_chance(spark):
    players = [(1, i, f"name {i}", False) for i in range(1, 8)]
    results = [(1, 10 * i + k, i, (i + k - 1) % 7 + 1) for i in range(1, 8) for k in (1, 2, 3)]  # everybody wins 3 of 6
    reports = [(1, 1, 5, 2, None), (1, 2, 6, 4, None)]
    scored = strength.result_prediction(spark.createDataFrame(players, PLAYERS), spark.createDataFrame(results, MATCHES),
                                        spark.createDataFrame(reports, REPORTS)).collect()
    assert [(r.p_reported, r.favourite, r.upset) for r in sorted(scored, key=lambda r: r.seq)] == [(0.5, 2, False), (0.5, 4, False)]
