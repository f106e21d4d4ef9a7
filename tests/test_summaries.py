"""Approximate summaries within their rank and error bounds, and player components."""

import math
import random

import pytest

from gambit.operators import graph, sketches
from gambit.plans import store_queries as q
from gambit.sources.schemas import MATCHES, PLAYERS
from tests.oracle import assert_same, data_dir, duck


def _rank_ok(sorted_values, answer, quantile, slack):
    """Whether ``answer`` sits within ``slack`` ranks of the exact rank ceil(q n)."""
    n = len(sorted_values)
    target = max(1, math.ceil(quantile * n))
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == answer]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= slack


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_busiest_tournaments_matches_reference_sql(spark, folder):
    root = data_dir(folder)
    assert_same(q.busiest_tournaments(spark, root), duck(root), sketches.BUSIEST_TOURNAMENTS_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_field_size_quantiles_within_rank_bound(spark, folder):
    root = data_dir(folder)
    sizes = sorted(r[0] for r in duck(root).execute(
        "SELECT count(DISTINCT id) FROM players GROUP BY tournament_id").fetchall())
    got = {r["q"]: r["size"] for r in q.field_size_quantiles(spark, root).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 1.0]
    assert got[1.0] == sizes[-1]
    for quantile in (0.5, 0.9, 0.99):
        assert _rank_ok(sizes, got[quantile], quantile, 0.01 * len(sizes)), quantile


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_win_quantiles_within_rank_bound(spark, folder):
    root = data_dir(folder)
    exact = {}
    con = duck(root)
    from gambit.operators.records import WIN_COUNTS_SQL
    for t, wins in con.execute(f"SELECT tournament_id, list(wins ORDER BY wins) FROM ({WIN_COUNTS_SQL}) "
                               "GROUP BY 1").fetchall():
        exact[t] = list(wins)
    rows = q.win_quantiles(spark, root).collect()
    assert {r["tournament_id"] for r in rows} == set(exact)
    for r in rows:
        wins = exact[r["tournament_id"]]
        assert r["players"] == len(wins)
        assert _rank_ok(wins, r["p50"], 0.5, 0.01 * len(wins))
        assert _rank_ok(wins, r["p90"], 0.9, 0.01 * len(wins))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_player_names_within_two_percent(spark, folder):
    root = data_dir(folder)
    names, rows = duck(root).execute(
        "SELECT count(DISTINCT name), count(name) FROM players").fetchone()
    got = q.distinct_player_names(spark, root).collect()[0]
    assert got["rows"] == rows
    assert abs(got["names"] - names) <= 0.02 * names


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_opponent_components_match_reference_sql(spark, folder):
    root = data_dir(folder)
    assert_same(q.opponent_components(spark, root), duck(root), graph.OPPONENT_COMPONENTS_SQL)


def _union_find(nodes, links):
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in nodes}


def test_opponent_components_equal_union_find_on_random_graphs(spark):
    rng = random.Random(7)
    players, matches, expected = [], [], {}
    for t in range(1, 13):
        n = rng.randint(1, 40)
        ids = rng.sample(range(1, 200), n)
        players += [(t, i, f"p{i}", False) for i in ids]
        players.append((t, None, "no id", False))
        players.append((t, ids[0], "repeated row", False))
        links = []
        shape = t % 3
        for k in range(rng.randint(0, 2 * n)):
            if shape == 0:  # long paths in shuffled id order
                a, b = ids[k % n], ids[(k + 1) % n] if k + 1 < n else ids[k % n]
            else:
                a, b = rng.choice(ids), rng.choice(ids)
            if rng.random() < 0.1:
                b = None  # a bye
            if rng.random() < 0.05:
                b = 999  # names an unregistered id
            matches.append((t, k + 1, a, b))
            if b is not None and b != 999 and a != b:
                links.append((a, b))
        labels = _union_find(ids, links)
        sizes = {}
        for v in ids:
            sizes[labels[v]] = sizes.get(labels[v], 0) + 1
        for v in ids:
            expected[(t, v)] = (labels[v], sizes[labels[v]])
    p = spark.createDataFrame(players, PLAYERS)
    m = spark.createDataFrame(matches, MATCHES)
    got = {(r[0], r[1]): (r[2], r[3]) for r in graph.opponent_components(p, m).collect()}
    assert got == expected


def test_large_tournaments_get_the_same_components(spark):
    p = spark.createDataFrame([(t, i, None, False) for t in (1, 2) for i in range(1, 31)], PLAYERS)
    m = spark.createDataFrame([(t, i, i, i + 3 * t) for t in (1, 2) for i in range(1, 31 - 3 * t) if i % 5], MATCHES)
    whole, mixed, spread = (sorted(map(tuple, graph.opponent_components(p, m, in_task=n).collect())) for n in (100, 40, 0))
    assert whole == mixed == spread and len({r[2] for r in whole}) > 2
