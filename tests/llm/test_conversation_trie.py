"""The conversation trie against a plain dictionary of prefixes."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from gambit.llm.conversation_trie import ids_digest, ordered_turns, prefix_trie, subtree_totals

SCHEMA = "text string, conv_id long, turn long, role string, node int"


@pytest.mark.parametrize("shape", ["chain", "star", "random", "deep"])
def test_subtree_totals(shape):
    rng, n = random.Random(3), 3000
    pick = {"chain": lambda k: k - 1, "star": lambda k: 0, "random": lambda k: rng.randrange(-1, k), "deep": lambda k: k - rng.randint(1, 3) if k > 3 else k - 1}[shape]
    parent = np.array([-1] + [pick(k) for k in range(1, n)])
    depth = np.zeros(n, np.int64)
    for k in range(n):
        depth[k] = depth[parent[k]] + 1 if parent[k] >= 0 else 0
    values = np.array([[1, rng.randrange(1 << 55)] for _ in range(n)])
    expected = values.copy()
    for k in range(n - 1, 0, -1):
        if parent[k] >= 0:
            expected[parent[k]] += expected[k]
    order = np.array(rng.sample(range(n), n))  # rows come in any order
    place = np.argsort(order)
    got = subtree_totals(np.where(parent[order] < 0, -1, place[parent[order]]), depth[order], values[order])
    assert (got == expected[order]).all()


@pytest.fixture(scope="module")
def rows():
    """Made-up turns: shared openings, copies, nulls in every column, repeated turns, one long conversation."""
    rng = random.Random(9)
    talk = [(rng.choice("ab"), rng.choice(["hello", "Óscar?", "", None, "x" * 3000])) for _ in range(6)]
    out = [(text, c, k, role, 1) for c in range(60) for k, (role, text) in enumerate(talk[:rng.randint(1, 6)])]
    out += [(f"own {c % 7}", c, 9, None, 1) for c in range(0, 60, 2)] + [("first", 5, None, "a", 1), ("hello", None, 1, "a", 1)]
    return out + out[:3] + [(f"turn {k}", -8, k, "a", 1) for k in range(400)]


@pytest.mark.parametrize("cut", [2, 7, 1024])
def test_nodes_of_the_trie(spark, rows, cut):
    turns = defaultdict(list)
    for text, conv, turn, role, _ in rows:
        role, text = role or "", text or ""
        digest = hashlib.md5(f"{len(role)}:{role}{text}".encode()).digest()
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, digest, (role, text)))
    talks = {c: tuple(t[3] for t in sorted(own)) for c, own in turns.items()}
    members = defaultdict(list)
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            members[talk[:d]].append(c)
    expected = []
    for node, own in members.items():
        inside = [p for p in members if p[:len(node)] == node]
        parents = {p[:-1] for p in members if p}
        expected.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                         sum(bool(p) and p[:-1] == node for p in members), sum(p not in parents for p in inside) or 1,
                         sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in inside if p),
                         hashlib.sha256(",".join(str(c) for c in sorted(own) if talks[c] == node).encode()).hexdigest()))
    trie = prefix_trie(ordered_turns(spark.createDataFrame(rows, SCHEMA).repartition(3)), cut)
    nothing = hashlib.sha256(b"").hexdigest()
    got = [(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes, r.ids_sha256 or nothing)
           for r in trie.nodes.join(ids_digest(trie.ends), "node", "left").collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_no_conversations(spark):
    trie = prefix_trie(ordered_turns(spark.createDataFrame([], SCHEMA)))
    assert trie.nodes.count() == trie.ends.count() == ids_digest(trie.ends).count() == 0
