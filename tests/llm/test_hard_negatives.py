"""Hard negatives against scoring every pair."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gambit.llm import hard_negatives as mining

SCHEMA = "vec_id long, row int, embedding array<float>, label int, windows string"


@pytest.mark.parametrize("dim", [2, 24])
def test_negatives_of_every_anchor(spark, monkeypatch, dim):
    monkeypatch.setattr(mining, "LEAF", 16)
    monkeypatch.setattr(mining, "SEARCHED", 5)
    rng = random.Random(dim)
    centres = [[rng.gauss(0, 1) for _ in range(dim)] for _ in range(6)]
    rows = [(k, [c + rng.gauss(0, .3) for c in centres[k % 6]], rng.choice([k % 3, 7])) for k in range(700)]
    rows += [(700 + k, rows[3][1], k % 2) for k in range(90)] + [(900, [0.0] * dim, 1), (910, [0.0] * dim, 2), (920, rows[4][1], 1), (920, rows[4][1], 1)]
    odd = [(930, None, 1), (940, [math.nan] * dim, 1), (950, [None] * dim, 1), (960, rows[1][1], None), (970, [1.0], 1), (980, [math.inf] * dim, 1)]
    table = spark.createDataFrame([(k, 0, v, label, "") for k, v, label in rows + odd], SCHEMA).repartition(3)
    got = mining.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()

    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    v = np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int)
    expected = []
    for at in np.flatnonzero(ids % 10 == 0):
        scores = v @ v[at]
        order = [int(k) for k in np.lexsort((ids, -scores)) if ids[k] != ids[at]]
        for p in [k for k in order if labels[k] == labels[at]][:5]:
            fit = [k for k in order if labels[k] != labels[at] and 30 * scores[p] <= 100 * scores[k] <= 90 * scores[p]][:10]
            expected += [(ids[at], ids[p], n + 1, ids[k], scores[p], scores[k]) for n, k in enumerate(fit)]
    assert sorted(tuple(r) for r in got) == sorted(expected) and len(got) > 1000


def test_rings_leave_subtrees_out():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(4000, 3))
    points /= np.linalg.norm(points, axis=1)[:, None]
    tree = mining.Tree(points, np.arange(4000), rng)
    there = tree.reachable(points[:50], np.full(50, 0.2), np.full(50, 0.4))
    assert there.any(axis=1).all() and there.mean() < 0.7


def test_no_vectors(spark):
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
