"""Round reconstruction against a sequential replay of the match log."""

import random

from gambit.operators import rounds
from gambit.plans import store_queries as q
from gambit.sources.schemas import MATCHES
from tests.oracle import data_dir


def _replay(rows):
    """Walk results in id order: a result's round is one past both sides' last round."""
    last, out = {}, {}
    for t, mid, w, l in sorted(set(rows), key=lambda r: (r[0], r[1])):
        sides = {p for p in (w, l) if p is not None}
        if not sides:
            out[(t, mid)] = None
            continue
        rnd = 1 + max(last.get((t, p), 0) for p in sides)
        for p in sides:
            last[(t, p)] = rnd
        out[(t, mid)] = rnd
    return out


def test_round_reconstruction_equals_sequential_replay(spark):
    rng = random.Random(5)
    rows = []
    for t in range(1, 6):
        field = list(range(1, rng.randint(2, 12)))
        mid = 0
        for _ in range(rng.randint(1, 6)):
            rng.shuffle(field)
            for i in range(0, len(field) - 1, 2):
                mid += 1
                rows.append((t, mid, field[i], field[i + 1]))
            if len(field) % 2:
                mid += 1
                rows.append((t, mid, field[-1], None))  # a bye
            if rng.random() < 0.4:
                field.append(len(field) + 1)  # a late entrant joins
    rows += rows[:3]  # replayed copies
    rows.append((9, 1, None, None))  # a result naming nobody
    rows.append((9, 2, 4, 4))  # a self-match
    rows.append((9, 3, 4, 5))
    got = rounds.round_reconstruction(spark.createDataFrame(rows, MATCHES)).collect()
    assert len(got) == len(set(rows))
    assert {(r[0], r[1]): r[4] for r in got} == _replay(rows)


def test_complete_swiss_rounds_are_in_step(spark):
    rows = [(1, 1, 1, 2), (1, 2, 3, 4), (1, 3, 1, 3), (1, 4, 2, 4), (1, 5, 5, None)]
    got = {r[1]: (r[4], r[5]) for r in
           rounds.round_reconstruction(spark.createDataFrame(rows, MATCHES)).collect()}
    assert got == {1: (1, True), 2: (1, True), 3: (2, True), 4: (2, True), 5: (1, True)}


def test_every_stored_result_gets_one_row(spark):
    root = data_dir("odd")
    df = q.round_reconstruction(spark, root)
    distinct = spark.read.parquet(f"{root}/matches.parquet").distinct().count()
    assert df.count() == distinct
    assert df.where("round IS NULL AND (winner_pid IS NOT NULL OR loser_pid IS NOT NULL)").isEmpty()


def test_large_tournaments_get_the_same_rounds(spark):
    rows = [(t, n, (n * t) % 7 + 1, (n * 5) % 8 or None) for t in (1, 2) for n in range(1, 5 * t)]
    matches = spark.createDataFrame(rows, MATCHES)
    whole, mixed = (sorted(map(repr, rounds.round_reconstruction(matches, in_task=n).collect())) for n in (100, 5))
    assert whole == mixed and len(whole) == len(rows)
