"""Late reports: the block-based counts against a direct comparison of all pairs."""

import datetime as dt
import random

import pytest

from gambit.operators import arrival
from gambit.plans import store_queries as q
from gambit.sources.schemas import REPORTS
from tests.oracle import assert_same, data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_out_of_order_reports_match_reference_sql(spark, folder):
    root = data_dir(folder)
    assert_same(q.out_of_order_reports(spark, root), duck(root), arrival.OUT_OF_ORDER_REPORTS_SQL)


def test_numbers_far_apart_need_no_more_levels(spark):
    start = dt.datetime(2026, 1, 1)
    reports = spark.createDataFrame([(1, seq, start) for seq in (5, 10**6, 10**9)], "tournament_id long, seq long, received_at timestamp")
    assert {(r.offset, r.depth) for r in arrival._levels(reports).collect()} == {(0, 2), (1, 2), (2, 2)}


def _brute_force(rows):
    by_key = {}
    for t, seq, _, _, at in rows:
        by_key[(t, seq)] = at
    out = set()
    for (t, seq), at in by_key.items():
        ahead = [b for (u, s), b in by_key.items() if u == t and s > seq and b < at]
        if ahead:
            lag = (at - min(ahead)) // dt.timedelta(microseconds=1)
            out.add((t, seq, at, len(ahead), lag))
    return out


def test_out_of_order_reports_equal_brute_force_across_small_batches(spark):
    rng = random.Random(11)
    start = dt.datetime(2026, 1, 1)
    rows = []
    for t in (1, 2, 3):
        seqs = rng.sample(range(1, 5000), 150 if t == 1 else 20)
        for seq in seqs:
            # Arrival roughly follows seq, with jitter and shared instants.
            at = start + dt.timedelta(seconds=seq // 3 + rng.randint(-200, 200))
            rows.append((t, seq, 1, 2, at))
            if rng.random() < 0.1:
                rows.append((t, seq, 1, 2, at))  # a replayed copy
    rows.append((4, 7, 1, 2, start))  # a tournament with a single report
    expected = _brute_force(rows)
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {tuple(r) for r in arrival.out_of_order_reports(
            spark.createDataFrame(rows, REPORTS)).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    assert expected and got == expected
