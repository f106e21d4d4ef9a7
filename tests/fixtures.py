"""Small hand-made stores: tournaments whose next round was traced by hand.

Player names are made up for the tests.  Results are written ``(winner, loser)``;
``loser`` None is a bye.  Each case is its own tournament and all reuse ids 1..n, so a
join that forgets the tournament shows up at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gambit.sources.schemas import MATCHES, PLAYERS

CASES = {
    1: (4, [(1, 2), (3, 4)]),
    2: (6, [(1, 2), (3, 4), (5, 6)]),
    3: (5, [(1, 2), (3, 4), (5, None)]),
    4: (6, [(1, 6), (3, 4), (5, 2)]),
    5: (5, [(1, 4), (3, 2), (5, None)]),
    6: (4, [(1, 2), (3, 4), (1, 3), (2, 4)]),
    7: (4, [(1, 2)]),
    8: (6, [(1, 2), (3, 4), (5, 6), (1, 3), (2, 5), (4, 6), (3, 2), (4, 5), (6, 1)]),
    9: (6, [(1, 4), (2, 5), (3, 6), (1, 5), (2, 6), (3, 4)]),
    10: (6, [(5, 1), (6, 2), (4, 3), (5, 4), (6, 1), (3, 2), (5, 2), (6, 3), (4, 1)]),
    11: (3, [(1, 2), (3, None), (3, 1), (2, None), (2, 3), (1, None)]),
    12: (1, []),
}

# Expected next round per case: status and boards as (id1, id2); a bye is (id, id).
EXPECTED = {
    1: ("paired", [(2, 4), (1, 3)]),
    2: ("paired", [(2, 4), (6, 1), (3, 5)]),
    3: ("paired", [(2, 2), (4, 1), (3, 5)]),
    4: ("paired", [(2, 6), (4, 1), (3, 5)]),
    5: ("paired", [(2, 2), (4, 3), (1, 5)]),
    6: ("winner_decided", []),
    7: ("incomplete_round", []),
    8: ("no_valid_pairing", []),
    9: ("paired", [(4, 5), (6, 1), (2, 3)]),
    10: ("paired", [(1, 2), (3, 5), (4, 6)]),
    11: ("no_bye_candidate", []),
    12: ("first_round", [(1, 1)]),
}


def case_store(spark: SparkSession, cases=CASES) -> tuple[DataFrame, DataFrame]:
    players, matches = [], []
    for tid, (n, results) in cases.items():
        byes = {w for w, l in results if l is None}
        players += [(tid, i, f"Player {i}", i in byes) for i in range(1, n + 1)]
        matches += [(tid, k + 1, w, l) for k, (w, l) in enumerate(results)]
    return spark.createDataFrame(players, PLAYERS), spark.createDataFrame(matches, MATCHES)
