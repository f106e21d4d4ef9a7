"""Batch intake operators against their DuckDB reference SQL."""

import pytest

from gambit.operators import ingest, integrity, movement
from gambit.plans import store_queries as q
from tests.oracle import assert_same, data_dir, duck
from tests.plans import dealt_out

CASES = [
    (q.registration_intake, ingest.REGISTRATION_INTAKE_SQL),
    (q.report_intake, ingest.REPORT_INTAKE_SQL),
    (q.refusal_summary, ingest.REFUSAL_SUMMARY_SQL),
    (q.rematch_flags, ingest.REMATCH_FLAGS_SQL),
    (q.report_batch_duplicates, ingest.REPORT_BATCH_DUPLICATES_SQL),
    (q.late_entries, ingest.LATE_ENTRIES_SQL),
    (q.duplicate_signups, ingest.DUPLICATE_SIGNUPS_SQL),
    (q.purge_impact, ingest.PURGE_IMPACT_SQL),
    (q.purge_intake, ingest.PURGE_INTAKE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, query, sql):
    root = data_dir(folder)
    assert_same(query(spark, root), duck(root), sql)

MORE = [
    (q.standings_movement, movement.STANDINGS_MOVEMENT_SQL),
    (q.store_compaction, integrity.STORE_COMPACTION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_more_matches_reference_sql(spark, folder, query, sql):
    root = data_dir(folder)
    assert_same(query(spark, root), duck(root), sql)


def test_movement_spreads_the_players_of_one_tournament(spark):
    dealt = dealt_out(q.standings_movement(spark, data_dir("sf0.001")))
    assert {"tournament_id", "_range"} in dealt


def test_reports_are_judged_once_before_they_are_numbered(spark):
    # What is left once they are judged: to number them, and to find their tournament's last id.
    assert sum("loser_pid" in columns for columns in dealt_out(q.report_intake(spark, data_dir("sf0.001")))) == 2
