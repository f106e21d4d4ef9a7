"""Every read-only store query against its DuckDB reference SQL, on clean and dirty data."""

import pytest

from gambit.operators import history, integrity, records, status
from gambit.plans import store_queries as q
from tests.oracle import assert_same, data_dir, duck

CASES = [
    (q.appearances, records.APPEARANCES_SQL),
    (q.win_counts, records.WIN_COUNTS_SQL),
    (q.match_counts, records.MATCH_COUNTS_SQL),
    (q.player_records, records.PLAYER_RECORDS_SQL),
    (q.standings, records.STANDINGS_SQL),
    (q.leaders_top_k, records.LEADERS_TOP_K_SQL),
    (q.players_with_wins, records.PLAYERS_WITH_WINS_SQL),
    (q.bye_candidates, records.BYE_CANDIDATES_SQL),
    (q.win_groups, records.WIN_GROUPS_SQL),
    (q.score_histogram, records.SCORE_HISTOGRAM_SQL),
    (q.player_names, records.PLAYER_NAMES_SQL),
    (q.player_count_report, records.PLAYER_COUNT_REPORT_SQL),
    (q.round_status, status.ROUND_STATUS_SQL),
    (q.overall_winner, status.OVERALL_WINNER_SQL),
    (q.select_bye, status.SELECT_BYE_SQL),
    (q.missing_results, status.MISSING_RESULTS_SQL),
    (q.tournament_summary, status.TOURNAMENT_SUMMARY_SQL),
    (q.key_violations, integrity.KEY_VIOLATIONS_SQL),
    (q.reference_violations, integrity.REFERENCE_VIOLATIONS_SQL),
    (q.bye_flag_drift, integrity.BYE_FLAG_DRIFT_SQL),
    (q.id_mark_check, integrity.ID_MARK_CHECK_SQL),
    (q.suspicious_results, integrity.SUSPICIOUS_RESULTS_SQL),
    (q.catalogue_coverage, integrity.CATALOGUE_COVERAGE_SQL),
    (q.store_audit, integrity.STORE_AUDIT_SQL),
    (q.head_to_head, history.HEAD_TO_HEAD_SQL),
    (q.recorded_rematches, history.RECORDED_REMATCHES_SQL),
    (q.opponents_met, history.OPPONENTS_MET_SQL),
    (q.player_match_history, history.PLAYER_MATCH_HISTORY_SQL),
    (q.shared_names, history.SHARED_NAMES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, query, sql):
    root = data_dir(folder)
    assert_same(query(spark, root), duck(root), sql)
