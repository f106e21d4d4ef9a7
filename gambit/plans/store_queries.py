"""Queries over one store folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds one ``<table>.parquet`` per table (see ``gambit.sources.schemas``).
These functions only read; jobs that publish new snapshots live in ``gambit.plans.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gambit.operators import (arrival, checks, forecast, graph, history, ingest, integrity, movement,
                              pairing, played, records, repair, replay, rounds, season,
                              sketches, status, strength)
from gambit.sources.tables import Tables


def appearances(spark: SparkSession, root: str) -> DataFrame:
    return records.appearances(Tables(spark, root).matches)


def win_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return records.win_counts(t.players, t.matches)


def match_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return records.match_counts(t.players, t.matches)


def player_records(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return records.player_records(t.players, t.matches)


def standings(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return records.standings(t.players, t.matches)


def leaders_top_k(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    t = Tables(spark, root)
    return records.leaders_top_k(t.players, t.matches, k)


def players_with_wins(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    t = Tables(spark, root)
    return records.players_with_wins(t.players, t.matches, k)


def bye_candidates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return records.bye_candidates(t.players, t.matches)


def win_groups(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return records.win_groups(t.players, t.matches)


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return records.score_histogram(t.players, t.matches)


def player_names(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return records.player_names(t.players, t.matches)


def player_count_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return records.player_count_report(t.tournaments, t.players)


def round_status(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return status.round_status(t.players, t.matches)


def overall_winner(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return status.overall_winner(t.players, t.matches)


def select_bye(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return status.select_bye(t.players, t.matches)


def missing_results(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return status.missing_results(t.players, t.matches)


def tournament_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return status.tournament_summary(t.tournaments, t.players, t.matches)


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return integrity.key_violations(t.players, t.matches)


def reference_violations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return integrity.reference_violations(t.players, t.matches)


def bye_flag_drift(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return integrity.bye_flag_drift(t.players, t.matches)


def id_mark_check(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return integrity.id_mark_check(t.id_marks, t.players, t.matches)


def suspicious_results(spark: SparkSession, root: str) -> DataFrame:
    return integrity.suspicious_results(Tables(spark, root).matches)


def catalogue_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return integrity.catalogue_coverage(t.tournaments, t.players, t.matches, t.registrations,
                                        t.reports, t.purge_requests, t.id_marks)


def store_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return integrity.store_audit(t.players, t.matches)


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return history.head_to_head(Tables(spark, root).matches)


def recorded_rematches(spark: SparkSession, root: str) -> DataFrame:
    return history.recorded_rematches(Tables(spark, root).matches)


def opponents_met(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return history.opponents_met(t.players, t.matches)


def player_match_history(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return history.player_match_history(t.players, t.matches)


def shared_names(spark: SparkSession, root: str) -> DataFrame:
    return history.shared_names(Tables(spark, root).players)


def balance_brackets(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pairing.balance_brackets(t.players, t.matches)


def first_round_pairings(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pairing.first_round_pairings(t.players, t.matches)


def pair_brackets(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pairing.pair_brackets(t.players, t.matches)


def next_round(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pairing.next_round(t.players, t.matches)


def rounds_to_winner(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return forecast.rounds_to_winner(t.players, t.matches)


def pairing_check(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return checks.pairing_check(t.players, t.matches)


def pairing_float_stats(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return checks.pairing_float_stats(t.players, t.matches)


def pairing_feasibility(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return checks.pairing_feasibility(t.players, t.matches)


def registration_intake(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest.registration_intake(t.registrations, t.players, t.id_marks)


def report_intake(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest.judge_reports(t.reports, t.players, t.matches, t.id_marks)


def refusal_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest.refusal_summary(ingest.judge_reports(t.reports, t.players, t.matches, t.id_marks))


def rematch_flags(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest.rematch_flags(t.reports, t.matches)


def report_batch_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return ingest.report_batch_duplicates(Tables(spark, root).reports)


def late_entries(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest.late_entries(t.registrations, t.players, t.matches)


def duplicate_signups(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest.duplicate_signups(t.registrations, t.players)


def purge_impact(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return (ingest.judge_purges(t.purge_requests, t.players, t.matches)
            .select("tournament_id", "seq", "status", "player_rows", "match_rows"))


def purge_intake(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return (ingest.judge_purges(t.purge_requests, t.players, t.matches)
            .select("tournament_id", "seq", "scope", "status"))


def standings_movement(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return movement.standings_movement(t.reports, t.players, t.matches, t.id_marks)


def report_then_pair(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    players, matches, _ = ingest.store_after_reports(t.reports, t.players, t.matches, t.id_marks)
    return pairing.next_round(players, matches)


def store_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Row counts before and after dropping exact repeats (the job writes the snapshot)."""
    t = Tables(spark, root)
    return (integrity.copy_counts(t.players, "players")
            .unionByName(integrity.copy_counts(t.matches, "matches")))


def busiest_tournaments(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return sketches.busiest_tournaments(Tables(spark, root).matches, k)


def field_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.field_size_quantiles(Tables(spark, root).players)


def win_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sketches.win_quantiles(t.players, t.matches)


def distinct_player_names(spark: SparkSession, root: str) -> DataFrame:
    return sketches.distinct_player_names(Tables(spark, root).players)


def opponent_components(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return graph.opponent_components(t.players, t.matches)


def out_of_order_reports(spark: SparkSession, root: str) -> DataFrame:
    return arrival.out_of_order_reports(Tables(spark, root).reports)


def round_reconstruction(spark: SparkSession, root: str) -> DataFrame:
    return rounds.round_reconstruction(Tables(spark, root).matches)


def player_strength_model(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return strength.player_strength_model(t.players, t.matches)


def result_prediction(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return strength.result_prediction(t.players, t.matches, t.reports)


def strength_calibration(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return strength.strength_calibration(t.players, t.matches, t.reports)


def repaired_pairings(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return repair.repaired_pairings(t.players, t.matches)


def bye_history(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return played.bye_history(t.players, t.matches, t.match_times)


def round_pairing_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return played.round_pairing_audit(t.players, t.matches, t.match_times)


def standings_history(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return played.standings_history(t.players, t.matches, t.match_times)


def tiebreak_standings(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return played.tiebreak_standings(t.players, t.matches)


def season_standings(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return season.season_standings(t.players, t.matches)


def pairing_replay(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return replay.pairing_replay(t.players, t.matches, t.match_times)
