"""Check jobs that can be expressed in SQL against their reference queries run in DuckDB."""

import pytest

from podiumfit.plans import (
    cleaning,
    cleaning_sql,
    diagnostics,
    diagnostics_sql,
    features,
    features_sql,
    history,
    history_sql,
    ingestion,
    ingestion_sql,
    profiling,
    profiling_sql,
    streams,
    streams_sql,
    timing,
    timing_sql,
)
from tests.support.compare import assert_rows
from tests.support.tables import run_sql

SQL_BY_JOB = {
    ingestion.ingest_results_csv: ingestion_sql.ACCEPTED_LINES_SQL,
    ingestion.merge_result_updates: ingestion_sql.MERGED_RESULTS_SQL,
    ingestion.export_results_csv: ingestion_sql.EXPORTED_RESULTS_SQL,
    cleaning.wrangle_results: cleaning_sql.CLEANED_RESULTS_SQL,
    cleaning.cast_integers: cleaning_sql.INTEGER_FIELDS_SQL,
    cleaning.drop_incomplete_rows: cleaning_sql.COMPLETE_RESULTS_SQL,
    cleaning.rename_label_features: cleaning_sql.LABEL_AND_FEATURES_SQL,
    cleaning.preview_rows: cleaning_sql.FIRST_RESULTS_SQL,
    cleaning.inline_outcome_lookup: cleaning_sql.OUTCOME_COUNTS_SQL,
    profiling.describe_results: profiling_sql.COLUMN_STATISTICS_SQL,
    profiling.schema_profile: profiling_sql.NULL_COUNTS_SQL,
    profiling.feature_correlations: profiling_sql.CORRELATIONS_SQL,
    profiling.cleaning_loss_report: profiling_sql.DROPPED_ROWS_SUMMARY_SQL,
    profiling.orphan_key_audit: profiling_sql.ORPHAN_KEYS_SQL,
    timing.parse_race_starts: timing_sql.RACE_STARTS_SQL,
    timing.fastest_lap_clock: timing_sql.FASTEST_LAP_TIMES_SQL,
    timing.lap_duration_millis: timing_sql.LAP_MILLIS_SQL,
    timing.driver_age_at_race: timing_sql.RACE_DAY_AGES_SQL,
    features.join_laps_to_drivers: features_sql.LAPS_WITH_DRIVERS_SQL,
    features.pit_stop_summary: features_sql.STOPS_PER_DRIVER_SQL,
    features.fastest_lap_reconciliation: features_sql.FASTEST_LAP_VERDICTS_SQL,
    features.race_feature_table: features_sql.RACE_FEATURES_SQL,
    features.assemble_features: features_sql.FEATURE_VECTORS_SQL,
    features.split_train_test: features_sql.SUBSETS_SQL,
    diagnostics.feature_drift_by_season: diagnostics_sql.SEASON_SHIFTS_SQL,
    diagnostics.double_entry_leakage: diagnostics_sql.DUPLICATE_ENTRIES_SQL,
    history.publish_run_store: history_sql.EXPERIMENT_SIZES_SQL,
    history.compare_runs: history_sql.RUN_COMPARISON_SQL,
    history.top_runs: history_sql.BEST_RUNS_SQL,
    history.best_trial_per_search: history_sql.SEARCH_OUTCOMES_SQL,
    history.hyperparameter_effects: history_sql.HYPERPARAMETER_EFFECTS_SQL,
    history.run_elapsed_seconds: history_sql.RUN_DURATIONS_SQL,
    history.tracking_store_audit: history_sql.RUN_AUDIT_SQL,
    history.stored_feature_usage: history_sql.FEATURE_USAGE_SQL,
    history.score_with_best_run: history_sql.BEST_RUN_PREDICTIONS_SQL,
    history.rescore_stored_models: history_sql.SAVED_MODEL_ERRORS_SQL,
    streams.stream_clean_results: streams_sql.CLEANED_DELIVERIES_SQL,
    streams.stream_score_results: streams_sql.LATEST_MODEL_PREDICTIONS_SQL,
    streams.stream_error_monitor: streams_sql.MONTHLY_ERRORS_SQL,
    streams.stream_latest_metrics: streams_sql.LATEST_METRICS_SQL,
    streams.stream_lap_pace: streams_sql.CAR_PACE_SQL,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, job):
    expected = run_sql(data_dir, SQL_BY_JOB[job])
    assert expected
    assert_rows(job(spark, data_dir), expected)
