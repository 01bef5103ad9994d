"""Test that jobs return their usual schema or raise a descriptive error on empty or single-row input."""

import random

import pytest

from podiumfit.cli import discover_jobs
from podiumfit.errors import EmptyDataError, FitError
from podiumfit.plans import (
    diagnostics,
    evaluation,
    experiments,
    fitting,
    selection,
    streams,
    tuning,
)
from podiumfit.sources.tables import TABLE_SCHEMAS
from tests.support import awkward, brute_force
from tests.support.compare import assert_rows
from tests.support.tables import write_tables

REPORT_SIZES = {
    "describe_results": 5,
    "schema_profile": 9,
    "approx_column_profile": 9,
    "feature_correlations": 21,
}
MODEL_MODULES = {
    "fitting",
    "evaluation",
    "diagnostics",
    "selection",
    "tuning",
    "experiments",
}
JOBS_WITHOUT_TRAINING_SET = {
    "per_constructor_models",
    "driver_constructor_ratings",
    "walk_forward_backtest",
    "learning_curve",
    "feature_drift_by_season",
    "double_entry_leakage",
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, ())
    )


@pytest.fixture(scope="module")
def one_row_dir(tmp_path_factory):
    """Write one result and one listing, both training rows, so columns are constant and holdout sets are empty."""
    key = next(
        k
        for k in range(99)
        if all(
            brute_force.uniform_hashes([k], tag)[0] < 0.9
            for tag in ("split", "validation")
        )
    )
    valid_fields = dict.fromkeys(
        [brute_force.LABEL, *brute_force.FEATURES[:4]], "7"
    ) | {"fastest_lap_time": "1:27.452"}
    result = awkward.result(random.Random(0), key) | valid_fields
    listing = {"listing_id": key, "bedrooms": 3, "bathrooms": 1.5, "price": 0.1}
    return write_tables(
        tmp_path_factory.mktemp("one_row"),
        race_results=[result],
        house_listings=[listing],
    )


@pytest.mark.parametrize("name", discover_jobs())
def test_job_on_empty_tables(spark, empty_dir, name):
    job = discover_jobs()[name]
    is_model_job = (
        job.__module__.rpartition(".")[2] in MODEL_MODULES
        or name == "stream_refit_model"
    )
    if is_model_job and name not in JOBS_WITHOUT_TRAINING_SET:
        with pytest.raises(EmptyDataError):
            job(spark, empty_dir)
    else:
        assert len(job(spark, empty_dir).collect()) == REPORT_SIZES.get(name, 0)


def test_streaming_jobs_with_stored_model_return_no_rows_for_empty_source(
    spark, awkward_dir, tmp_path
):
    for table in ("race_results", "result_updates"):
        (tmp_path / table).mkdir()
    for job in (streams.stream_score_results, streams.stream_error_monitor):
        assert_rows(job(spark, str(tmp_path), runs_dir=awkward_dir), [])


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    [
        (fitting.fit_elastic_net, ["coefficient"], [(7.0,)] + [(0.0,)] * 6),
        (fitting.fit_no_intercept, ["coefficient"], [(0.0,)] * 7),
        (
            fitting.fit_iteration_capped,
            ["coefficient", "converged"],
            [(7.0, True)] + [(0.0, True)] * 6,
        ),
        (
            fitting.fit_wide_categorical,
            ["subset", "n_predictors", "rmse"],
            [("train", 6, 0.0)],
        ),
        (
            evaluation.regression_metrics,
            ["subset", "rmse", "r2"],
            [("train", 0.0, None)],
        ),
        (evaluation.lasso_test_predictions, ["prediction"], []),
        (
            diagnostics.feature_redundancy,
            ["r2_from_others", "variance_inflation"],
            [(None, None)] * 6,
        ),
        (diagnostics.prediction_intervals, ["upper"], []),
        (
            selection.single_feature_fits,
            ["slope", "intercept", "test_rmse"],
            [(0.0, 7.0, None)] * 6,
        ),
        (selection.lasso_path, ["reg_param"], [(0.0,)] * 210),
        (selection.bootstrap_coefficient_stability, ["selected_share"], [(0.0,)] * 6),
        (experiments.tracked_alpha_sweep, ["rmse"], [(None,)] * 11),
        (experiments.run_artifacts, ["bucket"], []),
        (
            experiments.house_price_runs,
            ["n_test", "intercept", "w_bedrooms", "mae"],
            [(0, 0.1, 0.0, None)] * 2,
        ),
    ],
)
def test_job_on_single_training_row(spark, one_row_dir, job, columns, expected):
    assert_rows(job(spark, one_row_dir).select(columns), expected)


@pytest.mark.parametrize(
    ("job", "error", "message"),
    [
        (fitting.fit_ols, FitError, "more than 7 training rows"),
        (selection.drop_one_importance, EmptyDataError, "test set"),
        (experiments.tracked_grid_search, EmptyDataError, "validation set"),
        (tuning.cross_validated_search, EmptyDataError, "fold"),
        (tuning.race_grouped_cross_validation, EmptyDataError, "two non-empty folds"),
    ],
)
def test_job_raises_descriptive_error_on_insufficient_rows(
    spark, one_row_dir, job, error, message
):
    with pytest.raises(error, match=message):
        job(spark, one_row_dir)
