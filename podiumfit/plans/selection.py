"""Feature selection jobs for the finishing position model."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from podiumfit.errors import EmptyDataError
from podiumfit.operators.splitting import DEFAULT_SEED
from podiumfit.racing.grids import SPARSITY_GRID
from podiumfit.racing.inputs import read_model_rows
from podiumfit.racing.results import SPLIT_BY_RESULT, FINISH_POSITION_DESIGN
from podiumfit.regression import selection
from podiumfit.regression.bootstrap import compute_bootstrap_moments
from podiumfit.regression.model import (
    COEFFICIENT_SCHEMA,
    LASSO,
    LEAST_SQUARES,
    RIDGE,
    Settings,
    fit,
    fit_many,
)
from podiumfit.regression.training import train_test_moments
from podiumfit.regression.tuning import Holdout, run_trials
from podiumfit.sources.inline import inline_table


def single_feature_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a univariate linear regression on each feature to measure its individual predictive power."""
    train, test = train_test_moments(
        read_model_rows(spark, data_dir), FINISH_POSITION_DESIGN, SPLIT_BY_RESULT
    )
    rows = [
        (
            feature,
            model.weights[0],
            model.intercept,
            model.rmse(train),
            model.rmse(test),
        )
        for feature, model in selection.fit_single_feature_models(
            train, LEAST_SQUARES
        ).items()
    ]
    schema = "feature string, slope double, intercept double, train_rmse double, test_rmse double"
    return inline_table(spark, rows, schema)


def feature_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of zero coefficients and the selected features for each of twenty regularization settings."""
    train, test = train_test_moments(
        read_model_rows(spark, data_dir), FINISH_POSITION_DESIGN, SPLIT_BY_RESULT
    )
    rows = [
        (
            trial.param_id,
            trial.settings.reg_param,
            trial.settings.elastic_net_param,
            trial.model.weights.count(0.0),
            trial.model.kept_features(),
        )
        for trial in run_trials(train, test, SPARSITY_GRID)
    ]
    schema = "param_id int, reg_param double, elastic_net_param double, n_zero int, kept_features array<string>"
    return inline_table(spark, rows, schema)


def lasso_path(
    spark: SparkSession, data_dir: str, *, n_steps: int = 30, ratio: float = 0.8
) -> DataFrame:
    """Compute the standardized lasso path over decreasing penalties, showing the order in which features enter."""
    train, _ = train_test_moments(
        read_model_rows(spark, data_dir), FINISH_POSITION_DESIGN, SPLIT_BY_RESULT
    )
    rows = [
        (step, reg_param, *coefficient)
        for step, (reg_param, model) in enumerate(
            selection.regularization_path(train, n_steps, ratio), start=1
        )
        for coefficient in model.coefficients()
    ]
    return inline_table(
        spark, rows, f"step int, reg_param double, {COEFFICIENT_SCHEMA}"
    )


def forward_feature_selection(
    spark: SparkSession, data_dir: str, *, settings: Settings = RIDGE
) -> DataFrame:
    """Run greedy forward selection by validation RMSE as a cross-check on the lasso."""
    holdout = Holdout.of(
        read_model_rows(spark, data_dir), FINISH_POSITION_DESIGN, SPLIT_BY_RESULT
    )
    selection_steps = selection.forward_selection(
        holdout.fit, holdout.validation, settings
    )
    rows = [
        (step, feature, rmse)
        for step, (feature, rmse) in enumerate(selection_steps, start=1)
    ]
    return inline_table(spark, rows, "step int, feature string, validation_rmse double")


def drop_one_importance(
    spark: SparkSession, data_dir: str, *, settings: Settings = RIDGE
) -> DataFrame:
    """Compute drop-column importance by refitting without each feature and comparing test RMSE with the full model."""
    train, test = train_test_moments(
        read_model_rows(spark, data_dir), FINISH_POSITION_DESIGN, SPLIT_BY_RESULT
    )
    full_rmse = fit(train, settings).rmse(test.require_rows("test set"))
    rmse_by_dropped_feature = {
        feature: model.rmse(test)
        for feature, model in selection.fit_drop_column_models(train, settings).items()
    }
    rows = [
        (feature, full_rmse, rmse, rmse / full_rmse if full_rmse else None)
        for feature, rmse in rmse_by_dropped_feature.items()
    ]
    return inline_table(
        spark,
        rows,
        "feature string, full_rmse double, rmse_without double, rmse_ratio double",
    )


def bootstrap_coefficient_stability(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = LASSO,
    n_resamples: int = 200,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Refit the model (lasso by default) on bootstrap resamples of the training set.

    Reports each feature's selection frequency and the mean and standard deviation of its coefficient.
    """
    train_df = read_model_rows(spark, data_dir).filter(SPLIT_BY_RESULT.is_train())
    resamples = compute_bootstrap_moments(
        train_df, FINISH_POSITION_DESIGN, "result_id", n_resamples, seed
    )
    if len(resamples) < 2:
        raise EmptyDataError(
            "The training set is empty, or fewer than two of its resamples have rows."
        )
    weights = np.array(
        [
            model.weights
            for model in fit_many([(resample, settings) for resample in resamples])
        ]
    )
    rows = zip(
        FINISH_POSITION_DESIGN.features,
        (weights != 0).mean(axis=0),
        weights.mean(axis=0),
        weights.std(axis=0, ddof=1),
    )
    schema = "feature string, selected_share double, mean_coefficient double, sd_coefficient double"
    return inline_table(spark, rows, schema)
