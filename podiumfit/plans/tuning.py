"""Hyperparameter tuning jobs. See :mod:`.experiments` for jobs that also record every trial."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from podiumfit.operators.cleaning import is_complete
from podiumfit.operators.splitting import Split
from podiumfit.racing.grids import (
    ALPHA_STEPS,
    CROSS_VALIDATION_GRID,
    FULL_GRID,
    QUICK_GRID,
)
from podiumfit.racing.inputs import read_design_rows, read_model_rows
from podiumfit.racing.results import (
    SPLIT_BY_RACE,
    SPLIT_BY_RESULT,
    FINISH_POSITION_DESIGN,
)
from podiumfit.regression.model import COEFFICIENT_SCHEMA, Settings
from podiumfit.regression.moments import Design, summarize_moments
from podiumfit.regression.tuning import (
    Holdout,
    cross_validate,
    compute_fold_scores,
    run_trials,
)
from podiumfit.sources.inline import inline_table
from podiumfit.tracking.runs import DEFAULT_EXPERIMENT, Launch
from podiumfit.tracking.store import RunStore


def best_params(
    spark: SparkSession, data_dir: str, *, candidates: Sequence[Settings] = QUICK_GRID
) -> DataFrame:
    """Evaluate a small grid on the validation set and return the best hyperparameters as name-value pairs."""
    search = Holdout.of(
        read_model_rows(spark, data_dir), FINISH_POSITION_DESIGN, SPLIT_BY_RESULT
    ).search(candidates)
    best_param_values = search.best.settings.param_texts()
    rows = [
        (name, best_param_values[name])
        for name in ("regParam", "fitIntercept", "elasticNetParam")
    ]
    return inline_table(spark, rows, "param_name string, param_value string")


def candidate_coefficients(
    spark: SparkSession, data_dir: str, *, candidates: Sequence[Settings] = FULL_GRID
) -> DataFrame:
    """List the coefficients of every candidate model in the grid search."""
    holdout = Holdout.of(
        read_model_rows(spark, data_dir), FINISH_POSITION_DESIGN, SPLIT_BY_RESULT
    )
    trials = run_trials(holdout.fit, holdout.validation, candidates)
    rows = [
        (trial.param_id, *coefficient)
        for trial in trials
        for coefficient in trial.model.coefficients()
    ]
    return inline_table(spark, rows, f"param_id int, {COEFFICIENT_SCHEMA}")


def cross_validated_search(
    spark: SparkSession,
    data_dir: str,
    *,
    candidates: Sequence[Settings] = CROSS_VALIDATION_GRID,
    table: str | None = None,
    design: Design = FINISH_POSITION_DESIGN,
    split: Split = SPLIT_BY_RESULT,
    metric: str = "rmse",
    experiment_id: int = DEFAULT_EXPERIMENT,
    launch_id: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score every candidate by k-fold cross-validation, then refit the best and evaluate it on the test set.

    The refitted model and its settings are recorded as one run in the run store at ``output``.
    """
    launch = Launch(experiment_id, launch_id)
    store = RunStore(spark, output)
    with store.recording_failure(launch, "cross-validation"):
        input_df = read_design_rows(spark, data_dir, table, design, split)
        search = cross_validate(input_df, design, split, candidates, metric)
    store.record(
        launch, [launch.search_run(search, "cross-validation", numFolds=split.n_folds)]
    )
    rows = [
        (
            trial.param_id,
            trial.settings.reg_param,
            trial.settings.fit_intercept,
            trial.settings.elastic_net_param,
            trial.metrics[metric],
            search.test_metrics[metric] if trial is search.best else None,
        )
        for trial in search.trials
    ]
    settings_schema = (
        "reg_param double, fit_intercept boolean, elastic_net_param double"
    )
    return inline_table(
        spark,
        rows,
        f"param_id int, {settings_schema}, mean_{metric} double, test_{metric} double",
    )


def race_grouped_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate eleven elastic net mixing values, grouping by race to prevent leakage between folds."""
    input_df = read_model_rows(spark, data_dir)
    fold_moments = summarize_moments(
        input_df, FINISH_POSITION_DESIGN, SPLIT_BY_RACE.fold()
    )
    scores = [
        (alpha_step, fold, fold_moments[fold].count, rmse)
        for fold, rmse_values in compute_fold_scores(
            fold_moments, list(fold_moments.groups), ALPHA_STEPS
        ).items()
        for alpha_step, rmse in enumerate(rmse_values)
    ]
    races = (
        input_df.filter(is_complete(input_df, FINISH_POSITION_DESIGN.columns))
        .select("race_id")
        .distinct()
    )
    races_per_fold = races.groupBy(SPLIT_BY_RACE.fold().alias("fold")).agg(
        count("*").alias("n_races")
    )
    report = inline_table(
        spark, scores, "alpha_step int, fold int, n_rows bigint, rmse double"
    )
    return report.join(races_per_fold, "fold").select(
        "alpha_step", "fold", "n_races", "n_rows", "rmse"
    )
