"""Jobs that process run history. ``data_dir`` can be a directory of plain tracking tables or a podiumfit run store."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from podiumfit.operators.cleaning import filter_complete_rows
from podiumfit.racing.inputs import read_cleaned, read_model_rows
from podiumfit.racing.results import SPLIT_BY_RESULT, FINISH_POSITION_DESIGN
from podiumfit.regression.mllib import export_model
from podiumfit.regression.moments import summarize_moments
from podiumfit.regression.training import train_test_moments
from podiumfit.sources.datasets import publish
from podiumfit.sources.inline import inline_table
from podiumfit.sources.tables import find_table, read_table
from podiumfit.sources.workspace import new_unique_path, materialize
from podiumfit.tracking import comparison, saved_models
from podiumfit.tracking.audit import audit_runs
from podiumfit.tracking.retraining import retrain_runs
from podiumfit.tracking.runs import DEFAULT_EXPERIMENT, Launch
from podiumfit.tracking.store import (
    METRICS,
    MODELS,
    PARAMS,
    RUNS,
    RunStore,
    read_history,
)

_PENALTY_COLUMNS = {"regParam": "reg_param", "elasticNetParam": "elastic_net_param"}


def publish_run_store(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Import runs, parameters, metrics and any models into the run store at ``output``; return row counts per experiment."""
    tables = (
        [PARAMS, METRICS, MODELS]
        if find_table(spark, data_dir, MODELS)
        else [PARAMS, METRICS]
    )
    dfs_by_table = {table: read_table(spark, data_dir, table) for table in tables}
    store = RunStore(spark, output)
    store.import_history(read_table(spark, data_dir, RUNS), dfs_by_table)
    return store.experiment_sizes()


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay out every run with its hyperparameters and its latest metrics side by side."""
    runs_df, params_df, metrics_df = read_history(
        spark, data_dir, RUNS, PARAMS, METRICS
    )
    return comparison.build_run_comparison(
        runs_df.drop("started_at", "ended_at"),
        params_df,
        metrics_df,
        {
            "regParam": "reg_param",
            "fitIntercept": "fit_intercept",
            "elasticNetParam": "elastic_net_param",
        },
        ["rmse", "mse", "mae", "r2", "test_rmse"],
    )


def top_runs(
    spark: SparkSession, data_dir: str, *, n_runs: int = 3, metric: str = "rmse"
) -> DataFrame:
    """Return each experiment's best finished top-level runs by ``metric``, with their regularization parameters."""
    runs_df, params_df, metrics_df = read_history(
        spark, data_dir, RUNS, PARAMS, METRICS
    )
    best_runs_df = comparison.get_best_runs(runs_df, metrics_df, n_runs, metric)
    runs_with_params_df = best_runs_df.join(
        comparison.pivot_params(params_df, _PENALTY_COLUMNS), "run_id", "left"
    )
    return runs_with_params_df.select(
        "experiment_id",
        "place",
        "run_id",
        "run_name",
        metric,
        *_PENALTY_COLUMNS.values(),
    )


def best_trial_per_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best trial of each logged search and its margin over the runner-up."""
    return comparison.summarize_searches(*read_history(spark, data_dir, RUNS, METRICS))


def hyperparameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the best-performing hyperparameter values across all logged searches and the excess error of the others."""
    return comparison.summarize_hyperparameter_effects(
        *read_history(spark, data_dir, RUNS, PARAMS, METRICS)
    )


def run_durations(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Compute the duration of each run. Active runs are measured up to ``as_of`` (UTC), which defaults to now."""
    return comparison.compute_run_durations(*read_history(spark, data_dir, RUNS), as_of)


def run_elapsed_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run durations as of 2024-02-01, one month after the end of the 2023 run history."""
    return run_durations(spark, data_dir, as_of=datetime(2024, 2, 1))


def tracking_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partially written or inconsistent runs: unregistered, orphaned, or missing an end time, RMSE or model."""
    return audit_runs(*read_history(spark, data_dir, RUNS, PARAMS, METRICS, MODELS))


def stored_feature_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often saved models select or drop each feature, per experiment."""
    return saved_models.summarize_feature_usage(
        *read_history(spark, data_dir, MODELS, RUNS)
    )


def score_with_best_run(
    spark: SparkSession,
    data_dir: str,
    *,
    runs_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish predictions for all eligible results using the best run's model, or an empty table if no model qualifies.

    Only models with finite coefficients and matching feature columns qualify. They are read from ``runs_dir`` if given.
    """
    models_df, runs_df, metrics_df = read_history(
        spark, runs_dir or data_dir, MODELS, RUNS, METRICS
    )
    best_models = saved_models.get_best_models(
        models_df, runs_df, metrics_df, FINISH_POSITION_DESIGN.features, 1
    )
    if not best_models:
        predictions_df = inline_table(
            spark,
            [],
            "result_id bigint, model_id bigint, position_order int, prediction double",
        )
    else:
        predictions_df = best_models[0].predict(
            filter_complete_rows(
                read_model_rows(spark, data_dir), FINISH_POSITION_DESIGN.columns
            )
        )
    return publish(
        predictions_df.select(
            "result_id", "model_id", FINISH_POSITION_DESIGN.label, "prediction"
        ),
        output,
    )


def export_portable_models(
    spark: SparkSession,
    data_dir: str,
    *,
    n_models: int = 3,
    runs_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export the best saved models in native Spark ML format, then reload them and score all results with complete features.

    Writes ``model`` (loadable with ``PipelineModel.load``) and ``predictions`` under ``<output>/run-<run_id>/<model_id>``.
    """
    output = output or new_unique_path(spark)
    history_dfs = read_history(spark, runs_dir or data_dir, MODELS, RUNS, METRICS)
    best_models = saved_models.get_best_models(
        *history_dfs, FINISH_POSITION_DESIGN.features, n_models
    )
    all_predictions_df = inline_table(
        spark,
        [],
        "model_id bigint, run_id string, place int, result_id bigint, prediction double",
    )
    if not best_models:
        return all_predictions_df
    features_df = materialize(
        filter_complete_rows(
            read_cleaned(
                spark, data_dir, ["result_id", *FINISH_POSITION_DESIGN.features]
            ),
            FINISH_POSITION_DESIGN.features,
        )
    )
    for rank, (model_id, run_id, model) in enumerate(best_models, start=1):
        export_dir = f"{output}/run-{quote(run_id, safe='')}/{model_id}"
        input_df = features_df.withColumns(
            {"model_id": lit(model_id), "run_id": lit(run_id), "place": lit(rank)}
        )
        predictions_df = export_model(spark, model, f"{export_dir}/model").transform(
            input_df
        )
        all_predictions_df = all_predictions_df.union(
            publish(
                predictions_df.to(all_predictions_df.schema),
                f"{export_dir}/predictions",
            )
        )
    return all_predictions_df


def rescore_stored_models(
    spark: SparkSession, data_dir: str, *, runs_dir: str | None = None
) -> DataFrame:
    """Evaluate every valid saved model on the current results so that metrics are comparable across runs."""
    moments = summarize_moments(
        read_model_rows(spark, data_dir), FINISH_POSITION_DESIGN
    ).pooled()
    return saved_models.evaluate_saved_models(
        *read_history(spark, runs_dir or data_dir, MODELS), moments
    )


def retrain_recorded_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    runs_dir: str | None = None,
    experiment_id: int = DEFAULT_EXPERIMENT,
    launch_id: str = "retraining",
    output: str | None = None,
) -> DataFrame:
    """Retrain every run on the current results with its logged parameters, writing to the run store at ``output``.

    Each run is attempted once per ``launch_id``, so rerunning the job only completes pending attempts.
    """
    runs_df, params_df = read_history(spark, runs_dir or data_dir, RUNS, PARAMS)
    compute_moments = partial(
        train_test_moments,
        read_model_rows(spark, data_dir),
        FINISH_POSITION_DESIGN,
        SPLIT_BY_RESULT,
    )
    return retrain_runs(
        runs_df,
        params_df,
        compute_moments,
        RunStore(spark, output),
        Launch(experiment_id, launch_id),
    )
