"""Jobs that train models and log them as experiment runs.

``output`` is the run store path. Rerunning a job with the same ``launch_id`` adds only the missing runs;
without a ``launch_id``, new runs are appended. If training raises an exception, a failed run is logged.

Sweeps and searches train on the cleaned results by default. ``table`` selects another table in ``data_dir``,
``design`` defines its label and features, ``split`` sets the split key, and ``metric`` is the model selection metric.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, floor, row_number, when

from podiumfit.operators.cleaning import filter_complete_rows
from podiumfit.operators.profiling import describe_columns, profile_schema
from podiumfit.operators.splitting import Split
from podiumfit.racing import form
from podiumfit.racing.grids import ALPHA_SWEEP, FULL_GRID
from podiumfit.racing.inputs import ingest_results, read_design_rows, read_model_rows
from podiumfit.racing.results import (
    SPLIT_BY_RESULT,
    FINISH_POSITION_DESIGN,
    clean_results,
)
from podiumfit.regression.metrics import METRICS, evaluate, evaluate_models, loss_sign
from podiumfit.regression.model import LASSO, LEAST_SQUARES, RIDGE, Settings, fit
from podiumfit.regression.moments import Design, summarize_moments
from podiumfit.regression.training import predict_labelled, train_test_moments
from podiumfit.regression.tuning import Holdout, run_trials
from podiumfit.sources.datasets import Dataset, publish
from podiumfit.sources.deliveries import fingerprint_loaded_files
from podiumfit.sources.inline import inline_table
from podiumfit.sources.tables import read_table
from podiumfit.sources.workspace import new_unique_path, materialize
from podiumfit.tracking.runs import DEFAULT_EXPERIMENT, Launch, Run
from podiumfit.tracking.store import RunStore

# Report column -> (logged parameter key, Spark SQL type).
_LOGGED_PARAMS = {
    "run_no": ("runNo", "int"),
    "param_id": ("paramId", "int"),
    "reg_param": ("regParam", "double"),
    "fit_intercept": ("fitIntercept", "boolean"),
    "elastic_net_param": ("elasticNetParam", "double"),
    "n_train": ("nTrain", "bigint"),
    "n_test": ("nTest", "bigint"),
    "design": ("design", "string"),
    "metric": ("metricName", "string"),
}
_HYPERPARAMETERS = ("reg_param", "fit_intercept", "elastic_net_param")

_MAX_GRID_INDEX = 99


@dataclass(frozen=True)
class Study:
    """A named regression task: a source table, its label and features, and a train/test split."""

    name: str
    table: str
    design: Design
    split: Split


HOUSE_PRICE = Study(
    "price",
    "house_listings",
    Design("price", ("bedrooms", "bathrooms")),
    Split("listing_id"),
)
RACE_POINTS = Study(
    "points",
    "race_results",
    Design("points", ("laps", "fastest_lap_speed", "status_id")),
    SPLIT_BY_RESULT,
)


def _build_run_report(
    store: RunStore, launch: Launch, runs: Sequence[Run], columns: Sequence[str]
) -> DataFrame:
    """Read the requested columns for ``runs`` from the store: ``run_id``, typed parameters and metrics."""
    params = {name: _LOGGED_PARAMS[name] for name in columns if name in _LOGGED_PARAMS}
    metrics = [name for name in columns if name not in params and name != "run_id"]
    runs_df = store.read_back(
        launch, runs, {key: name for name, (key, _) in params.items()}, metrics
    )
    return runs_df.select(
        *(
            col(name).cast(params[name][1]) if name in params else name
            for name in columns
        )
    )


def _is_top_n(n: int, metric: str = "rmse") -> Column:
    """Flag the top ``n`` runs by ``metric``. The unpartitioned window covers one launch, about a dozen runs."""
    return (
        row_number().over(
            Window.orderBy((loss_sign(metric) * col(metric)).asc_nulls_last(), "run_no")
        )
        <= n
    )


def _publish_predictions(
    predictions_df: DataFrame, store: RunStore, run: Run
) -> DataFrame:
    return publish(predictions_df, f"{store.root}/predictions/{run.run_id}")


def tracked_alpha_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    candidates: Sequence[Settings] = ALPHA_SWEEP,
    table: str | None = None,
    design: Design = FINISH_POSITION_DESIGN,
    split: Split = SPLIT_BY_RESULT,
    metric: str = "rmse",
    experiment_id: int = DEFAULT_EXPERIMENT,
    launch_id: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Train, evaluate and log 11 elastic net mixing ratios on one split, and shortlist the top three."""
    launch = Launch(experiment_id, launch_id)
    store = RunStore(spark, output)
    with store.recording_failure(launch, "sweep"):
        input_df = read_design_rows(spark, data_dir, table, design, split)
        train, test = train_test_moments(input_df, design, split)
        runs = launch.sweep_runs(
            run_trials(
                train, test, candidates, metric, input_df.filter(split.is_test())
            )
        )
    store.record(launch, runs)
    report_df = _build_run_report(
        store, launch, runs, ["run_no", "run_id", *_HYPERPARAMETERS, metric]
    )
    return report_df.withColumn("shortlisted", _is_top_n(3, metric))


def tracked_grid_search(
    spark: SparkSession,
    data_dir: str,
    *,
    candidates: Sequence[Settings] = FULL_GRID,
    table: str | None = None,
    design: Design = FINISH_POSITION_DESIGN,
    split: Split = SPLIT_BY_RESULT,
    metric: str = "rmse",
    experiment_id: int = DEFAULT_EXPERIMENT,
    launch_id: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Evaluate 88 candidates on the validation set, refit and test the best, and log the search with all models."""
    launch = Launch(experiment_id, launch_id)
    store = RunStore(spark, output)
    with store.recording_failure(launch, "grid-search"):
        input_df = read_design_rows(spark, data_dir, table, design, split)
        runs = launch.search_with_trials(
            Holdout.of(input_df, design, split).search(candidates, metric),
            "grid-search",
        )
    store.record(launch, runs)
    columns = [
        "run_id",
        "param_id",
        *_HYPERPARAMETERS,
        f"validation_{metric}",
        f"test_{metric}",
    ]
    return _build_run_report(store, launch, runs[:1], columns)


def tune_designs_by_metric(
    spark: SparkSession,
    data_dir: str,
    *,
    studies: Sequence[Study] = (HOUSE_PRICE, RACE_POINTS),
    candidates: Sequence[Settings] = FULL_GRID,
    metrics: Sequence[str] = METRICS,
    experiment_id: int = DEFAULT_EXPERIMENT,
    launch_id: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Select the best candidate for each (design, metric) pair and log one run per pair.

    Moments are computed in one pass per design and shared by its searches. R2 is skipped if validation labels are constant.
    """
    launch = Launch(experiment_id, launch_id)
    store = RunStore(spark, output)
    runs = []
    for study in studies:
        with store.recording_failure(launch, f"tune-{study.name}"):
            input_df = read_design_rows(
                spark, data_dir, study.table, study.design, study.split
            )
            holdout = Holdout.of(input_df, study.design, study.split)
            has_constant_label = (
                holdout.validation.count > 0 and holdout.validation.std[-1] == 0
            )
            for metric in (
                name for name in metrics if name != "r2" or not has_constant_label
            ):
                search = holdout.search(candidates, metric)
                runs.append(
                    launch.search_run(
                        search,
                        f"tune-{study.name}",
                        design=study.name,
                        metricName=metric,
                    )
                )
    store.record(launch, runs)
    run_columns = ["design", "metric", "run_id", "param_id", *_HYPERPARAMETERS]
    subsets = ("validation", "test")
    report_df = _build_run_report(
        store,
        launch,
        runs,
        [*run_columns, *(f"{subset}_{name}" for subset in subsets for name in METRICS)],
    )

    def get_metric_value(subset: str) -> Column:
        return coalesce(
            *(when(col("metric") == name, col(f"{subset}_{name}")) for name in METRICS)
        )

    return report_df.select(
        *run_columns,
        *(get_metric_value(subset).alias(f"{subset}_value") for subset in subsets),
    )


def tuned_model_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    candidates: Sequence[Settings] = FULL_GRID,
    table: str | None = None,
    design: Design = FINISH_POSITION_DESIGN,
    split: Split = SPLIT_BY_RESULT,
    metric: str = "rmse",
    experiment_id: int = DEFAULT_EXPERIMENT,
    launch_id: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Record a grid search, and publish the winner's test predictions to ``<output>/predictions/<run_id>``."""
    launch = Launch(experiment_id, launch_id)
    store = RunStore(spark, output)
    with store.recording_failure(launch, "tuned-model"):
        input_df = read_design_rows(spark, data_dir, table, design, split)
        search = Holdout.of(input_df, design, split).search(candidates, metric)
    runs = launch.search_with_trials(search, "tuned-model")
    store.record(launch, runs)
    predictions_df = predict_labelled(
        input_df.filter(split.is_test()), search.model, design.label
    )
    features = array(*design.features).cast("array<double>").alias("features")
    id_column = split.key if table else "result_id"
    return _publish_predictions(
        predictions_df.select(id_column, features, design.label, "prediction"),
        store,
        runs[0],
    )


def holdout_trial_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    candidates: Sequence[Settings] = FULL_GRID,
    table: str | None = None,
    design: Design = FINISH_POSITION_DESIGN,
    split: Split = SPLIT_BY_RESULT,
    metric: str = "rmse",
    experiment_id: int = DEFAULT_EXPERIMENT,
    launch_id: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compute all four validation metrics for every grid candidate and log each candidate as a child run of the search."""
    launch = Launch(experiment_id, launch_id)
    store = RunStore(spark, output)
    with store.recording_failure(launch, "scored-grid"):
        input_df = read_design_rows(spark, data_dir, table, design, split)
        search = Holdout.of(input_df, design, split).search(candidates, metric)
        validation_df = filter_complete_rows(
            input_df.filter(split.is_validation()), design.columns
        )
        trial_metrics = evaluate_models(
            validation_df, design.label, [trial.model for trial in search.trials]
        )
    parent_run = launch.search_run(search, "scored-grid")
    child_runs = [
        launch.trial_run(trial, parent_run, **metrics)
        for trial, metrics in zip(search.trials, trial_metrics)
    ]
    store.record(launch, [parent_run, *child_runs])
    return _build_run_report(
        store,
        launch,
        child_runs,
        ["param_id", *_HYPERPARAMETERS, "mse", "rmse", "mae", "r2"],
    )


def model_roundtrip(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = RIDGE,
    experiment_id: int = DEFAULT_EXPERIMENT,
    launch_id: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Save a model under a run, load it again, and publish its predictions to ``<output>/predictions/<run_id>``.

    Every result that has all features is scored, with or without a label.
    """
    launch = Launch(experiment_id, launch_id)
    store = RunStore(spark, output)
    with store.recording_failure(launch, "batch-scoring"):
        input_df = read_model_rows(spark, data_dir)
        train, test = train_test_moments(
            input_df, FINISH_POSITION_DESIGN, SPLIT_BY_RESULT
        )
        model = fit(train, settings)
    run = launch.run(
        "batch-scoring",
        params=settings.param_texts(),
        metrics={"rmse": model.rmse(test)},
        model=model,
    )
    store.record(launch, [run])
    loaded_model = RunStore(spark, store.root).load_model(run.run_id, experiment_id)
    predictions_df = loaded_model.predict(
        filter_complete_rows(input_df, loaded_model.features)
    )
    return _publish_predictions(
        predictions_df.select("result_id", FINISH_POSITION_DESIGN.label, "prediction"),
        store,
        run,
    )


def run_artifacts(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = RIDGE,
    experiment_id: int = DEFAULT_EXPERIMENT,
    launch_id: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Log a run with its parameters, model, test metrics and two CSV artifacts, and return the stored histogram.

    The artifacts are ``coefficients`` and ``error_histogram``, which counts test rows in residual
    buckets one finishing position wide.
    """
    launch = Launch(experiment_id, launch_id)
    store = RunStore(spark, output)
    with store.recording_failure(launch, "full-record"):
        input_df = read_model_rows(spark, data_dir)
        train, test = train_test_moments(
            input_df, FINISH_POSITION_DESIGN, SPLIT_BY_RESULT
        )
        model = fit(train, settings)
    test_df = input_df.filter(SPLIT_BY_RESULT.is_test())
    predictions_df = materialize(
        predict_labelled(test_df, model, FINISH_POSITION_DESIGN.label).select(
            FINISH_POSITION_DESIGN.label, "prediction"
        )
    )
    histogram_df = predictions_df.groupBy(
        floor(col(FINISH_POSITION_DESIGN.label) - col("prediction")).alias("bucket")
    ).agg(count("*").alias("n_rows"), (count("*") / test.count).alias("share"))
    run = launch.run(
        "full-record",
        params=settings.param_texts(),
        metrics=evaluate(predictions_df, FINISH_POSITION_DESIGN.label).first().asDict(),
        model=model,
        artifacts={
            "coefficients": model.coefficient_table(spark),
            "error_histogram": histogram_df,
        },
    )
    store.record(launch, [run])
    return store.read_artifact(run.run_id, "error_histogram", histogram_df.schema)


def house_price_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment_id: int = DEFAULT_EXPERIMENT,
    launch_id: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Train and log two OLS house price models: one on bedrooms only, and one on bedrooms and bathrooms."""
    launch = Launch(experiment_id, launch_id)
    store = RunStore(spark, output)
    design = HOUSE_PRICE.design
    split = HOUSE_PRICE.split
    with store.recording_failure(launch, "house-price"):
        listings_df = read_table(spark, data_dir, HOUSE_PRICE.table)
        train, test = train_test_moments(listings_df, design, split)
    models = [
        fit(train.select(features), LEAST_SQUARES)
        for features in (["bedrooms"], design.features)
    ]
    model_metrics = evaluate_models(
        filter_complete_rows(listings_df.filter(split.is_test()), design.columns),
        design.label,
        models,
    )
    runs, rows = [], []
    for model, metrics in zip(models, model_metrics):
        feature_set = ",".join(model.features)
        params = {**LEAST_SQUARES.param_texts(), "features": feature_set}
        runs.append(
            launch.run(
                f"house-price-{feature_set}",
                params=params,
                metrics=metrics,
                model=model,
            )
        )
        weights = [
            dict(zip(model.features, model.weights)).get(name)
            for name in design.features
        ]
        metric_values = [metrics[name] for name in ("mse", "rmse", "mae", "r2")]
        rows.append(
            (
                feature_set,
                runs[-1].run_id,
                train.count,
                test.count,
                model.intercept,
                *weights,
                *metric_values,
            )
        )
    store.record(launch, runs)
    return inline_table(
        spark,
        rows,
        "feature_set string, run_id string, n_train bigint, n_test bigint, intercept double, w_bedrooms double, "
        "w_bathrooms double, mse double, rmse double, mae double, r2 double",
    )


def pre_race_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = RIDGE,
    form_days: int = form.FORM_WINDOW_DAYS,
    experiment_id: int = DEFAULT_EXPERIMENT,
    launch_id: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Forecast finishing positions from pre-race features: grid position and recent form.

    Trains on earlier seasons and tests on the latest. Missing form values are imputed with the grid position.
    Logs the run and publishes the predictions to ``<output>/predictions/<run_id>``.
    """
    launch = Launch(experiment_id, launch_id)
    store = RunStore(spark, output)
    form_keys = {"driver_form": "driver_id", "constructor_form": "constructor_id"}
    imputed_columns = {f"{name}_or_grid": coalesce(name, "grid") for name in form_keys}
    design = Design(FINISH_POSITION_DESIGN.label, ("grid", *imputed_columns))
    with store.recording_failure(launch, "pre-race-forecast"):
        columns = ["result_id", "race_id", *form_keys.values(), "grid", design.label]
        results_df = read_table(spark, data_dir, "race_results", columns)
        races_df = read_table(spark, data_dir, "races")
        history_df = materialize(form.get_dated_results(results_df, races_df))
        starters_df = history_df.filter(col("grid").between(1, _MAX_GRID_INDEX))
        form_df = materialize(
            form.with_recent_form(starters_df, history_df, form_keys, form_days)
        )
        features_df = form_df.withColumns(
            {
                **imputed_columns,
                "is_test": col("season") == form_df.agg(F.max("season")).first()[0],
            }
        )
        moments = summarize_moments(features_df, design, col("is_test"))
        model = fit(moments[False], settings)
    metrics = {"rmse": model.rmse(moments[True])}
    run = launch.run(
        "pre-race-forecast", params=settings.param_texts(), metrics=metrics, model=model
    )
    store.record(launch, [run])
    predictions_df = model.predict(features_df).select(
        "result_id", "season", "grid", *form_keys, "is_test", design.label, "prediction"
    )
    return _publish_predictions(predictions_df, store, run)


def full_experiment_from_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    experiment_id: int = DEFAULT_EXPERIMENT,
    output: str | None = None,
) -> DataFrame:
    """Ingest and clean CSV files, run the alpha sweep and grid search, and log 12 top-level runs.

    Writes the datasets ``raw`` (including quarantined rows), ``cleaned`` and ``reports`` (statistics,
    schema, lasso coefficients and test predictions) and the run store ``runs`` under ``output``. Run IDs derive
    from a fingerprint of the ingested files, so reruns add no duplicate runs and new files produce new runs.
    """
    output = output or new_unique_path(spark)
    raw_dataset = Dataset(spark, f"{output}/raw")
    valid_df = ingest_results(raw_dataset, data_dir, csv_path)
    launch = Launch(experiment_id, fingerprint_loaded_files(raw_dataset))
    store = RunStore(spark, f"{output}/runs")
    cleaned_df = publish(clean_results(valid_df), f"{output}/cleaned")
    with store.recording_failure(launch, "experiment"):
        holdout = Holdout.of(cleaned_df, FINISH_POSITION_DESIGN, SPLIT_BY_RESULT)
        lasso_model = fit(holdout.train, LASSO)
        search = holdout.search(FULL_GRID)

    predictions_df = predict_labelled(
        cleaned_df.filter(SPLIT_BY_RESULT.is_test()),
        lasso_model,
        FINISH_POSITION_DESIGN.label,
    )
    with Dataset(spark, f"{output}/reports").commit(replace=True) as commit:
        commit.write(
            {
                "statistics": describe_columns(cleaned_df),
                "schema": profile_schema(cleaned_df),
                "coefficients": lasso_model.coefficient_table(spark),
                "predictions": predictions_df.select(
                    "result_id", FINISH_POSITION_DESIGN.label, "prediction"
                ),
            }
        )

    split_sizes = {"nTrain": holdout.train.count, "nTest": holdout.test.count}
    sweep_runs = launch.sweep_runs(
        run_trials(holdout.train, holdout.test, ALPHA_SWEEP), **split_sizes
    )
    search_run, *trial_runs = launch.search_with_trials(
        search, "grid-search", runNo=len(sweep_runs) + 1, **split_sizes
    )
    store.record(launch, [*sweep_runs, search_run, *trial_runs])
    report_df = _build_run_report(
        store,
        launch,
        [*sweep_runs, search_run],
        ["run_no", "run_id", *_HYPERPARAMETERS, "n_train", "n_test", "rmse"],
    )
    return report_df.withColumn("is_best", _is_top_n(1))
