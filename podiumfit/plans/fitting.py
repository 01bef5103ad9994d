"""Jobs that fit finishing position models and report their coefficients."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from podiumfit.functions.durations import lap_millis
from podiumfit.operators.cleaning import filter_complete_rows, to_integers
from podiumfit.operators.splitting import TEST, TRAIN, Split
from podiumfit.racing import pace
from podiumfit.racing.ages import DAYS_PER_YEAR, with_race_day_ages
from podiumfit.racing.inputs import read_model_rows
from podiumfit.racing.results import SPLIT_BY_RESULT, FINISH_POSITION_DESIGN
from podiumfit.regression.categorical import fit_categorical, fit_ratings
from podiumfit.regression.grouped import fit_per_group
from podiumfit.regression.inference import fit_with_standard_errors
from podiumfit.regression.metrics import evaluate
from podiumfit.regression.mllib import fit_with_max_iter
from podiumfit.regression.model import (
    COEFFICIENT_SCHEMA,
    ELASTIC_NET,
    LASSO,
    RIDGE,
    Settings,
    fit,
)
from podiumfit.regression.moments import Design, summarize_moments
from podiumfit.regression.training import train_model, train_test_moments
from podiumfit.sources.datasets import MAIN_TABLE, Dataset, publish
from podiumfit.sources.inline import inline_table
from podiumfit.sources.tables import read_table

logger = logging.getLogger(__name__)

FIT_SUMMARY = "summary"

_NO_INTERCEPT = replace(ELASTIC_NET, fit_intercept=False)
_STANDARDIZED_LASSO = Settings(
    reg_param=0.3, elastic_net_param=1.0, standardization=True
)
_MOSTLY_RIDGE = Settings(reg_param=1.0, elastic_net_param=0.1)
_WEAK_STANDARDIZED_ELASTIC_NET = Settings(
    reg_param=0.01, elastic_net_param=0.5, standardization=True
)


def _fit_coefficients(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return train_model(
        read_model_rows(spark, data_dir),
        FINISH_POSITION_DESIGN,
        SPLIT_BY_RESULT,
        settings,
    ).coefficient_table(spark)


def _publish_report(
    df: DataFrame, design: Design, split: Split, settings: Settings, output: str | None
) -> DataFrame:
    """Fit a model and publish its coefficients with a ``summary`` of train, test and skipped row counts and test RMSE."""
    spark = df.sparkSession
    moments = summarize_moments(df, design, split.label())
    model = fit(moments[TRAIN], settings)
    summary_row = (
        moments[TRAIN].count,
        moments[TEST].count,
        moments.n_skipped,
        model.rmse(moments[TEST]),
    )
    logger.info(
        "%d training rows, %d test rows, %d left out; test RMSE %s", *summary_row
    )
    report_dataset = Dataset(spark, output)
    with report_dataset.commit(replace=True) as commit:
        summary_df = inline_table(
            spark,
            [summary_row],
            "n_train bigint, n_test bigint, n_left_out bigint, test_rmse double",
        )
        commit.write(
            {MAIN_TABLE: model.coefficient_table(spark), FIT_SUMMARY: summary_df}
        )
    return report_dataset.read(schema=COEFFICIENT_SCHEMA)


def lasso_coefficient_report(
    spark: SparkSession,
    data_dir: str,
    *,
    design: Design = FINISH_POSITION_DESIGN,
    split: Split = SPLIT_BY_RESULT,
    settings: Settings = LASSO,
    output: str | None = None,
) -> DataFrame:
    """Fit a lasso model of finishing position from raw results and publish its coefficient table.

    Features eliminated by the lasso have a coefficient of exactly 0. The accompanying ``summary`` table
    counts the rows skipped because of a missing or invalid label or feature.
    """
    return _publish_report(
        read_model_rows(spark, data_dir, design, [split.key]),
        design,
        split,
        settings,
        output,
    )


def fit_elastic_net(
    spark: SparkSession, data_dir: str, *, settings: Settings = ELASTIC_NET
) -> DataFrame:
    """Return elastic net coefficients for ``settings``, which defaults to an equal L1/L2 mix."""
    return _fit_coefficients(spark, data_dir, settings)


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ridge coefficients. The L2 penalty shrinks weights without eliminating features."""
    return _fit_coefficients(spark, data_dir, RIDGE)


def fit_no_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return elastic net coefficients fitted with an equal L1/L2 mix and no intercept."""
    return _fit_coefficients(spark, data_dir, _NO_INTERCEPT)


def fit_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return OLS coefficients with their classical standard errors and t-values."""
    train, _ = train_test_moments(
        read_model_rows(spark, data_dir), FINISH_POSITION_DESIGN, SPLIT_BY_RESULT
    )
    model, std_errors = fit_with_standard_errors(train)
    rows = [
        (*row, std_error, row[-1] / std_error if std_error else None)
        for row, std_error in zip(model.coefficients(), std_errors)
    ]
    return inline_table(
        spark, rows, f"{COEFFICIENT_SCHEMA}, std_error double, t_value double"
    )


def fit_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lasso coefficients fitted with standardization, so the penalty is independent of feature scale.

    ``scaled_coefficient`` is the change in prediction per standard deviation of the feature.
    """
    train, _ = train_test_moments(
        read_model_rows(spark, data_dir), FINISH_POSITION_DESIGN, SPLIT_BY_RESULT
    )
    model = fit(train, _STANDARDIZED_LASSO)
    scaled_coefficients = [None, *(train.std[:-1] * model.weights).tolist()]
    rows = [
        (*row, value) for row, value in zip(model.coefficients(), scaled_coefficients)
    ]
    return inline_table(spark, rows, f"{COEFFICIENT_SCHEMA}, scaled_coefficient double")


def fit_iteration_capped(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = LASSO,
    max_iter: int = 10,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Fit with MLlib's solver for at most ``max_iter`` iterations and report whether it converged.

    Each coefficient is reported with its exact optimal value. ``objective_gap`` is the regularized loss
    minus its minimum, and ``converged`` is true if the gap is at most ``tolerance`` times that minimum.
    """
    train, _ = train_test_moments(
        read_model_rows(spark, data_dir), FINISH_POSITION_DESIGN, SPLIT_BY_RESULT
    )
    capped_model, n_iterations = fit_with_max_iter(spark, train, settings, max_iter)
    optimal_model = fit(train, settings)
    min_objective = optimal_model.objective(train, settings)
    objective_gap = max(capped_model.objective(train, settings) - min_objective, 0.0)
    convergence_stats = (
        n_iterations,
        objective_gap,
        objective_gap <= tolerance * min_objective,
    )
    return inline_table(
        spark,
        [
            (*row, optimal_value, *convergence_stats)
            for row, (_, _, optimal_value) in zip(
                capped_model.coefficients(), optimal_model.coefficients()
            )
        ],
        f"{COEFFICIENT_SCHEMA}, optimal_coefficient double, n_iterations int, objective_gap double, converged boolean",
    )


def fit_age_timing_model(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit and publish a finishing position model using lap count, fastest lap number, speed and time, and driver age.

    The accompanying ``summary`` table has the test RMSE and counts rows dropped due to unmatched join keys or invalid values.
    """
    integer_features = ["laps", "fastest_lap", "fastest_lap_speed"]
    design = Design(
        FINISH_POSITION_DESIGN.label, (*integer_features, "lap_seconds", "age")
    )
    raw_df = read_table(spark, data_dir, "race_results")
    parsed_df = to_integers(raw_df, [*integer_features, design.label]).withColumn(
        "lap_seconds", lap_millis(col("fastest_lap_time")) / 1000
    )
    results_with_age_df = with_race_day_ages(
        parsed_df,
        read_table(spark, data_dir, "drivers"),
        read_table(spark, data_dir, "races"),
    )
    features_df = results_with_age_df.withColumn("age", col("age_days") / DAYS_PER_YEAR)
    return _publish_report(features_df, design, SPLIT_BY_RESULT, _MOSTLY_RIDGE, output)


def fit_pace_pit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a ridge baseline (grid position and laps) with a model that adds pace and pit stops, on the same rows."""
    feature_sets = {
        "base": ("grid", "laps"),
        "joined": ("grid", "laps", "median_lap_seconds", "n_stops"),
    }
    results_df = read_table(
        spark,
        data_dir,
        "race_results",
        [
            "result_id",
            *pace.CAR_KEY_COLUMNS,
            FINISH_POSITION_DESIGN.label,
            "grid",
            "laps",
        ],
    )
    laps_df, pit_stops_df = (
        read_table(spark, data_dir, table) for table in ("lap_times", "pit_stops")
    )
    features_df = pace.with_pace_and_stops(
        to_integers(results_df), laps_df, pit_stops_df
    )
    features_df = features_df.withColumn(
        "median_lap_seconds", col("median_lap_millis") / 1000
    )
    train, test = train_test_moments(
        features_df,
        Design(FINISH_POSITION_DESIGN.label, feature_sets["joined"]),
        SPLIT_BY_RESULT,
    )
    models = {
        name: fit(train.select(features), RIDGE)
        for name, features in feature_sets.items()
    }
    return inline_table(
        spark,
        [
            (name, train.count, test.count, model.rmse(train), model.rmse(test))
            for name, model in models.items()
        ],
        "feature_set string, n_train bigint, n_test bigint, train_rmse double, test_rmse double",
    )


def per_constructor_models(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = ELASTIC_NET,
    min_train_rows: int = 30,
) -> DataFrame:
    """Fit and evaluate a separate model for each constructor with at least ``min_train_rows`` training rows."""
    input_df = read_model_rows(spark, data_dir, also=["constructor_id"])
    return fit_per_group(
        input_df,
        FINISH_POSITION_DESIGN,
        "constructor_id",
        settings,
        SPLIT_BY_RESULT,
        min_train_rows,
    )


def fit_wide_categorical(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = _WEAK_STANDARDIZED_ELASTIC_NET,
    output: str | None = None,
) -> DataFrame:
    """Fit a sparse model with one-hot encoded status, driver and constructor, and return its error metrics.

    The non-zero coefficients are published with their column and category.
    """
    design = Design(
        FINISH_POSITION_DESIGN.label, ("laps", "fastest_lap", "fastest_lap_speed")
    )
    categorical_columns = ["status_id", "driver_id", "constructor_id"]
    input_df = read_model_rows(spark, data_dir, design, categorical_columns)
    model = fit_categorical(
        input_df.filter(SPLIT_BY_RESULT.is_train()),
        design,
        categorical_columns,
        settings,
    )
    publish(model.coefficients.filter(col("coefficient") != 0), output)
    predictions_df = model.predict(
        filter_complete_rows(input_df, [*design.columns, *categorical_columns])
    ).withColumn("subset", SPLIT_BY_RESULT.label())
    n_predictors = lit(model.n_predictors).cast("bigint").alias("n_predictors")
    metrics_df = evaluate(
        predictions_df, design.label, ["subset"], ["n_rows", "rmse", "mae"]
    )
    return metrics_df.select("subset", "n_rows", n_predictors, "rmse", "mae")


def driver_constructor_ratings(
    spark: SparkSession, data_dir: str, *, shrinkage: float = 5.0
) -> DataFrame:
    """Rate drivers and constructors by expected finishing position, each adjusted for the effect of the other."""
    entity_types = {"driver_id": "driver", "constructor_id": "constructor"}
    results_df = to_integers(
        read_table(
            spark,
            data_dir,
            "race_results",
            [*entity_types, FINISH_POSITION_DESIGN.label],
        )
    )
    ratings_df = fit_ratings(
        results_df, FINISH_POSITION_DESIGN.label, list(entity_types), shrinkage
    ).replace(entity_types, subset="column_name")
    return ratings_df.select(
        col("column_name").alias("kind"),
        col("category").cast("bigint").alias("entity_id"),
        col("n_rows").alias("n_results"),
        "rating",
    )
