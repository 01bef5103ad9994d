"""Diagnostic jobs that assess the reliability of a model and of the evaluation used to select it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
)

from podiumfit.operators.cleaning import filter_complete_rows
from podiumfit.operators.splitting import Split
from podiumfit.racing.grids import ALPHA_SWEEP
from podiumfit.racing.inputs import read_cleaned, read_model_rows, read_season_rows
from podiumfit.racing.results import SPLIT_BY_RESULT, FINISH_POSITION_DESIGN
from podiumfit.regression.inference import variance_inflation, with_influence
from podiumfit.regression.intervals import interval_radius
from podiumfit.regression.metrics import metric_columns, compute_paired_mse_differences
from podiumfit.regression.model import RIDGE, Settings, fit
from podiumfit.regression.moment_tables import compute_moments_by_part, pooled
from podiumfit.regression.moments import summarize_moments
from podiumfit.regression.training import (
    predict_labelled,
    train_model,
    train_test_moments,
)
from podiumfit.regression.tuning import Holdout, run_trials
from podiumfit.sources.inline import inline_table
from podiumfit.sources.workspace import materialize


def sweep_error_gaps(
    spark: SparkSession, data_dir: str, *, candidates: Sequence[Settings] = ALPHA_SWEEP
) -> DataFrame:
    """Test whether each run of a hyperparameter sweep is significantly worse than the best run.

    ``mse_gap`` is a run's test MSE minus the best run's. Both score the same rows, so the gap's standard
    error comes from paired differences. A run is ``clearly_worse`` if its gap exceeds two standard errors.
    """
    df = read_model_rows(spark, data_dir)
    train_moments, test_moments = train_test_moments(
        df, FINISH_POSITION_DESIGN, SPLIT_BY_RESULT
    )
    trials = dict(
        enumerate(
            run_trials(
                train_moments, test_moments.require_rows("test set"), candidates
            ),
            start=1,
        )
    )
    best_run_no = min(trials, key=lambda run_no: trials[run_no].rmse)
    test_df = filter_complete_rows(
        df.filter(SPLIT_BY_RESULT.is_test()), FINISH_POSITION_DESIGN.columns
    )
    mse_gaps = compute_paired_mse_differences(
        test_df,
        FINISH_POSITION_DESIGN.label,
        {n: trial.model for n, trial in trials.items()},
        best_run_no,
        "run_no",
    )
    runs = [
        (n, trial.settings.reg_param, trial.settings.elastic_net_param, trial.rmse)
        for n, trial in trials.items()
    ]
    report = inline_table(
        spark,
        runs,
        "run_no int, reg_param double, elastic_net_param double, rmse double",
    )
    return report.join(mse_gaps, "run_no").withColumn(
        "clearly_worse", col("mse_gap") > 2 * col("gap_std_error")
    )


def prediction_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = RIDGE,
    coverage: float = 0.9,
) -> DataFrame:
    """Return each test row's prediction interval at the target ``coverage``, and whether it contains the label.

    The model is trained on the fit subset, and the interval width is calibrated on its validation residuals.
    """
    df = read_model_rows(spark, data_dir)
    scored = predict_labelled(
        df,
        fit(Holdout.of(df, FINISH_POSITION_DESIGN, SPLIT_BY_RESULT).fit, settings),
        FINISH_POSITION_DESIGN.label,
    )
    radius = interval_radius(
        scored.filter(SPLIT_BY_RESULT.is_validation()),
        FINISH_POSITION_DESIGN.label,
        coverage,
    )
    prediction = col("prediction")
    return scored.filter(SPLIT_BY_RESULT.is_test()).select(
        "result_id",
        FINISH_POSITION_DESIGN.label,
        prediction,
        (prediction - radius).alias("lower"),
        (prediction + radius).alias("upper"),
        (F.abs(col(FINISH_POSITION_DESIGN.label) - prediction) <= radius).alias(
            "covered"
        ),
    )


def calibration_by_position(
    spark: SparkSession, data_dir: str, *, settings: Settings = RIDGE
) -> DataFrame:
    """Compare predicted and actual finishing positions per bin to show where the linear model fits poorly.

    Test rows are binned by ``predicted_position``, the floor of their prediction.
    """
    df = read_model_rows(spark, data_dir)
    model = train_model(df, FINISH_POSITION_DESIGN, SPLIT_BY_RESULT, settings)
    scored = predict_labelled(
        df.filter(SPLIT_BY_RESULT.is_test()), model, FINISH_POSITION_DESIGN.label
    )
    return scored.groupBy(floor("prediction").alias("predicted_position")).agg(
        *metric_columns(FINISH_POSITION_DESIGN.label, ["n_rows"]),
        avg("prediction").alias("mean_prediction"),
        avg(FINISH_POSITION_DESIGN.label).alias("mean_position"),
        *metric_columns(FINISH_POSITION_DESIGN.label, ["rmse"]),
    )


def feature_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's R-squared against the other features and its variance inflation factor (VIF).

    Pairwise correlations miss multicollinearity involving several features. Both metrics are null for a
    constant feature, and ``variance_inflation`` is also null for a perfectly collinear one.
    """
    train_moments, _ = train_test_moments(
        read_model_rows(spark, data_dir), FINISH_POSITION_DESIGN, SPLIT_BY_RESULT
    )
    schema = "feature string, r2_from_others double, variance_inflation double"
    return inline_table(spark, variance_inflation(train_moments), schema)


def feature_drift_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label and feature drift by season, which indicates when an older model becomes stale.

    ``shift`` is the season mean minus the overall mean, in overall standard deviations, rounded to four decimals.
    """
    df = read_season_rows(spark, data_dir).withColumnRenamed("season", "part")
    season_moments = materialize(compute_moments_by_part(df, FINISH_POSITION_DESIGN))
    overall_moments = pooled(season_moments, FINISH_POSITION_DESIGN)

    def build_drift_struct(index: int, name: str) -> Column:
        mean = col("mean")[index]
        variance = col("cov")[index * (len(FINISH_POSITION_DESIGN.columns) + 1)]
        shift = F.round(
            try_divide(
                mean - float(overall_moments.mean[index]),
                lit(float(overall_moments.std[index])),
            ),
            4,
        )
        stddev = sqrt(greatest(variance, lit(0.0))).alias("stddev")
        return struct(
            lit(name).alias("column_name"),
            "n_rows",
            mean.alias("mean"),
            stddev,
            shift.alias("shift"),
        )

    drift_structs = array(
        *(
            build_drift_struct(index, name)
            for index, name in enumerate(FINISH_POSITION_DESIGN.columns)
        )
    )
    return season_moments.select(
        col("part").cast("int").alias("season"), inline(drift_structs)
    )


def influential_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each training row's influence on the least-squares fit using leverage and Cook's distance."""
    train_df = read_model_rows(spark, data_dir).filter(SPLIT_BY_RESULT.is_train())
    influence_df = with_influence(
        filter_complete_rows(train_df, FINISH_POSITION_DESIGN.columns),
        summarize_moments(train_df, FINISH_POSITION_DESIGN).pooled(),
    )
    return influence_df.select(
        "result_id", "residual", "leverage", "cooks_distance", "is_influential"
    )


def double_entry_leakage(
    spark: SparkSession, data_dir: str, *, split: Split = SPLIT_BY_RESULT
) -> DataFrame:
    """Find cleaned results duplicated under multiple IDs; ``leaks`` flags those in both the train and test sets."""
    cleaned = read_cleaned(spark, data_dir)
    entry_counts = cleaned.groupBy(
        [name for name in cleaned.columns if name != "result_id"]
    ).agg(
        F.min("result_id").alias("first_result_id"),
        count("*").alias("n_entries"),
        count_if(split.is_test()).alias("n_test"),
    )
    has_leakage = col("n_test").between(1, col("n_entries") - 1).alias("leaks")
    duplicates = entry_counts.filter(col("n_entries") > 1)
    return duplicates.select(
        "first_result_id", "race_id", "driver_id", "n_entries", "n_test", has_leakage
    )
