"""Jobs that apply a fitted model and evaluate its predictions."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, lit

from podiumfit.operators.cleaning import filter_complete_rows
from podiumfit.operators.skew import broadcast_or_salted_join
from podiumfit.racing.inputs import read_model_rows, read_season_rows
from podiumfit.racing.results import (
    SPLIT_BY_RACE,
    SPLIT_BY_RESULT,
    FINISH_POSITION_DESIGN,
)
from podiumfit.racing.standings import with_race_ranks, evaluate_rankings
from podiumfit.regression.metrics import (
    METRICS,
    evaluate,
    metric_columns,
    predict_from_coefficients,
)
from podiumfit.regression.model import (
    ELASTIC_NET,
    LASSO,
    RIDGE,
    Settings,
    fit,
    fit_many,
)
from podiumfit.regression.moment_tables import (
    fit_expanding_window,
    compute_moments_by_part,
)
from podiumfit.regression.moments import summarize_moments
from podiumfit.regression.training import (
    predict_labelled,
    train_model,
    train_test_moments,
)
from podiumfit.sources.datasets import publish
from podiumfit.sources.inline import inline_table
from podiumfit.sources.tables import read_table
from podiumfit.sources.workspace import materialize


def lasso_test_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = LASSO,
    output: str | None = None,
) -> DataFrame:
    """Publish the label and lasso prediction for each test row, along with the overall test RMSE."""
    df = read_model_rows(spark, data_dir)
    train_moments, test_moments = train_test_moments(
        df, FINISH_POSITION_DESIGN, SPLIT_BY_RESULT
    )
    model = fit(train_moments, settings)
    scored = predict_labelled(
        df.filter(SPLIT_BY_RESULT.is_test()), model, FINISH_POSITION_DESIGN.label
    )
    test_rmse = lit(model.rmse(test_moments)).cast("double").alias("test_rmse")
    return publish(
        scored.select(
            "result_id", FINISH_POSITION_DESIGN.label, "prediction", test_rmse
        ),
        output,
    )


def regression_metrics(
    spark: SparkSession, data_dir: str, *, settings: Settings = LASSO
) -> DataFrame:
    """Compute the lasso model's RMSE, MSE, MAE and R-squared on the training and test sets."""
    df = read_model_rows(spark, data_dir)
    scored = predict_labelled(
        df,
        train_model(df, FINISH_POSITION_DESIGN, SPLIT_BY_RESULT, settings),
        FINISH_POSITION_DESIGN.label,
    )
    return evaluate(
        scored.withColumn("subset", SPLIT_BY_RESULT.label()),
        FINISH_POSITION_DESIGN.label,
        ["subset"],
        ["n_rows", *METRICS],
    )


def errors_by_driver(
    spark: SparkSession, data_dir: str, *, settings: Settings = RIDGE
) -> DataFrame:
    """Compare mean actual and predicted finishing positions per driver to find who outperforms their predictions."""
    df = read_model_rows(spark, data_dir)
    scored = predict_labelled(
        df,
        train_model(df, FINISH_POSITION_DESIGN, SPLIT_BY_RESULT, settings),
        FINISH_POSITION_DESIGN.label,
    )
    driver_metrics = scored.groupBy("driver_id").agg(
        count("*").alias("n_rows"),
        count_if(SPLIT_BY_RESULT.is_test()).alias("n_test"),
        avg(FINISH_POSITION_DESIGN.label).alias("mean_position"),
        avg("prediction").alias("mean_prediction"),
        *metric_columns(FINISH_POSITION_DESIGN.label, ["mae", "rmse"]),
    )
    drivers = read_table(spark, data_dir, "drivers", ["driver_id", "driver_ref"])
    return driver_metrics.join(drivers, "driver_id", "left").select(
        *drivers.columns, *driver_metrics.columns[1:]
    )


def predicted_race_ranking(
    spark: SparkSession, data_dir: str, *, settings: Settings = RIDGE
) -> DataFrame:
    """Return the predicted and actual rank of each result within its race."""
    df = read_model_rows(spark, data_dir)
    scored = predict_labelled(
        df,
        train_model(df, FINISH_POSITION_DESIGN, SPLIT_BY_RESULT, settings),
        FINISH_POSITION_DESIGN.label,
    )
    id_columns = ["result_id", "race_id", "driver_id"]
    ranked = with_race_ranks(
        scored.select(*id_columns, FINISH_POSITION_DESIGN.label, "prediction"),
        sizes_from=df,
    )
    return ranked.select(
        *id_columns,
        SPLIT_BY_RESULT.is_test().alias("is_test"),
        "prediction",
        "predicted_rank",
        "actual_rank",
    )


def ranking_quality_by_season(
    spark: SparkSession, data_dir: str, *, settings: Settings = RIDGE
) -> DataFrame:
    """Evaluate ranking quality and winner prediction on held-out races, per season."""
    df = read_model_rows(spark, data_dir)
    model = train_model(df, FINISH_POSITION_DESIGN, SPLIT_BY_RACE, settings)
    scored = predict_labelled(
        df.filter(SPLIT_BY_RACE.is_test()), model, FINISH_POSITION_DESIGN.label
    )
    ranked = with_race_ranks(
        scored.select(
            "result_id", "race_id", FINISH_POSITION_DESIGN.label, "prediction"
        ),
        sizes_from=df,
    )
    return evaluate_rankings(
        ranked, read_table(spark, data_dir, "races", ["race_id", "season"])
    )


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, *, settings: Settings = ELASTIC_NET
) -> DataFrame:
    """Evaluate each season with a model trained only on earlier seasons, simulating production use.

    The first pass computes per-season moments to fit all models; the second scores each row with its season's model.
    """
    df = read_season_rows(spark, data_dir).withColumnRenamed("season", "part")
    models = materialize(
        fit_expanding_window(
            compute_moments_by_part(df, FINISH_POSITION_DESIGN), settings
        )
    )
    complete_df = filter_complete_rows(df, FINISH_POSITION_DESIGN.columns)
    with_models = broadcast_or_salted_join(
        complete_df, models, ["part"], "result_id", "inner", size=models.count()
    )
    prediction = predict_from_coefficients(
        col("model"), FINISH_POSITION_DESIGN.features
    )
    scored = with_models.withColumns(
        {"season": col("part").cast("int"), "prediction": prediction}
    )
    return evaluate(
        scored,
        FINISH_POSITION_DESIGN.label,
        ["season", "n_train", "n_test"],
        ["rmse", "mae", "mean_error"],
    )


def learning_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = ELASTIC_NET,
    n_steps: int = 10,
) -> DataFrame:
    """Compute training and test RMSE for models fitted on cumulative subsets of the training set."""
    test_step = 0
    step = SPLIT_BY_RESULT.label(
        train=SPLIT_BY_RESULT.training_step(n_steps), test=test_step
    )
    step_moments = summarize_moments(
        read_model_rows(spark, data_dir), FINISH_POSITION_DESIGN, step
    )
    steps = range(1, n_steps + 1)
    cumulative_moments = {
        step: moments
        for step, moments in zip(
            steps, accumulate(step_moments[step] for step in steps)
        )
        if moments.count
    }
    models = fit_many([(moments, settings) for moments in cumulative_moments.values()])
    curve = [
        (step, moments.count, model.rmse(moments), model.rmse(step_moments[test_step]))
        for (step, moments), model in zip(cumulative_moments.items(), models)
    ]
    return inline_table(
        spark, curve, "step int, n_train bigint, train_rmse double, test_rmse double"
    )
