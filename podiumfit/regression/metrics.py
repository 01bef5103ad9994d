"""Regression metrics for scored rows, computed in a single aggregation even across multiple models."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    from_json,
    lit,
    map_from_entries,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

from podiumfit.errors import ConfigurationError
from podiumfit.functions.names import column
from podiumfit.functions.numbers import sum_columns
from podiumfit.regression.model import LinearModel

METRICS = ("rmse", "mse", "mae", "r2")


def loss_sign(metric: str) -> int:
    """Return the sign that turns a metric into a loss: -1 for ``r2``, otherwise 1. Raise on an unknown metric."""
    if metric not in METRICS:
        raise ConfigurationError(
            f"There is no metric '{metric}'; choose one of {list(METRICS)}."
        )
    return -1 if metric == "r2" else 1


def metric_columns(
    label: str,
    metric_names: Sequence[str] = METRICS,
    prediction_col: str = "prediction",
) -> list[Column]:
    """Build aggregate expressions for the given metrics: any of :data:`METRICS`, ``n_rows`` and ``mean_error``.

    The error is the label minus the prediction. ``r2`` is relative to the population variance of the
    evaluated labels, and is null if they are constant.
    """
    actual = column(label).cast("double")
    error = actual - column(prediction_col)
    mse = avg(error * error)
    aggregates = {
        "n_rows": count("*"),
        "mean_error": avg(error),
        "rmse": sqrt(mse),
        "mse": mse,
        "mae": avg(F.abs(error)),
        "r2": when(F.min(actual) < F.max(actual), 1 - try_divide(mse, var_pop(actual))),
    }
    return [aggregates[name].alias(name) for name in metric_names]


def evaluate(
    scored_df: DataFrame,
    label: str,
    by: Sequence[str] = (),
    metric_names: Sequence[str] = METRICS,
) -> DataFrame:
    """Compute the given metrics for the ``prediction`` column, as one row overall or one per ``by`` group."""
    return scored_df.groupBy(*by).agg(*metric_columns(label, metric_names))


def _get_distinct_features(models: Mapping[int, LinearModel]) -> list[str]:
    return list(
        dict.fromkeys(name for model in models.values() for name in model.features)
    )


def _build_coefficient_map(models: Mapping[int, LinearModel]) -> Column:
    """Map each model key to its intercept and weights, using one JSON literal to keep the plan small for any grid."""
    features = _get_distinct_features(models)
    entries = []
    for key, model in models.items():
        weights = dict(zip(model.features, model.weights))
        entries.append(
            {
                "key": key,
                "value": [
                    model.intercept,
                    *(weights.get(name, 0.0) for name in features),
                ],
            }
        )
    return map_from_entries(
        from_json(
            lit(json.dumps(entries)), "array<struct<key: int, value: array<double>>>"
        )
    )


def predict_from_coefficients(coefficients: Column, features: Sequence[str]) -> Column:
    """Build a prediction expression from a per-row array of the intercept followed by the weights."""
    return sum_columns(
        [
            coefficients[0],
            *(
                column(name) * coefficients[i]
                for i, name in enumerate(features, start=1)
            ),
        ]
    )


def _predict_with_models(
    df: DataFrame, models: Mapping[int, LinearModel], key_col: str
) -> DataFrame:
    """Return one scored row per input row and model, intended to be aggregated in the same task."""
    exploded_df = df.select(
        "*", explode(_build_coefficient_map(models)).alias(key_col, "_model")
    )
    return exploded_df.withColumn(
        "prediction",
        predict_from_coefficients(col("_model"), _get_distinct_features(models)),
    ).drop("_model")


def evaluate_models(
    df: DataFrame, label: str, models: Sequence[LinearModel]
) -> list[dict[str, float | None]]:
    """Compute :data:`METRICS` for each model on the same complete rows, in one scan without shuffling predictions."""
    models_by_index = dict(enumerate(models))
    metrics_df = evaluate(
        _predict_with_models(df, models_by_index, "_number"), label, ["_number"]
    )
    scores = {row["_number"]: row for row in metrics_df.collect()}
    return [
        {name: scores[index][name] if scores else None for name in METRICS}
        for index in models_by_index
    ]


def compute_paired_mse_differences(
    df: DataFrame,
    label: str,
    models: Mapping[int, LinearModel],
    baseline_key: int,
    key_col: str,
) -> DataFrame:
    """Compute each model's MSE minus the baseline's on the same rows, with the standard error of the difference."""
    actual = column(label)
    scored_df = _predict_with_models(
        models[baseline_key].predict(df, "_baseline"), models, key_col
    )
    loss_diff = (actual - col("prediction")) ** 2 - (actual - col("_baseline")) ** 2
    std_error = stddev_samp(loss_diff) / sqrt(count("*"))
    return scored_df.groupBy(key_col).agg(
        avg(loss_diff).alias("mse_gap"), std_error.alias("gap_std_error")
    )
