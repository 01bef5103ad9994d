"""Queries over tables of saved models, whose rows may be corrupt or trained on different features."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    forall,
    inline,
    lit,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from podiumfit.functions.numbers import is_finite
from podiumfit.regression.model import LinearModel
from podiumfit.regression.moments import Moments
from podiumfit.tracking.comparison import get_eligible_runs


class SavedModel(NamedTuple):
    model_id: int
    run_id: str
    model: LinearModel

    def predict(self, df: DataFrame) -> DataFrame:
        """Append ``model_id`` and ``prediction``."""
        return self.model.predict(
            df.withColumn("model_id", lit(self.model_id).cast("bigint"))
        )


def filter_valid_models(models: DataFrame, features: Sequence[str]) -> DataFrame:
    """Keep models that have only finite values and use only ``features``, adding their weights as ``vector``.

    The vector follows the order of ``features``. Missing features get weight 0, and duplicate entries are summed.
    """
    feature_names = array(*map(lit, features))

    def is_valid(entry: Column) -> Column:
        return array_contains(feature_names, entry["feature"]) & is_finite(
            entry["coefficient"]
        )

    def sum_coefficients(feature: Column) -> Column:
        entries = F.filter("weights", lambda entry: entry["feature"] == feature)
        return aggregate(
            entries, lit(0.0), lambda acc, entry: acc + entry["coefficient"]
        )

    valid_models = models.filter(
        is_finite(col("intercept")) & forall("weights", is_valid)
    )
    return valid_models.withColumn("vector", transform(feature_names, sum_coefficients))


def _collect_top_models(
    valid_models: DataFrame, order_by: Column, features: Sequence[str], n: int
) -> list[SavedModel]:
    rows = (
        valid_models.orderBy(order_by, desc("model_id"))
        .select("model_id", "run_id", "vector", "intercept")
        .take(n)
    )
    return [
        SavedModel(
            *row[:2], LinearModel(tuple(features), tuple(row.vector), row.intercept)
        )
        for row in rows
    ]


def get_latest_model(models: DataFrame, features: Sequence[str]) -> SavedModel | None:
    """Return the most recently saved valid model, breaking ties by highest id."""
    return next(
        iter(
            _collect_top_models(
                filter_valid_models(models, features), desc("saved_at"), features, 1
            )
        ),
        None,
    )


def get_best_models(
    models: DataFrame,
    runs: DataFrame,
    metrics: DataFrame,
    features: Sequence[str],
    n: int,
) -> list[SavedModel]:
    """Return the ``n`` valid models whose finished top-level runs have the lowest RMSE, breaking ties by highest id."""
    candidates = filter_valid_models(models, features).join(
        get_eligible_runs(runs, metrics), "run_id"
    )
    return _collect_top_models(candidates, asc("rmse"), features, n)


def evaluate_saved_models(models: DataFrame, moments: Moments) -> DataFrame:
    """Compute ``n_rows``, ``rmse``, ``r2`` and ``mean_prediction`` for every valid model on one dataset.

    A model's error is a quadratic form in the dataset's moments, so the cost is O(models + rows)
    rather than O(models * rows).
    """

    def dot_product_sql(values: Sequence[float]) -> str:
        return (
            "("
            + " + ".join(
                f"vector[{index}] * {value!r}D" for index, value in enumerate(values)
            )
            + ")"
        )

    *feature_means, label_mean = moments.mean.tolist()
    *feature_cov_rows, (*label_covariances, label_variance) = moments.cov.tolist()
    prediction_variance = " + ".join(
        f"vector[{i}] * {dot_product_sql(row[:-1])}"
        for i, row in enumerate(feature_cov_rows)
    )
    error_variance = expr(
        f"greatest({label_variance!r}D - 2 * {dot_product_sql(label_covariances)} + {prediction_variance}, 0)"
    )
    return (
        filter_valid_models(models, moments.design.features)
        .filter(lit(moments.count > 0))
        .withColumn(
            "mean_prediction", expr(f"intercept + {dot_product_sql(feature_means)}")
        )
        .withColumn("mse", error_variance + (col("mean_prediction") - label_mean) ** 2)
        .select(
            "model_id",
            lit(moments.count).cast("bigint").alias("n_rows"),
            sqrt("mse").alias("rmse"),
            (1 - try_divide("mse", lit(label_variance))).alias("r2"),
            "mean_prediction",
        )
    )


def summarize_feature_usage(models: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the model count, zero-coefficient count and mean nonzero coefficient per experiment and feature."""
    entries = col("entries")

    def merge_entries(feature: Column) -> Column:
        feature_entries = F.filter(entries, lambda entry: entry["feature"] == feature)
        total = aggregate(
            feature_entries, lit(0.0), lambda acc, entry: acc + entry["coefficient"]
        )
        return struct(feature.alias("feature"), total.alias("coefficient"))

    valid_entries = F.filter(
        "weights",
        lambda entry: entry["feature"].isNotNull() & is_finite(entry["coefficient"]),
    )
    coefficient = col("coefficient")
    return (
        models.select("run_id", valid_entries.alias("entries"))
        .join(runs.select("run_id", "experiment_id"), "run_id")
        .select(
            "experiment_id",
            inline(transform(array_distinct(entries["feature"]), merge_entries)),
        )
        .groupBy("experiment_id", "feature")
        .agg(
            count("*").alias("n_models"),
            count_if(coefficient == 0).alias("n_zero"),
            avg(when(coefficient != 0, coefficient)).alias("mean_kept"),
        )
    )
