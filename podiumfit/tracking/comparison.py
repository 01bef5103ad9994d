"""Comparison of runs and hyperparameter searches.

A run's metric is the latest finite value logged under that exact key; timestamp ties resolve to the largest value.
Parameters and metrics are aggregated to one row per run before any join, so runs that log heavily cause no skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    trim,
    when,
)

from podiumfit.functions.dates import elapsed_seconds
from podiumfit.functions.numbers import is_finite, parse_unsigned_decimal
from podiumfit.operators.ranking import top_per_group
from podiumfit.operators.skew import join_salted_lookups
from podiumfit.regression.metrics import loss_sign
from podiumfit.tracking.runs import FINISHED, utc_now

_SETTING_DIGITS = _SETTING_PLACES = 6


def is_finished() -> Column:
    return col("run_status") == FINISHED


def is_top_level() -> Column:
    return col("parent_run_id").isNull()


def filter_finite_metrics(metrics: DataFrame) -> DataFrame:
    return metrics.filter(is_finite(col("metric_value")))


def summarize_metrics(metrics: DataFrame) -> DataFrame:
    """Return the latest finite value, its timestamp, and the min and max per run and key. Supports streaming input."""
    return (
        filter_finite_metrics(metrics)
        .groupBy("run_id", "metric_key")
        .agg(
            F.max(struct("logged_at", "metric_value")).alias("latest"),
            F.min("metric_value").alias("min_value"),
            F.max("metric_value").alias("max_value"),
        )
        .select(
            "run_id",
            "metric_key",
            "latest.metric_value",
            "latest.logged_at",
            "min_value",
            "max_value",
        )
    )


def pivot_metrics(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot the given metrics into columns, with one row per run that has any of them."""
    key = col("metric_key")
    timestamped_value = struct("logged_at", "metric_value")
    latest_values = [
        F.max(when(key == name, timestamped_value))["metric_value"].alias(name)
        for name in keys
    ]
    return (
        filter_finite_metrics(metrics)
        .filter(key.isin(*keys))
        .groupBy("run_id")
        .agg(*latest_values)
    )


def pivot_params(params: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Pivot the given parameters to one row per run that has any of them. ``columns`` maps keys to column names."""
    key = col("param_key")
    values = [
        F.max(when(key == name, col("param_value"))).alias(alias)
        for name, alias in columns.items()
    ]
    return params.filter(key.isin(*columns)).groupBy("run_id").agg(*values)


def build_run_comparison(
    runs: DataFrame,
    params: DataFrame,
    metrics: DataFrame,
    param_columns: Mapping[str, str],
    metric_keys: Sequence[str],
) -> DataFrame:
    """Return every run with the selected raw parameter values and metrics. Missing values are null."""
    return runs.join(pivot_params(params, param_columns), "run_id", "left").join(
        pivot_metrics(metrics, metric_keys), "run_id", "left"
    )


def compute_run_durations(runs: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Compute each run's ``elapsed_seconds``. Open runs (``is_open``) are measured to ``as_of`` (UTC, default now)."""
    as_of = as_of or utc_now()
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(timezone.utc).replace(tzinfo=None)
    end = coalesce("ended_at", lit(as_of.isoformat()).cast("timestamp_ntz"))
    elapsed = elapsed_seconds(col("started_at"), end)
    return runs.select(
        "run_id",
        col("ended_at").isNull().alias("is_open"),
        elapsed.alias("elapsed_seconds"),
    )


def get_eligible_runs(
    runs: DataFrame, metrics: DataFrame, metric: str = "rmse"
) -> DataFrame:
    """Return the finished top-level runs that have the metric, along with its value."""
    return runs.filter(is_finished() & is_top_level()).join(
        pivot_metrics(metrics, [metric]), "run_id"
    )


def get_best_runs(
    runs: DataFrame, metrics: DataFrame, n: int, metric: str = "rmse"
) -> DataFrame:
    """Return the top ``n`` eligible runs per experiment by lowest error or highest R-squared, ranked in ``place``.

    The metric name may have a prefix, as in ``test_r2``.
    """
    loss = loss_sign(metric.rpartition("_")[2]) * col(metric)
    eligible_runs = get_eligible_runs(runs, metrics, metric).withColumn("_loss", loss)
    return top_per_group(eligible_runs, ["experiment_id"], ["_loss", "run_id"], n).drop(
        "_loss"
    )


def _get_trials(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return child runs with their ``search_run_id``. ``rmse`` is null unless the run finished and logged one."""
    child_runs = runs.filter(~is_top_level()).join(
        pivot_metrics(metrics, ["rmse"]), "run_id", "left"
    )
    rmse = when(is_finished(), col("rmse"))
    return child_runs.select(
        "run_id", col("parent_run_id").alias("search_run_id"), rmse.alias("rmse")
    )


def summarize_searches(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """For each run with trials, return the trial counts, best trial, second-best RMSE and the run's own test RMSE."""
    trials = _get_trials(runs, metrics)
    trial_counts = trials.groupBy("search_run_id").agg(
        count("*").alias("n_trials"), count("rmse").alias("n_scored")
    )

    def value_at_rank(rank: int, column_name: str) -> Column:
        return F.max(when(col("place") == rank, col(column_name)))

    top_trials = top_per_group(
        trials.dropna(subset="rmse"), ["search_run_id"], ["rmse", "run_id"], 2
    )
    top_results = top_trials.groupBy("search_run_id").agg(
        value_at_rank(1, "run_id").alias("best_run_id"),
        value_at_rank(1, "rmse").alias("best_rmse"),
        value_at_rank(2, "rmse").alias("second_rmse"),
    )
    test_metrics = runs.select("run_id").join(
        pivot_metrics(metrics, ["test_rmse"]), "run_id", "left"
    )
    searches = test_metrics.withColumnRenamed("run_id", "search_run_id")
    return trial_counts.join(top_results, "search_run_id", "left").join(
        searches, "search_run_id"
    )


def summarize_hyperparameter_effects(
    runs: DataFrame, params: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Return the trial count, search wins and mean RMSE above the search's best for each hyperparameter value.

    Values are compared numerically, so ``1``, ``1.0`` and ``1e0`` are the same setting; true is 1 and false is 0.
    """
    trials = _get_trials(runs.filter(is_finished()), metrics).dropna(subset="rmse")
    best_rmse = trials.groupBy("search_run_id").agg(F.min("rmse").alias("lowest"))
    child_runs = runs.filter(~is_top_level()).select(
        col("parent_run_id").alias("search_run_id")
    )
    keys = ["regParam", "elasticNetParam", "fitIntercept"]
    trials_with_params = trials.join(
        pivot_params(params, dict(zip(keys, keys))), "run_id"
    )
    raw_value = trim("param_value")
    excess = col("rmse") - col("lowest")
    encoded_bool = when(raw_value.rlike(r"(?i)\Atrue\z"), "1").when(
        raw_value.rlike(r"(?i)\Afalse\z"), "0"
    )
    numeric_text = when(col("param_key") == "fitIntercept", encoded_bool).otherwise(
        raw_value
    )
    stats_by_raw_value = (
        join_salted_lookups(
            trials_with_params,
            ["search_run_id"],
            [best_rmse],
            row_id="run_id",
            sizes_from=child_runs,
        )
        .unpivot(["rmse", "lowest"], keys, "param_key", "param_value")
        .groupBy("param_key", "param_value")
        .agg(
            count("*").alias("n_trials"),
            count_if(excess == 0).alias("n_wins"),
            F.sum(excess).alias("excess"),
        )
    )
    setting = parse_unsigned_decimal(numeric_text, _SETTING_DIGITS, _SETTING_PLACES)
    return (
        stats_by_raw_value.groupBy("param_key", setting.alias("setting"))
        .agg(
            F.sum("n_trials").alias("n_trials"),
            F.sum("n_wins").alias("n_wins"),
            (F.sum("excess") / F.sum("n_trials")).alias("mean_excess"),
        )
        .dropna(subset="setting")
    )
