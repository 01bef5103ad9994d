"""Consistency checks for tracking tables that were not written atomically."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    lit,
    when,
    zeroifnull,
)

from podiumfit.functions.numbers import is_finite
from podiumfit.tracking.comparison import is_finished, is_top_level


def audit_runs(
    runs: DataFrame, params: DataFrame, metrics: DataFrame, models: DataFrame
) -> DataFrame:
    """Return one row per ``run_id`` and ``problem``. Runs that pass every check are omitted."""
    is_rmse = (col("metric_key") == "rmse") & is_finite(col("metric_value"))
    logged_counts = (
        params.select("run_id")
        .unionByName(
            metrics.select("run_id", is_rmse.alias("is_rmse")), allowMissingColumns=True
        )
        .unionByName(
            models.select("run_id", lit(True).alias("is_model")),
            allowMissingColumns=True,
        )
        .groupBy("run_id")
        .agg(
            count_if("is_rmse").alias("n_rmse"), count_if("is_model").alias("n_models")
        )
    )
    checks = {
        "unregistered": col("registered").isNull(),
        "ends_before_start": col("ended_at") < col("started_at"),
        "missing_end": col("ended_at").isNull() & (col("run_status") != "RUNNING"),
        "missing_rmse": is_finished() & (zeroifnull("n_rmse") == 0),
        "missing_model": is_finished() & is_top_level() & (zeroifnull("n_models") == 0),
    }
    failed_checks = array_compact(
        array(*(when(check, problem) for problem, check in checks.items()))
    )
    run_problems = (
        runs.withColumn("registered", lit(True))
        .join(logged_counts, "run_id", "full")
        .select("run_id", explode(failed_checks).alias("problem"))
    )
    parents = runs.select(col("run_id").alias("parent_run_id"))
    orphans = runs.filter(~is_top_level()).join(parents, "parent_run_id", "left_anti")
    return run_problems.union(orphans.select("run_id", lit("missing_parent")))
