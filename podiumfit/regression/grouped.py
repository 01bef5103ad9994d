"""Fit one model per group, for any number of groups of any size."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, lit, struct, when
from pyspark.sql.types import DoubleType, StructField, StructType

from podiumfit.functions.names import column
from podiumfit.operators.cleaning import filter_complete_rows
from podiumfit.operators.splitting import Split
from podiumfit.regression.model import Settings
from podiumfit.regression.moments import Design
from podiumfit.regression.solver import (
    as_matrix,
    compute_mean_and_covariance,
    mean_squared_error,
    solve,
)
from podiumfit.regression.sums import SUM_COLUMNS, compute_group_sums
from podiumfit.sources.workspace import materialize


def fit_per_group(
    df: DataFrame,
    design: Design,
    key: str,
    settings: Settings,
    split: Split,
    min_train_rows: int = 1,
) -> DataFrame:
    """Fit each group with at least ``min_train_rows`` training rows, and evaluate it on that group's test rows.

    Rows are pre-aggregated to moments before the shuffle, so large groups do not cause skew. Executors
    then solve thousands of groups per Arrow batch. Output columns: ``key``, ``n_train``,
    ``n_test``, ``intercept``, ``w_<feature>`` for each feature, and ``test_rmse`` (null without test rows).
    """
    complete_rows = filter_complete_rows(df, design.columns).withColumns(
        {"_key": column(key), "_is_train": split.is_train()}
    )
    is_train = col("_is_train")
    moments = struct(*SUM_COLUMNS)

    def materialize_eligible_groups(sums: DataFrame) -> DataFrame:
        """Drop small groups before materializing, so they cannot trigger a second pass over the rows."""
        n_train = F.max(when(is_train, col("n_rows"))).over(Window.partitionBy("_key"))
        return materialize(
            sums.withColumn("_fits", n_train >= min_train_rows)
            .filter("_fits")
            .drop("_fits")
        )

    groups = (
        compute_group_sums(
            complete_rows,
            design.columns,
            ["_key", "_is_train"],
            materialize_eligible_groups,
        )
        .groupBy("_key")
        .agg(
            first(when(is_train, moments), ignorenulls=True).alias("train"),
            first(when(~is_train, moments), ignorenulls=True).alias("test"),
        )
        .select(
            col("_key").alias(key),
            col("train.n_rows").alias("n_train"),
            coalesce("test.n_rows", lit(0)).alias("n_test"),
            "train",
            coalesce("test", "train").alias("test"),
        )
    )
    passthrough_columns = [key, "n_train", "n_test"]
    model_columns = [
        "intercept",
        *(f"w_{name}" for name in design.features),
        "test_rmse",
    ]
    solver_args = astuple(settings)

    def unpack_moments(sums: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
        count, *arrays = sums.flatten()
        return compute_mean_and_covariance(count.to_numpy(), *map(as_matrix, arrays))

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            intercepts, weights = solve(*unpack_moments(batch["train"]), *solver_args)
            rmse = np.sqrt(
                mean_squared_error(*unpack_moments(batch["test"]), intercepts, weights)
            )
            test_rmse = pa.array(rmse, mask=batch["n_test"].to_numpy() == 0)
            yield pa.record_batch(
                [
                    *batch.select(passthrough_columns).columns,
                    intercepts,
                    *weights.T,
                    test_rmse,
                ],
                passthrough_columns + model_columns,
            )

    fields = [
        *groups.select(passthrough_columns).schema,
        *(StructField(name, DoubleType()) for name in model_columns),
    ]
    return groups.mapInArrow(fit_batches, StructType(fields))
