"""Streaming scoring and error monitoring for deployed models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, trunc, when

from podiumfit.operators.cleaning import filter_complete_rows, is_complete
from podiumfit.regression.metrics import evaluate
from podiumfit.sources.datasets import Dataset
from podiumfit.streaming.distinct import aggregate_distinct
from podiumfit.streaming.sinks import run_available_now
from podiumfit.tracking.saved_models import SavedModel

SCORED = "scored"
INELIGIBLE = "ineligible"
UNREADABLE = "unreadable_feature"


def score_stream(
    stream: DataFrame,
    saved_model: SavedModel,
    key: str,
    is_eligible: Column,
    target: Dataset,
) -> DataFrame:
    """Append one row per input row to ``<target>/scores`` and return that table.

    The table is partitioned by ``outcome``. Rows that satisfy ``is_eligible`` and have all features are ``scored``.
    All other keys are written with a null prediction, as ``ineligible`` or ``unreadable_feature``.
    Spark's file sink logs each batch's files, so the output is exactly-once.
    """
    can_score = is_eligible & is_complete(stream, saved_model.model.features)
    scores = saved_model.predict(stream).select(
        key,
        "model_id",
        when(can_score, col("prediction")).alias("prediction"),
        when(can_score, SCORED)
        .when(is_eligible, UNREADABLE)
        .otherwise(INELIGIBLE)
        .alias("outcome"),
    )
    path = f"{target.root}/scores"
    run_available_now(
        scores.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", path),
        target,
    )
    return target.spark.read.schema(scores.schema).parquet(path)


def monitor_errors(
    stream: DataFrame,
    saved_model: SavedModel,
    label: str,
    key: str,
    time_column: str,
    target: Dataset,
) -> DataFrame:
    """Maintain ``n_rows``, ``rmse`` and ``mae`` per calendar month of ``time_column``, ignoring duplicate rows.

    The integer ``key`` identifies rows. There is no watermark, so late data is always counted.
    A target is pinned to one model and rejects any other.
    """
    target.pin("model", str(saved_model.model_id))
    model = saved_model.model

    def evaluate_by_month(new_rows: DataFrame) -> DataFrame:
        with_month = new_rows.withColumn(
            "month_start", trunc(col(time_column).cast("date"), "month")
        )
        return evaluate(
            model.predict(with_month), label, ["month_start"], ["n_rows", "rmse", "mae"]
        )

    merge_exprs = [
        F.sum("n_rows").alias("n_rows"),
        expr("sqrt(sum(rmse * rmse * n_rows) / sum(n_rows))").alias("rmse"),
        expr("sum(mae * n_rows) / sum(n_rows)").alias("mae"),
    ]
    required_columns = [*model.features, label]
    complete_rows = filter_complete_rows(
        stream.select(key, time_column, *required_columns), required_columns
    )
    return aggregate_distinct(
        complete_rows, key, evaluate_by_month, ["month_start"], merge_exprs, target
    )
