"""Streaming jobs over file sources. Each resumes from its checkpoint when rerun with the same ``output``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from podiumfit.racing.results import (
    RESULTS_COLUMN_MAPPING,
    FINISH_POSITION_DESIGN,
    clean_results,
    has_fastest_lap,
    parse_integer_columns,
)
from podiumfit.regression.model import ELASTIC_NET, Settings
from podiumfit.sources.datasets import Dataset
from podiumfit.sources.inline import inline_table
from podiumfit.sources.tables import read_table
from podiumfit.streaming.cleaning import clean_deliveries
from podiumfit.streaming.pace import track_pace
from podiumfit.streaming.refit import IncrementalFit
from podiumfit.streaming.scoring import SCORED, monitor_errors, score_stream
from podiumfit.streaming.sinks import upsert_stream
from podiumfit.streaming.sources import (
    FILES_PER_BATCH,
    read_line_stream,
    read_table_stream,
)
from podiumfit.tracking.comparison import summarize_metrics
from podiumfit.tracking.saved_models import get_latest_model
from podiumfit.tracking.store import MODELS, read_history


def stream_clean_results(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Clean and deduplicate incoming results and append them to the modelling table.

    Streams from the ``csv_path`` directory if given, otherwise from the ``result_csv_lines`` table.
    """
    if csv_path:
        lines = read_line_stream(spark, csv_path)
    else:
        # Lines from one CSV file may span Parquet files, so each micro-batch reads all available files.
        lines = read_table_stream(
            spark, data_dir, "result_csv_lines", files_per_batch=None
        )
    return clean_deliveries(
        lines,
        RESULTS_COLUMN_MAPPING,
        clean_results,
        "result_id",
        Dataset(spark, output),
    )


def stream_score_results(
    spark: SparkSession,
    data_dir: str,
    *,
    runs_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    output: str | None = None,
) -> DataFrame:
    """Score incoming results with the latest valid saved model.

    If there is no valid model, returns an empty DataFrame and leaves the input unprocessed for a later run.
    """
    saved_model = get_latest_model(
        *read_history(spark, runs_dir or data_dir, MODELS),
        FINISH_POSITION_DESIGN.features,
    )
    if saved_model is None:
        return inline_table(
            spark, [], "result_id bigint, model_id bigint, prediction double"
        )
    results = parse_integer_columns(
        read_table_stream(spark, data_dir, "race_results", files_per_batch),
        FINISH_POSITION_DESIGN.features,
    )
    predictions = score_stream(
        results, saved_model, "result_id", has_fastest_lap(), Dataset(spark, output)
    )
    return predictions.filter(col("outcome") == SCORED).drop("outcome")


def stream_refit_model(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = ELASTIC_NET,
    files_per_batch: int = FILES_PER_BATCH,
    output: str | None = None,
) -> DataFrame:
    """Incrementally refit a model on all results as inserts, updates and deletes arrive."""
    columns = ["result_id", *FINISH_POSITION_DESIGN.columns]
    incremental_fit = IncrementalFit(
        base=read_table(
            spark, data_dir, "race_results", [*columns, "fastest_lap_time"]
        ),
        key="result_id",
        version=["issued_at", "update_id"],
        deleted="withdrawn",
        prepare=partial(clean_results, columns=columns),
        design=FINISH_POSITION_DESIGN,
        settings=settings,
        target=Dataset(spark, output),
    )
    return incremental_fit.follow(
        read_table_stream(spark, data_dir, "result_updates", files_per_batch)
    )


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    runs_dir: str | None = None,
    model_id: int | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    output: str | None = None,
) -> DataFrame:
    """Track the latest valid saved model's monthly prediction error on the feed of new and updated results.

    Each output is tied to one model. Once a newer one is saved, pass the old ``model_id`` or choose a new output.
    """
    (models,) = read_history(spark, runs_dir or data_dir, MODELS)
    saved_model = get_latest_model(
        models if model_id is None else models.filter(col("model_id") == model_id),
        FINISH_POSITION_DESIGN.features,
    )
    if saved_model is None:
        return inline_table(
            spark, [], "month_start date, n_rows bigint, rmse double, mae double"
        )
    updates = read_table_stream(
        spark, data_dir, "result_updates", files_per_batch
    ).filter(~col("withdrawn"))
    cleaned_updates = clean_results(
        updates, FINISH_POSITION_DESIGN.columns, carry=["update_id", "issued_at"]
    )
    return monitor_errors(
        cleaned_updates,
        saved_model,
        FINISH_POSITION_DESIGN.label,
        "update_id",
        "issued_at",
        Dataset(spark, output),
    )


def stream_latest_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    output: str | None = None,
) -> DataFrame:
    """Upsert the latest, minimum and maximum value per run and metric as metrics are logged."""
    summaries = summarize_metrics(
        read_table_stream(spark, data_dir, "run_metrics", files_per_batch)
    )
    return upsert_stream(summaries, ["run_id", "metric_key"], Dataset(spark, output))


def stream_lap_pace(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    output: str | None = None,
) -> DataFrame:
    """Update the lap count and the best and mean lap time per race and driver as laps arrive."""
    drivers = read_table(spark, data_dir, "drivers", ["driver_id", "driver_ref"])
    return track_pace(
        read_table_stream(spark, data_dir, "lap_times", files_per_batch),
        drivers,
        Dataset(spark, output),
    )
