"""Jobs that convert raw results into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podiumfit.operators.cleaning import drop_missing, to_integers
from podiumfit.operators.ranking import top_n_rows
from podiumfit.racing.inputs import read_cleaned
from podiumfit.racing.results import (
    FINISH_POSITION_DESIGN,
    WORKING_COLUMNS,
    clean_results,
    count_outcomes,
    has_fastest_lap,
)
from podiumfit.sources.datasets import publish
from podiumfit.sources.tables import read_table


def wrangle_results(
    spark: SparkSession,
    data_dir: str,
    *,
    results_path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish the results that have a fastest lap as the integer-typed input table for all modelling.

    ``results_path`` may point to raw results outside ``data_dir``, as Parquet or as CSV with a header.
    """
    return publish(read_cleaned(spark, data_dir, path=results_path), output)


def cast_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the numeric result columns to integers, truncating decimals and converting invalid strings to null."""
    numeric_columns = [
        name
        for name in WORKING_COLUMNS
        if name not in ("race_id", "driver_id", "result_id")
    ]
    return to_integers(
        read_table(
            spark, data_dir, "race_results", ["result_id", "grid", *numeric_columns]
        )
    )


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the working columns and drop results where any of them is null, empty or marked as missing."""
    return drop_missing(read_table(spark, data_dir, "race_results", WORKING_COLUMNS))


def rename_label_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the cleaned label and feature columns to ``label``, ``feature1``, ``feature2``, etc."""
    feature_names = [
        f"feature{index}"
        for index in range(1, len(FINISH_POSITION_DESIGN.features) + 1)
    ]
    return read_cleaned(
        spark,
        data_dir,
        [FINISH_POSITION_DESIGN.label, *FINISH_POSITION_DESIGN.features],
    ).toDF("label", *feature_names)


def preview_rows(spark: SparkSession, data_dir: str, *, n_rows: int = 20) -> DataFrame:
    """Return the ``n_rows`` cleaned results with the lowest IDs, so the preview is deterministic."""
    filtered = read_table(spark, data_dir, "race_results", WORKING_COLUMNS).filter(
        has_fastest_lap()
    )
    cleaned = clean_results(
        top_n_rows(filtered, ["result_id"], n_rows), carry=["row_no"]
    )
    return cleaned.select("row_no", *cleaned.columns[:-1])


def inline_outcome_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result count and mean laps per outcome (classified, retired, disqualified, ...)."""
    return count_outcomes(
        read_table(spark, data_dir, "race_results", ["position_text", "laps"])
    )
