"""Jobs that profile the data and report rows dropped by cleaning and joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from podiumfit.operators.joins import find_orphan_keys
from podiumfit.operators.profiling import (
    describe_columns,
    profile_schema,
    sketch_columns,
)
from podiumfit.racing.inputs import read_cleaned
from podiumfit.racing.results import FINISH_POSITION_DESIGN, summarize_dropped_rows
from podiumfit.regression.inference import compute_pairwise_statistics
from podiumfit.regression.moments import summarize_moments
from podiumfit.sources.inline import inline_table
from podiumfit.sources.tables import read_table


def describe_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report count, mean, sample standard deviation, minimum and maximum of each cleaned column."""
    return describe_columns(read_cleaned(spark, data_dir))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cleaned columns with their data types and null counts."""
    return profile_schema(read_cleaned(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count and the quartiles of each cleaned column."""
    return sketch_columns(read_cleaned(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise covariance and correlation of the label and features to show signal and collinearity."""
    moments = summarize_moments(
        read_cleaned(spark, data_dir, FINISH_POSITION_DESIGN.columns),
        FINISH_POSITION_DESIGN,
    ).pooled()
    return inline_table(
        spark,
        [
            (column_a, column_b, moments.count, *statistics)
            for column_a, column_b, *statistics in compute_pairwise_statistics(moments)
        ],
        "column_a string, column_b string, n_rows bigint, covariance double, correlation double",
    )


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped results by season and reason, and compare their mean finishing position with eligible results."""
    raw_results = read_table(
        spark,
        data_dir,
        "race_results",
        [*FINISH_POSITION_DESIGN.columns, "fastest_lap_time"],
    )
    return summarize_dropped_rows(
        raw_results, read_table(spark, data_dir, "races", ["race_id", "season"])
    )


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphan driver and race keys in results, laps and pit stops, counting the rows an inner join would drop."""
    dimensions = {"driver_id": "drivers", "race_id": "races"}
    sources = [
        read_table(spark, data_dir, table, list(dimensions)).withColumn(
            "source_table", lit(table)
        )
        for table in ("race_results", "lap_times", "pit_stops")
    ]
    facts = reduce(DataFrame.union, sources)
    audits = [
        find_orphan_keys(
            facts, read_table(spark, data_dir, table, [key]), key, by=["source_table"]
        ).select(
            "source_table",
            lit(key).alias("key_column"),
            col(key).alias("missing_id"),
            "n_rows",
        )
        for key, table in dimensions.items()
    ]
    return reduce(DataFrame.union, audits)
