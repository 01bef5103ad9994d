"""Feature engineering and train/test split jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from podiumfit.functions.dates import age_years, parse_strict_date
from podiumfit.functions.durations import lap_millis
from podiumfit.operators.cleaning import filter_complete_rows, to_integers
from podiumfit.operators.joins import join_dimension
from podiumfit.operators.medians import approximate_quantiles
from podiumfit.operators.splitting import (
    DEFAULT_SEED,
    DEFAULT_WEIGHTS,
    Split,
    assign_subsets,
    split_keyless,
)
from podiumfit.racing import pace
from podiumfit.racing.ages import with_race_day_ages
from podiumfit.racing.inputs import read_cleaned, read_model_rows
from podiumfit.racing.results import SPLIT_BY_RESULT, FINISH_POSITION_DESIGN
from podiumfit.regression.mllib import assemble
from podiumfit.regression.moments import Design
from podiumfit.sources.datasets import publish
from podiumfit.sources.tables import read_table


def join_laps_to_drivers(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = date(2024, 1, 1),
    drivers_path: str | None = None,
    laps_path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Inner join laps to drivers and publish them with each driver's name, nationality and age in years on ``as_of``.

    Either table can be read from a custom path, as Parquet or as CSV with a header.
    """
    driver_columns = [
        "driver_id",
        "driver_ref",
        "code",
        "forename",
        "surname",
        "nationality",
    ]
    drivers_df = read_table(
        spark, data_dir, "drivers", [*driver_columns, "dob"], path=drivers_path
    )
    drivers_with_age_df = drivers_df.select(
        *driver_columns,
        age_years(parse_strict_date(col("dob")), lit(as_of)).alias("age"),
    )
    return publish(
        join_dimension(
            drivers_with_age_df,
            read_table(spark, data_dir, "lap_times", path=laps_path),
            "driver_id",
        ),
        output,
    )


def pit_stop_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pit stops by driver: stop count, race count, and minimum, mean and median duration."""
    return pace.summarize_pit_stops_by_driver(read_table(spark, data_dir, "pit_stops"))


def approx_lap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p10, p50 and p90 lap times per driver. Unlike the mean, these are robust to race stoppage outliers."""
    laps_df = read_table(spark, data_dir, "lap_times", ["driver_id", "lap_time"])
    probabilities = {"p10_millis": 0.1, "p50_millis": 0.5, "p90_millis": 0.9}
    quantiles_df = approximate_quantiles(
        laps_df, ["driver_id"], lap_millis(col("lap_time")), probabilities
    )
    return quantiles_df.withColumnRenamed("n_values", "n_laps")


def fastest_lap_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported fastest laps with the lap records and flag missing values that can be backfilled."""
    results_df = read_table(
        spark,
        data_dir,
        "race_results",
        ["result_id", *pace.CAR_KEY_COLUMNS, "fastest_lap_time"],
    )
    return pace.reconcile_fastest_laps(
        results_df,
        read_table(spark, data_dir, "lap_times", [*pace.CAR_KEY_COLUMNS, "lap_time"]),
    )


def race_feature_table(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish one row per result with its label and its grid, season, age, lap pace and pit stop features."""
    results_df = read_table(
        spark,
        data_dir,
        "race_results",
        ["result_id", *pace.CAR_KEY_COLUMNS, "position_order", "grid"],
    )
    drivers_df, races_df, laps_df, pit_stops_df = (
        read_table(spark, data_dir, table)
        for table in ("drivers", "races", "lap_times", "pit_stops")
    )
    features_df = with_race_day_ages(
        pace.with_pace_and_stops(to_integers(results_df), laps_df, pit_stops_df),
        drivers_df,
        races_df,
    )
    timing_columns = ["n_timed_laps", "best_lap_millis", "median_lap_millis", "n_stops"]
    return publish(
        features_df.select(
            "result_id", "position_order", "grid", "season", "age_days", *timing_columns
        ),
        output,
    )


def assemble_features(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = FINISH_POSITION_DESIGN.features,
    strict: bool = False,
) -> DataFrame:
    """Assemble the features of each labelled result into an ordered array.

    Rows with a missing or invalid feature are skipped, or fail the job if ``strict`` is set.
    """
    input_df = read_model_rows(
        spark, data_dir, Design(FINISH_POSITION_DESIGN.label, tuple(features))
    )
    labelled_df = filter_complete_rows(input_df, [FINISH_POSITION_DESIGN.label])
    return assemble(labelled_df, features, strict=strict).select(
        "result_id", FINISH_POSITION_DESIGN.label, "features"
    )


def split_train_test(
    spark: SparkSession, data_dir: str, *, split: Split = SPLIT_BY_RESULT
) -> DataFrame:
    """Assign each cleaned result to the training or test set. Training rows also get a holdout role and a fold."""
    split_df = assign_subsets(
        read_cleaned(spark, data_dir, ["result_id", split.key]), split
    )
    return split_df.select("result_id", "subset", "holdout_role", "fold")


def random_split_keyless(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Apply a seeded random train/test split to the lap records, which have no unique key."""
    return split_keyless(read_table(spark, data_dir, "lap_times"), weights, seed)
