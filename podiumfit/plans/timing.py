"""Jobs that parse dates, timestamps and lap times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from podiumfit.errors import ConfigurationError
from podiumfit.functions import dates
from podiumfit.functions.durations import (
    clock_seconds,
    format_minutes_seconds,
    lap_millis,
)
from podiumfit.racing.ages import with_race_day_ages
from podiumfit.sources.tables import read_table


def parse_race_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each race's date and start time into a date, a local timestamp and that timestamp as epoch seconds."""
    races = read_table(spark, data_dir, "races", ["race_id", "race_date", "start_time"])
    race_starts = races.select(
        "race_id",
        dates.parse_strict_date(col("race_date")).alias("race_day"),
        dates.parse_local_timestamp(col("race_date"), col("start_time")).alias(
            "start_local"
        ),
    )
    return race_starts.withColumn(
        "epoch_seconds", dates.epoch_seconds(col("start_local"))
    )


def zoned_race_epochs(
    spark: SparkSession, data_dir: str, *, zone: str = "America/Los_Angeles"
) -> DataFrame:
    """Return epoch seconds for the start of race day in ``zone`` and for the race start in its own time zone."""
    if zone not in dates.zone_names():
        raise ConfigurationError(f"'{zone}' is not an IANA time zone name.")
    races = read_table(
        spark, data_dir, "races", ["race_id", "race_date", "start_time", "time_zone"]
    )
    local_timestamps = races.withColumns(
        {
            "midnight": dates.parse_strict_date(col("race_date")).cast("timestamp_ntz"),
            "start": dates.parse_local_timestamp(col("race_date"), col("start_time")),
        }
    )
    return local_timestamps.select(
        "race_id",
        dates.local_to_epoch_seconds(col("midnight"), lit(zone)).alias(
            "midnight_epoch"
        ),
        dates.local_to_epoch_seconds(
            col("start"), dates.valid_timezone_or_null("time_zone")
        ).alias("start_epoch"),
    )


def fastest_lap_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each result's fastest lap time into whole seconds and format those as ``mm:ss.SSSSSS``."""
    results = read_table(
        spark, data_dir, "race_results", ["result_id", "fastest_lap_time"]
    )
    fastest_laps = results.select(
        "result_id", clock_seconds(col("fastest_lap_time")).alias("lap_seconds")
    )
    return fastest_laps.withColumn(
        "clock_text", format_minutes_seconds(col("lap_seconds"))
    )


def lap_duration_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the duration in milliseconds to each lap record, or null if the lap time cannot be parsed."""
    laps = read_table(
        spark, data_dir, "lap_times", ["race_id", "driver_id", "lap", "lap_time"]
    )
    return laps.withColumn("lap_millis", lap_millis(col("lap_time")))


def driver_age_at_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the driver's age on race day for each result, in days and in completed years."""
    id_columns = ["result_id", "driver_id", "race_id"]
    results = read_table(spark, data_dir, "race_results", id_columns)
    results_with_ages = with_race_day_ages(
        results,
        read_table(spark, data_dir, "drivers"),
        read_table(spark, data_dir, "races"),
    )
    return results_with_ages.select(*id_columns, "age_days", "age_years")
