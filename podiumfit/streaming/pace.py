"""Pace features computed incrementally from a stream of lap records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from podiumfit.functions.durations import is_lap_time, lap_millis
from podiumfit.functions.names import column
from podiumfit.operators.joins import join_dimension
from podiumfit.racing.pace import CAR_KEY_COLUMNS
from podiumfit.sources.datasets import Dataset
from podiumfit.streaming.distinct import aggregate_distinct


def track_pace(laps: DataFrame, drivers: DataFrame, target: Dataset) -> DataFrame:
    """Maintain the lap count and the best and mean lap time for each known driver's car, ignoring duplicate laps.

    Drivers are joined after aggregation, since a batch has far fewer cars than laps.
    """

    def aggregate_pace(new_laps: DataFrame) -> DataFrame:
        lap_times = new_laps.select(
            *CAR_KEY_COLUMNS, lap_millis(col("lap_time")).alias("millis")
        )
        car_stats = lap_times.groupBy(CAR_KEY_COLUMNS).agg(
            count("*").alias("n_laps"),
            F.min("millis").alias("best_millis"),
            avg("millis").alias("mean_millis"),
        )
        enriched = join_dimension(
            drivers.select("driver_id", "driver_ref"), car_stats, "driver_id"
        )
        return enriched.select(
            *CAR_KEY_COLUMNS, "driver_ref", "n_laps", "best_millis", "mean_millis"
        )

    merge_exprs = [
        F.max("driver_ref").alias("driver_ref"),
        F.sum("n_laps").alias("n_laps"),
        F.min("best_millis").alias("best_millis"),
        expr("sum(rint(mean_millis * n_laps)) / sum(n_laps)").alias("mean_millis"),
    ]
    # Lap time and lap number vary per row. Keeping them adjacent leaves longer repeats, improving shuffle compression.
    columns = [
        *CAR_KEY_COLUMNS,
        "lap_time",
        *map(column, laps.drop(*CAR_KEY_COLUMNS, "lap_time").columns),
    ]
    valid_laps = laps.filter(is_lap_time(col("lap_time"))).select(columns)
    return aggregate_distinct(
        valid_laps,
        "race_id",
        aggregate_pace,
        CAR_KEY_COLUMNS,
        merge_exprs,
        target,
        cluster_by=CAR_KEY_COLUMNS,
    )
