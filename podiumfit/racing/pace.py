"""Features derived from lap times and pit stops. A car is identified by ``(race_id, driver_id)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from podiumfit.functions.durations import is_lap_time, lap_millis, stop_millis
from podiumfit.operators.medians import distinct_row_medians
from podiumfit.operators.skew import (
    partition_by_keys,
    route_by_group_size,
    join_salted_lookups,
)

CAR_KEY_COLUMNS = ["race_id", "driver_id"]


def aggregate_lap_pace(laps: DataFrame) -> DataFrame:
    """Compute ``n_timed_laps``, ``best_lap_millis`` and ``median_lap_millis`` for each car with a timed lap.

    Duplicate rows are counted once.
    """
    timed_laps = laps.filter(is_lap_time(col("lap_time")))
    return distinct_row_medians(
        timed_laps, CAR_KEY_COLUMNS, lap_millis(col("lap_time")), sizes_from=laps
    ).select(
        *CAR_KEY_COLUMNS,
        col("n_values").alias("n_timed_laps"),
        col("least").alias("best_lap_millis"),
        col("median").alias("median_lap_millis"),
    )


def count_pit_stops(stops: DataFrame) -> DataFrame:
    """Count distinct pit stops, timed or not, as ``n_stops`` for each car with at least one stop."""

    def count_distinct_stops(df: DataFrame) -> DataFrame:
        return df.distinct().groupBy(CAR_KEY_COLUMNS).agg(count("*").alias("n_stops"))

    n_rows = stops.count()
    return route_by_group_size(
        stops,
        CAR_KEY_COLUMNS,
        lambda df: count_distinct_stops(
            partition_by_keys(df, CAR_KEY_COLUMNS, size=n_rows)
        ),
        count_distinct_stops,
    )


def with_pace_and_stops(
    results: DataFrame, laps: DataFrame, stops: DataFrame
) -> DataFrame:
    """Left-join :func:`aggregate_lap_pace` and :func:`count_pit_stops` to the results, filling missing counts with 0."""
    joined = join_salted_lookups(
        results,
        CAR_KEY_COLUMNS,
        [aggregate_lap_pace(laps), count_pit_stops(stops)],
        row_id="result_id",
    )
    return joined.fillna(0, ["n_timed_laps", "n_stops"])


def summarize_pit_stops_by_driver(stops: DataFrame) -> DataFrame:
    """Return each driver's stop and race counts, with the minimum, mean and median of the parseable durations."""
    per_car = count_pit_stops(stops)
    counts = per_car.groupBy("driver_id").agg(
        F.sum("n_stops").alias("n_stops"), count("*").alias("n_races")
    )
    durations = distinct_row_medians(stops, ["driver_id"], stop_millis(col("duration")))
    return counts.join(durations, "driver_id", "left").select(
        *counts.columns,
        zeroifnull("n_values").alias("n_timed"),
        col("least").alias("best_millis"),
        col("mean").alias("mean_millis"),
        col("median").alias("median_millis"),
    )


def reconcile_fastest_laps(results: DataFrame, laps: DataFrame) -> DataFrame:
    """Compare each result's reported fastest lap with its best timed lap, returning both times and a ``verdict``.

    Results whose car has no timed laps are excluded.
    """
    timed = col("timed_millis")
    reported = col("reported_millis")
    best_laps = laps.groupBy(CAR_KEY_COLUMNS).agg(
        F.min(lap_millis(col("lap_time"))).alias("timed_millis")
    )
    verdict = (
        when(reported.isNull(), "recoverable")
        .when(reported == timed, "match")
        .otherwise("mismatch")
    )
    return (
        join_salted_lookups(results, CAR_KEY_COLUMNS, [best_laps], row_id="result_id")
        .filter(timed.isNotNull())
        .withColumn("reported_millis", lap_millis(col("fastest_lap_time")))
        .select("result_id", timed, reported, verdict.alias("verdict"))
    )
