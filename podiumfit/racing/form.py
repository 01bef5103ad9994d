"""Recent form features: a driver's or team's rolling mean finishing position before each race."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_date

from podiumfit.functions.dates import parse_strict_date
from podiumfit.operators.cleaning import to_integers
from podiumfit.operators.skew import join_salted_lookups

FORM_WINDOW_DAYS = 365


def get_dated_results(results: DataFrame, races: DataFrame) -> DataFrame:
    """Cast result columns to integers and add ``season`` and ``day`` (days since the Unix epoch).

    Rows without a parseable position or race date are dropped.
    """
    race_dates = races.select(
        "race_id", "season", unix_date(parse_strict_date(col("race_date"))).alias("day")
    )
    dated_results = join_salted_lookups(
        to_integers(results), ["race_id"], [race_dates], row_id="result_id"
    )
    return dated_results.dropna(subset=["position_order", "day"])


def compute_recent_form(
    history: DataFrame,
    key: str,
    output_column: str,
    window_days: int = FORM_WINDOW_DAYS,
) -> DataFrame:
    """Compute the mean finishing position over the preceding ``window_days`` for each ``key`` and race day.

    The window excludes the race day itself, and the mean is null if the window is empty. Results are
    pre-aggregated by day, so the window holds at most one row per day regardless of a key's result count.
    """
    daily_totals = history.groupBy(key, "day").agg(
        F.sum("position_order").alias("total"), count("*").alias("n")
    )
    lookback_window = (
        Window.partitionBy(key).orderBy("day").rangeBetween(-window_days, -1)
    )
    return daily_totals.select(
        key,
        "day",
        (F.sum("total").over(lookback_window) / F.sum("n").over(lookback_window)).alias(
            output_column
        ),
    )


def with_recent_form(
    results: DataFrame,
    history: DataFrame,
    keys_by_column: Mapping[str, str],
    window_days: int = FORM_WINDOW_DAYS,
) -> DataFrame:
    """Add :func:`compute_recent_form` columns to ``results``, whose rows must come from ``history``.

    ``keys_by_column`` maps each output column name to its grouping key.
    """
    for output_column, key in keys_by_column.items():
        lookup = compute_recent_form(history, key, output_column, window_days)
        results = join_salted_lookups(
            results, [key, "day"], [lookup], row_id="result_id", sizes_from=history
        )
    return results
