"""Convert predicted positions to per-race rankings and evaluate them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if

from podiumfit.operators.ranking import add_ranks

_RANK_ORDER_COLUMNS = {
    "predicted_rank": ["prediction", "result_id"],
    "actual_rank": ["position_order", "result_id"],
}


def with_race_ranks(
    scored: DataFrame, sizes_from: DataFrame | None = None
) -> DataFrame:
    """Add ``predicted_rank`` and ``actual_rank`` within each race, breaking ties by lowest ``result_id``."""
    return add_ranks(scored, ["race_id"], _RANK_ORDER_COLUMNS, sizes_from=sizes_from)


def evaluate_rankings(ranked: DataFrame, races: DataFrame) -> DataFrame:
    """Return each season's race count, correctly predicted winners and average per-race mean absolute rank error.

    Races with fewer than two results are excluded.
    """
    predicted = col("predicted_rank")
    actual = col("actual_rank")
    per_race = ranked.groupBy("race_id").agg(
        count("*").alias("field_size"),
        bool_or((predicted == 1) & (actual == 1)).alias("winner_hit"),
        avg(F.abs(predicted - actual)).alias("rank_gap"),
    )
    return (
        per_race.filter(col("field_size") >= 2)
        .join(races.select("race_id", "season"), "race_id", "left")
        .groupBy("season")
        .agg(
            count("*").alias("n_races"),
            count_if("winner_hit").alias("n_winners_hit"),
            avg("rank_gap").alias("mean_rank_gap"),
        )
    )
