"""Source format, cleaning rules and finishing-position model design for race results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    trim,
    try_divide,
    when,
)

from podiumfit.functions.numbers import lenient_integer
from podiumfit.operators.cleaning import (
    is_complete,
    is_present,
    require_columns,
    to_integers,
)
from podiumfit.operators.splitting import Split
from podiumfit.regression.moments import Design
from podiumfit.sources.inline import inline_table

# Maps the header fields of a source results file to column names.
RESULTS_COLUMN_MAPPING = {
    "resultId": "result_id",
    "raceId": "race_id",
    "driverId": "driver_id",
    "constructorId": "constructor_id",
    "grid": "grid",
    "positionText": "position_text",
    "positionOrder": "position_order",
    "points": "points",
    "laps": "laps",
    "fastestLap": "fastest_lap",
    "fastestLapTime": "fastest_lap_time",
    "fastestLapSpeed": "fastest_lap_speed",
    "statusId": "status_id",
    "remarks": "remarks",
}

# Columns used for profiling and modelling.
WORKING_COLUMNS = (
    "race_id",
    "driver_id",
    "result_id",
    "position_order",
    "points",
    "laps",
    "fastest_lap",
    "fastest_lap_time",
    "fastest_lap_speed",
    "status_id",
)
CLEANED_COLUMNS = tuple(name for name in WORKING_COLUMNS if name != "fastest_lap_time")

# The default model's label and features. IDs are treated as numeric features.
FINISH_POSITION_DESIGN = Design(
    "position_order",
    ("laps", "fastest_lap", "fastest_lap_speed", "status_id", "driver_id", "race_id"),
)

SPLIT_BY_RESULT = Split("result_id")
SPLIT_BY_RACE = Split("race_id")

# The position_text codes for cars without a finishing position, and their outcomes.
OUTCOMES = (
    ("R", "retired"),
    ("D", "disqualified"),
    ("W", "withdrawn"),
    ("N", "not classified"),
    ("E", "excluded"),
    ("F", "failed to qualify"),
)

_BIGINT_ID_COLUMNS = ("result_id", "race_id", "driver_id", "constructor_id")


def has_fastest_lap() -> Column:
    """Return whether a result has a fastest lap time, without validating its format."""
    return is_present(col("fastest_lap_time"))


def parse_integer_columns(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ``columns`` of the raw results as integers: 64-bit for entity IDs and 32-bit for the rest."""
    if id_columns := [name for name in columns if name in _BIGINT_ID_COLUMNS]:
        raw = to_integers(raw, id_columns, "bigint")
    return to_integers(raw, columns)


def clean_results(
    raw: DataFrame, columns: Sequence[str] = CLEANED_COLUMNS, carry: Sequence[str] = ()
) -> DataFrame:
    """Filter to results with a fastest lap, parse ``columns`` as integers and pass ``carry`` through unchanged.

    Unparseable values become null; their rows are not dropped.
    """
    require_columns(raw, ["fastest_lap_time", *columns, *carry])
    return parse_integer_columns(
        raw.filter(has_fastest_lap()).select(*columns, *carry), columns
    )


def count_outcomes(raw: DataFrame) -> DataFrame:
    """Count results and average their parseable lap counts for each ``outcome`` derived from ``position_text``."""
    outcome_codes = [
        *OUTCOMES,
        *((letter.lower(), outcome) for letter, outcome in OUTCOMES),
    ]
    lookup = inline_table(
        raw.sparkSession, outcome_codes, "letter string, named_outcome string"
    )
    text = trim("position_text")
    outcome = when(text.rlike(r"\A\d+\z"), "classified").otherwise(
        coalesce("named_outcome", lit("unknown"))
    )
    return (
        raw.join(broadcast(lookup), text == col("letter"), "left")
        .groupBy(outcome.alias("outcome"))
        .agg(
            count("*").alias("n_results"),
            avg(lenient_integer(col("laps"))).alias("mean_laps"),
        )
    )


def summarize_dropped_rows(
    raw: DataFrame, races: DataFrame, design: Design = FINISH_POSITION_DESIGN
) -> DataFrame:
    """Count the rows dropped for ``design`` by season and reason, with the mean label of eligible and dropped rows.

    Results are pre-aggregated by race before the join to ``races``, so only the aggregates are shuffled.
    """
    parsed = parse_integer_columns(raw, design.columns)
    is_eligible = has_fastest_lap() & is_complete(parsed, design.columns)
    dropped_label = when(~is_eligible, col(design.label))
    aggregations = {
        "n_results": count("*"),
        "n_no_fastest_lap": count_if(~has_fastest_lap()),
        "n_unreadable": count_if(has_fastest_lap() & ~is_eligible),
        "n_eligible": count_if(is_eligible),
        "eligible_positions": F.sum(
            when(is_eligible, col(design.label)).cast("double")
        ),
        "lost_positions": F.sum(dropped_label.cast("double")),
        "n_lost_positions": count(dropped_label),
    }
    per_race = parsed.groupBy("race_id").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return (
        per_race.join(races.select("race_id", "season"), "race_id", "left")
        .groupBy("season")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in (
                    "n_results",
                    "n_no_fastest_lap",
                    "n_unreadable",
                    "n_eligible",
                )
            ),
            try_divide(F.sum("eligible_positions"), F.sum("n_eligible")).alias(
                "mean_position_eligible"
            ),
            try_divide(F.sum("lost_positions"), F.sum("n_lost_positions")).alias(
                "mean_position_lost"
            ),
        )
    )
