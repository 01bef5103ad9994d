"""Driver age on race day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from podiumfit.functions.dates import age_days, age_years, parse_strict_date

DAYS_PER_YEAR = 365.25


def with_race_day_ages(
    results: DataFrame, drivers: DataFrame, races: DataFrame
) -> DataFrame:
    """Add ``season``, ``age_days`` and ``age_years`` to each result, with nulls for missing or invalid source data.

    Dates are parsed in the small dimension tables, once per driver and race instead of once per result.
    """
    birth_dates = drivers.select(
        "driver_id", parse_strict_date(col("dob")).alias("born")
    )
    race_dates = races.select(
        "race_id", "season", parse_strict_date(col("race_date")).alias("race_day")
    )
    birth_date = col("born")
    race_date = col("race_day")
    return (
        results.join(birth_dates, "driver_id", "left")
        .join(race_dates, "race_id", "left")
        .withColumns(
            {
                "age_days": age_days(birth_date, race_date),
                "age_years": age_years(birth_date, race_date),
            }
        )
        .drop("born", "race_day")
    )
