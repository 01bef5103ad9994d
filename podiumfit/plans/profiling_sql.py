"""DuckDB reference queries for the jobs in :mod:`.profiling`."""

from itertools import combinations

from podiumfit.plans.sql_fragments import (
    CLEANED_RESULTS,
    CLEANED_NUMERIC_COLUMNS,
    ELIGIBLE_RESULTS,
    FEATURES,
    HAS_FASTEST_LAP,
    HAS_FEATURES,
)
from podiumfit.racing.results import CLEANED_COLUMNS

_STATISTICS = {
    "count": "count",
    "mean": "avg",
    "stddev": "stddev_samp",
    "min": "min",
    "max": "max",
}

COLUMN_STATISTICS_SQL = f"WITH cleaned AS {CLEANED_RESULTS} " + " UNION ALL ".join(
    f"SELECT '{statistic}' AS summary, round({agg_function}(COLUMNS(*))::DOUBLE, 4) FROM cleaned"
    for statistic, agg_function in _STATISTICS.items()
)

NULL_COUNTS_SQL = f"WITH cleaned AS {CLEANED_RESULTS} " + " UNION ALL ".join(f"""
    SELECT {position} AS position, '{name}' AS column_name, '{"bigint" if position < 3 else "int"}' AS data_type,
           count(*) AS n_rows, count(*) FILTER ({name} IS NULL) AS n_null
    FROM cleaned
    """ for position, name in enumerate(CLEANED_COLUMNS))

_SHIFTED_ROWS_SQL = (
    f"(SELECT COLUMNS(*) - min(COLUMNS(*)) OVER () FROM {ELIGIBLE_RESULTS})"
)
CORRELATIONS_SQL = f"WITH shifted AS {_SHIFTED_ROWS_SQL} " + " UNION ALL ".join(f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_rows, covar_samp({a}, {b}) AS covariance,
           CASE WHEN max({a}) > 0 AND max({b}) > 0 THEN corr({a}, {b}) END AS correlation
    FROM shifted
    """ for a, b in combinations(("position_order", *FEATURES), 2))

DROPPED_ROWS_SUMMARY_SQL = f"""
WITH judged AS (
    SELECT *, timed AND position_order IS NOT NULL AND {HAS_FEATURES} AS eligible
    FROM (SELECT race_id, driver_id, {CLEANED_NUMERIC_COLUMNS}, coalesce({HAS_FASTEST_LAP}, false) AS timed FROM race_results)
)
SELECT season, count(*) AS n_results, count(*) FILTER (NOT timed) AS n_no_fastest_lap,
       count(*) FILTER (timed AND NOT eligible) AS n_unreadable, count(*) FILTER (eligible) AS n_eligible,
       avg(position_order) FILTER (eligible) AS mean_position_eligible,
       avg(position_order) FILTER (NOT eligible) AS mean_position_lost
FROM judged LEFT JOIN races USING (race_id) GROUP BY season
"""

ORPHAN_KEYS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source_table, '{key}' AS key_column, {key} AS missing_id, count(*) AS n_rows
    FROM {source} WHERE {key} NOT IN (SELECT {key} FROM {dimension}) GROUP BY {key}
    """
    for source in ("race_results", "lap_times", "pit_stops")
    for key, dimension in (("driver_id", "drivers"), ("race_id", "races"))
)
