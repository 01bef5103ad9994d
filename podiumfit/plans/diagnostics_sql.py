"""DuckDB SQL equivalents of the jobs in :mod:`.diagnostics` that do not fit a model."""

from podiumfit.plans.sql_fragments import (
    CLEANED_RESULTS,
    ELIGIBLE_RESULTS,
    FEATURES,
    uniform_hash_sql,
)

SEASON_SHIFTS_SQL = f"""
WITH readings AS (
    UNPIVOT (SELECT season, position_order, {", ".join(FEATURES)} FROM {ELIGIBLE_RESULTS} JOIN races USING (race_id))
    ON COLUMNS(* EXCLUDE season) INTO NAME column_name VALUE reading
), shifted AS (
    SELECT *, reading - min(reading) OVER (PARTITION BY column_name) AS above_least FROM readings
), overall AS (
    SELECT column_name, avg(above_least) AS centre, stddev_pop(above_least) AS spread FROM shifted GROUP BY ALL
)
SELECT season, column_name, count(*) AS n_rows, avg(reading) AS mean, stddev_pop(above_least) AS stddev,
       round((avg(above_least) - centre) / nullif(spread, 0), 4) AS shift
FROM shifted JOIN overall USING (column_name) GROUP BY season, column_name, centre, spread
"""

DUPLICATE_ENTRIES_SQL = f"""
SELECT min(result_id) AS first_result_id, race_id, driver_id, count(*) AS n_entries,
       count(*) FILTER (is_test) AS n_test, count(DISTINCT is_test) = 2 AS leaks
FROM (SELECT *, {uniform_hash_sql("split")} >= 0.9 AS is_test FROM {CLEANED_RESULTS})
GROUP BY race_id, driver_id, position_order, points, laps, fastest_lap, fastest_lap_speed, status_id
HAVING count(*) > 1
"""
