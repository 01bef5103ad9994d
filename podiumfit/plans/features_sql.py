"""DuckDB SQL reference queries for the jobs in :mod:`.features`."""

from podiumfit.plans.sql_fragments import (
    CLEANED_RESULTS,
    ELIGIBLE_RESULTS,
    FEATURES,
    day,
    uniform_hash_sql,
    integers,
    parse_millis_sql,
    age_in_years_sql,
)
from podiumfit.plans.timing_sql import RACE_DAY_AGES_SQL

LAPS_WITH_DRIVERS_SQL = f"""
SELECT driver_id, driver_ref, code, forename, surname, nationality, {age_in_years_sql("born", "DATE '2024-01-01'")} AS age,
       race_id, lap, lap_position, lap_time
FROM (SELECT *, {day("dob")} AS born FROM drivers) JOIN lap_times USING (driver_id)
"""

STOPS_PER_DRIVER_SQL = f"""
SELECT driver_id, count(*) AS n_stops, count(DISTINCT race_id) AS n_races, count(millis) AS n_timed,
       min(millis) AS best_millis, avg(millis) AS mean_millis, median(millis::DOUBLE) AS median_millis
FROM (
    SELECT DISTINCT *, coalesce({parse_millis_sql("duration")}, {parse_millis_sql("duration", "()([0-9]{1,2})")}) AS millis FROM pit_stops
)
GROUP BY driver_id
"""

FASTEST_LAP_VERDICTS_SQL = f"""
SELECT result_id, timed_millis, {parse_millis_sql("fastest_lap_time")} AS reported_millis,
       CASE WHEN reported_millis IS NULL THEN 'recoverable' WHEN reported_millis = timed_millis THEN 'match'
            ELSE 'mismatch' END AS verdict
FROM race_results
JOIN (SELECT race_id, driver_id, min({parse_millis_sql("lap_time")}) AS timed_millis FROM lap_times GROUP BY ALL)
USING (race_id, driver_id)
WHERE timed_millis IS NOT NULL
"""

RACE_FEATURES_SQL = f"""
WITH pace AS (
    SELECT race_id, driver_id, count(millis) AS timed, min(millis) AS best, median(millis::DOUBLE) AS middle
    FROM (SELECT DISTINCT *, {parse_millis_sql("lap_time")} AS millis FROM lap_times) GROUP BY ALL
), stops AS (
    SELECT race_id, driver_id, count(*) AS stopped FROM (SELECT DISTINCT * FROM pit_stops) GROUP BY ALL
)
SELECT result_id, {integers("position_order", "grid")}, season, age_days, coalesce(timed, 0) AS n_timed_laps,
       best AS best_lap_millis, middle AS median_lap_millis, coalesce(stopped, 0) AS n_stops
FROM race_results
JOIN (SELECT result_id, age_days FROM ({RACE_DAY_AGES_SQL})) USING (result_id)
LEFT JOIN races USING (race_id) LEFT JOIN pace USING (race_id, driver_id) LEFT JOIN stops USING (race_id, driver_id)
"""

FEATURE_VECTORS_SQL = f"SELECT result_id, position_order, [{', '.join(FEATURES)}]::DOUBLE[] AS features FROM {ELIGIBLE_RESULTS}"

SUBSETS_SQL = f"""
SELECT result_id, if({uniform_hash_sql("split")} < 0.9, 'train', 'test') AS subset,
       CASE WHEN subset = 'train' THEN if({uniform_hash_sql("validation")} < 0.9, 'fit', 'validation') END AS holdout_role,
       CASE WHEN subset = 'train' THEN floor(10 * {uniform_hash_sql("fold")})::INTEGER END AS fold
FROM {CLEANED_RESULTS}
"""
