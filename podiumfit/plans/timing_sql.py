"""DuckDB reference queries for the jobs in :mod:`.timing`."""

from podiumfit.plans.sql_fragments import day, parse_millis_sql, age_in_years_sql

RACE_STARTS_SQL = f"""
SELECT race_id, {day("race_date")} AS race_day,
       CASE WHEN regexp_full_match(start_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN race_day + TRY_CAST(start_time AS TIME) END AS start_local,
       epoch(start_local)::BIGINT AS epoch_seconds
FROM races
"""

FASTEST_LAP_TIMES_SQL = f"""
SELECT result_id, {parse_millis_sql("fastest_lap_time", "([0-5]?[0-9]):([0-5][0-9])")} // 1000 AS lap_seconds,
       printf('%02d:%02d.000000', lap_seconds // 60, lap_seconds % 60) AS clock_text
FROM race_results
"""

LAP_MILLIS_SQL = f"SELECT race_id, driver_id, lap, lap_time, {parse_millis_sql('lap_time')} AS lap_millis FROM lap_times"

RACE_DAY_AGES_SQL = f"""
SELECT result_id, driver_id, race_id, CASE WHEN born <= race_day THEN (race_day - born)::INTEGER END AS age_days,
       {age_in_years_sql("born", "race_day")} AS age_years
FROM race_results
LEFT JOIN (SELECT driver_id, {day("dob")} AS born FROM drivers) USING (driver_id)
LEFT JOIN (SELECT race_id, {day("race_date")} AS race_day FROM races) USING (race_id)
"""
