"""DuckDB SQL equivalents of the jobs in :mod:`.cleaning`."""

from podiumfit.plans.sql_fragments import CLEANED_RESULTS, parse_integer_sql, integers

_TEXT_COLUMNS = (
    "position_order",
    "points",
    "laps",
    "fastest_lap",
    "fastest_lap_time",
    "fastest_lap_speed",
    "status_id",
)
_ALL_PRESENT = " AND ".join(rf"{name} NOT IN ('', '\N')" for name in _TEXT_COLUMNS)

CLEANED_RESULTS_SQL = f"SELECT * FROM {CLEANED_RESULTS}"

INTEGER_FIELDS_SQL = (
    f"SELECT result_id, {integers('grid', *_TEXT_COLUMNS)} FROM race_results"
)

COMPLETE_RESULTS_SQL = f"SELECT race_id, driver_id, result_id, {', '.join(_TEXT_COLUMNS)} FROM race_results WHERE {_ALL_PRESENT}"

LABEL_AND_FEATURES_SQL = f"""
SELECT position_order AS label, laps AS feature1, fastest_lap AS feature2, fastest_lap_speed AS feature3,
       status_id AS feature4, driver_id AS feature5, race_id AS feature6
FROM {CLEANED_RESULTS}
"""

FIRST_RESULTS_SQL = f"""
SELECT row_number() OVER (ORDER BY result_id)::INTEGER AS row_no, * FROM {CLEANED_RESULTS} ORDER BY result_id LIMIT 20
"""

OUTCOME_COUNTS_SQL = f"""
SELECT CASE upper(trim(position_text, ' '))
           WHEN 'R' THEN 'retired' WHEN 'D' THEN 'disqualified' WHEN 'W' THEN 'withdrawn'
           WHEN 'N' THEN 'not classified' WHEN 'E' THEN 'excluded' WHEN 'F' THEN 'failed to qualify'
           ELSE if(regexp_full_match(position_text, ' *[0-9]+ *'), 'classified', 'unknown')
       END AS outcome,
       count(*) AS n_results, avg({parse_integer_sql("laps")}) AS mean_laps
FROM race_results GROUP BY outcome
"""
