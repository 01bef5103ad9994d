"""DuckDB reference queries for the jobs in :mod:`.streams`, after all input has been processed."""

from podiumfit.plans.ingestion_sql import ACCEPTED_LINES_SQL
from podiumfit.plans.sql_fragments import (
    CLEANED_RESULTS,
    CLEANED_NUMERIC_COLUMNS,
    HAS_FASTEST_LAP,
    HAS_FEATURES,
    LATEST_MODEL,
    PREDICTION,
    integers,
    parse_millis_sql,
)

CLEANED_DELIVERIES_SQL = f"""
SELECT DISTINCT {integers("race_id", "driver_id", "result_id", data_type="BIGINT")}, {CLEANED_NUMERIC_COLUMNS}
FROM ({ACCEPTED_LINES_SQL}) WHERE {HAS_FASTEST_LAP}
"""

LATEST_MODEL_PREDICTIONS_SQL = f"""
SELECT result_id, model_id, {PREDICTION} AS prediction FROM {CLEANED_RESULTS}, {LATEST_MODEL} WHERE {HAS_FEATURES}
"""

MONTHLY_ERRORS_SQL = f"""
WITH updates AS (
    SELECT issued_at, race_id, driver_id, {CLEANED_NUMERIC_COLUMNS}
    FROM (SELECT DISTINCT * FROM result_updates) WHERE NOT withdrawn AND {HAS_FASTEST_LAP}
), errors AS (
    SELECT issued_at, position_order - {PREDICTION} AS miss FROM updates, {LATEST_MODEL}
)
SELECT date_trunc('month', issued_at)::DATE AS month_start, count(*) AS n_rows, sqrt(avg(miss * miss)) AS rmse,
       avg(abs(miss)) AS mae
FROM errors WHERE miss IS NOT NULL GROUP BY ALL
"""

LATEST_METRICS_SQL = """
SELECT run_id, metric_key, metric_value, logged_at, min(metric_value) OVER series AS min_value,
       max(metric_value) OVER series AS max_value
FROM run_metrics WHERE isfinite(metric_value)
WINDOW series AS (PARTITION BY run_id, metric_key)
QUALIFY row_number() OVER (PARTITION BY run_id, metric_key ORDER BY logged_at DESC, metric_value DESC) = 1
"""

CAR_PACE_SQL = f"""
SELECT race_id, driver_id, driver_ref, count(*) AS n_laps, min(millis) AS best_millis, avg(millis) AS mean_millis
FROM (SELECT DISTINCT *, {parse_millis_sql("lap_time")} AS millis FROM lap_times) JOIN drivers USING (driver_id)
WHERE millis IS NOT NULL GROUP BY ALL
"""
