"""DuckDB reference queries for the jobs in :mod:`.history`."""

from podiumfit.plans.sql_fragments import (
    CLEANED_RESULTS,
    ELIGIBLE_RESULTS,
    HAS_FEATURES,
    PREDICTION,
    VALID_MODELS,
    latest_metric,
    param,
)

_ELIGIBLE_RUNS = f"""(
    SELECT * FROM tracked_runs JOIN {latest_metric("rmse")} USING (run_id)
    WHERE run_status = 'FINISHED' AND parent_run_id IS NULL
)"""

EXPERIMENT_SIZES_SQL = """
SELECT experiment_id, count(*) AS n_runs, count(parent_run_id) AS n_child_runs,
       coalesce(sum(params), 0)::BIGINT AS n_params, coalesce(sum(metrics), 0)::BIGINT AS n_metrics
FROM tracked_runs
LEFT JOIN (SELECT run_id, count(*) AS params FROM (SELECT DISTINCT * FROM run_params) GROUP BY ALL) USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS metrics FROM (SELECT DISTINCT * FROM run_metrics) GROUP BY ALL) USING (run_id)
GROUP BY experiment_id
"""

RUN_COMPARISON_SQL = f"""
SELECT * EXCLUDE (started_at, ended_at) FROM tracked_runs
LEFT JOIN {param("regParam", "reg_param")} USING (run_id)
LEFT JOIN {param("fitIntercept", "fit_intercept")} USING (run_id)
LEFT JOIN {param("elasticNetParam", "elastic_net_param")} USING (run_id)
{" ".join(f"LEFT JOIN {latest_metric(key)} USING (run_id)" for key in ("rmse", "mse", "mae", "r2", "test_rmse"))}
"""

BEST_RUNS_SQL = f"""
SELECT experiment_id, row_number() OVER (PARTITION BY experiment_id ORDER BY rmse, run_id)::INTEGER AS place,
       run_id, run_name, rmse, reg_param, elastic_net_param
FROM {_ELIGIBLE_RUNS}
LEFT JOIN {param("regParam", "reg_param")} USING (run_id)
LEFT JOIN {param("elasticNetParam", "elastic_net_param")} USING (run_id)
QUALIFY place <= 3
"""

SEARCH_OUTCOMES_SQL = f"""
WITH trials AS (
    SELECT parent_run_id, run_id, if(run_status = 'FINISHED', rmse, NULL) AS score
    FROM tracked_runs LEFT JOIN {latest_metric("rmse")} USING (run_id)
), searches AS (
    SELECT parent_run_id AS run_id, count(*) AS n_trials, count(score) AS n_scored,
           list({{'score': score, 'id': trials.run_id}} ORDER BY score, trials.run_id)
               FILTER (score IS NOT NULL) AS best
    FROM trials GROUP BY parent_run_id
)
SELECT run_id AS search_run_id, n_trials, n_scored, best[1].id AS best_run_id, best[1].score AS best_rmse,
       best[2].score AS second_rmse, test_rmse
FROM searches JOIN tracked_runs USING (run_id) LEFT JOIN {latest_metric("test_rmse")} USING (run_id)
"""

HYPERPARAMETER_EFFECTS_SQL = f"""
WITH trials AS (
    SELECT run_id, rmse - min(rmse) OVER (PARTITION BY parent_run_id) AS excess
    FROM tracked_runs JOIN {latest_metric("rmse")} USING (run_id)
    WHERE run_status = 'FINISHED' AND parent_run_id IS NOT NULL
), settings AS (
    SELECT DISTINCT run_id, param_key, trim(param_value, ' ') AS logged,
           CASE WHEN param_key = 'fitIntercept' THEN CASE lower(logged) WHEN 'true' THEN 1 WHEN 'false' THEN 0 END
                WHEN param_key NOT IN ('regParam', 'elasticNetParam') THEN NULL
                WHEN NOT regexp_full_match(logged, '([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN NULL
                WHEN TRY_CAST(logged AS DOUBLE) < 1e-7 THEN 0
                WHEN TRY_CAST(logged AS DOUBLE) < 1e6 THEN TRY_CAST(logged AS DECIMAL(13, 6))
           END::DECIMAL(13, 6) AS setting
    FROM run_params
)
SELECT param_key, setting, count(*) AS n_trials, count(*) FILTER (excess = 0) AS n_wins, avg(excess) AS mean_excess
FROM trials JOIN settings USING (run_id) WHERE setting IS NOT NULL GROUP BY ALL
"""

RUN_DURATIONS_SQL = """
SELECT run_id, ended_at IS NULL AS is_open,
       (floor(epoch(coalesce(ended_at, TIMESTAMP '2024-02-01'))) - floor(epoch(started_at)))::BIGINT AS elapsed_seconds
FROM tracked_runs
"""

_RUN_AUDIT_CHECKS = {
    "missing_parent": "parent_run_id NOT IN (SELECT run_id FROM tracked_runs)",
    "ends_before_start": "ended_at < started_at",
    "missing_end": "ended_at IS NULL AND run_status <> 'RUNNING'",
    "missing_rmse": f"run_status = 'FINISHED' AND run_id NOT IN (SELECT run_id FROM {latest_metric('rmse')})",
    "missing_model": (
        "run_status = 'FINISHED' AND parent_run_id IS NULL AND run_id NOT IN (SELECT run_id FROM run_models)"
    ),
}
RUN_AUDIT_SQL = """
SELECT run_id, 'unregistered' AS problem FROM (
    SELECT run_id FROM run_params UNION SELECT run_id FROM run_metrics UNION SELECT run_id FROM run_models
    EXCEPT SELECT run_id FROM tracked_runs
)
""" + "".join(
    f" UNION ALL SELECT run_id, '{name}' FROM tracked_runs WHERE {predicate}"
    for name, predicate in _RUN_AUDIT_CHECKS.items()
)

FEATURE_USAGE_SQL = """
SELECT experiment_id, feature, count(*) AS n_models, count(*) FILTER (weight = 0) AS n_zero,
       avg(weight) FILTER (weight <> 0) AS mean_kept
FROM (
    SELECT model_id, run_id, entry.feature AS feature, sum(entry.coefficient) AS weight
    FROM (SELECT model_id, run_id, unnest(weights) AS entry FROM run_models)
    WHERE entry.feature IS NOT NULL AND isfinite(entry.coefficient) GROUP BY ALL
) JOIN tracked_runs USING (run_id)
GROUP BY ALL
"""

BEST_RUN_PREDICTIONS_SQL = f"""
SELECT result_id, model_id, position_order, {PREDICTION} AS prediction
FROM {ELIGIBLE_RESULTS}, (SELECT * FROM {VALID_MODELS} JOIN {_ELIGIBLE_RUNS} USING (run_id) ORDER BY rmse, model_id DESC LIMIT 1)
"""

PORTABLE_MODEL_PREDICTIONS_SQL = f"""
SELECT model_id, run_id, place, result_id, {PREDICTION} AS prediction
FROM {CLEANED_RESULTS}, (
    SELECT *, row_number() OVER (ORDER BY rmse, model_id DESC)::INTEGER AS place
    FROM {VALID_MODELS} JOIN {_ELIGIBLE_RUNS} USING (run_id) QUALIFY place <= 3
)
WHERE {HAS_FEATURES}
"""

SAVED_MODEL_ERRORS_SQL = f"""
SELECT model_id, count(*) AS n_rows, sqrt(avg((position_order - prediction) ** 2)) AS rmse,
       1 - avg((position_order - prediction) ** 2) / nullif(var_pop(position_order), 0) AS r2,
       avg(prediction) AS mean_prediction
FROM (SELECT model_id, position_order, {PREDICTION} AS prediction FROM {ELIGIBLE_RESULTS}, {VALID_MODELS})
GROUP BY model_id
"""
