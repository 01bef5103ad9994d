"""Bulk retraining of recorded runs from their logged hyperparameters.

The data is read once to compute its moments. Executors then fit the attempts in batches. The store receives two
commits: one that marks all attempts as running and one that records their results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    format_string,
    lit,
    lower,
    sha2,
    struct,
    substring,
    trim,
    when,
    zip_with,
)

from podiumfit.errors import EmptyDataError
from podiumfit.functions.numbers import parse_unsigned_double
from podiumfit.regression.moments import Moments
from podiumfit.regression.solver import mean_squared_error, solve
from podiumfit.sources.workspace import materialize
from podiumfit.tracking.comparison import pivot_params, build_run_comparison
from podiumfit.tracking.runs import (
    ERROR_KEY,
    FAILED,
    FINISHED,
    RUNNING,
    Launch,
    utc_now,
)
from podiumfit.tracking.store import METRICS, MODELS, PARAMS, RUNS, RunStore

SOURCE_RUN_KEY = "sourceRunId"

# Default string values for hyperparameters that a run did not log.
_DEFAULT_PARAMS = {"regParam": "1", "fitIntercept": "true", "elasticNetParam": "1"}
_MAX_REG_PARAM = 1_000_000


def _now() -> Column:
    return lit(utc_now().isoformat()).cast("timestamp_ntz")


def _build_attempts(runs: DataFrame, params: DataFrame, launch: Launch) -> DataFrame:
    """For each run that logged a hyperparameter, return its attempt's ``run_id``, parsed values and any ``problem``."""
    logged_params = pivot_params(
        params.fillna({"param_value": ""}), {key: key for key in _DEFAULT_PARAMS}
    )
    raw_params = {
        key: trim(coalesce(key, lit(default)))
        for key, default in _DEFAULT_PARAMS.items()
    }
    reg_param, fit_intercept, elastic_net_param = raw_params.values()
    reg_param = parse_unsigned_double(reg_param)
    elastic_net_param = parse_unsigned_double(elastic_net_param)
    parsed_params = {
        "regParam": when(reg_param < _MAX_REG_PARAM, reg_param),
        "fitIntercept": when(
            fit_intercept.rlike(r"(?i)\A(true|false)\z"), lower(fit_intercept) == "true"
        ),
        "elasticNetParam": when(elastic_net_param <= 1, elastic_net_param),
    }
    error_messages = {
        key: format_string(f"Invalid {key}: '%.100s'", raw_params[key])
        for key in parsed_params
    }
    hash_input = concat(lit(repr((launch.experiment_id, launch.launch_id))), "run_id")
    return logged_params.join(runs, "run_id", "left_semi").select(
        col("run_id").alias(SOURCE_RUN_KEY),
        substring(sha2(hash_input, 256), 1, 32).alias("run_id"),
        *(value.alias(key) for key, value in parsed_params.items()),
        coalesce(
            *(
                when(value.isNull(), error_messages[key])
                for key, value in parsed_params.items()
            )
        ).alias("problem"),
    )


def _fit_attempts(attempts: DataFrame, train: Moments, test: Moments) -> DataFrame:
    """Add ``intercept``, ``coefficients`` and the test ``rmse``, fitting each distinct parameter set once per batch."""
    train_stats = (train.mean, train.cov)
    test_stats = (test.mean, test.cov)

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            param_matrix = np.column_stack(
                [batch[key].cast(pa.float64()) for key in _DEFAULT_PARAMS]
            )
            unique_params, inverse = np.unique(
                param_matrix, axis=0, return_inverse=True
            )
            reg_param, fit_intercept, elastic_net_param = unique_params.T
            mean, cov = (
                np.repeat(moment[None], len(unique_params), axis=0)
                for moment in train_stats
            )
            intercepts, weights = (
                values[inverse]
                for values in solve(
                    mean, cov, reg_param, elastic_net_param, fit_intercept > 0, False
                )
            )
            result_columns = [
                intercepts,
                list(weights),
                np.sqrt(mean_squared_error(*test_stats, intercepts, weights)),
            ]
            yield pa.record_batch(
                [*batch.columns, *result_columns], [*batch.schema.names, *result_types]
            )

    result_types = {
        "intercept": "double",
        "coefficients": "array<double>",
        "rmse": "double",
    }
    schema = attempts.withColumns(
        {name: lit(None).cast(data_type) for name, data_type in result_types.items()}
    ).schema
    return attempts.mapInArrow(fit_batches, schema)


def _unpivot_params(df: DataFrame, keys: list[str]) -> DataFrame:
    string_params = df.select("run_id", *(col(key).cast("string") for key in keys))
    return string_params.unpivot("run_id", keys, "param_key", "param_value").filter(
        "param_value IS NOT NULL"
    )


def _build_result_tables(
    fitted: DataFrame, features: tuple[str, ...]
) -> dict[str, DataFrame]:
    weights = zip_with(
        array(*map(lit, features)),
        "coefficients",
        lambda name, value: struct(name.alias("feature"), value.alias("coefficient")),
    )
    model_id = conv(substring("run_id", 1, 15), 16, 10).cast("bigint")
    model_columns = {
        "model_id": model_id,
        "artifact_path": lit("model"),
        "saved_at": _now(),
        "weights": weights,
    }
    metric_columns = {
        "metric_key": lit("rmse"),
        "metric_value": col("rmse"),
        "logged_at": _now(),
    }
    return {
        MODELS: fitted.withColumns(model_columns),
        METRICS: fitted.withColumns(metric_columns),
    }


def retrain_runs(
    runs: DataFrame,
    params: DataFrame,
    compute_split_moments: Callable[[], tuple[Moments, Moments]],
    store: RunStore,
    launch: Launch,
) -> DataFrame:
    """Retrain each run that logged a hyperparameter, once per launch, and return the stored attempts.

    An attempt is marked ``RUNNING`` before any training data is read. It ends as ``FINISHED`` with its
    hyperparameters, test RMSE and model, or as ``FAILED`` with the reason in its ``error`` parameter.
    A restart completes any attempts that are still ``RUNNING``.
    """
    attempts = materialize(_build_attempts(runs, params, launch))

    def read_stored(table: str) -> DataFrame:
        return store.table(table).filter(col("experiment_id") == launch.experiment_id)

    if not (
        new_attempts := attempts.join(read_stored(RUNS), "run_id", "left_anti")
    ).isEmpty():
        started_runs = new_attempts.withColumns(
            {
                "run_name": lit("retrain"),
                "run_status": lit(RUNNING),
                "started_at": _now(),
            }
        )
        store.record_tables(
            launch,
            {
                RUNS: started_runs,
                PARAMS: _unpivot_params(new_attempts, [SOURCE_RUN_KEY]),
            },
        )

    if not (
        pending := attempts.join(
            read_stored(RUNS).filter(col("run_status") == RUNNING), "run_id"
        )
    ).isEmpty():
        try:
            train, test = compute_split_moments()
            valid_attempts = pending.filter("problem IS NULL").select(
                "run_id", *_DEFAULT_PARAMS
            )
            fitted = _fit_attempts(
                valid_attempts,
                train.require_rows("training set"),
                test.require_rows("test set"),
            )
            results = _build_result_tables(materialize(fitted), train.design.features)
        except EmptyDataError as error:
            pending, results = (
                pending.withColumn("problem", coalesce("problem", lit(str(error)))),
                {},
            )
        status = when(col("problem").isNull(), FINISHED).otherwise(FAILED)
        error_params = _unpivot_params(
            pending.withColumnRenamed("problem", ERROR_KEY), [ERROR_KEY]
        )
        hyperparams = _unpivot_params(
            pending.filter("problem IS NULL"), list(_DEFAULT_PARAMS)
        )
        ended_runs = pending.withColumns({"run_status": status, "ended_at": _now()})
        store.record_tables(
            launch,
            {RUNS: ended_runs, PARAMS: error_params.union(hyperparams), **results},
        )

    launch_runs = read_stored(RUNS).join(attempts, "run_id", "left_semi")
    param_columns = {key: key for key in (SOURCE_RUN_KEY, *_DEFAULT_PARAMS)}
    return build_run_comparison(
        launch_runs, read_stored(PARAMS), read_stored(METRICS), param_columns, ["rmse"]
    ).selectExpr(
        f"{SOURCE_RUN_KEY} AS source_run_id",
        "run_id",
        "run_status",
        "double(regParam) AS reg_param",
        "boolean(fitIntercept) AS fit_intercept",
        "double(elasticNetParam) AS elastic_net_param",
        "rmse",
    )
