"""Shared fragments for the ``*_sql`` modules, which define the jobs' expected output as DuckDB reference queries.

Only the tests run this SQL. They query views named after the tables and compare the result with the job's output.
"""

FEATURES = (
    "laps",
    "fastest_lap",
    "fastest_lap_speed",
    "status_id",
    "driver_id",
    "race_id",
)


def parse_integer_sql(expr: str, data_type: str = "INTEGER") -> str:
    trimmed = rf"regexp_replace({expr}, '^[ \t-\r]+|[ \t-\r]+$', '', 'g')"
    integer_part = rf"regexp_replace({trimmed}, '^([+-]?)([0-9]*).*', '\10\2')"
    is_decimal = f"regexp_full_match({trimmed}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]*)')"
    return f"CASE WHEN {is_decimal} THEN TRY_CAST({integer_part} AS {data_type}) END"


def integers(*columns: str, data_type: str = "INTEGER") -> str:
    return ", ".join(
        f"{parse_integer_sql(name, data_type)} AS {name}" for name in columns
    )


def parse_millis_sql(expr: str, pattern: str = "([0-9]{1,4}):([0-5][0-9])") -> str:
    minutes, seconds, millis = (
        f"TRY_CAST(regexp_extract({expr}, '^ *{pattern}[.]([0-9]{{3}}) *$', {group}) AS BIGINT)"
        for group in (1, 2, 3)
    )
    return f"(coalesce({minutes}, 0) * 60000 + {seconds} * 1000 + {millis})"


def day(expr: str) -> str:
    is_well_formed = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"CASE WHEN {is_well_formed} THEN TRY_CAST({expr} AS DATE) END"


def age_in_years_sql(birth_date: str, as_of_date: str) -> str:
    is_before_birthday = (
        f"strftime({as_of_date}, '%m-%d') < strftime({birth_date}, '%m-%d')"
    )
    return f"CASE WHEN {birth_date} <= {as_of_date} THEN (year({as_of_date}) - year({birth_date}) - ({is_before_birthday})::INTEGER)::INTEGER END"


def uniform_hash_sql(salt: str) -> str:
    return f"('0x' || left(md5('{salt}:12345:' || result_id), 8))::BIGINT / 4294967296"


def latest_metric(key: str) -> str:
    return f"""(
        SELECT DISTINCT ON (run_id) run_id, metric_value AS {key} FROM run_metrics
        WHERE metric_key = '{key}' AND isfinite(metric_value) ORDER BY run_id, logged_at DESC, metric_value DESC
    )"""


def param(key: str, alias: str) -> str:
    return f"(SELECT DISTINCT run_id, param_value AS {alias} FROM run_params WHERE param_key = '{key}')"


CLEANED_NUMERIC_COLUMNS = integers(
    "position_order", "points", "laps", "fastest_lap", "fastest_lap_speed", "status_id"
)
HAS_FASTEST_LAP = r"fastest_lap_time <> '\N'"
HAS_FEATURES = " AND ".join(f"{name} IS NOT NULL" for name in FEATURES)

CLEANED_RESULTS = f"(SELECT race_id, driver_id, result_id, {CLEANED_NUMERIC_COLUMNS} FROM race_results WHERE {HAS_FASTEST_LAP})"
ELIGIBLE_RESULTS = f"(SELECT * FROM {CLEANED_RESULTS} WHERE position_order IS NOT NULL AND {HAS_FEATURES})"

_WEIGHT_COLUMNS = ", ".join(
    f"coalesce(list_sum([e.coefficient FOR e IN weights IF e.feature = '{name}']), 0) AS w_{name}"
    for name in FEATURES
)
VALID_MODELS = f"""(
    SELECT model_id, run_id, saved_at, intercept, {_WEIGHT_COLUMNS} FROM run_models
    WHERE isfinite(intercept)
      AND len([e FOR e IN weights IF isfinite(e.coefficient) AND e.feature IN {FEATURES}]) = len(weights)
)"""
LATEST_MODEL = (
    f"(SELECT * FROM {VALID_MODELS} ORDER BY saved_at DESC, model_id DESC LIMIT 1)"
)
PREDICTION = (
    "(intercept + " + " + ".join(f"w_{name} * {name}" for name in FEATURES) + ")"
)
