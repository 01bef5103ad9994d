"""Helpers for asserting DataFrame contents and inspecting Spark query plans and jobs."""

import io
import math
import uuid
from contextlib import contextmanager, redirect_stdout


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [value for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _values_match(actual, expected, tolerance):
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return actual == expected
    if math.isnan(expected):
        return math.isnan(actual)
    return math.isclose(
        actual,
        expected,
        rel_tol=tolerance,
        abs_tol=0 if expected == 0 else tolerance / 100,
    )


def assert_rows(df, expected, tolerance=1e-8):
    """Assert that the rows of ``df`` match ``expected`` (dicts or tuples), ignoring order.

    Doubles are compared within ``tolerance``, but an expected zero must match exactly.
    """
    expected = list(expected)
    if expected and isinstance(expected[0], dict):
        assert df.columns == list(expected[0])
        expected = [tuple(row.values()) for row in expected]
    actual = sorted(map(tuple, df.collect()), key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        actual, sorted(map(tuple, expected), key=_sort_key)
    ):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def spark_jobs(spark):
    """Yield a list that is populated on exit with the ids of the Spark jobs started inside the block."""
    group_id, job_ids = uuid.uuid4().hex, []
    spark.sparkContext.setJobGroup(group_id, "counted by a test")
    try:
        yield job_ids
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    job_ids.extend(spark.sparkContext.statusTracker().getJobIdsForGroup(group_id))
