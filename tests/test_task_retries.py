"""Results are unchanged when tasks fail midway and are retried, as happens on executor loss."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from podiumfit.operators.medians import distinct_row_medians
from podiumfit.operators.ranking import add_ranks
from podiumfit.operators.skew import join_salted_lookups
from podiumfit.operators.splitting import Split, split_keyless
from podiumfit.regression.bootstrap import compute_bootstrap_moments
from podiumfit.regression.grouped import fit_per_group
from podiumfit.regression.model import RIDGE
from podiumfit.regression.moments import Design
from podiumfit.sources.datasets import publish
from tests.support.compare import assert_rows

DESIGN = Design("y", ("x",))

RETRY_OPERATIONS = {
    "published split": lambda df: publish(split_keyless(df)),
    "hot ranks": lambda df: add_ranks(
        df, ["team"], {"rank": ["x", "id"]}, hot_rows=100
    ),
    "hot medians": lambda df: distinct_row_medians(
        df, ["team"], col("x"), hot_rows=100
    ),
    "salted join": lambda df: join_salted_lookups(
        df, ["team"], [df.groupBy("team").count()], row_id="id", hot_rows=100
    ),
    "group models": lambda df: fit_per_group(df, DESIGN, "team", RIDGE, Split("id")),
}


@pytest.fixture(scope="module")
def steady(spark):
    ids_df = spark.range(600, numPartitions=2)
    return ids_df.selectExpr(
        "id", "if(id % 3 = 0, 9, id % 8) team", "id % 37 x", "id % 11 y"
    )


@pytest.fixture(scope="module")
def flaky(steady):
    """Return the rows of `steady` from tasks that fail halfway on the first attempt and reorder rows on retry."""

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, len(batch) // 2)
                raise ConnectionError("executor lost, by the test")
            yield batch[::-1]

    return steady.mapInArrow(fail_first_attempt, steady.schema)


@pytest.mark.parametrize("name", RETRY_OPERATIONS)
def test_task_retries_do_not_change_results(steady, flaky, name):
    assert_rows(RETRY_OPERATIONS[name](flaky), RETRY_OPERATIONS[name](steady).collect())


def test_task_retries_do_not_change_bootstrap_resamples(steady, flaky):
    sizes = [
        [
            resample.count
            for resample in compute_bootstrap_moments(df, DESIGN, "id", 20, 1)
        ]
        for df in (steady, flaky)
    ]
    assert sizes[0] == sizes[1]
