"""Tests for general-purpose operators, with a focus on data skew."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, spark_partition_id

from podiumfit.errors import ConfigurationError, MissingInputError
from podiumfit.operators import skew
from podiumfit.operators.cleaning import (
    filter_complete_rows,
    drop_missing,
    round_columns,
    to_integers,
)
from podiumfit.operators.key_ranges import key_range_filter
from podiumfit.operators.medians import distinct_row_medians
from podiumfit.operators.merging import apply_changes, get_new_rows
from podiumfit.operators.profiling import (
    describe_columns,
    profile_schema,
    sketch_columns,
)
from podiumfit.operators.ranking import add_ranks
from podiumfit.operators.splitting import Split, assign_subsets, split_keyless
from podiumfit.racing import pace
from podiumfit.sources.inline import inline_table
from tests.support.compare import assert_rows

SCHEMA = "id int, team string, value bigint"


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(5)
    teams = ["hot"] * 6 + [None] * 5 + list("abcdefg")
    return [(key, rng.choice(teams), rng.randrange(-40, 40)) for key in range(1500)]


@pytest.fixture(
    params=["no group is hot", "two groups are hot", "too many to broadcast"]
)
def hot_rows(request, monkeypatch):
    """Return a hot-key row threshold that triggers each skew-handling strategy."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 2)
    return {
        "no group is hot": 10_000,
        "two groups are hot": 300,
        "too many to broadcast": 1,
    }[request.param]


def test_ranks_match_across_skew_strategies(spark, skewed_rows, hot_rows):
    rows_by_team, expected = defaultdict(list), []
    for key, team, value in skewed_rows:
        rows_by_team[team].append((value, key))
    for team, rows in rows_by_team.items():
        value_ranks = {row: rank for rank, row in enumerate(sorted(rows), start=1)}
        expected += [
            (key, team, value, value_ranks[value, key], rank)
            for rank, (value, key) in enumerate(rows, 1)
        ]
    orderings = {"by_value": ["value", "id"], "by_id": ["id"]}
    ranked = add_ranks(
        inline_table(spark, skewed_rows, SCHEMA), ["team"], orderings, hot_rows=hot_rows
    )
    assert_rows(ranked, expected)
    assert ranked.dtypes[-2:] == [("by_value", "int"), ("by_id", "int")]


def test_medians_match_across_skew_strategies(spark, skewed_rows, hot_rows):
    duplicates = [skewed_rows[0]] * 500
    rows = [
        *skewed_rows,
        *duplicates,
        (-1, "hot", None),
        (-2, "void", None),
        (-3, "two", 1),
        (-4, "two", 4),
    ]
    values = defaultdict(list)
    for _, team, value in set(rows):
        if value is not None:
            values[team].append(value)
    expected = [
        (team, len(v), min(v), statistics.fmean(v), float(statistics.median(v)))
        for team, v in values.items()
    ]
    df = inline_table(spark, rows, SCHEMA)
    assert_rows(
        distinct_row_medians(df, ["team"], col("value"), hot_rows=hot_rows), expected
    )


def test_salted_lookups_match_unsalted_joins(spark, skewed_rows, hot_rows):
    facts = inline_table(spark, skewed_rows, SCHEMA)
    lookups = [
        facts.groupBy("team").count(),
        facts.filter("team < 'f'").groupBy("team").max("value"),
    ]
    expected = (
        facts.join(lookups[0], "team", "left")
        .join(lookups[1], "team", "left")
        .collect()
    )
    assert_rows(
        skew.join_salted_lookups(
            facts, ["team"], lookups, row_id="id", hot_rows=hot_rows
        ),
        expected,
    )


def test_salted_lookups_distribute_hot_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    facts = spark.range(8000).withColumn("team", lit(1) + col("id") % 1)
    joined = skew.join_salted_lookups(
        facts, ["team"], [facts.groupBy("team").count()], row_id="id", hot_rows=1000
    )
    assert (
        joined.groupBy(spark_partition_id())
        .agg(count("count").alias("n"))
        .agg(F.max("n"))
        .first()[0]
        < 2000
    )


def test_all_hot_keys_are_salted_when_broadcast_limit_is_exceeded(
    spark, configure, monkeypatch
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 100)
    facts = spark.range(12_000 * 20).withColumn("team", col("id") % 12_000)
    joined = skew.join_salted_lookups(
        facts, ["team"], [facts.groupBy("team").count()], row_id="id", hot_rows=15
    )
    team_partitions = (
        joined.filter("count + id > 0 OR count IS NULL")
        .select("team", spark_partition_id())
        .distinct()
    )
    assert team_partitions.groupBy("team").count().filter("count > 1").count() == 12_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed_rows, how):
    facts = inline_table(spark, skewed_rows, SCHEMA).withColumn("_salt", lit("mine"))
    lookup = (
        facts.filter("team < 'i'")
        .select("team", (col("value") % 2).alias("parity"))
        .distinct()
    )
    assert_rows(
        skew.salted_join(facts, lookup, ["team"], "id", how),
        facts.join(lookup, "team", how).collect(),
    )


@pytest.mark.parametrize(
    "keys",
    [[], [None], [5], [-(2**63), 2**63 - 1], [2**63 - 1], [None, 7, 9, 5000, -3000]],
)
def test_key_range_filter_keeps_all_keys_and_excludes_gaps(spark, keys):
    batch = inline_table(spark, [(key,) for key in keys], "id bigint")
    predicate = key_range_filter(batch, "id")
    assert batch.filter(predicate).count() == len(keys)
    assert (
        spark.range(-9000, 9000)
        .filter("abs(id) > 6000 OR id BETWEEN 100 AND 4000")
        .filter(predicate)
        .isEmpty()
    )


def test_running_total_distributes_single_group_across_partitions(spark):
    df = spark.range(8000).withColumn("team", lit(1))
    totals = skew.running_total(df, ["team"], ["id"], col("id"), "total")
    counts = (
        totals.groupBy(spark_partition_id())
        .agg(count_if(expr("total = id * (id + 1) / 2")))
        .collect()
    )
    assert (
        sum(row[1] for row in counts) == 8000 and max(row[1] for row in counts) < 2000
    )


def test_apply_changes_uses_latest_version_and_is_idempotent(spark):
    base = inline_table(
        spark, [(1, "kept"), (2, "old"), (3, "struck")], "id int, text string"
    )
    changes = [
        (2, "late but older", 1, False),
        (2, None, 2, False),
        (3, "x", 1, True),
        (9, "never there", 1, True),
    ]
    changes += [
        (4, "revived", 2, False),
        (4, "gone", 1, True),
        (4, "revived", 2, False),
    ]
    change_feed = inline_table(
        spark, changes, "id int, text string, version int, deleted boolean"
    )
    merged = apply_changes(base, change_feed, "id", ["version"], "deleted")
    expected = [(1, "kept", None), (2, None, 2), (4, "revived", 2)]
    assert_rows(merged, expected)
    assert_rows(
        apply_changes(merged, change_feed, "id", ["version"], "deleted"), expected
    )


def test_get_new_rows_deduplicates_rows_with_null_and_nan(spark):
    existing = [(None, float("nan")), ("a", None)]
    incoming = inline_table(
        spark, [*existing, ("a", 1.0), ("a", 1.0)], "key string, value double"
    )
    assert_rows(
        get_new_rows(incoming, inline_table(spark, existing, incoming.schema)),
        [("a", 1.0)],
    )


def test_cleaning_steps(spark):
    rows = [(2**40, "7.9", 2.5), (2, "\\N", None), (3, "", 1e30)]
    raw = inline_table(spark, rows, "id bigint, laps string, x double")
    assert_rows(to_integers(raw), [(2**40, 7, 2), (2, None, None), (3, None, None)])
    assert_rows(drop_missing(drop_missing(raw)), [(2**40, "7.9", 2.5)])
    assert filter_complete_rows(raw, ["x", "id"]).collect() == raw.dropna().collect()
    assert_rows(
        round_columns(raw, ["laps", "x"], 0).drop("id"),
        [(8.0, 3.0), (None, None), (None, 1e30)],
    )
    with pytest.raises(MissingInputError, match="points"):
        to_integers(raw, ["laps", "points"])


def test_describe_columns_matches_spark_describe(spark, skewed_rows):
    df = inline_table(spark, [*skewed_rows, (None, None, 3)], SCHEMA).drop("team")
    assert_rows(
        describe_columns(df), round_columns(df.describe(), df.columns, 4).collect()
    )


def test_stddev_of_bigint_ids_is_exact(spark):
    ids = inline_table(
        spark,
        [(2**62 + 1, -(2**63)), (2**62 + 2, 0), (2**62 + 3, 2**63 - 1)],
        "a bigint, b bigint",
    )
    assert_rows(
        describe_columns(ids).filter("summary = 'stddev'"), [("stddev", 1.0, 2.0**63)]
    )


def test_profiling_handles_single_value_and_all_null_columns(spark):
    sparse = inline_table(
        spark, [(2**62 + 1, None), (None, None)], "one bigint, none int"
    )
    expected_stats = [("count", 1.0, 0.0), ("stddev", None, None)]
    expected_stats += [(name, 2.0**62, None) for name in ("mean", "min", "max")]
    assert_rows(describe_columns(sparse), expected_stats)
    assert_rows(
        sketch_columns(sparse),
        [("one", 1, 1, *[2**62 + 1] * 3), ("none", 0, 0, None, None, None)],
    )
    assert_rows(
        profile_schema(sparse.limit(0)),
        [(0, "one", "bigint", 0, 0), (1, "none", "int", 0, 0)],
    )


def test_splits_are_independent_of_partitioning_and_respect_config(spark):
    def collect_assignments(n_partitions, split):
        return assign_subsets(
            spark.range(4000, numPartitions=n_partitions), split
        ).collect()

    split = Split("id", weights=(3, 1), seed=1, n_folds=4)
    rows = collect_assignments(1, split)
    assert (
        rows
        == collect_assignments(7, split)
        != collect_assignments(1, Split("id", weights=(3, 1), seed=2, n_folds=4))
    )
    assert sum(row.subset == "test" for row in rows) == pytest.approx(1000, abs=100)
    assert {row.fold for row in rows} == {None, 0, 1, 2, 3}
    assert (
        split_keyless(spark.range(500, numPartitions=1)).collect()
        == split_keyless(spark.range(500)).collect()
    )


def test_null_key_is_not_assigned_to_a_subset(spark):
    assert_rows(
        assign_subsets(inline_table(spark, [(None,)], "id int"), Split("id")),
        [(None,) * 4],
    )


@pytest.mark.parametrize(
    "arguments",
    [{"weights": (1,)}, {"weights": (0, 0)}, {"weights": (-1, 2)}, {"n_folds": 1}],
)
def test_invalid_split_raises_configuration_error(arguments):
    with pytest.raises(ConfigurationError):
        Split("id", **arguments)


def max_partition_total(df, value_col):
    return max(
        row[1]
        for row in df.groupBy(spark_partition_id()).agg(F.sum(value_col)).collect()
    )


@pytest.mark.parametrize("n_laps", [4000, 16_000])
def test_laps_per_partition_stay_bounded_as_input_grows(spark, monkeypatch, n_laps):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    laps = spark.range(n_laps).selectExpr(
        "id div 5 AS race_id",
        "id div 50 AS driver_id",
        "concat('1:30.00', id % 5) AS lap_time",
    )
    paces = pace.aggregate_lap_pace(laps)
    assert_rows(
        paces, [(race, race // 10, 5, 90_000, 90_002.0) for race in range(n_laps // 5)]
    )
    assert max_partition_total(paces, "n_timed_laps") < 1000


@pytest.mark.parametrize("n_stops", [4000, 16_000])
def test_pit_stops_per_partition_stay_bounded_as_input_grows(
    spark, monkeypatch, n_stops
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    stops = spark.range(n_stops).selectExpr(
        "id div 5 AS race_id", "id div 50 AS driver_id", "least(id % 5, 3) AS stop_no"
    )
    counts = pace.count_pit_stops(stops)
    assert_rows(counts, [(race, race // 10, 4) for race in range(n_stops // 5)])
    assert max_partition_total(counts, "n_stops") < 1000
