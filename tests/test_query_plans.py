"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql.functions import col, when

from podiumfit.operators.joins import join_dimension
from podiumfit.operators.key_ranges import key_range_filter
from podiumfit.operators.merging import get_latest_rows
from podiumfit.plans import cleaning, evaluation, features, history, profiling, timing
from podiumfit.racing.ages import with_race_day_ages
from podiumfit.racing.inputs import read_model_rows
from podiumfit.racing.results import SPLIT_BY_RESULT, FINISH_POSITION_DESIGN
from podiumfit.regression.model import LinearModel
from podiumfit.regression.training import predict_labelled
from podiumfit.sources.tables import read_table
from tests.support.compare import get_query_plan


@pytest.fixture
def no_automatic_broadcast(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.mark.parametrize(
    "job",
    [
        cleaning.cast_integers,
        cleaning.drop_incomplete_rows,
        cleaning.rename_label_features,
        cleaning.preview_rows,
        features.assemble_features,
        features.split_train_test,
        features.random_split_keyless,
        timing.parse_race_starts,
        timing.zoned_race_epochs,
        timing.fastest_lap_clock,
        timing.lap_duration_millis,
        history.run_elapsed_seconds,
        history.rescore_stored_models,
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, sample_dir, job):
    assert not re.search(
        "Exchange|Python|InArrow|InPandas", get_query_plan(job(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "job",
    [
        profiling.cleaning_loss_report,
        profiling.orphan_key_audit,
        timing.driver_age_at_race,
        features.pit_stop_summary,
        features.fastest_lap_reconciliation,
        evaluation.errors_by_driver,
        history.compare_runs,
        history.top_runs,
        history.best_trial_per_search,
        history.hyperparameter_effects,
        history.tracking_store_audit,
        history.stored_feature_usage,
    ],
)
def test_unbounded_tables_are_never_forced_to_broadcast(
    spark, sample_dir, no_automatic_broadcast, job
):
    assert not re.search("Broadcast|Cartesian", get_query_plan(job(spark, sample_dir)))


def test_scoring_prunes_columns_pushes_down_filter_and_parses_only_test_rows_once(
    spark, sample_dir
):
    model = LinearModel(FINISH_POSITION_DESIGN.features, (1.0,) * 6, 0.0)
    scored = predict_labelled(
        read_model_rows(spark, sample_dir), model, FINISH_POSITION_DESIGN.label
    )
    plan = get_query_plan(scored.where(SPLIT_BY_RESULT.is_test()))
    assert "Not(EqualTo(fastest_lap_time" in plan and "remarks" not in plan
    assert plan.count("substring_index(laps") == 1
    assert plan.index("md5(") < plan.index("substring_index(laps")


def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir):
    updates = read_table(spark, sample_dir, "result_updates")
    for df in (
        history.top_runs(spark, sample_dir),
        get_latest_rows(updates, ["result_id"], ["update_id"]),
    ):
        assert re.search(r"row_number\(\), \d, Partial", get_query_plan(df))


def test_key_range_filter_is_pushed_down(spark, sample_dir):
    results = read_table(spark, sample_dir, "race_results")
    plan = get_query_plan(
        results.where(key_range_filter(results.where("result_id > 1400"), "result_id"))
    )
    assert re.search(r"PushedFilters.*GreaterThanOrEqual\(result_id", plan)


def test_aqe_splits_skewed_partitions_in_dimension_joins(
    spark, no_automatic_broadcast, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_key = when(col("id") % 3 == 0, 1).otherwise(col("id") % 500)
    results = spark.range(60_000, numPartitions=4).withColumns(
        {"driver_id": skewed_key, "race_id": skewed_key + 1}
    )
    drivers = spark.range(500).selectExpr("id AS driver_id", "'1990-01-01' AS dob")
    races = spark.range(500).selectExpr(
        "id AS race_id", "2020 AS season", "'2020-05-01' AS race_date"
    )
    results_with_ages = with_race_day_ages(results, drivers, races)
    assert len(results_with_ages.collect()) == 60_000
    assert (
        get_query_plan(results_with_ages)
        .split("== Initial Plan ==")[0]
        .count("SortMergeJoin(skew=true)")
        == 2
    )


@pytest.mark.parametrize(
    ("n_keys", "join"), [(500, "BroadcastHashJoin"), (60_000, "ShuffledHashJoin")]
)
def test_dimension_join_uses_hash_join_without_sorting(
    spark, no_automatic_broadcast, n_keys, join
):
    dimension = spark.range(n_keys).selectExpr("id AS key", "id * 2 AS detail")
    facts = spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN 499 - id END AS key"
    )
    joined = join_dimension(dimension, facts, "key")
    expected = [
        (key, key * 2, fact_id)
        for fact_id, key in facts.collect()
        if key is not None and key >= 0
    ]
    assert sorted(map(tuple, joined.collect())) == sorted(expected)
    assert f"{join} Inner BuildLeft" in get_query_plan(
        joined
    ) and "Sort" not in get_query_plan(joined)
