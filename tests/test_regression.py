"""Tests for distributed model fitting and parity with MLlib."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator
from pyspark.sql.functions import col, lit

from podiumfit.errors import (
    ConfigurationError,
    EmptyDataError,
    FitError,
    MissingInputError,
)
from podiumfit.operators.splitting import Split
from podiumfit.regression import sums
from podiumfit.regression.bootstrap import compute_bootstrap_moments
from podiumfit.regression.grouped import fit_per_group
from podiumfit.regression.metrics import METRICS, evaluate, evaluate_models
from podiumfit.regression.mllib import assemble, fit_with_mllib, from_mllib
from podiumfit.regression.model import (
    ELASTIC_NET,
    LASSO,
    RIDGE,
    LinearModel,
    Settings,
    fit,
)
from podiumfit.regression.moments import MAX_SUMMARY_GROUPS, Design, summarize_moments
from podiumfit.regression.tuning import Holdout, cross_validate, grid
from podiumfit.sources.inline import inline_table
from podiumfit.sources.workspace import materialize
from tests.support import brute_force
from tests.support.compare import assert_rows, spark_jobs

DESIGN = Design("y", ("a", "b", "c"))
SPLIT = Split("id", n_folds=3)


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        {"id": range(400), "a": rng.integers(0, 50, 400), "b": rng.normal(5, 2, 400)}
    )
    pdf = pdf.assign(
        c=rng.integers(0, 1000, 400),
        team=rng.choice(["x", "y=1", ""], 400),
        slot=pdf.id % 4,
    )
    return pdf.assign(
        y=3 + 0.4 * pdf.a - 1.5 * pdf.b + 2 * (pdf.team == "x") + rng.normal(0, 2, 400)
    )


@pytest.fixture(scope="module")
def df(spark, frame):
    return spark.createDataFrame(frame)


@pytest.fixture(params=["in SQL", "as matrices"])
def either_way_of_summing(request, monkeypatch):
    if request.param == "as matrices":
        monkeypatch.setattr(sums, "MAX_COLUMNS_IN_SQL", 0)


def test_fits_hundreds_of_features_from_materialized_table(spark):
    x = np.random.default_rng(4).normal(size=(900, 200))
    design = Design("y", tuple(f"x{index}" for index in range(200)))
    wide_df = materialize(
        spark.createDataFrame(
            pa.table([*x.T, 5 + x @ np.arange(200)], names=design.columns)
        )
    )
    model = fit(summarize_moments(wide_df, design).pooled(), Settings())
    assert (model.intercept, *model.weights) == pytest.approx(
        [5, *range(200)], abs=1e-8
    )
    assert evaluate(model.predict(wide_df), "y").first().rmse < 1e-8


@pytest.mark.usefixtures("either_way_of_summing")
def test_grouped_moments_skip_and_count_invalid_rows(spark, frame):
    invalid_rows = [
        (None, 1.0, 1, 1.0, 0),
        (1, math.nan, 1, 1.0, 0),
        (1, 1.0, 1, -math.inf, 0),
        (1, 1.0, 1, 1.0, None),
    ]
    rows = [*frame[[*DESIGN.columns, "slot"]].itertuples(index=False), *invalid_rows]
    summary = summarize_moments(
        inline_table(spark, rows, "a int, b double, c int, y double, slot int"),
        DESIGN,
        col("slot"),
    )
    assert summary.n_skipped == 4 and summary["absent"].count == 0
    for slot, group_pdf in frame.groupby("slot"):
        values = group_pdf[list(DESIGN.columns)]
        assert np.allclose(summary[slot].mean, values.mean()) and np.allclose(
            summary[slot].cov, values.cov(ddof=0)
        )


@pytest.mark.parametrize("offset", [10**6, 10**12, -(2**63), 2**63 - 1000])
@pytest.mark.usefixtures("either_way_of_summing")
def test_covariances_are_stable_under_large_offsets(df, offset):
    baseline = summarize_moments(df, DESIGN).pooled()
    shifted = summarize_moments(df.withColumn("c", col("c") + offset), DESIGN).pooled()
    assert shifted.cov == pytest.approx(baseline.cov, rel=1e-9)


@pytest.mark.usefixtures("either_way_of_summing")
def test_constant_feature_has_exactly_zero_weight(df):
    moments = summarize_moments(
        df.withColumn("b", lit(0.1)), DESIGN, col("slot")
    ).pooled()
    assert not moments.cov[1].any() and fit(moments, RIDGE).weights[1] == 0


def test_summarize_moments_raises_on_too_many_groups_or_overflow(spark):
    input_df = spark.range(MAX_SUMMARY_GROUPS + 1).withColumn("y", lit(1))
    with pytest.raises(ConfigurationError, match="fit_per_group"):
        summarize_moments(input_df, Design("y", ("id",)), col("id"))
    with pytest.raises(FitError, match="overflow"):
        summarize_moments(input_df.withColumn("y", lit(1e200)), Design("y", ("id",)))


def test_supports_special_characters_in_column_names(df):
    design = Design("the y", ("a.1", "b`", "c"))
    renamed = df.select(*DESIGN.columns).toDF(*design.columns)
    model = fit(summarize_moments(renamed, design).pooled(), LASSO)
    assert model.weights == pytest.approx(
        fit(summarize_moments(df, DESIGN).pooled(), LASSO).weights
    )
    assert evaluate(model.predict(renamed), "the y").first().r2 > 0.8


@pytest.mark.parametrize(
    "settings",
    [
        Settings(),
        RIDGE,
        LASSO,
        Settings(1, 0.5, False),
        Settings(0.3, 1, True, True),
        Settings(2, 0.2, False, True),
    ],
)
def test_fit_matches_converged_mllib(df, settings):
    expected = from_mllib(
        fit_with_mllib(df, DESIGN, settings, max_iter=2000, tol=1e-15)
    )
    model = fit(summarize_moments(df, DESIGN).pooled(), settings)
    assert (model.intercept, *model.weights) == pytest.approx(
        (expected.intercept, *expected.weights), abs=1e-6
    )


def test_saved_mllib_model_converts_without_changing_predictions(df, tmp_path):
    fit_with_mllib(df, DESIGN, ELASTIC_NET).save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    expected = loaded.transform(df).select("id", "prediction").collect()
    assert_rows(from_mllib(loaded).predict(df).select("id", "prediction"), expected)


def test_cross_validation_matches_mllib(df):
    candidates = [RIDGE, Settings(5.0, 0.0, fit_intercept=False)]
    estimator = LinearRegression(labelCol="y")
    param_maps = [
        {estimator.getParam(name): value for name, value in c.params().items()}
        for c in candidates
    ]
    validator = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=param_maps,
        evaluator=RegressionEvaluator(labelCol="y"),
        numFolds=SPLIT.n_folds,
        foldCol="fold",
    )
    train = assemble(
        df.where(SPLIT.is_train()), DESIGN.features, vector=True
    ).withColumn("fold", SPLIT.fold())
    scores = [
        trial.rmse for trial in cross_validate(df, DESIGN, SPLIT, candidates).trials
    ]
    assert scores == pytest.approx(validator.fit(train).avgMetrics, rel=1e-9)


def test_cross_validation_raises_on_empty_fold(df):
    with pytest.raises(EmptyDataError, match="fold 1"):
        cross_validate(df.where(SPLIT.fold() != 1), DESIGN, SPLIT, [RIDGE])


def test_larger_grid_triggers_no_extra_spark_jobs(spark, df):
    with spark_jobs(spark) as single_candidate_jobs:
        Holdout.of(df, DESIGN, SPLIT).search([RIDGE])
    with spark_jobs(spark) as large_grid_jobs:
        cross_validate(
            df,
            DESIGN,
            SPLIT,
            grid(reg_param=np.linspace(0, 5, 50), elastic_net_param=[0, 0.5, 1]),
        )
    assert 0 < len(large_grid_jobs) == len(single_candidate_jobs) <= 2


def test_metrics_match_known_values_and_mllib(spark):
    scored = inline_table(
        spark, [(1, 1.0), (2, 2.0), (3, 3.0), (4, 6.0)], "label int, prediction double"
    )
    assert_rows(evaluate(scored, "label"), [(1.0, 1.0, 0.5, 0.2)])
    assert_rows(
        evaluate(scored, "label"),
        [[RegressionEvaluator(metricName=m).evaluate(scored) for m in METRICS]],
    )
    assert evaluate(scored.withColumn("label", lit(0.1)), "label").first().r2 is None


def test_metrics_are_none_for_empty_input(df):
    assert evaluate_models(df.limit(0), "y", [LinearModel(("a",), (1.0,), 0.0)]) == [
        dict.fromkeys(METRICS)
    ]


def test_predict_raises_on_missing_feature_column(df):
    with pytest.raises(MissingInputError, match="bedrooms"):
        LinearModel(("a", "bedrooms"), (1.0, 2.0), 0.0).predict(df)


def test_strict_assembly_raises_on_null_feature(spark):
    input_df = inline_table(spark, [(0, 0), (1, None)], "a int, b int")
    assert_rows(assemble(input_df, ["b", "a"]), [(0, 0, [0.0, 0.0])])
    with pytest.raises(SparkRuntimeException, match="lacks one of the features"):
        assemble(input_df, ["b", "a"], strict=True).count()


@pytest.mark.usefixtures("either_way_of_summing")
def test_group_models_are_independent_and_small_groups_are_skipped(spark, frame):
    pdf = frame.assign(team=np.where(frame.id < 5, "tiny", frame.team))
    pdf.loc[pdf.team == "x", "c"] += 10**10
    pdf = pdf[(pdf.team != "") | (brute_force.uniform_hashes(pdf.id, "split") < 0.9)]
    expected = []
    for team, group_pdf in pdf[pdf.team != "tiny"].groupby("team"):
        train, test = brute_force.split(group_pdf, key="id")
        model = brute_force.fit(
            train, 1.0, True, 0.5, features=DESIGN.features, label="y"
        )
        expected.append(
            (
                team,
                len(train),
                len(test),
                model.intercept,
                *model.weights.tolist(),
                model.rmse(test),
            )
        )
    assert_rows(
        fit_per_group(
            spark.createDataFrame(pdf), DESIGN, "team", ELASTIC_NET, SPLIT, 10
        ),
        expected,
        1e-5,
    )


def test_bootstrap_resamples_depend_on_seed_but_not_partitioning(df):
    def get_resample_sizes(input_df, seed):
        return [
            resample.count
            for resample in compute_bootstrap_moments(input_df, DESIGN, "id", 301, seed)
        ]

    sizes = get_resample_sizes(df, 1)
    assert (
        sizes == get_resample_sizes(df.repartition(3), 1) != get_resample_sizes(df, 2)
    )
    assert (np.mean(sizes), np.std(sizes)) == pytest.approx((400, 20), abs=4)
    assert get_resample_sizes(df.limit(0), 1) == []
