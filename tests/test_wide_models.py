"""Check models with one coefficient per category against dense reference solutions and optimality conditions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, count, lit

from podiumfit.errors import FitError
from podiumfit.operators import skew
from podiumfit.regression import backfitting, categorical
from podiumfit.regression.categorical import (
    DEFAULT_TOLERANCE,
    fit_categorical,
    fit_ratings,
)
from podiumfit.regression.model import RIDGE, LinearModel, Settings
from podiumfit.regression.moments import Design
from tests.support import brute_force
from tests.support.compare import assert_rows, get_query_plan

DESIGN = Design("y", ("a", "b"))


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        {"id": range(400), "a": rng.integers(0, 50, 400), "b": rng.normal(5, 2, 400)}
    )
    pdf = pdf.assign(
        team=rng.choice(["x", "y=1", ""], 400), slot=rng.zipf(1.5, 400) % 30
    )
    return pdf.assign(
        y=3 + 0.4 * pdf.a - 1.5 * pdf.b + 2 * (pdf.team == "x") + rng.normal(0, 2, 400)
    )


@pytest.fixture(scope="module")
def df(spark, frame):
    return spark.createDataFrame(frame)


def get_dense_matrix_and_weights(frame, model):
    """Return the dense design matrix and the model's weight for each of its columns."""
    terms = model.coefficients.collect()
    columns = [
        frame[name] if value is None else frame[name].astype(str) == value
        for name, value, _ in terms
    ]
    return np.column_stack(columns).astype(float), np.array(
        [term.coefficient for term in terms]
    )


def test_fit_with_shuffle_joins_and_salted_categories_equals_coordinate_descent(
    df, frame, monkeypatch, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "2",
        }
    )
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(categorical, "HOT_GROUP_ROWS", 5)
    model = fit_categorical(df, DESIGN, ["team", "slot"], Settings(0.05, 0.5))
    (x, weights), y = get_dense_matrix_and_weights(frame, model), frame.y.to_numpy()
    l1 = np.full(len(weights), 0.025)
    expected = brute_force.coordinate_descent(
        x - x.mean(axis=0), y - y.mean(), l1, l1 / y.std()
    )
    assert (
        weights == pytest.approx(expected, abs=1e-7)
        and ((weights == 0) == (expected == 0)).all()
    )
    predictions = zip(frame.id, (y.mean() + (x - x.mean(axis=0)) @ expected).tolist())
    assert_rows(
        model.predict(df).select("id", "prediction"), predictions, tolerance=1e-6
    )


def test_fit_converges_within_tolerance_with_max_int_label(spark, frame):
    outlier_pdf = frame.assign(y=frame.y.where(frame.id != 17, 2147483647))
    settings = Settings(0.01, 0.5, standardization=True)
    model = fit_categorical(
        spark.createDataFrame(outlier_pdf), DESIGN, ["team", "slot"], settings
    )
    (x, weights), y = (
        get_dense_matrix_and_weights(outlier_pdf, model),
        outlier_pdf.y.to_numpy(),
    )
    residuals = y - model.numeric.intercept - x @ weights
    scaled_weights = weights * x.std(axis=0)
    neg_gradient = (x - x.mean(axis=0)).T @ residuals / len(y) / x.std(
        axis=0
    ) - 0.005 * scaled_weights / y.std()
    violations = np.where(
        weights == 0,
        np.maximum(np.abs(neg_gradient) - 0.005, 0),
        neg_gradient - 0.005 * np.sign(weights),
    )
    assert (
        np.linalg.norm([*violations, residuals.mean()]) <= DEFAULT_TOLERANCE * y.std()
    )


def test_fit_that_does_not_converge_raises(df, monkeypatch):
    monkeypatch.setattr(backfitting, "MAX_SWEEPS", 1)
    with pytest.raises(FitError, match="did not converge"):
        fit_categorical(df, DESIGN, ["team"], RIDGE)


def test_unseen_category_has_zero_effect(df):
    model = fit_categorical(df, DESIGN, ["team"], RIDGE)
    unseen_df = df.limit(5).withColumn("team", lit("new"))
    expected = model.numeric.predict(unseen_df).select("id", "prediction").collect()
    assert_rows(model.predict(unseen_df).select("id", "prediction"), expected)


def test_single_column_ratings_equal_shrunken_means(df, frame):
    global_mean = frame.y.mean()
    expected = [
        (
            "team",
            team,
            len(team_pdf),
            global_mean + (team_pdf.y - global_mean).sum() / (len(team_pdf) + 5),
        )
        for team, team_pdf in frame.groupby("team")
    ]
    assert_rows(fit_ratings(df, "y", ["team"], 5.0), expected)
    assert_rows(
        fit_ratings(df.withColumn("y", lit(4)), "y", ["team"], 5.0),
        [(*row[:3], 4.0) for row in expected],
    )
    assert_rows(fit_ratings(df.limit(0), "y", ["team"], 5.0), [])


def test_ratings_separate_nearly_collinear_hot_categories(spark):
    input_df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, id % 7) AS a",
        "if(id % 3 = 0 AND id > 0, -1, id % 5) AS b",
        "id % 3 * 4 + id % 7 AS y",
    )
    group_stats = (
        input_df.groupBy("a", "b")
        .agg(count("*").alias("n"), avg("y").alias("y"))
        .toPandas()
    )
    x = pd.get_dummies(group_stats[["a", "b"]].astype(str), dtype=float)
    global_mean = np.average(group_stats.y, weights=group_stats.n)
    weighted_xt = x.T * group_stats.n
    effects = np.linalg.solve(
        weighted_xt @ x + 5 * np.eye(x.shape[1]),
        weighted_xt @ (group_stats.y - global_mean),
    )
    expected = [
        (*name.split("_"), global_mean + effect)
        for name, effect in zip(x.columns, effects)
    ]
    assert_rows(fit_ratings(input_df, "y", ["a", "b"], 5.0).drop("n_rows"), expected)


def test_sweep_checkpoint_omits_history_for_highest_cardinality_column(
    df, frame, monkeypatch
):
    original_save = backfitting.IterationCheckpointer.save
    checkpoints = []

    def spy_save(checkpointer, state_df):
        saved_df = original_save(checkpointer, state_df)
        checkpoints.append(
            (saved_df.count(), bool({"results", "moves"} & set(saved_df.columns)))
        )
        return saved_df

    monkeypatch.setattr(backfitting.IterationCheckpointer, "save", spy_save)
    monkeypatch.setattr(backfitting, "MAX_SWEEPS", 1)
    with pytest.raises(FitError, match="did not converge"):
        fit_ratings(df, "y", ["team", "slot"], 5.0)
    assert checkpoints == [(frame.slot.nunique(), False), (3, True)]


def test_zero_weights_are_filtered_before_join(spark):
    other_terms_df = spark.range(100).selectExpr(
        "id AS term",
        "1 AS n_salts",
        "if(id = 7, -5D, 1D) AS pull",
        "1D AS l1",
        "1D AS l2",
        "1D AS share",
    )
    links_df = spark.range(100).selectExpr(
        "100 + id % 2 AS term", "id AS other", "0 AS salt", "0.25D AS share"
    )
    row_counts = []

    def record_row_count(df):
        row_counts.append(df.count())
        return df

    explained_df = backfitting._with_explained(
        spark.range(100, 102).toDF("term"), links_df, [other_terms_df], record_row_count
    )
    assert_rows(explained_df, [(100, 0.0), (101, -0.5)])
    assert max(row_counts) == 1


def test_sparse_high_cardinality_model_predicts_without_shuffle(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    n_slots = skew.MAX_BROADCAST_ROWS + 1
    effects_df = spark.range(n_slots).selectExpr(
        "'slot' column_name", "string(id) category", "double(id = 1) coefficient"
    )
    model = categorical.CategoricalModel(
        LinearModel(("a",), (2.0,), 1.0), ("slot",), effects_df, n_slots + 1
    )
    scored_df = model.predict(spark.range(3).selectExpr("id AS slot", "id AS a"))
    assert_rows(scored_df.select("slot", "prediction"), [(0, 1.0), (1, 4.0), (2, 5.0)])
    assert "hashpartitioning" not in get_query_plan(scored_df)
