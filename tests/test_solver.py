"""Tests for the exact moment-based solver. These run without Spark."""

import itertools
from dataclasses import astuple
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from podiumfit.errors import ConfigurationError, EmptyDataError, FitError
from podiumfit.regression import solver
from podiumfit.regression.inference import (
    fit_with_standard_errors,
    compute_pairwise_statistics,
)
from podiumfit.regression.model import (
    ELASTIC_NET,
    LASSO,
    RIDGE,
    Settings,
    fit,
    fit_many,
)
from podiumfit.regression.moments import Design, Moments
from podiumfit.regression.tuning import Holdout, grid
from tests.support import brute_force

LINEAR_ROWS = [(x, 2 * x + 1) for x in range(1, 6)]

any_settings = st.builds(
    Settings,
    reg_param=st.sampled_from([0.0, 0.001, 0.1, 1.0, 10.0]),
    elastic_net_param=st.sampled_from([0.0, 0.3, 1.0]),
    fit_intercept=st.booleans(),
    standardization=st.booleans(),
)
small_tables = st.integers(2, 6).flatmap(
    lambda n_columns: st.lists(
        st.tuples(*[st.integers(-3, 3)] * n_columns), min_size=1, max_size=9
    )
)


def compute_moments(rows) -> Moments:
    columns = list(zip(*rows))
    design = Design("y", tuple(f"x{index}" for index in range(len(columns) - 1)))
    products = [
        sum(a * b for a, b in zip(*pair))
        for pair in itertools.combinations_with_replacement(columns, 2)
    ]
    return Moments.from_sums(
        design, len(columns[0]), 0, [sum(values) for values in columns], products
    )


@pytest.mark.parametrize(
    ("penalty", "slope", "intercept"),
    [
        (Settings(), 2, 1),
        (LASSO, 1.5, 2.5),
        (Settings(10, 1), 0, 7),
        (Settings(4, 1), 0, 7),
        (RIDGE, 1.699558, 1.901327),
        (ELASTIC_NET, 1.607882, 2.176354),
        (Settings(1, 1, fit_intercept=False), 2.181818, 0),
        (Settings(1, 1, standardization=True), 1.292893, 3.121320),
    ],
)
def test_single_feature_fit_matches_closed_form_solution(penalty, slope, intercept):
    model = fit(compute_moments(LINEAR_ROWS), penalty)
    assert (*model.weights, model.intercept) == pytest.approx(
        (slope, intercept), rel=1e-6, abs=0
    )


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(small_tables, any_settings)
def test_optimality_conditions_hold_even_for_degenerate_tables(rows, penalty):
    data = np.array(rows, float)
    x, y = data[:, :-1], data[:, -1]
    model = fit(compute_moments(rows), penalty)
    weights = np.array(model.weights)
    residuals = y - model.intercept - x @ weights
    scale = x.std(axis=0) if penalty.standardization else np.ones(len(weights))
    l2 = penalty.reg_param * (1 - penalty.elastic_net_param) * scale**2
    fixed_at_zero = (l2 > 0) & (y.std() == 0)
    neg_gradient = x.T @ residuals / len(y) - l2 * weights / (y.std() or 1)
    l1 = penalty.reg_param * penalty.elastic_net_param * scale
    violation = np.where(
        weights == 0,
        np.abs(neg_gradient) - l1,
        np.abs(neg_gradient - l1 * np.sign(weights)),
    )
    assert (violation[~fixed_at_zero] < 1e-9).all() and not weights[fixed_at_zero].any()
    assert (
        residuals.mean() if penalty.fit_intercept else model.intercept
    ) == pytest.approx(0, abs=1e-9)
    assert model.rmse(compute_moments(rows)) == pytest.approx(
        np.sqrt(np.mean(residuals**2)), abs=1e-5
    )


@pytest.mark.parametrize("seed", range(4))
def test_fits_correlated_features_with_very_different_scales(seed):
    rng = np.random.default_rng(seed)
    x = (
        rng.normal(size=(60, 1)) + 0.05 * rng.normal(size=(60, 5)) + 3
    ) * 10.0 ** rng.integers(-2, 6, 5)
    rows = np.column_stack(
        [x, x @ (rng.normal(size=5) / x.std(axis=0)) + rng.normal(size=60)]
    )
    moments = compute_moments(rows.tolist())
    pdf = pd.DataFrame(rows, columns=moments.design.columns)
    candidates = grid(
        reg_param=[0.001, 0.1, 10],
        fit_intercept=[True, False],
        elastic_net_param=[0, 0.5, 1],
    )
    for penalty, model in zip(
        candidates, fit_many([(moments, penalty) for penalty in candidates])
    ):
        fit_args = (penalty.reg_param, penalty.fit_intercept, penalty.elastic_net_param)
        expected = brute_force.fit(pdf, *fit_args, features=model.features, label="y")
        assert model.weights == pytest.approx(expected.weights, rel=1e-6, abs=0)
        assert model == fit(moments, penalty)


@pytest.mark.parametrize("n_rows", [2, 5, 30])
@pytest.mark.parametrize(
    "penalty",
    [Settings(), Settings(0.001, 1), Settings(1, 0.5), Settings(0.1, 1, False)],
)
def test_collinear_fit_with_rounding_error_is_no_worse_than_null_model(n_rows, penalty):
    rng = np.random.default_rng(n_rows)
    data = rng.normal(size=(2000, n_rows, 7)) * 10.0 ** rng.integers(0, 7, (2000, 1, 7))
    data[..., 0], data[..., 3] = (
        data[..., 1] - 2 * data[..., 2],
        data[..., 4] + data[..., 6],
    )
    data += data.std(axis=1, keepdims=True) * rng.choice([0, 30, 500], (2000, 1, 7))
    left, right = np.triu_indices(7)
    mean, cov = solver.compute_mean_and_covariance(
        [n_rows] * 2000,
        0,
        data.sum(axis=1),
        (data[..., left] * data[..., right]).sum(axis=1),
    )
    intercepts, weights = solver.solve(mean, cov, *astuple(penalty))
    labels = data[..., -1]
    residuals = (
        labels - intercepts[:, None] - (data[..., :-1] * weights[:, None]).sum(axis=2)
    )
    null_model_mse = (
        labels.var(axis=1) if penalty.fit_intercept else (labels**2).mean(axis=1)
    )
    assert ((residuals**2).mean(axis=1) <= null_model_mse * (1 + 1e-6)).all()


def test_fit_without_intercept_preserves_precision_for_large_means():
    rng, offset = np.random.default_rng(0), 10**11
    base_rows = rng.integers(0, 100, (40, 3)).tolist()
    baseline = compute_moments(base_rows)
    shifted = Moments(
        baseline.design, 40, baseline.mean + [offset, offset, 0], baseline.cov
    )
    a, b, y = (
        [Fraction(row[index] + (offset if index < 2 else 0)) for row in base_rows]
        for index in range(3)
    )
    aa, ab, bb, ay, by = (
        np.dot(*pair) for pair in [(a, a), (a, b), (b, b), (a, y), (b, y)]
    )
    exact_weights = [
        float(value / (aa * bb - ab * ab))
        for value in (ay * bb - by * ab, by * aa - ay * ab)
    ]
    assert fit(shifted, Settings(fit_intercept=False)).weights == pytest.approx(
        exact_weights, rel=1e-9
    )


def test_pooled_moments_match_full_dataset_moments():
    rows = np.random.default_rng(1).integers(-9, 9, (30, 3)).tolist()
    expected = compute_moments(rows)
    pooled = (
        compute_moments(rows[:1])
        + Moments.empty(expected.design)
        + compute_moments(rows[1:12])
        + compute_moments(rows[12:])
    )
    assert (
        pooled.count == 30
        and np.allclose(pooled.mean, expected.mean)
        and np.allclose(pooled.cov, expected.cov)
    )


def test_grid_varies_last_parameter_fastest():
    candidates = grid(reg_param=[1, 2], fit_intercept=[False, True])
    assert [(c.reg_param, c.fit_intercept) for c in candidates] == [
        (1, False),
        (1, True),
        (2, False),
        (2, True),
    ]


def test_search_selects_first_candidate_on_tie():
    validation = compute_moments([(1, 7), (5, 7)])
    search = Holdout(compute_moments(LINEAR_ROWS), validation, validation).search(
        grid(LASSO, reg_param=[0.1, 50, 40])
    )
    assert search.best.param_id == 1 and search.trials[2].rmse == search.best.rmse


def test_search_error_identifies_empty_split():
    moments = compute_moments(LINEAR_ROWS)
    empty_moments = Moments.empty(moments.design)
    with pytest.raises(EmptyDataError, match="training set"):
        Holdout(empty_moments, moments, moments).search([LASSO])
    with pytest.raises(EmptyDataError, match="validation set"):
        Holdout(moments, empty_moments, moments).search([LASSO])
    assert Holdout(moments, moments, empty_moments).search([LASSO]).test_rmse is None


@pytest.mark.parametrize(
    ("rows", "problem"),
    [
        (LINEAR_ROWS[:2], "more than 2"),
        ([(4, *row) for row in LINEAR_ROWS], "constant"),
        (
            [
                (a, b, 3 * a - 7 * b, a * b)
                for a, b in itertools.product(range(7), range(3))
            ],
            "collinear",
        ),
    ],
)
def test_standard_errors_require_full_rank_and_enough_rows(rows, problem):
    with pytest.raises(FitError, match=problem):
        fit_with_standard_errors(compute_moments(rows))


def test_perfect_fit_has_zero_standard_errors():
    rows = [
        (a, b, 3 * a - 7 * b + 2)
        for a, b in np.random.default_rng(2).integers(0, 99, (31, 2)).tolist()
    ]
    assert fit_with_standard_errors(compute_moments(rows))[1] == [0, 0, 0]


def test_undefined_correlations_are_none():
    assert compute_pairwise_statistics(compute_moments([(1, 2)])) == [
        ("y", "x0", None, None)
    ]
    assert compute_pairwise_statistics(compute_moments([(1, 2), (1, 5)])) == [
        ("y", "x0", 0, None)
    ]


@pytest.mark.parametrize(
    "invalid",
    [
        lambda: Settings(-1),
        lambda: Settings(1, 1.5),
        lambda: Design("y", ()),
        lambda: Design("y", ("y",)),
    ],
)
def test_rejects_invalid_arguments(invalid):
    with pytest.raises(ConfigurationError):
        invalid()
