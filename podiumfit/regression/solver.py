"""Exact elastic-net solver that works from moments, vectorised over a batch of small problems.

The objective matches MLlib's. With ``L`` the ``reg_param``, ``A`` the ``elastic_net_param`` and ``s`` the
label's population standard deviation, it is::

    MSE / 2  +  L * A * sum(k * |w|)  +  L * (1 - A) * sum((k * w) ** 2) / (2 * s)

where ``k`` is 1, or each feature's population standard deviation if ``standardization`` is set.
"""

from __future__ import annotations

import itertools
import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum ratio of squared mean to variance for unshifted sums. At this ratio, 6 of 16 significant digits are lost.
MAX_CANCELLATION = 1e6

_SUM_ROUNDING_ERROR = 4e-15
_GRADIENT_TOLERANCE = 1e-12
_MIN_CURVATURE = 1e-13
_DEKKER_SPLIT_FACTOR = 2.0**27 + 1


def _exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the floating-point product stacked with its rounding error (Dekker, 1971)."""
    a_high, b_high = (
        x * _DEKKER_SPLIT_FACTOR - (x * _DEKKER_SPLIT_FACTOR - x) for x in (a, b)
    )
    a_low, b_low = a - a_high, b - b_high
    return np.array(
        [
            a * b,
            a_high * b_high - a * b + a_high * b_low + a_low * b_high + a_low * b_low,
        ]
    )


def as_matrix(lists) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a 2D NumPy array."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def compute_mean_and_covariance(
    count, origin, sums, products
) -> tuple[np.ndarray, np.ndarray]:
    """Compute means and covariances from sums of values, relative to ``origin``, and of their pairwise products.

    ``products`` is in upper-triangle order. No precision is lost if the sums are exact, as for small integers.
    """
    count = np.asarray(count, float)[..., None]
    sums = np.asarray(sums, float)
    rows, columns = np.triu_indices(sums.shape[-1])
    scatter = _exact_product(count, np.asarray(products, float)) - _exact_product(
        sums[..., rows], sums[..., columns]
    )
    cov = np.empty((*sums.shape, sums.shape[-1]))
    cov[..., rows, columns] = cov[..., columns, rows] = scatter.sum(axis=0) / count**2
    return origin + sums / count, cov


def mean_squared_error(
    mean: np.ndarray, cov: np.ndarray, intercept, weights: np.ndarray
) -> np.ndarray:
    """Compute the MSE of linear models from a dataset's moments, as error variance plus squared bias."""
    contrast = np.concatenate([-weights, np.ones_like(weights[..., :1])], axis=-1)
    terms = contrast[..., :, None] * cov * contrast[..., None, :]
    mse = terms.sum(axis=(-2, -1)) + ((contrast * mean).sum(axis=-1) - intercept) ** 2
    return np.where(
        mse < 4 * np.finfo(float).eps * np.abs(terms).sum(axis=(-2, -1)), 0.0, mse
    )


def solve(
    mean: np.ndarray,
    cov: np.ndarray,
    reg_param,
    elastic_net_param,
    fit_intercept,
    standardization,
) -> tuple[np.ndarray, np.ndarray]:
    """Solve for intercepts and weights from batched moments (label last). Each setting is scalar or per-problem."""
    reg_strength, l1_ratio, has_intercept, standardized = (
        np.reshape(setting, (-1, 1))
        for setting in (reg_param, elastic_net_param, fit_intercept, standardization)
    )
    std = np.sqrt(np.maximum(np.einsum("bii->bi", cov), 0))
    feature_std, label_std = std[:, :-1], std[:, -1:]
    penalty_scale = np.where(standardized, feature_std, 1.0)
    ridge = reg_strength * (1 - l1_ratio)
    l1 = np.where(
        (label_std == 0) & (ridge * penalty_scale > 0),
        np.inf,
        reg_strength * l1_ratio * penalty_scale,
    )
    l2 = ridge * penalty_scale**2 / np.where(label_std > 0, label_std, 1.0)
    l2 += _compute_diagonal_jitter(mean, cov, std) * feature_std**2

    # Without an intercept, the mean error is appended to the weights as an extra unknown. Adding the outer product
    # of the means to the covariances is equivalent, but loses the covariances to rounding when the means are large.
    effective_mean = np.where(has_intercept, 0.0, mean)
    system = cov.copy()
    system[:, :-1, :-1] += l2[:, :, None] * np.eye(l2.shape[1])
    system[:, -1, :-1] = system[:, :-1, -1] = effective_mean[:, :-1]
    system[:, -1, -1] = -1.0
    rhs = np.hstack([cov[:, :-1, -1], effective_mean[:, -1:]])

    scale = np.sqrt(np.abs(np.einsum("bii->bi", system)))
    scale = np.where(
        scale > 0, scale, np.where(effective_mean != 0, np.abs(effective_mean), 1.0)
    )
    scaled_system = system / scale[:, :, None] / scale[:, None, :]
    solution = (
        _run_active_set_method(
            scaled_system, rhs / scale, np.pad(l1, ((0, 0), (0, 1))) / scale
        )
        / scale
    )
    weights = solution[:, :-1] + 0.0
    return (
        np.where(
            has_intercept[:, 0], mean[:, -1] - (weights * mean[:, :-1]).sum(axis=1), 0.0
        ),
        weights,
    )


def minimize_quadratic(
    hessian: np.ndarray, rhs: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Return the ``w`` that minimises ``w' hessian w / 2 - rhs' w + sum(l1 * |w|)`` for a positive definite Hessian."""
    scale = np.append(np.sqrt(np.diag(hessian)), 1.0)
    system = np.pad(hessian, (0, 1)) / np.outer(scale, scale)
    system[-1, -1] = 1.0
    rhs, l1 = (np.append(values, 0.0)[None] / scale for values in (rhs, l1))
    return (_run_active_set_method(system[None], rhs, l1)[0] / scale)[:-1] + 0.0


def _compute_diagonal_jitter(
    mean: np.ndarray, cov: np.ndarray, std: np.ndarray
) -> np.ndarray:
    """Compute the fraction of each feature's variance to add to the diagonal so that the minimum is unique.

    The jitter is 0 unless the features are collinear within the rounding error of their covariances, in which case
    it matches that error. The error grows with a column's distance from zero and appears as negative eigenvalues.
    """
    scale = np.where(std > 0, std, np.inf)
    identity = np.eye(std.shape[1])
    correlation = np.where(identity, 1.0, cov / scale[:, :, None] / scale[:, None, :])
    jitter = _MIN_CURVATURE + _SUM_ROUNDING_ERROR * np.minimum(
        (mean / scale) ** 2, MAX_CANCELLATION
    )
    jitter -= 2 * np.minimum(np.linalg.eigvalsh(correlation)[:, :1], 0)
    shifted_correlation = (correlation - jitter[:, :, None] * identity)[:, :-1, :-1]
    return np.where(
        np.linalg.eigvalsh(shifted_correlation)[:, :1] < 0, jitter[:, :-1], 0.0
    )


def _solve_active_subsystem(
    system: np.ndarray, active: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    matrices = np.where(
        active[:, :, None] & active[:, None, :], system, np.eye(active.shape[1])
    )
    return np.linalg.solve(matrices, np.where(active, rhs, 0.0)[:, :, None])[:, :, 0]


def _run_active_set_method(
    system: np.ndarray, rhs: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Run the active-set method of Osborne, Presnell and Turlach (2000). The last unknown is always active.

    Each iteration steps towards the optimum over the active set. If a penalised weight reaches zero first, it
    leaves the set; otherwise the weight that most violates optimality enters. Inactive weights are exactly zero.
    """
    n_unknowns = rhs.shape[1]
    solution, sign = np.zeros((2, *rhs.shape))
    active = np.broadcast_to(np.arange(n_unknowns) == n_unknowns - 1, rhs.shape)
    for iteration in itertools.count():
        optimum = _solve_active_subsystem(
            system, active, rhs - np.where(active, l1, 0.0) * sign
        )
        crosses_zero = active & (l1 > 0) & (optimum * sign < 0)
        step_to_zero = np.divide(
            np.abs(solution),
            np.abs(solution) + np.abs(optimum),
            out=np.ones_like(solution),
            where=crosses_zero,
        )
        step = step_to_zero.min(axis=1, keepdims=True)
        leaving = crosses_zero & (step_to_zero == step)
        is_full_step = ~crosses_zero.any(axis=1, keepdims=True)
        solution = np.where(
            is_full_step,
            optimum,
            np.where(leaving, 0.0, solution + step * (optimum - solution)),
        )

        terms = system * solution[:, None, :]
        neg_gradient = rhs - terms.sum(axis=2)
        # Far more iterations than weights indicates cycling caused by rounding error, so loosen the tolerance.
        tol = (
            _GRADIENT_TOLERANCE
            * 10.0 ** (iteration // (6 * n_unknowns))
            * (np.abs(rhs) + np.abs(terms).sum(axis=2))
        )
        violation = np.where(
            is_full_step & ~active & (np.abs(neg_gradient) > l1 + tol),
            np.abs(neg_gradient) - l1,
            0.0,
        )
        entering = (
            np.arange(n_unknowns) == violation.argmax(axis=1, keepdims=True)
        ) & (violation > 0)
        if not (entering | leaving).any():
            return solution
        active = (active | entering) & ~leaving
        sign = np.where(entering, np.sign(neg_gradient), sign)
