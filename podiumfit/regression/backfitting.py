"""Penalised least squares with as many coefficients as the data has categories, solved on tables at every size.

The indicators of one column never overlap, so given all other weights, each of a column's weights has a closed
form. A *sweep* updates the columns in turn, with one join and one aggregation each. Two additions bring the sweeps
down from thousands to a few dozen:

* A column's indicators add up to the intercept, so only the penalty decides how the two share a constant. Sweeps
  alone would creep along that direction; instead it is solved for directly.
* Anderson acceleration (Walker and Ni, 2011) starts each sweep from the best mix of the last few results.

A sweep replaces its first column without reading it, so that column has no results to remember or mix. The column
with the most categories therefore goes first, which keeps the bulk of the state narrow.

The problem arrives aggregated, with all sums divided by the number of rows:

``terms``
    A row per category: the long id ``term``, its column's ``position``, its ``share`` of the rows, its sums of the
    centred label (``target``) and of the centred numeric features (``with_features``), its penalties ``l1`` and
    ``l2``, and ``n_salts``.
``links``
    A row per ordered pair of categories that occur together: ``term``, its ``position``, ``other``, their ``share``,
    and a ``salt`` below the ``n_salts`` of ``other``, which spreads a category that meets very many others.

What is iterated is each term's ``pull``: its sum of the residuals that all other weights leave. Only sums per column
leave the executors, and a column's state is written after each update, so a lost executor costs part of one.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, zeroifnull

from podiumfit.errors import FitError
from podiumfit.operators import skew
from podiumfit.regression.solver import minimize_quadratic
from podiumfit.sources.workspace import IterationCheckpointer

logger = logging.getLogger(__name__)

MAX_SWEEPS = 2000

_ANDERSON_HISTORY_SIZE = 12
_BINS_PER_LOG = 32
_WEIGHT_UPDATE_SQL = "sign(pull) * greatest(abs(pull) - l1, 0) / (share + l2)"

JoinHint = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class NumericBlock:
    """The few numeric features: their penalised covariances, their covariances with the label, and L1 penalties."""

    curvature: np.ndarray
    target: np.ndarray
    l1: np.ndarray


@dataclass(frozen=True)
class Solution:
    """``weights`` has ``term`` and ``weight``. ``offset`` is what the intercept adds at the means of all numbers."""

    weights: DataFrame
    offset: float
    numeric_weights: np.ndarray


def _dot_product_sql(values: str, factors: Sequence[float]) -> str:
    """Unlike single literals, an array stays out of the generated code, which is thus compiled only once."""
    array = ", ".join(f"{float(factor)!r}D" for factor in factors)
    return f"aggregate(zip_with({values}, array({array}), (a, b) -> coalesce(a * b, 0)), 0D, (a, b) -> a + b)"


def _with_explained(
    terms: DataFrame, links: DataFrame, others: Sequence[DataFrame], hint: JoinHint
) -> DataFrame:
    """Add how much of each term's target the latest weights of the ``others`` columns explain.

    Weights of zero explain nothing and are not sent. Under a lasso penalty, those are most of them.
    """
    if not others:
        return terms.withColumn("explained", lit(0.0))
    offered = [
        "term AS other",
        "explode(sequence(0, n_salts - 1)) AS salt",
        f"{_WEIGHT_UPDATE_SQL} AS weight",
    ]
    weights = (
        reduce(DataFrame.unionByName, others)
        .filter("abs(pull) > l1")
        .selectExpr(*offered)
    )
    met = links.join(hint(weights), ["other", "salt"])
    explained = met.groupBy("term").agg(expr("sum(share * weight) AS explained"))
    return terms.join(hint(explained), "term", "left").withColumn(
        "explained", zeroifnull("explained")
    )


def _solve_intercept_shift(
    imbalance: float, ridge_slope: float, kinks: np.ndarray
) -> float:
    """The constant to move from a column's weights to the intercept, which brings the mean residual to zero.

    From ``imbalance``, the mean residual falls piecewise linearly with the shift, steeply where a weight rests at
    zero. ``kinks`` has a row per narrow bin of such ranges' ends: its side of zero, its nearest and farthest end,
    its change of slope, and the sum of each change times its distance.
    """
    _, nearest, farthest, slopes, areas = kinks[kinks[:, 0] == np.sign(imbalance)].T
    order = np.argsort(nearest)
    knots = np.append(0, np.column_stack([nearest, farthest])[order])
    n_passed = np.arange(len(knots)) // 2
    passed = np.append(0, areas[order].cumsum())
    ahead = np.append(slopes[order][::-1].cumsum()[::-1], 0)
    falls = np.maximum.accumulate(
        passed[n_passed] + knots * (ridge_slope + ahead[n_passed])
    )
    beyond = max(abs(imbalance) - falls[-1], 0) / ridge_slope
    return math.copysign(np.interp(abs(imbalance), falls, knots) + beyond, imbalance)


def _summarize_state(
    state: DataFrame, n_features: int
) -> tuple[dict[str, np.ndarray], list[np.ndarray]]:
    """Sums with a row per column, and each column's kinks, whose bins the range of a double limits."""
    sums = {
        "pull": ["pull"],
        "imbalance": [
            "if(abs(pull) > l1, (l2 * pull + sign(pull) * l1 * share) / (share + l2), pull)"
        ],
        "ridge_slope": ["share * l2 / (share + l2)"],
        "move": ["moves[0]"],
        "products": [
            f"moves[0] * moves[{age}] / share" for age in range(_ANDERSON_HISTORY_SIZE)
        ],
        "explained": [
            f"with_features[{index}] * {_WEIGHT_UPDATE_SQL}"
            for index in range(n_features)
        ],
    }
    ends = state.selectExpr("*", "explode(array(-1, 0, 1)) AS side").filter(
        "side = 0 OR l1 > 0"
    )
    ends = ends.selectExpr(
        "*",
        "(pull + side * l1) / share AS end",
        "side * share * share / (share + l2) AS slope",
    )
    bin_of_end = (
        f"if(side = 0, NULL, struct(sign(end), floor(ln(abs(end)) * {_BINS_PER_LOG})))"
    )
    kink = "array(max(sign(end)), min(abs(end)), max(abs(end)), sum(slope * sign(end)), sum(slope * end)) AS kink"
    totals = [
        f"array({', '.join(f'sum({term})' for term in terms)}) AS {name}"
        for name, terms in sums.items()
    ]
    grouped = ends.groupBy("position", expr(f"{bin_of_end} AS bin")).agg(
        *map(expr, [kink, *totals])
    )
    rows = sorted(grouped.collect(), key=lambda row: row.position)
    columns = [row for row in rows if row.bin is None]
    kinks = [
        [row.kink for row in rows if row.position == column.position and row.bin]
        for column in columns
    ]
    by_name = {name: np.array([column[name] for column in columns]) for name in sums}
    return by_name, [np.reshape(own, (-1, 5)) for own in kinks]


class _AndersonAccelerator:
    """Anderson acceleration. The remembered moves stay in the state table; only their inner products are here."""

    def __init__(self) -> None:
        self._products = np.zeros((0, 0))
        self._history = []

    def add(
        self,
        products: np.ndarray,
        replaced: np.ndarray,
        added: np.ndarray,
        result: np.ndarray,
    ) -> float:
        """Remember a sweep, and return the size of its move.

        ``products`` are those of its move in the table with the remembered ones, newest first. In the true move,
        the components ``added`` stand in for the components ``replaced``. ``result`` is mixed along with the table.
        """
        self._history = [(replaced, added, result), *self._history][
            :_ANDERSON_HISTORY_SIZE
        ]
        row = [
            product - replaced @ old[0] + added @ old[1]
            for product, old in zip(products, self._history)
        ]
        self._products = np.pad(self._products, (1, 0))[: len(row), : len(row)]
        self._products[0] = self._products[:, 0] = row
        return math.sqrt(abs(row[0]))

    def mix(self) -> tuple[np.ndarray, np.ndarray]:
        """The factors, adding up to 1, under which the remembered moves cancel best, and the mixed ``result``."""
        sizes = np.sqrt(np.abs(np.diag(self._products)))
        factors = np.linalg.solve(
            self._products / np.outer(sizes, sizes) + 1e-12 * np.eye(len(sizes)),
            1 / sizes,
        )
        factors /= sizes * (factors / sizes).sum()
        return factors, factors @ np.array([result for _, _, result in self._history])


def _run_backfitting(
    terms: Sequence[DataFrame],
    links: Sequence[DataFrame],
    order: Sequence[int],
    hint: JoinHint,
    numeric: NumericBlock | None,
    tolerance: float,
) -> Solution:
    """Sweep over the columns in this ``order``. ``dense`` holds the intercept's offset and the numeric weights."""
    stores = [IterationCheckpointer(own.sparkSession) for own in terms]
    mixer = _AndersonAccelerator()
    units = np.sqrt(np.append(1, np.diag(numeric.curvature) if numeric else []))
    newest = {"results": "fresh", "moves": "fresh - pull"}
    blank = {
        name: f"array_repeat(0D, {_ANDERSON_HISTORY_SIZE}) AS {name}" for name in newest
    }
    remembered = [
        f"slice(concat(array({x}), {name}), 1, {_ANDERSON_HISTORY_SIZE}) AS {name}"
        for name, x in newest.items()
    ]
    at_rest = [
        f"array_repeat(pull, {_ANDERSON_HISTORY_SIZE}) AS results",
        blank["moves"],
    ]
    states, dense = [
        own.selectExpr("*", "0D AS pull", *blank.values()) for own in terms
    ], np.zeros(len(units))

    def mixed(factors: Sequence[float], shifts: np.ndarray) -> list[DataFrame]:
        pulls = (
            expr(_dot_product_sql("concat(array(share), results)", [-shift, *factors]))
            for shift in shifts
        )
        return [state.withColumn("pull", pull) for state, pull in zip(states, pulls)]

    for n_sweeps in range(1, MAX_SWEEPS + 1):
        fresh = f"target - explained - {_dot_product_sql('concat(array(share), with_features)', dense)} AS fresh"
        for at in order:
            start, written, implied = (
                (terms[at], [], at_rest)
                if at == order[0]
                else (states[at], remembered, [])
            )
            swept = _with_explained(
                start, links[at], states[:at] + states[at + 1 :], hint
            ).selectExpr("*", fresh)
            saved = stores[at].save(
                swept.selectExpr(*terms[at].columns, "fresh AS pull", *written)
            )
            states[at] = saved.selectExpr("*", *implied)

        sums, kinks = _summarize_state(reduce(DataFrame.union, states), len(units) - 1)
        shifts, solved = np.zeros(len(kinks)), dense
        if numeric:
            shifts = np.array(
                list(
                    map(
                        _solve_intercept_shift,
                        sums["imbalance"][:, 0],
                        sums["ridge_slope"][:, 0],
                        kinks,
                    )
                )
            )
            weights = minimize_quadratic(
                numeric.curvature,
                numeric.target - sums["explained"].sum(axis=0),
                numeric.l1,
            )
            solved = np.append(shifts.sum() - sums["pull"].sum(), weights)
        mean_moves = sums["move"][:, 0]
        true_moves = np.append(mean_moves - shifts, (solved - dense) * units)
        if (
            mixer.add(
                sums["products"].sum(axis=0),
                mean_moves,
                true_moves,
                np.append(shifts, solved),
            )
            <= tolerance
        ):
            logger.info("The fit converged after %d sweeps.", n_sweeps)
            final = reduce(DataFrame.union, mixed([1.0], shifts)).selectExpr(
                "term", f"{_WEIGHT_UPDATE_SQL} + 0D AS weight"
            )
            return Solution(final, float(solved[0]), solved[1:])
        factors, result = mixer.mix()
        shifts, dense = np.split(result, [len(shifts)])
        states = mixed(factors, shifts)
    raise FitError(
        f"The fit did not converge in {MAX_SWEEPS} sweeps; strengthen the ridge penalty."
    )


def minimize(
    terms: DataFrame, links: DataFrame, numeric: NumericBlock | None, tolerance: float
) -> Solution:
    """The optimal weights. Without ``numeric`` there is no intercept either. Every ``l2`` must be positive.

    It stops once, with the first column solved exactly, the rest of a sweep shifts the predictions by no more than
    ``tolerance``, as a root mean square, and raises if that never happens. Both tables are read often, so pass
    written ones.
    """
    sizes = dict(terms.groupBy("position").count().collect())
    order = sorted(sizes, key=lambda at: (-sizes[at], at))
    terms, links = (
        [table.filter(f"position = {at}") for at in range(len(sizes))]
        for table in (terms, links)
    )
    if sum(sizes.values()) <= skew.MAX_BROADCAST_ROWS:
        return _run_backfitting(terms, links, order, broadcast, numeric, tolerance)
    # The tables that never change are shuffled and sorted for their joins once, instead of in every sweep.
    links = [
        own.repartition("other", "salt").sortWithinPartitions("other", "salt").persist()
        for own in links
    ]
    terms[order[0]] = (
        terms[order[0]].repartition("term").sortWithinPartitions("term").persist()
    )
    try:
        return _run_backfitting(
            terms, links, order, lambda table: table, numeric, tolerance
        )
    finally:
        for own in (*links, terms[order[0]]):
            own.unpersist()
