"""Poisson bootstrap that computes moments without materializing the resamples."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from podiumfit.functions.names import column
from podiumfit.operators.cleaning import filter_complete_rows
from podiumfit.regression.moments import Design, Moments
from podiumfit.regression.sums import estimate_origin

# The increment and the (shift, multiplier) steps of the SplitMix64 generator.
_SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
_SPLITMIX_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))

_ROWS_PER_BLOCK = 512


def _poisson_lookup() -> np.ndarray:
    """Build an inverse-CDF lookup table that maps each 16-bit random value to a Poisson(1) count."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(16)])
    return np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)


def compute_bootstrap_moments(
    df: DataFrame, design: Design, key: str, n_resamples: int, seed: int
) -> list[Moments]:
    """Compute moments for bootstrap resamples of the complete rows in a single pass, omitting empty resamples.

    Each row gets a Poisson(1) weight in each resample (Oza and Russell, 2001). The weights depend
    only on the row's unique ``key`` and the ``seed``, so task retries are deterministic. Each task
    emits one weighted sum per resample and moment, regardless of its input size.
    """
    complete_rows = filter_complete_rows(df, design.columns)
    origin = estimate_origin(complete_rows, design.columns)
    if origin is None:
        return []
    row_seed = xxhash64(column(key), lit(seed))
    values = complete_rows.select(
        *(column(name).cast("double") for name in design.columns), row_seed
    )
    left, right = np.triu_indices(len(origin) + 1)
    poisson_table = _poisson_lookup()
    stream_offsets = np.arange(
        1, math.ceil(n_resamples / 4) + 1, dtype=np.uint64
    ) * np.uint64(_SPLITMIX_INCREMENT)
    mix_rounds = [
        (np.uint64(shift), np.uint64(factor)) for shift, factor in _SPLITMIX_ROUNDS
    ]

    def draw_poisson_weights(row_seeds: np.ndarray) -> np.ndarray:
        bits = row_seeds.view(np.uint64)[:, None] + stream_offsets
        for shift, factor in mix_rounds:
            bits = (bits ^ (bits >> shift)) * factor
        return poisson_table.take(bits.view(np.uint16)[:, :n_resamples]).astype(float)

    def compute_weighted_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_resamples, len(left)))
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BLOCK):
                *value_arrays, row_seeds = (
                    array.to_numpy() for array in batch.slice(start, _ROWS_PER_BLOCK)
                )
                terms = np.column_stack(
                    [np.ones(len(row_seeds)), np.column_stack(value_arrays) - origin]
                )
                totals += draw_poisson_weights(row_seeds).T @ (
                    terms[:, left] * terms[:, right]
                )
        yield pa.record_batch(
            [np.arange(totals.size), totals.ravel()], ["cell", "total"]
        )

    cell_totals = (
        values.mapInArrow(compute_weighted_sums, "cell bigint, total double")
        .groupBy("cell")
        .agg(F.sum("total"))
    )
    resample_sums = (
        cell_totals.toArrow().sort_by("cell")[1].to_numpy().reshape(n_resamples, -1)
    )
    width = len(origin) + 1
    return [
        Moments.from_sums(design, int(sums[0]), origin, sums[1:width], sums[width:])
        for sums in resample_sums
        if sums[0]
    ]
