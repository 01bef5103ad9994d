"""Per-group sums of columns and their pairwise products: the single pass over the data that every fit needs.

Each task pre-aggregates its rows to one set of sums per group before the shuffle, so data skew has no effect.
"""

from __future__ import annotations

import statistics
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    first,
    lit,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.types import IntegralType

from podiumfit.functions.names import column, quoted
from podiumfit.operators.joins import null_safe_join
from podiumfit.regression.solver import MAX_CANCELLATION
from podiumfit.sources.workspace import materialize

SUM_COLUMNS = ("n_rows", "origin", "sums", "products")

# With more columns, the aggregates exceed Spark's 100-field limit for whole-stage code generation.
MAX_COLUMNS_IN_SQL = 10

_MAX_EXACT_INTEGER = 2**53
_ORIGIN_SAMPLE_SIZE = 25


def compute_group_sums(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    ignore: Column | None = None,
) -> DataFrame:
    """Aggregate complete rows by ``keys`` into :data:`SUM_COLUMNS`, storing the aggregate with ``materialize_fn``.

    Plain sums are several times faster than ``covar_pop``, but suffer catastrophic cancellation when a column
    is very far from zero. Affected groups, except those matching ``ignore``, are re-aggregated with one of
    their own rows as the ``origin``.
    """
    input_df = df.select(*map(column, [*keys, *columns]))
    names = [quoted(name) for name in columns]
    integer_cols = {
        quoted(field.name)
        for field in input_df.schema
        if isinstance(field.dataType, IntegralType)
    }
    aggregate_fn = _sum_in_sql if len(names) <= MAX_COLUMNS_IN_SQL else _sum_as_matrices
    sums_df = materialize_fn(aggregate_fn(input_df, keys, names)).withColumn(
        "origin", _array("0D" for _ in names)
    )

    has_cancellation = _has_cancellation(
        len(names), exact_when_small=integer_cols.issuperset(names)
    )
    needs_origin = has_cancellation if ignore is None else has_cancellation & ~ignore
    origins_df = sums_df.filter(needs_origin).select(
        *map(column, keys), col("any_row").alias("_origin")
    )
    if not origins_df.isEmpty():
        # Shift integers before casting to double, which lacks the precision to distinguish large IDs.
        exact_diffs = {
            x: f"try_subtract({x}, _origin.{x})" if x in integer_cols else "NULL"
            for x in names
        }
        shifted_exprs = [
            f"coalesce({exact_diffs[x]}, double({x}) - _origin.{x}) AS {x}"
            for x in names
        ]
        shifted_sums_df = aggregate_fn(
            null_safe_join(input_df, origins_df, keys).selectExpr(
                *map(quoted, keys), *shifted_exprs
            ),
            keys,
            names,
        )
        origin_arrays_df = origins_df.select(
            *map(column, keys),
            _array(f"double(_origin.{x})" for x in names).alias("origin"),
        )
        sums_df = sums_df.filter(~needs_origin).unionByName(
            null_safe_join(shifted_sums_df, origin_arrays_df, keys)
        )
    return sums_df.select(*map(column, keys), *SUM_COLUMNS)


def estimate_origin(df: DataFrame, columns: Sequence[str]) -> list[float] | None:
    """Estimate a typical value for each column from complete rows, or return None if there are no rows.

    Centring on these values avoids cancellation in sums of products, and gives exactly 0 for a constant column.
    The choice of origin only affects rounding error, so the median of a small sample is sufficient.
    """
    sample_rows = df.select(*map(column, columns)).take(_ORIGIN_SAMPLE_SIZE)
    return [
        float(statistics.median_low(values)) for values in zip(*sample_rows)
    ] or None


def _sum_in_sql(
    rows: DataFrame, keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    pairs = combinations_with_replacement(names, 2)
    return rows.groupBy(*map(column, keys)).agg(
        count("*").alias("n_rows"),
        _array(f"sum(double({x}))" for x in names).alias("sums"),
        _array(f"sum(double({x}) * double({y}))" for x, y in pairs).alias("products"),
        expr(f"struct({', '.join(f'first({x}) AS {x}' for x in names)})").alias(
            "any_row"
        ),
    )


def _sum_as_matrices(
    rows: DataFrame, keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Compute the same sums as :func:`_sum_in_sql` from one Gram matrix per group and Arrow batch, merged in Spark."""
    keys, upper_indices = list(keys), np.triu_indices(len(names) + 1)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values = (
                field.cast(pa.float64(), safe=False)
                for field in batch["any_row"].flatten()
            )
            matrix = np.column_stack([np.ones(len(batch)), *values])
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(range(len(batch)))
            )
            group_indices = (
                indexed_keys.group_by(keys, use_threads=False)
                .aggregate([("_row", "list")])["_row_list"]
                .to_numpy()
            )
            totals = pa.array(
                (block.T @ block)[upper_indices]
                for block in (matrix[indices] for indices in group_indices)
            )
            yield batch.take([indices[0] for indices in group_indices]).append_column(
                "totals", totals
            )

    packed_df = rows.selectExpr(
        *map(quoted, keys), f"struct({', '.join(names)}) AS any_row"
    )
    partial_sums_df = packed_df.mapInArrow(
        compute_partial_sums,
        packed_df.withColumn("totals", lit(None).cast("array<double>")).schema,
    )
    entry_totals_df = (
        partial_sums_df.select("*", posexplode("totals").alias("entry", "total"))
        .groupBy(*map(column, keys), "entry")
        .agg(
            F.sum("total").alias("total"),
            expr("first(if(entry = 0, any_row, NULL)) AS any_row"),
        )
    )
    merged_df = entry_totals_df.groupBy(*map(column, keys)).agg(
        sort_array(collect_list(struct("entry", "total")))["total"].alias("totals"),
        first("any_row", ignorenulls=True).alias("any_row"),
    )
    return merged_df.select(
        *map(column, keys),
        col("totals")[0].cast("bigint").alias("n_rows"),
        F.slice("totals", 2, len(names)).alias("sums"),
        F.slice("totals", 2 + len(names), len(upper_indices[0])).alias("products"),
        "any_row",
    )


def _has_cancellation(n_cols: int, exact_when_small: bool) -> Column:
    pairs = enumerate(combinations_with_replacement(range(n_cols), 2))
    sums_of_squares = {
        i: f"products[{position}]" for position, (i, j) in pairs if i == j
    }
    threshold = 1 - 1 / MAX_CANCELLATION
    condition = " OR ".join(
        f"pow(sums[{i}], 2) > {threshold}D * n_rows * {sum_sq}"
        for i, sum_sq in sums_of_squares.items()
    )
    return expr(
        f"({condition}) AND array_max(products) >= {_MAX_EXACT_INTEGER}"
        if exact_when_small
        else condition
    )


def _array(exprs: Iterable[str]) -> Column:
    return expr(f"array({', '.join(exprs)})")
