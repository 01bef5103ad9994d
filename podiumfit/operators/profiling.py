"""Column profiles. Each is computed in a single aggregation, regardless of the number of columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    stddev_samp,
    struct,
    try_subtract,
    when,
)

from podiumfit.functions.names import column
from podiumfit.operators.cleaning import round_columns

_STATISTICS = {
    "count": count,
    "mean": avg,
    "stddev": stddev_samp,
    "min": F.min,
    "max": F.max,
}

# Sketch sizes: about 0.8% standard error for distinct counts, and under 0.1% rank error for quantiles.
_DISTINCT_SKETCH_BITS = 14
_QUANTILE_SKETCH_SIZE = 4096
_QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def _aggregate_to_rows(
    df: DataFrame, row_exprs: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Aggregate ``df`` once, returning one row per mapping of column names to aggregate expressions."""
    structs = [
        struct(*(expr.alias(name) for name, expr in exprs.items()))
        for exprs in row_exprs
    ]
    return df.agg(array(*structs).alias("report")).select(inline("report"))


def _center_long_columns(df: DataFrame) -> dict[str, Column]:
    """Return an expression per column, centering each bigint column on one of its own values.

    Centering preserves the variance and avoids losing the low-order digits of large IDs when cast to double.
    """
    centered = {name: column(name) for name in df.columns}
    long_columns = [name for name, data_type in df.dtypes if data_type == "bigint"]
    for name, offset in zip(
        long_columns, df.select(*map(column, long_columns)).first() or ()
    ):
        exact_diff = try_subtract(centered[name], lit(offset or 0))
        centered[name] = coalesce(exact_diff, centered[name] - float(offset or 0))
    return centered


def describe_columns(df: DataFrame, decimal_places: int = 4) -> DataFrame:
    """Return the count, mean, sample standard deviation, min and max of numeric columns, keyed by ``summary``."""
    raw_columns = {name: column(name) for name in df.columns}
    row_exprs = []
    for stat_name, agg_func in _STATISTICS.items():
        cols = _center_long_columns(df) if stat_name == "stddev" else raw_columns
        row_exprs.append(
            {"summary": lit(stat_name)}
            | {name: agg_func(cols[name]).cast("double") for name in cols}
        )
    return round_columns(_aggregate_to_rows(df, row_exprs), df.columns, decimal_places)


def profile_schema(df: DataFrame) -> DataFrame:
    """Return the position, name, data type, row count and null count of each column."""
    n_rows = count("*")
    row_exprs = (
        {
            "position": lit(position),
            "column_name": lit(name),
            "data_type": lit(data_type),
            "n_rows": n_rows,
            "n_null": n_rows - count(column(name)),
        }
        for position, (name, data_type) in enumerate(df.dtypes)
    )
    return _aggregate_to_rows(df, row_exprs)


def sketch_columns(df: DataFrame) -> DataFrame:
    """Return exact non-null counts with approximate distinct counts and quartiles for integer columns.

    The sketches have a fixed size and operate on 64-bit integers, so each quartile is a value present in
    the data, even for IDs too large to represent exactly as doubles.
    """
    row_exprs = (
        {
            "column_name": lit(name),
            "n_values": count(column(name)),
            "distinct": hll_sketch_agg(
                column(name).cast("bigint"), _DISTINCT_SKETCH_BITS
            ),
            "ranks": kll_sketch_agg_bigint(column(name), _QUANTILE_SKETCH_SIZE),
        }
        for name in df.columns
    )
    quartiles = [
        when(
            col("n_values") > 0,
            kll_sketch_get_quantile_bigint("ranks", lit(probability)),
        ).alias(name)
        for name, probability in _QUARTILES.items()
    ]
    return _aggregate_to_rows(df, row_exprs).select(
        "column_name",
        "n_values",
        hll_sketch_estimate("distinct").alias("approx_distinct"),
        *quartiles,
    )
