"""Cleans all-string exports and casts them to typed columns."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline, struct
from pyspark.sql.types import DoubleType, FloatType, IntegralType, StringType

from podiumfit.errors import MissingInputError
from podiumfit.functions.names import column, quoted
from podiumfit.functions.numbers import lenient_integer

# Null marker used in database exports.
MISSING_MARKER = "\\N"


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``MissingInputError`` listing any ``columns`` that are missing from ``df``."""
    if missing := [name for name in columns if name not in df.columns]:
        raise MissingInputError(
            f"The input lacks the columns {missing}; it has {df.columns}."
        )


def is_present(text: Column, marker: str = MISSING_MARKER) -> Column:
    """Return true unless the text is null or equals the missing-value marker."""
    return text.isNotNull() & (text != marker)


def drop_missing(
    df: DataFrame,
    columns: Sequence[str] = (),
    markers: Sequence[str] = ("", MISSING_MARKER),
) -> DataFrame:
    """Drop rows in which any of ``columns`` (default: all) is null or one of the string ``markers``."""
    columns = columns or df.columns
    require_columns(df, columns)
    predicates = [
        (
            ~column(name).isin(*markers)
            if df.schema[name].dataType == StringType()
            else column(name).isNotNull()
        )
        for name in columns
    ]
    return df.filter(reduce(operator.and_, predicates))


def to_integers(
    df: DataFrame, columns: Sequence[str] = (), data_type: str = "int"
) -> DataFrame:
    """Leniently cast ``columns`` (default: all) to integers. Existing integer columns keep their type."""
    columns = columns or df.columns
    require_columns(df, columns)
    types = {name: df.schema[name].dataType for name in columns}
    return df.withColumns(
        {
            name: (
                lenient_integer(column(name), data_type)
                if source_type == StringType()
                else column(name).try_cast(data_type)
            )
            for name, source_type in types.items()
            if not isinstance(source_type, IntegralType)
        }
    )


def round_columns(df: DataFrame, columns: Sequence[str], scale: int) -> DataFrame:
    """Cast ``columns`` to double and round to ``scale`` decimal places, rounding half away from zero."""
    return df.withColumns(
        {name: F.round(column(name).try_cast("double"), scale) for name in columns}
    )


def is_complete(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a predicate for the rows of ``df`` in which none of ``columns`` is null, NaN or infinite."""
    require_columns(df, columns)
    float_columns = {
        field.name
        for field in df.schema
        if isinstance(field.dataType, (FloatType, DoubleType))
    }
    predicates = [f"{quoted(name)} IS NOT NULL" for name in columns]
    predicates += [
        f"abs({quoted(name)}) < double('inf')"
        for name in columns
        if name in float_columns
    ]
    return expr(" AND ".join(predicates))


def filter_complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the rows that satisfy :func:`is_complete`.

    Spark would push this filter below the projection that parses the columns, and so parse each value
    twice. Passing them through a one-row ``inline`` prevents that; other filters are still pushed down to the scan.
    """
    predicate = is_complete(df, columns)
    other_columns = [column(name) for name in df.columns if name not in columns]
    parsed_df = df.select(
        *other_columns, inline(array(struct(*map(column, dict.fromkeys(columns)))))
    )
    return parsed_df.filter(predicate).select(*map(column, df.columns))
