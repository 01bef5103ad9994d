"""Numeric column expressions for parsing untrusted text, validating values and summing columns."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, substring_index, when

_DECIMAL = r"\A\s*+[+-]?+\d++\.?+\d*+\s*+\z"
_BARE_FRACTION = r"\A\s*+[+-]?+\.\d*+\s*+\z"
_UNSIGNED_NUMBER = r"\A(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?\z"


def lenient_integer(text: Column, data_type: str = "int") -> Column:
    """Parse a plain decimal string as an integer, truncating toward zero.

    ``' 218.700 '`` becomes 218 and ``'.5'`` becomes 0. Exponents, non-ASCII digits, non-numeric text and values
    that overflow ``data_type`` become null. A plain ``cast`` would raise on these, and ``try_cast`` would return
    null for every value with a fractional part.
    """
    integer_part = substring_index(text, ".", 1).try_cast(data_type)
    return when(text.rlike(_DECIMAL), integer_part).when(
        text.rlike(_BARE_FRACTION), lit(0).cast(data_type)
    )


def parse_unsigned_double(text: Column) -> Column:
    """Parse an unsigned ASCII decimal with an optional exponent, returning null for any other input."""
    return when(text.rlike(_UNSIGNED_NUMBER), text.try_cast("double"))


def parse_unsigned_decimal(text: Column, integer_digits: int, scale: int) -> Column:
    """Parse an unsigned number below ``10 ** integer_digits`` (exponent allowed) as a decimal, rounding half up."""
    data_type = f"decimal({integer_digits + scale + 1},{scale})"
    limit = 10**integer_digits
    max_scale_type = f"decimal(38,{38 - integer_digits})"
    magnitude = parse_unsigned_double(text)
    # Check the double first to filter out extreme exponents, which a decimal cast would expand digit by digit.
    negligible = magnitude < 10.0 ** -(scale + 1)
    in_range = (magnitude <= limit) & text.try_cast(max_scale_type).isNotNull()
    return when(negligible, lit(0).cast(data_type)).when(
        in_range, text.try_cast(data_type)
    )


def is_finite(value: Column) -> Column:
    """Return true for finite numbers and false for null, NaN and positive or negative infinity."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def sum_columns(columns: Sequence[Column]) -> Column:
    """Sum columns as a balanced expression tree, which stays shallow enough for Spark even with many columns."""
    middle = len(columns) // 2
    return (
        sum_columns(columns[:middle]) + sum_columns(columns[middle:])
        if middle
        else columns[0]
    )
