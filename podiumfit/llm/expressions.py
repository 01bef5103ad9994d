"""Text column expressions built on native Spark functions, so they run in the JVM."""

from __future__ import annotations

import json
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    crc32,
    explode,
    from_json,
    lit,
    split,
    transform,
    translate,
)

from podiumfit.functions.names import unique_column_name

WHITE_SPACE = r"\x20\x09-\x0D"


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """Split text into non-empty words on the regex character class ``separators``. Null yields an empty array."""
    return array_remove(split(null_to_empty(text), f"[{separators}]+"), "")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression referenced inside a lambda for every array element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of an expensive struct expression as a top-level column.

    Wrapping the struct in ``explode`` prevents Spark from inlining its expression into downstream filters.
    """
    temp_column = unique_column_name("fields", df)
    df = df.withColumn(temp_column, explode(array(struct)))
    return df.withColumns(
        {
            field: col(temp_column)[field]
            for field in df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)


def typed_literal(value: object, data_type: str) -> Column:
    """Convert nested lists and dicts to a single literal of the given Spark type."""
    return from_json(lit(json.dumps(value)), data_type)


def in_fold(key: Column, n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the key as a string, modulo ``n_folds``, equals ``fold``. False for null keys."""
    return coalesce(
        crc32(key.cast("string").cast("binary")) % n_folds == fold, lit(False)
    )
