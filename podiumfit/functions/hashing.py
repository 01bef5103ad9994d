"""Deterministic hash-based sampling that depends only on row values, not on partitioning or task retries."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

_HASH_RANGE = 2**32


def _digest(key: Column, salt: str, seed: int) -> Column:
    return md5(concat(lit(f"{salt}:{seed}:"), key.cast("string")))


def key_hash_fraction(key: Column, salt: str, seed: int) -> Column:
    """Hash a key to a number in [0, 1) using the first 32 bits of ``md5('<salt>:<seed>:<key>')``.

    Different salts give independent values, and any system that supports MD5 can reproduce them.
    """
    return (
        conv(substring(_digest(key, salt, seed), 1, 8), 16, 10).cast("bigint")
        / _HASH_RANGE
    )


def is_key_hash_below(key: Column, salt: str, seed: int, fraction: float) -> Column:
    """Check whether ``key_hash_fraction(...) < fraction``.

    Compares the hex digest directly, because converting it to a number costs more than hashing.
    """
    bound = math.ceil(fraction * _HASH_RANGE)
    return (
        when(key.isNotNull(), True)
        if bound >= _HASH_RANGE
        else _digest(key, salt, seed) < f"{bound:08x}"
    )


def row_hash_fraction(columns: Sequence[Column], seed: int) -> Column:
    """Hash the given columns to a number in [0, 1), for rows that have no key."""
    null_flags = [col.isNull() for col in columns]
    return (
        shiftrightunsigned(xxhash64(lit(seed), *columns, *null_flags), 32) / _HASH_RANGE
    )
