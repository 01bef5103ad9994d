"""Range filters on an integer key, for scanning only the parts of a large table relevant to a few rows."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright

from podiumfit.functions.names import column, quoted

# A filter splits the key range into at most about 2 ** 8 buckets.
_RANGE_COUNT_BITS = 8


def key_range_filter(df: DataFrame, key: str, range_bits: int = 0) -> Column:
    """Build a predicate that matches every key in ``df`` and lets a scan skip buckets containing none of them.

    It matches whole aligned ranges of ``2 ** range_bits`` keys, and null. It compares the key column directly, so a
    Parquet scan can use column statistics to skip row groups.
    """
    range_id = shiftright(column(key).cast("bigint"), range_bits)
    min_id, max_id = (
        bound or 0 for bound in df.agg(F.min(range_id), F.max(range_id)).first()
    )
    bucket_id = shiftright(
        range_id, max((max_id - min_id).bit_length() - _RANGE_COUNT_BITS, 0)
    )
    buckets = sorted(
        df.filter(range_id.isNotNull())
        .groupBy(bucket_id)
        .agg(F.min(range_id), F.max(range_id))
        .collect()
    )
    predicates = [f"{quoted(key)} IS NULL"]
    for _, run in groupby(enumerate(buckets), lambda pair: pair[1][0] - pair[0]):
        adjacent_buckets = [bounds for _, bounds in run]
        start = adjacent_buckets[0][1] << range_bits
        end = ((adjacent_buckets[-1][2] + 1) << range_bits) - 1
        predicates.append(f"({quoted(key)} >= {start} AND {quoted(key)} <= {end})")
    return expr(" OR ".join(predicates))
