"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (LSH)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from podiumfit.errors import ConfigurationError
from podiumfit.functions.names import column, unique_column_name
from podiumfit.llm.batches import map_texts, rebatch_by_key
from podiumfit.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from podiumfit.operators.skew import broadcast_or_salted_join, salted_join
from podiumfit.sources.inline import inline_table
from podiumfit.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_BUCKET_ROWS = 2048

_SEED = 42
_SHINGLES_PER_VOTE = 65_535


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[start:] for start in range(shingle_size))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_VOTE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_VOTE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash fingerprint of the full text as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Shingles are word n-grams with ASCII
    letters lowercased, and duplicates are counted. Text shorter than ``shingle_words`` is treated as one shingle.
    Null or blank text returns zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _fingerprint(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return map_texts(text, lambda: compute_fingerprints, "long")


def covering_masks(max_distance: int, base_mask: int = 0) -> list[int]:
    """Return signed 64-bit masks for covering LSH (Pagh, 2016).

    Every mask includes ``base_mask``. For any ``max_distance`` bits outside it, at least one mask excludes them all.

    Each free bit is assigned a non-zero vector over GF(2) of dimension ``max_distance + 1``. Each such vector ``v``
    defines a mask of the bits whose vectors are not orthogonal to it. The vectors of the differing bits cannot span
    the space, so some ``v`` is orthogonal to all of them.
    """
    vectors = sorted(range(1, 2 ** (max_distance + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    masks = {
        base_mask
        | sum(
            1 << bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & v).bit_count() % 2
        )
        for v in vectors
    }
    return sorted((mask + 2**63) % 2**64 - 2**63 for mask in masks)


def _link_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints pairwise within each bucket and emit only a spanning forest of the matches."""
    for table in rebatch_by_key(batches, "bucket"):
        buckets = table["bucket"].to_numpy()
        fingerprints = table["fingerprint"].to_numpy()
        n_following = (
            np.searchsorted(buckets, buckets, "right") - np.arange(len(buckets)) - 1
        )
        union_find = UnionFind(fingerprints)
        bits = fingerprints.view(np.uint64)
        left = np.flatnonzero(n_following)
        for offset in range(1, n_following.max() + 1):
            left = left[n_following[left] >= offset]
            matches = left[
                np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
            ]
            union_find.link(matches, matches + offset)
        yield union_find.stars()


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return ``(node, parent)`` edges that connect all ``fingerprint`` values within Hamming distance ``max_distance``.

    Fingerprints are deduplicated and then bucketed under each covering mask. Buckets larger than ``max_bucket_rows``
    are split recursively with new covering masks over the bits that can still differ. This bounds the group size
    per task without losing any matches.
    """
    if not 0 <= max_distance <= 8 or max_bucket_rows < 2**max_distance:
        raise ConfigurationError(
            "max_distance must be 0 to 8, and max_bucket_rows at least 2 to that power."
        )
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    masks = lit(np.array(covering_masks(max_distance), np.int64))
    members = fingerprints.select("fingerprint").distinct().withColumn("masks", masks)
    final_buckets = []
    while True:
        members = members.select(
            "fingerprint", explode("masks").alias("mask")
        ).withColumn("bucket", bucket)
        oversized_buckets = materialize(
            members.groupBy("bucket", "mask")
            .count()
            .filter(col("count") > max_bucket_rows)
        )
        if not (
            n_oversized_by_mask := dict(
                oversized_buckets.groupBy("mask").count().collect()
            )
        ):
            final_buckets.append(members.select("bucket", "fingerprint"))
            break
        joined = broadcast_or_salted_join(
            members,
            oversized_buckets,
            ["bucket", "mask"],
            "fingerprint",
            size=sum(n_oversized_by_mask.values()),
        )
        final_buckets.append(
            joined.filter("count IS NULL").select("bucket", "fingerprint")
        )
        # Small enough to broadcast: the masks depend only on the distance, so their number does not grow with the data.
        refined_masks = [
            (mask, covering_masks(max_distance, mask)) for mask in n_oversized_by_mask
        ]
        refined_masks = broadcast(
            inline_table(
                members.sparkSession, refined_masks, "mask long, masks array<long>"
            )
        )
        # Different masks can refine to the same mask. Deduplicate so that a bucket cannot appear oversized indefinitely.
        pending_members = (
            joined.filter("count IS NOT NULL").select("fingerprint", "mask").distinct()
        )
        members = materialize(pending_members).join(refined_masks, "mask")
    buckets = (
        reduce(DataFrame.union, final_buckets)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return buckets.mapInArrow(partial(_link_buckets, max_distance), EDGE_SCHEMA)


def _assign_components(
    docs: DataFrame, key: Column, text: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's ``row`` id, ``key``, ``fingerprint`` and ``root`` (its component's smallest fingerprint).

    Joins are salted on ``row`` to spread large duplicate groups, because document ids may be null or duplicated.
    """
    fingerprints = docs.select(
        key.alias("key"), simhash(text, shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(
        fingerprints.withColumn("row", monotonically_increasing_id())
    )
    roots = connected_components(
        link_fingerprints(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    joined = salted_join(fingerprints, roots, ["fingerprint"], "row")
    return joined.select(
        "row", "key", "fingerprint", coalesce("parent", "fingerprint").alias("root")
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each input row's id, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Null and blank texts have fingerprint zero and are matched normally. Duplicate rows are preserved.
    ``component_id`` is null only if every id in the component is null. Other columns are not read, and empty input
    returns an empty result.
    """
    members = materialize(
        _assign_components(
            docs, column(id_column), column(text_column), shingle_words, max_distance
        )
    )
    component_ids = members.groupBy("root").agg(F.min("key").alias("component_id"))
    labelled = salted_join(members, component_ids, ["root"], "row")
    return labelled.select(col("key").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by :func:`near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Ties between duplicate ids are broken by content hash.
    """
    doc_id = column(id_column)
    text = column(text_column)
    dedup_keys = {
        unique_column_name("id", docs): xxhash64(doc_id),
        unique_column_name("content", docs): xxhash64(text),
    }
    sort_key = struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        *(expr.alias(name) for name, expr in dedup_keys.items()),
    )
    canonical_keys = (
        _assign_components(docs, sort_key, text, shingle_words, max_distance)
        .groupBy("root")
        .agg(F.min("key").alias("key"))
    )
    # The deduplication window and the semi join use the same keys, so the texts are shuffled only once.
    metadata_json = to_json(
        struct(*(column(name) for name in docs.columns if name != text_column))
    )
    rank_column = unique_column_name("place", docs)
    dedup_window = Window.partitionBy(*dedup_keys).orderBy(xxhash64(metadata_json))
    deduplicated = (
        docs.withColumns(dedup_keys)
        .withColumn(rank_column, row_number().over(dedup_window))
        .filter(col(rank_column) == 1)
    )
    canonical_docs = deduplicated.join(
        canonical_keys.select(*(f"key.{name}" for name in dedup_keys)),
        list(dedup_keys),
        "left_semi",
    )
    return canonical_docs.drop(*dedup_keys, rank_column)
