"""Approximate nearest-neighbour search by Euclidean distance, using a sharded permutation index."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from podiumfit.errors import ConfigurationError
from podiumfit.functions.names import column
from podiumfit.llm.batches import to_list_array
from podiumfit.llm.permutation_index import (
    PermutationIndex,
    choose_pivots,
    nearest_pivots,
)
from podiumfit.operators.skew import get_shuffle_partitions
from podiumfit.sources.inline import inline_table
from podiumfit.sources.workspace import materialize

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"
_CALIBRATION_QUERIES = 100


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching the permutation index.

    The pivots and the size of a reranking batch (wave) are fitted on a hash-based sample of ``sample_rows`` vectors.
    The first batch targets a recall of ``first_wave_recall`` on that sample, and later batches improve on it. Each
    task holds at most roughly ``shard_rows`` vectors and ``block_queries`` queries.
    """

    n_pivots: int = 512
    n_ranked: int = 96
    first_wave_recall: float = 0.9
    sample_rows: int = 4096
    shard_rows: int = 32_768
    block_queries: int = 32_768


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        column(id_column).cast("long"), column(vector_column).cast("array<double>")
    ).toDF("id", "vector")
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return vectors.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


def _add_pivot_rankings(df: DataFrame, pivots: np.ndarray, n_ranked: int) -> DataFrame:
    """Filter to vectors of the pivots' dimension, deduplicate, and add a ``ranking`` of the nearest pivots."""

    def rank_pivots(vectors: pa.Array) -> pa.Array:
        return to_list_array(nearest_pivots(_to_matrix(vectors), pivots, n_ranked))

    df = df.filter(size("vector") == pivots.shape[1]).distinct()
    return materialize(
        df.withColumn("ranking", arrow_udf(rank_pivots, "array<short>")("vector"))
    )


def _fit_index_params(
    sample: pa.Table, k: int, settings: IndexSettings
) -> tuple[np.ndarray, float]:
    """Return the pivots and the fraction of a shard to rerank per batch, calibrated against brute-force search."""
    vectors = _to_matrix(sample["vector"])
    pivots = choose_pivots(vectors, settings.n_pivots)
    rankings = nearest_pivots(vectors, pivots, settings.n_ranked)
    index = PermutationIndex(np.arange(len(vectors)), vectors, rankings, len(pivots))
    depths = list(index.depths_of_true_neighbours(rankings[:_CALIBRATION_QUERIES], k))
    return pivots, float(np.quantile(depths or [1.0], settings.first_wave_recall))


def _search_shard(
    shard: pa.Table, queries: pa.Table, n_pivots: int, k: int, batch_fraction: float
) -> pa.Table:
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(shard) and len(queries):
        shard = shard.sort_by("id")
        index = PermutationIndex(
            shard["id"].to_numpy(),
            _to_matrix(shard["vector"]),
            _to_matrix(shard["ranking"]),
            n_pivots,
        )
        for query in zip(
            queries["id"].to_numpy(),
            _to_matrix(queries["vector"]),
            _to_matrix(queries["ranking"]),
        ):
            ids, distances = index.search(*query, k, batch_fraction)
            results.append((np.full_like(ids, query[0]), ids, distances))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    *,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (the exact distance).

    All vectors are indexed and sharded by row hash, so dense clusters and hot pivots do not cause skew. Every query
    block is searched against every shard. A query never matches its own id, and ties are broken by the smaller id.

    Rows are ignored if the id is null, or if the vector is null, is all zeros, has a non-finite element, or does not
    have the most common dimension. Rows are deduplicated and other columns are not read. The result is empty if
    either input is empty.
    """
    if k < 1 or not 1 <= settings.n_pivots < 2**15 or settings.n_ranked < 1:
        raise ConfigurationError(
            "k and n_ranked must be positive, and n_pivots from 1 to 32,767."
        )
    vectors = _filter_valid_vectors(vectors, id_column, vector_column)
    queries = _filter_valid_vectors(queries, id_column, vector_column)
    most_common_dim = (
        vectors.groupBy(size("vector").alias("width"))
        .count()
        .orderBy(desc("count"), "width")
        .first()
    )
    if most_common_dim is None:
        return inline_table(
            vectors.sparkSession,
            [],
            "query_id long, rank int, vec_id long, score double",
        )
    n_dims, n_vectors = most_common_dim
    row_hash = xxhash64("id", "vector")
    sample = (
        vectors.filter(size("vector") == n_dims)
        .orderBy(row_hash)
        .limit(settings.sample_rows)
        .toArrow()
    )
    pivots, batch_fraction = _fit_index_params(sample, k, settings)
    vectors = _add_pivot_rankings(vectors, pivots, settings.n_ranked)
    queries = _add_pivot_rankings(queries, pivots, settings.n_ranked)

    n_blocks = max(math.ceil(queries.count() / settings.block_queries), 1)
    # Use smaller shards to increase parallelism, but not smaller than the sample used to calibrate reranking.
    target_parallelism = min(
        get_shuffle_partitions(vectors), math.ceil(n_vectors / settings.sample_rows)
    )
    n_shards = max(math.ceil(n_vectors / settings.shard_rows), target_parallelism)

    def replicate_and_group(
        df: DataFrame, hash_spec: tuple[str, int], replication_spec: tuple[str, int]
    ) -> DataFrame:
        df = df.withColumn(hash_spec[0], pmod(row_hash, lit(hash_spec[1])).cast("int"))
        df = df.withColumn(
            replication_spec[0], explode(sequence(lit(0), lit(replication_spec[1] - 1)))
        )
        return df.repartition(get_shuffle_partitions(df), "shard", "block").groupBy(
            "shard", "block"
        )

    shard_spec = ("shard", n_shards)
    block_spec = ("block", n_blocks)
    n_pivots = len(pivots)
    cogrouped = replicate_and_group(vectors, shard_spec, block_spec).cogroup(
        replicate_and_group(queries, block_spec, shard_spec)
    )
    candidates = cogrouped.applyInArrow(
        lambda shard, block: _search_shard(shard, block, n_pivots, k, batch_fraction),
        _NEIGHBOUR_SCHEMA,
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
