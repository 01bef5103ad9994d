"""Test the permutation index against brute-force nearest neighbour search."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from podiumfit.llm import jobs
from podiumfit.llm.neighbours import IndexSettings, nearest_neighbours
from podiumfit.llm.permutation_index import (
    PermutationIndex,
    choose_pivots,
    nearest_pivots,
)
from podiumfit.sources.inline import inline_table
from tests.llm.texts import with_conflicting_columns
from tests.support.compare import assert_rows

SCHEMA = "vec_id long, embedding array<double>"


def recall(neighbours_df, vectors, query_ids):
    """Return recall@10 after validating each query's ranking and distances."""
    rows, hits = sorted(neighbours_df.collect()), 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        _, ranks, ids, scores = zip(*(row for row in rows if row.query_id == query_id))
        assert ranks == tuple(range(1, 11)) and list(zip(scores, ids)) == sorted(
            zip(scores, ids)
        )
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10].tolist()))
    assert len(rows) == 10 * len(query_ids)
    return hits / len(rows)


def test_footrule_distance_from_posting_lists_matches_brute_force():
    vectors = np.random.default_rng(0).normal(size=(50, 4))
    rankings = nearest_pivots(vectors, choose_pivots(vectors, 12), 5)
    ranks = np.full((50, 12), 5)
    np.put_along_axis(ranks, rankings, np.arange(5), axis=1)
    index = PermutationIndex(np.arange(50), vectors, rankings, 12)
    assert (
        index.footrule(rankings[7]).tolist()
        == np.abs(ranks - ranks[7]).sum(axis=1).tolist()
    )


def test_recall_across_shards_with_a_dense_cluster(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 48))
    vectors[::6] = vectors[0]
    vectors[1::6] = vectors[0] + rng.normal(0, 0.01, (1000, 48))
    df = inline_table(spark, enumerate(vectors.tolist()), SCHEMA)
    settings = IndexSettings(sample_rows=1000, shard_rows=2000, block_queries=50)
    neighbours_df = nearest_neighbours(
        df, df.filter("vec_id % 49 = 0"), settings=settings
    )
    assert recall(neighbours_df, vectors, range(0, 6000, 49)) >= 0.9


def test_handles_invalid_rows_duplicates_ties_and_few_candidates(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (None, [1.0, 0.0]),
        (4, None),
        (5, []),
    ]
    rows += [
        (6, [0.0, -0.0]),
        (7, [1.0, None]),
        (8, [1.0, math.nan]),
        (9, [-math.inf, 1.0]),
        (10, [1.0, 0.0, 0.0]),
    ]
    df = with_conflicting_columns(inline_table(spark, rows, SCHEMA))
    expected = [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (2, 1, 1, 2.0),
        (2, 2, 3, 4.0),
        (3, 1, 1, 2.0),
        (3, 2, 2, 4.0),
    ]
    assert_rows(nearest_neighbours(df, df), expected)
    for vectors, queries in [
        (df.limit(0), df),
        (df, df.limit(0)),
        (df.limit(1), df.limit(1)),
    ]:
        assert_rows(nearest_neighbours(vectors, queries), [])


def test_job_recall(spark, corpus_dir):
    table = pq.read_table(f"{corpus_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    neighbours_df = jobs.find_similar_embeddings(spark, corpus_dir, query_every=20)
    assert recall(neighbours_df, vectors, range(0, len(vectors), 20)) >= 0.9
