"""An inverted index of pivot permutations over one shard of vectors (Amato and Savino, 2008).

Nearby vectors produce similar rankings when a set of pivots is sorted by distance. Each vector is added to the posting
lists of its nearest pivots along with their ranks. Candidates are ordered by the Spearman footrule distance between
their ranking and the query's.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from podiumfit.llm.batches import lengths_to_offsets, concat_ranges

_ROWS_PER_PRODUCT = 2048
_MIN_WAVE_PER_NEIGHBOUR = 4


def choose_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select distinct sample rows as pivots using k-means++ seeding, so that dense clusters do not dominate."""
    rng = np.random.default_rng(0)
    scaled = sample / np.abs(sample).max()
    pivot_indices = []
    min_sq_distances = np.full(len(sample), 4.0 * sample.shape[1])
    while len(pivot_indices) < n_pivots and min_sq_distances.any():
        pivot_indices.append(
            rng.choice(len(sample), p=min_sq_distances / min_sq_distances.sum())
        )
        differences = scaled - scaled[pivot_indices[-1]]
        min_sq_distances = np.minimum(
            min_sq_distances, np.einsum("ij,ij->i", differences, differences)
        )
    return sample[pivot_indices]


def nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, n_ranked: int
) -> np.ndarray:
    """Return the indices of each vector's ``n_ranked`` nearest pivots, nearest first."""
    centroid = pivots.mean(axis=0)
    pivots, rankings = pivots - centroid, []
    for start in range(0, len(vectors), _ROWS_PER_PRODUCT):
        distance_scores = (pivots**2).sum(axis=1) - 2 * (
            vectors[start : start + _ROWS_PER_PRODUCT] - centroid
        ) @ pivots.T
        rankings.append(
            np.argsort(distance_scores, axis=1)[:, :n_ranked].astype(np.int16)
        )
    return np.concatenate(rankings)


class PermutationIndex:
    """An inverted index from pivots to vectors.

    ``ids`` must be sorted in ascending order, and ``rankings`` must come from :func:`nearest_pivots`.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, rankings: np.ndarray, n_pivots: int
    ):
        self._ids = ids
        self._vectors = vectors
        self._n_ranked = rankings.shape[1]
        self._rows, self._ranks = np.divmod(
            np.argsort(rankings.ravel(), kind="stable"), self._n_ranked
        )
        self._sizes = np.bincount(rankings.ravel(), minlength=n_pivots)
        self._starts = lengths_to_offsets(self._sizes)

    def footrule(self, ranking: np.ndarray) -> np.ndarray:
        """Return each row's footrule distance to ``ranking``, treating unranked pivots as one past the last rank.

        Only shared pivots reduce the distance from its maximum, so only the posting lists for ``ranking`` are read.
        """
        postings = concat_ranges(self._starts[ranking], self._sizes[ranking])
        max_ranks = np.maximum(
            self._ranks[postings],
            np.repeat(np.arange(len(ranking)), self._sizes[ranking]),
        )
        overlap_scores = np.bincount(
            self._rows[postings], self._n_ranked - max_ranks, len(self._ids)
        )
        return self._n_ranked * (self._n_ranked + 1) - 2 * overlap_scores

    def candidates(self, query_id: int, ranking: np.ndarray) -> np.ndarray:
        """Return row indices sorted by footrule distance and then by id, excluding rows with the query's id."""
        row_indices = np.argsort(self.footrule(ranking), kind="stable")
        return row_indices[self._ids[row_indices] != query_id]

    def distances(self, query: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        """Return the exact Euclidean distances from ``query`` to the given rows."""
        return np.sqrt(((self._vectors[row_indices] - query) ** 2).sum(axis=1))

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        ranking: np.ndarray,
        k: int,
        batch_fraction: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of the approximate ``k`` nearest neighbours.

        Candidates are reranked in batches of ``batch_fraction`` of the shard until a batch no longer improves the
        top ``k``, so the search depth adapts to the difficulty of the query.
        """
        candidates = self.candidates(query_id, ranking)
        batch_size = max(
            math.ceil(batch_fraction * len(candidates)), _MIN_WAVE_PER_NEIGHBOUR * k
        )
        row_indices = candidates[:0]
        distances = np.zeros(0)
        for start in range(0, len(candidates), batch_size):
            n_previous = len(row_indices)
            batch = candidates[start : start + batch_size]
            row_indices = np.append(row_indices, batch)
            distances = np.append(distances, self.distances(query, batch))
            top_k = np.lexsort((row_indices, distances))[:k]
            row_indices = row_indices[top_k]
            distances = distances[top_k]
            if (top_k < n_previous).all():
                break
        return self._ids[row_indices], distances

    def depths_of_true_neighbours(
        self, rankings: np.ndarray, k: int
    ) -> Iterator[float]:
        """Yield the candidate-list position of each true neighbour, as a fraction of the index size.

        The first ``len(rankings)`` rows are used as queries, and their ``k`` true neighbours are found by brute force.
        """
        for query_id, query, ranking in zip(self._ids, self._vectors, rankings):
            candidates = self.candidates(query_id, ranking)
            yield from (
                np.argsort(self.distances(query, candidates), kind="stable")[:k] + 1
            ) / len(self._ids)
