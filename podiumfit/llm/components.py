"""Distributed connected components using star contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from podiumfit.llm.batches import rebatch_by_key
from podiumfit.operators.skew import salted_join
from podiumfit.sources.workspace import IterationCheckpointer

EDGE_SCHEMA = "node long, parent long"


class UnionFind:
    """Union-find over the node ids within one task. Edge endpoints are given as indices into ``nodes``."""

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._codes = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each pair of node indices."""
        left = self._roots[self._codes[left]]
        right = self._roots[self._codes[right]]
        while (disjoint := left != right).any():
            left, right = left[disjoint], right[disjoint]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents
            left = self._roots[left]
            right = self._roots[right]

    def stars(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root, the smallest node in its set."""
        parents = self._nodes[self._roots]
        has_parent = parents != self._nodes
        return pa.record_batch(
            {"node": self._nodes[has_parent], "parent": parents[has_parent]}
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_key(batches, "node"):
        union_find = UnionFind(
            np.concatenate([edges["node"].to_numpy(), edges["parent"].to_numpy()])
        )
        union_find.link(*np.split(np.arange(2 * len(edges)), 2))
        yield union_find.stars()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node has a single parent and every parent is a root."""
    pairs = edges.unionByName(edges.select(col("parent").alias("node"), "parent"))
    return (
        pairs.groupBy("node")
        .agg((F.min("parent") < F.max("parent")).alias("torn"))
        .filter("torn")
        .count()
        == 0
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``parent``, the smallest node in its component. Root nodes have no output row.

    ``edges`` is undirected, with the long columns ``node`` and ``parent``. Duplicate edges, self-loops and edges
    with a null endpoint are ignored. Each iteration repoints every edge to its grandparent, then merges each
    node's edges within a task. These are the large-star and small-star steps of Kiveris et al. (2014), so the
    iteration count is logarithmic in component size, and a high-degree root's edges are never sent to a single task.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession)
    endpoints = [
        greatest("node", "parent").alias("node"),
        least("node", "parent").alias("parent"),
    ]
    graph = checkpointer.save(
        edges.filter("node != parent").select(endpoints).distinct()
    )
    while not _is_star_forest(graph):
        lookup = (
            graph.groupBy("node")
            .agg(F.min("parent").alias("grandparent"))
            .withColumnRenamed("node", "parent")
        )
        reparented = salted_join(graph, lookup, ["parent"], "node")
        reparented = reparented.select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )
        graph = checkpointer.save(
            reparented.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
    return graph.distinct()
