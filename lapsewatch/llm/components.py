"""Connected components of a graph of any size, each labelled with its smallest node id."""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, lit

from lapsewatch.llm.arrays import to_numpy_columns
from lapsewatch.llm.staging import store

EDGE_SCHEMA = "node long, parent long"

# The star steps converge in about log2(nodes) iterations, so reaching this limit indicates a bug.
_MAX_ITERATIONS = 200


class UnionFind:
    """Task-local union-find over a bounded set of nodes, addressed by their index in `ids`."""

    def __init__(self, ids: np.ndarray):
        self._ids, self._rank = np.unique(ids, return_inverse=True)
        self._root = np.arange(len(self._ids))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        left = self._root[self._rank[left]]
        right = self._root[self._rank[right]]
        while (roots_differ := left != right).any():
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._root[self._root]) != self._root).any():
                self._root = grandparents
            left, right = self._root[left], self._root[right]

    def roots(self) -> np.ndarray:
        """Return the smallest id in the component of each node in `ids`."""
        return self._ids[self._root[self._rank]]

    def edges(self) -> pa.RecordBatch:
        """Return a minimal edge set with the same components: one edge from each non-root node to its root."""
        is_child = self._root != np.arange(len(self._root))
        return pa.record_batch(
            {"node": self._ids[is_child], "parent": self._ids[self._root[is_child]]}
        )


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Return `node` and `component_id` for each node in `edges` (`EDGE_SCHEMA`), except each component's smallest.

    Each task contracts `edges_per_task` edges at a time into stars. The large-star and small-star steps of Kiveris
    et al. (2014) then merge stars across tasks. Both use aggregations and joins, so no task has to collect all
    neighbours of a high-degree node.
    """
    oriented_cols = greatest("node", "parent").alias("node"), least(
        "node", "parent"
    ).alias("parent")
    edges = store(edges.where(col("node") != col("parent")).select(*oriented_cols))
    for _ in range(_MAX_ITERATIONS):
        n_tasks = max(1, math.ceil(edges.count() / edges_per_task))
        edges = store(
            edges.coalesce(n_tasks).mapInArrow(
                partial(_contract_edges, edges_per_task), EDGE_SCHEMA
            )
        )
        if n_tasks == 1 or _are_disjoint_stars(edges):
            return edges.withColumnRenamed("parent", "component_id")
        edges = store(_small_star(store(_large_star(edges))))
    raise RuntimeError(f"The components did not settle in {_MAX_ITERATIONS} passes")


def _contract_edges(
    at_once: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def contract_to_stars(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        node, parent = to_numpy_columns(
            pa.concat_batches(edge_batches), "node", "parent"
        )
        union_find = UnionFind(np.concatenate([node, parent]))
        union_find.link(np.arange(len(node)), np.arange(len(node)) + len(node))
        return union_find.edges()

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= at_once:
            yield contract_to_stars(buffer)
            buffer = []
    if buffer:
        yield contract_to_stars(buffer)


def _are_disjoint_stars(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.select("node", lit(True).alias("is_child")).union(
        edges.select("parent", lit(False))
    )
    is_non_leaf_child = bool_or("is_child") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_non_leaf_child.alias("tangled"))
        .where("tangled")
        .isEmpty()
    )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    grandparents = store(_get_min_parents(edges)).withColumnRenamed("node", "parent")
    return edges.join(grandparents, "parent", "left").select(
        "node", coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    min_parents = store(_get_min_parents(edges))
    relinked = (
        edges.join(min_parents, "node")
        .where(col("parent") != col("lowest"))
        .select("parent", "lowest")
    )
    return min_parents.union(relinked).toDF("node", "parent").distinct()
