"""Distributed connected components for graphs that do not fit on a single machine."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflists.operators.joins import fits_broadcast, lookup
from shelflists.sources.scratch import materialize_with_count

_BATCHES_PER_CHUNK = 100


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the minimum id in each node's component."""
    nodes, codes = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(codes, 2)
    parent = np.arange(len(nodes))
    while (unmerged := parent[src] != parent[dst]).any():
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return nodes, nodes[parent]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each chunk of a partition's edges into star graphs, preserving connectivity."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        nodes, roots = find_local_components(*endpoints)
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "parent": roots[nodes != roots]}
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        F.stack(F.lit(2), "node", F.lit(1), "parent", F.lit(0)).alias("id", "up")
    )
    is_violation = F.sum("up") + F.max(1 - F.col("up")) > 1
    return (
        endpoints.groupBy("id").agg(is_violation.alias("busy")).filter("busy").count()
        == 0
    )


def connected_components(edge_list: DataFrame) -> tuple[DataFrame, int]:
    """Label each ``node`` with the minimum id in its ``component``; return labels and row count.

    ``edge_list`` has two non-null id columns. The minimum node of each component gets no row.
    Each iteration contracts edges within partitions, then replaces both endpoints of every edge
    with their minimum parents (Liu and Tarjan, 2019), so even long chains converge in few
    iterations. Every iteration is materialized.
    """
    while True:
        contracted = edge_list.distinct().mapInArrow(
            _contract_edges, "node long, parent long"
        )
        edges, n_edges = materialize_with_count(contracted, "component-edges")
        if n_edges == 0 or _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "component"), n_edges
        min_parents = edges.groupBy("node").agg(F.min("parent"))
        can_broadcast = fits_broadcast(min_parents, n_edges)
        joined = lookup(
            edges, min_parents.toDF("node", "least"), "node", small=can_broadcast
        )
        grandparents = min_parents.toDF("parent", "above")
        joined = lookup(
            joined, grandparents, "parent", "left", small=can_broadcast, like=edges
        )
        src = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
            F.col("least")
        )
        edge_list = joined.select(
            src.alias("near"), F.coalesce("above", "parent").alias("far")
        )
