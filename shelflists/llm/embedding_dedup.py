"""Near-duplicate vector detection with one HNSW index per shard.

Identical vectors are deduplicated into one node, and nodes are hash-partitioned into shards of
bounded size. Every node queries every shard. A task loads two shards and searches in both
directions, increasing the beam width until recall against brute force meets the target. It verifies
candidates in double precision and emits only counts and a spanning forest, so a large cluster of
near-duplicates never expands into a table of all pairs.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflists.llm.arrays import to_list_array, segment_offsets
from shelflists.llm.components import connected_components, find_local_components
from shelflists.llm.hnsw import MAX_DEGREE, Graph
from shelflists.llm.workspace import keeps_only_result
from shelflists.operators.joins import fits_broadcast, lookup, shuffle_partition_count
from shelflists.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_INITIAL_BEAM_WIDTH = 16
_RECALL_SAMPLE_SIZE = 200

# The indexes use single precision, so searches lower the similarity threshold by this margin.
_ROUNDING_TOLERANCE = 1e-3

# Exact cosine similarities are computed for about this many pairs at a time.
_MAX_CELLS_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold, recall target and sharding settings for the search.

    ``recall`` is the target for each recall check; a pair is missed only if both search directions
    miss it. At least ``min_shards`` shards are used, and more if needed to limit each to about
    ``shard_values`` vector elements and ``shard_rows`` rows.
    """

    threshold: float = 0.9
    recall: float = 0.95
    min_shards: int = 4
    shard_values: int = 1 << 21
    shard_rows: int = 1 << 15


def _rescale_vectors(nodes: pa.Table) -> np.ndarray:
    """Return the vectors, each scaled by a power of two so that dot products cannot overflow."""
    vectors = pc.list_flatten(nodes["vector"]).to_numpy().reshape(len(nodes), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.maximum(norms, np.finfo(float).tiny)).astype(np.float32)


def _index_shard(nodes: pa.Table) -> pa.Table:
    """Index a shard, adding node positions (``place``) and neighbors (``links``, bottom-up)."""
    nodes = nodes.sort_by("fingerprint")
    layers = Graph.build(_l2_normalize(_rescale_vectors(nodes))).layers[::-1]
    positions = np.concatenate([np.arange(len(layer)) for layer in layers])
    neighbors = np.concatenate(layers)[np.argsort(positions, kind="stable")]
    nodes = nodes.append_column("place", [np.arange(len(nodes))])
    return nodes.append_column(
        "links", to_list_array(neighbors.ravel(), np.bincount(positions) * MAX_DEGREE)
    )


class _Shard(NamedTuple):
    ids: np.ndarray
    copies: np.ndarray
    exact: np.ndarray
    graph: Graph

    @classmethod
    def of(cls, nodes: pa.Table) -> "_Shard":
        nodes = nodes.sort_by("place")
        neighbors = pc.list_flatten(nodes["links"]).to_numpy().reshape(-1, MAX_DEGREE)
        n_layers = pc.list_value_length(nodes["links"]).to_numpy() // MAX_DEGREE
        layers = [
            neighbors[segment_offsets(n_layers)[n_layers > level] + level]
            for level in range(n_layers[0])
        ]
        vectors = _rescale_vectors(nodes)
        graph = Graph(_l2_normalize(vectors), layers[::-1])
        return cls(nodes["node"].to_numpy(), nodes["copies"].to_numpy(), vectors, graph)


def tune_beam_width(graph: Graph, queries: np.ndarray, search: SearchConfig) -> int:
    """Double the beam width until mean per-query recall meets the target on two query samples.

    One sample is drawn from ``queries``. Few of those may have a match, so the other holds
    worst-case queries: synthetic probes whose similarity to some node is right at the threshold.
    """
    rng = np.random.default_rng(0)
    anchors = rng.choice(graph.vectors, _RECALL_SAMPLE_SIZE)
    noise = rng.standard_normal(anchors.shape)
    noise = _l2_normalize(
        noise - anchors * (noise * anchors).sum(axis=1, keepdims=True)
    )
    probes = _l2_normalize(
        search.threshold * anchors + np.sqrt(1 - search.threshold**2) * noise
    )

    min_similarity = search.threshold - _ROUNDING_TOLERANCE
    beam_width = _INITIAL_BEAM_WIDTH
    for sample in (probes, rng.choice(queries, _RECALL_SAMPLE_SIZE)):
        is_match = sample @ graph.vectors.T >= min_similarity + _ROUNDING_TOLERANCE / 2
        n_matches = is_match.sum(axis=1)
        while beam_width < len(graph.vectors) and n_matches.any():
            query_idx, node_idx = np.hstack(
                list(graph.within(sample, min_similarity, beam_width))
            )
            n_found = np.bincount(
                query_idx[is_match[query_idx, node_idx]], minlength=len(sample)
            )
            if (
                np.mean(n_found[n_matches > 0] / n_matches[n_matches > 0])
                >= search.recall
            ):
                break
            beam_width *= 2
    return beam_width


def _build_pair_bitmap(left: _Shard, right: _Shard, search: SearchConfig) -> np.ndarray:
    """Return a bitmap of the candidate node pairs found in either search direction."""
    bitmap = np.zeros((len(left.ids), -(-len(right.ids) // 8)), np.uint8)
    for query_shard, index_shard in (
        [(left, right)] if left is right else [(left, right), (right, left)]
    ):
        queries = query_shard.graph.vectors
        beam_width = tune_beam_width(index_shard.graph, queries, search)
        for pairs in index_shard.graph.within(
            queries, search.threshold - _ROUNDING_TOLERANCE, beam_width
        ):
            for side, (rows, columns) in ((left, pairs), (right, pairs[::-1])):
                if query_shard is side:
                    np.bitwise_or.at(
                        bitmap, (rows, columns >> 3), (128 >> columns % 8).astype("u1")
                    )
    return bitmap


def _link_shards(search: SearchConfig, nodes: pa.Table) -> pa.Table:
    """Match two shards, or one with itself; return each matched node's match count and root."""
    shard_ids = nodes["shard"].unique().sort()
    if (shard_ids[0], shard_ids[-1]) != (nodes["low"][0], nodes["high"][0]):
        return pa.table(
            {name: pa.array([], pa.int64()) for name in ("node", "root", "n_links")}
        )
    shards = [
        _Shard.of(nodes.filter(pc.equal(nodes["shard"], shard_id)))
        for shard_id in shard_ids
    ]
    left, right = shards[0], shards[-1]
    ids, copies = (
        np.concatenate(parts) for parts in zip(*(s[:2] for s in shards), strict=True)
    )
    n_links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))

    bitmap = _build_pair_bitmap(left, right, search)
    squared_norms = [
        np.einsum("ij,ij->i", shard.exact, shard.exact) for shard in (left, right)
    ]
    candidate_rows = np.flatnonzero(bitmap.any(axis=1))
    for rows in np.array_split(
        candidate_rows, len(candidate_rows) * len(right.ids) // _MAX_CELLS_PER_CHUNK + 1
    ):
        is_candidate = np.unpackbits(bitmap[rows], axis=1).view(bool)
        columns = np.flatnonzero(is_candidate.any(axis=0))
        norms = np.sqrt(np.outer(squared_norms[0][rows], squared_norms[1][columns]))
        cosines = left.exact[rows] @ right.exact[columns].T / norms
        row, column = np.nonzero(
            is_candidate[:, columns] & (cosines >= search.threshold)
        )
        src = rows[row]
        dst = columns[column] + len(ids) - len(right.ids)
        src, dst = src[src < dst], dst[src < dst]
        np.add.at(n_links, src, copies[dst])
        np.add.at(n_links, dst, copies[src])
        root_mapping = np.arange(len(ids))
        root_mapping.put(*find_local_components(roots[src], roots[dst]))
        roots = root_mapping[roots]
    return pa.table({"node": ids, "root": ids[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def _repartition_and_group(df: DataFrame, keys: list[str], n_groups: int):
    """Group with a fixed partition count, so Spark does not coalesce small, compute-heavy tasks."""
    return df.repartition(
        max(n_groups, shuffle_partition_count(df.sparkSession)), *keys
    ).groupBy(*keys)


def _find_similarity_edges(nodes: DataFrame, search: SearchConfig) -> DataFrame:
    """Index every node, then search every pair of shards with the same vector dimension."""
    rows_per_shard = F.least(
        F.lit(search.shard_rows), search.shard_values / F.col("dimensions")
    )
    n_shards = F.greatest(
        F.ceil(F.count("*") / rows_per_shard), F.lit(search.min_shards)
    )
    shard_counts, metrics = materialize_with_metrics(
        nodes.groupBy("dimensions").agg(n_shards.alias("n_shards")),
        "shard-counts",
        n_rows=F.count("*"),
        shards=F.sum("n_shards"),
        meetings=F.sum(F.expr("n_shards * (n_shards + 1) div 2")),
    )
    nodes = lookup(
        nodes,
        shard_counts,
        "dimensions",
        small=fits_broadcast(shard_counts, metrics["n_rows"]),
    )
    nodes = nodes.withColumn(
        "shard", F.pmod(F.xxhash64("fingerprint"), F.col("n_shards"))
    )
    schema = f"{nodes.schema.toNullable().toDDL()}, place long, links array<int>"
    shards = _repartition_and_group(
        nodes, ["dimensions", "shard"], metrics["shards"] or 0
    )
    index = materialize(
        shards.applyInArrow(_index_shard, schema).drop("fingerprint"), "graphs"
    )

    replicated = index.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1))
    )
    replicated = replicated.withColumns(
        {"low": F.least("shard", "partner"), "high": F.greatest("shard", "partner")}
    )
    shard_pairs = _repartition_and_group(
        replicated, ["dimensions", "low", "high"], metrics["meetings"] or 0
    )
    return shard_pairs.applyInArrow(
        lambda nodes: _link_shards(search, nodes), "node long, root long, n_links long"
    )


@keeps_only_result
def near_duplicate_vectors(
    vectors: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two ``embedding`` values match if the search finds the pair and their cosine similarity is at
    least the threshold; identical vectors always match. ``n_links`` counts the other rows matched
    directly. The minimum id in each connected component is its ``component_id`` and is marked
    ``kept``.

    Vectors of different dimensions never match. A vector that is null, empty or zero, has a null
    or non-finite element or has no id matches nothing and is kept. Every input row produces an
    output row, and rows that share an id are in the same component. Other columns are not read,
    and empty input produces no rows.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    hashes = (F.hex(F.xxhash64(F.lit(seed), vector)) for seed in (1, 2))
    fingerprinted = vectors.select(
        F.col("vec_id").cast("long"),
        F.when(is_valid, F.concat_ws("-", *hashes)).alias("fingerprint"),
        vector.alias("vector"),
    )
    deduplicated = (
        fingerprinted.filter(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint", F.size("vector").alias("dimensions"))
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.any_value("vector").alias("vector"),
        )
    )
    nodes, n_nodes = materialize_with_count(deduplicated, "distinct-vectors")
    edges = materialize(_find_similarity_edges(nodes, search), "vector-links")

    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    n_links = F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))
    degrees = nodes.join(degrees, "node", "left").withColumn("n_links", n_links)
    degrees = degrees.select("fingerprint", "node", "n_links")
    members = lookup(
        fingerprinted.drop("vector"),
        degrees,
        "fingerprint",
        "left",
        small=fits_broadcast(degrees, n_nodes),
    )
    members = materialize(members.drop("fingerprint"), "vector-members")
    duplicate_edges = members.filter(F.col("vec_id") != F.col("node")).select(
        "vec_id", "node"
    )
    labels, _ = connected_components(
        duplicate_edges.union(edges.select("node", "root"))
    )
    return members.join(
        labels.withColumnRenamed("node", "vec_id"), "vec_id", "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.col("component").isNull().alias("kept"),
    )
