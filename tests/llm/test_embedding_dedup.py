"""Tests for HNSW search and embedding deduplication, checked against brute force."""

import numpy as np
from pyspark.sql import functions as F

from shelflists.llm import queries
from shelflists.llm.embedding_dedup import (
    SearchConfig,
    tune_beam_width,
    near_duplicate_vectors,
)
from shelflists.llm.hnsw import Graph
from tests.llm.support import collect_by_id, smallest_reachable
from tests.support import collect_multiset, create_df

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_with_cosine(vectors, cosine, rng):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_tuning_increases_beam_width_to_meet_target_recall():
    rng = np.random.default_rng(0)
    vectors = l2_normalize(rng.standard_normal((5000, 64))).astype(np.float32)
    graph = Graph.build(vectors)
    assert [len(layer) for layer in graph.layers] == [19, 312, 5000]
    query_vectors = make_vectors_with_cosine(vectors[:1000], 0.71, rng).astype(
        np.float32
    )
    low_recall_width, high_recall_width = (
        tune_beam_width(graph, query_vectors, SearchConfig(0.7, recall))
        for recall in (0.1, 0.99)
    )
    assert low_recall_width < high_recall_width < len(vectors) / 10
    query_ids, neighbor_ids = np.hstack(
        list(graph.within(query_vectors, 0.7, high_recall_width))
    )
    assert (query_ids == neighbor_ids).sum() >= 970


def test_pairs_chains_and_dense_clusters_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.standard_normal((2500, 48)))
    chain = [base[:1]]
    for _ in range(30):
        chain.append(make_vectors_with_cosine(chain[-1], 0.92, rng))
    synthetic_neighbors = [
        make_vectors_with_cosine(base[1:200], 0.9001, rng),
        make_vectors_with_cosine(base[200:400], 0.8999, rng),
        make_vectors_with_cosine(np.repeat(base[400:401], 900, axis=0), 0.99, rng),
        np.repeat(base[400:402], 150, axis=0),
    ]
    vectors = rng.permutation(np.vstack([base, *chain[1:], *synthetic_neighbors]))
    adjacency = (vectors @ vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)
    expected = smallest_reachable(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )

    vectors_df = create_df(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    result = collect_by_id(near_duplicate_vectors(vectors_df), "vec_id")
    degrees = np.array([result[i].n_links for i in range(len(vectors))])
    expected_degrees = adjacency.sum(axis=1)
    assert (degrees <= expected_degrees).all() and degrees.sum() % 2 == 0
    assert (
        degrees[expected_degrees > 0] / expected_degrees[expected_degrees > 0]
    ).mean() >= 0.99
    assert (
        np.mean([row.component_id == expected[i] for i, row in result.items()]) >= 0.995
    )
    assert all(expected[row.component_id] == expected[i] for i, row in result.items())
    assert all(row.kept == (i == row.component_id) for i, row in result.items())


def test_handles_edge_case_vectors_duplicate_rows_and_column_collisions(
    spark, at_scale
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (None, [4.0, 3.0]),
        (20, [1.0, 0.0]),
        (21, [4.0, 3.0]),
    ]
    rows += [
        (22, [1e300, 0.0]),
        (23, [1.0, 0.0, 0.0]),
        (24, [-2.0]),
        (24, [-2.0]),
        (25, [-1e-300]),
    ]
    vectors_df = create_df(spark, rows, VECTORS_SCHEMA).withColumn("node", F.lit("old"))
    assert collect_multiset(
        near_duplicate_vectors(vectors_df, SearchConfig(threshold=0.8))
    ) == {
        **{(i, 0, i, True): 1 for i in [*range(12), None, 23]},
        (20, 2, 20, True): 1,
        (21, 2, 20, False): 1,
        (22, 2, 20, False): 1,
        (24, 2, 24, True): 2,
        (25, 2, 24, False): 1,
    }


def test_sample_embeddings_and_empty_input(spark, tiny_dir):
    sample = (
        queries.read_table(spark, tiny_dir, "embeddings").orderBy("vec_id").collect()
    )
    vectors = l2_normalize(np.array([row.embedding for row in sample]))
    result = queries.vector_duplicates(spark, tiny_dir).orderBy("vec_id").collect()
    expected_degrees = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    assert [row.n_links for row in result] == expected_degrees.tolist()
    assert near_duplicate_vectors(create_df(spark, [], VECTORS_SCHEMA)).collect() == []
