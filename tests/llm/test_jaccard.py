"""Tests for the Jaccard similarity join and connected components, checked against brute force."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflists.llm import jaccard, queries, sql
from shelflists.llm.components import connected_components
from shelflists.llm.jaccard import drop_near_duplicates, near_duplicate_groups
from shelflists.llm.partenum import PartEnum
from shelflists.session import session_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    smallest_reachable,
    run_documents_sql,
    words_of,
)
from tests.support import to_multiset, collect_multiset, create_df


def brute_force_clusters(texts, width, threshold):
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (words_of(text, lower=True) for text in texts)
    ]
    bit_positions = {
        shingle: index for index, shingle in enumerate(set().union(*shingle_sets))
    }
    masks = [
        sum(1 << bit_positions[shingle] for shingle in shingles)
        for shingles in shingle_sets
    ]
    threshold_pct = round(100 * threshold)
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(masks), 2)
        if left
        and 100 * (left & right).bit_count()
        >= threshold_pct * (left | right).bit_count()
    ]
    components = smallest_reachable(range(len(texts)), edges)
    return to_multiset(
        (i, len(shingles), components[i]) for i, shingles in enumerate(shingle_sets)
    )


def apply_random_edits(text, rng, n_edits, vocab_size):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(vocab_size)}"
    return " ".join(words)


@settings(deadline=None, max_examples=500)
@given(
    st.integers(0, 2**32), st.integers(1, 300), st.sampled_from([30, 50, 80, 85, 100])
)
def test_sets_at_similarity_threshold_share_a_signature(seed, n_common, threshold_pct):
    rng = np.random.default_rng(seed)
    scheme = PartEnum(Fraction(threshold_pct, 100))
    elements = rng.integers(0, 2**64, n_common * 100 // threshold_pct, np.uint64)
    frequencies = rng.integers(1, 4, len(elements))
    overlap_start = rng.integers(len(elements) - n_common + 1)
    frequencies[overlap_start : overlap_start + n_common] += 1
    sides = (slice(overlap_start + n_common), slice(overlap_start, None))
    left, right = (
        scheme.signatures(elements[side], frequencies[side]) for side in sides
    )
    assert set(left) & set(right)


def test_sample_documents_match_sql(spark, data_dir):
    expected = run_documents_sql(
        sql.TEXT_DUPLICATES, queries.read_table(spark, data_dir, "documents")
    )
    assert collect_multiset(queries.text_duplicates(spark, data_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(("width", "threshold"), [(4, 0.85), (5, 0.8)])
def test_chains_borderline_duplicates_and_edge_cases_match_brute_force(
    spark, at_scale, width, threshold
):
    rng = random.Random(width)
    shared_prefix = prose(0, 80)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "One\ntwo",
        "É",
        "é",
        prose(1, 150),
    ]
    for _ in range(150):
        texts.append(
            apply_random_edits(rng.choice(texts[-3:]), rng, rng.randint(1, 4), 3)
        )
    texts += [f"{shared_prefix} {prose(i, i % 17)}" for i in range(100, 200)]
    unique_words = [f"w{i}" for i in range(100 + width - 1)]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[: round(100 * threshold) + width - 1]),
    ]
    texts += [prose(2, 50_000), apply_random_edits(prose(2, 50_000), rng, 300, 10**6)]
    rng.shuffle(texts)
    result = near_duplicate_groups(
        documents(spark, texts).repartition(4), width, threshold
    )
    assert collect_multiset(result) == brute_force_clusters(texts, width, threshold)


def test_large_cluster_with_borderline_members_avoids_all_pairs_comparison(
    spark, monkeypatch
):
    rng = random.Random(0)
    candidate_counts = []
    original_verify = jaccard._verified

    def count_and_verify(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    texts = [apply_random_edits(prose(0, 200), rng, 1, 10**6) for _ in range(1500)]
    texts += [apply_random_edits(prose(0, 200), rng, 5, 1) for _ in range(300)]
    assert collect_multiset(
        near_duplicate_groups(documents(spark, texts))
    ) == brute_force_clusters(texts, 5, 0.8)
    assert sum(candidate_counts) < 20 * len(texts)


def test_handles_null_ids_duplicate_ids_and_column_collisions(spark):
    texts = [(None, "a"), (3, "a"), (3, "a"), (5, "A"), (5, "b"), (6, "b"), (7, None)]
    rows = [(*row, 0) for row in texts]
    docs = create_df(spark, rows, "doc_id long, text string, component_id int")
    assert collect_multiset(near_duplicate_groups(docs)) == {
        (None, 1, None): 1,
        (3, 1, 3): 2,
        (5, 1, 3): 2,
        (6, 1, 3): 1,
        (7, 0, 7): 1,
    }
    assert collect_multiset(drop_near_duplicates(docs)) == to_multiset(
        [rows[0], rows[1], rows[-1]]
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_handles_chain_spanning_partitions(spark):
    nodes = random.Random(0).sample(range(-(2**40), 2**40), 400)
    edges = [*pairwise(nodes[:300]), *((nodes[-1], node) for node in nodes[300:])]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        labels, n_labels = connected_components(
            create_df(spark, edges, "one long, other long")
        )
    expected = [
        pair for pair in smallest_reachable(nodes, edges).items() if pair[0] != pair[1]
    ]
    assert (collect_multiset(labels), n_labels) == (to_multiset(expected), 398)
