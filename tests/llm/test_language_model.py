"""Test deleted interpolation against SQL and a dictionary-based reference implementation."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelflists.llm import blocks, queries, sql
from shelflists.llm.language_model import fit_mixture, score_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    run_documents_sql,
    words_of,
)
from tests.support import collect_multiset, create_df


def extract_trigrams(text):
    tokens = ["<start> "] * 2 + words_of(text, lower=True) + ["<end> "]
    return [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]


def count_ngrams(trigrams):
    """Count n-grams and their contexts. Context keys end in None."""
    ngrams = [trigram[-n:] for trigram in trigrams for n in (1, 2, 3)]
    return Counter(ngrams) + Counter((*ngram[:-1], None) for ngram in ngrams)


def reference_scores(texts, train_mask):
    """Score texts with a reference model that does not round its held-out estimates."""
    train_trigrams = [
        extract_trigrams(text)
        for text, is_train in zip(texts, train_mask, strict=True)
        if is_train
    ]
    counts = count_ngrams(
        [trigram for trigrams in train_trigrams for trigram in trigrams]
    )
    uniform_prob = 1 / (
        1 + len({trigram[-1] for trigrams in train_trigrams for trigram in trigrams})
    )

    def estimate_probs(trigram, deleted_counts):
        ngrams = [trigram[-n:] for n in (1, 2, 3)]
        context_counts = [
            counts[*ngram[:-1], None] - deleted_counts[*ngram[:-1], None]
            for ngram in ngrams
        ]
        probs = [
            (counts[g] - deleted_counts[g]) / max(n, 1)
            for g, n in zip(ngrams, context_counts, strict=True)
        ]
        max_order = sum(n > 0 for n in context_counts)
        return (max_order, context_counts[max_order - 1].bit_length()), [
            uniform_prob,
            *probs,
        ]

    held_out_estimates = defaultdict(list)
    for trigrams in train_trigrams:
        doc_counts = count_ngrams(trigrams)
        for bucket, estimates in (
            estimate_probs(trigram, doc_counts) for trigram in trigrams
        ):
            held_out_estimates[bucket].append(estimates)
    weights = {
        bucket: fit_mixture(
            np.array(rows), np.ones(len(rows)), np.arange(4) <= bucket[0]
        )
        for bucket, rows in held_out_estimates.items()
    }

    def log_probability(trigram):
        bucket, estimates = estimate_probs(trigram, Counter())
        uniform_weights = (np.arange(4) <= bucket[0]) / (bucket[0] + 1)
        return math.log10(weights.get(bucket, uniform_weights) @ estimates)

    return [sum(map(log_probability, extract_trigrams(text))) for text in texts]


def test_em_recovers_known_mixture_weights():
    estimates = np.array([[0.5, 0.9, 0.0], [0.5, 0.1, 0.0]])
    weights = fit_mixture(
        estimates, np.array([8e5, 2e5]), np.array([True, True, False])
    )
    assert weights == pytest.approx([0.25, 0.75, 0.0], abs=0.01)


def test_scores_match_reference_model(spark):
    texts = [
        prose(i, 60, ("a", "B", "c")) + " As ever, yours" for i in range(150)
    ] + EDGE_CASE_TEXTS
    docs = documents(spark, texts).repartition(5)
    result = collect_by_id(score_texts(docs, F.col("doc_id") % 4 == 0))
    expected = reference_scores(texts, [i % 4 != 0 for i in range(len(texts))])
    held_out_ids = range(0, len(texts), 4)
    assert [result[i].score for i in held_out_ids] == pytest.approx(
        expected[::4], rel=0.03
    )
    assert sum(row.score for row in result.values()) == pytest.approx(
        sum(expected), rel=0.05
    )


def test_sample_scores_match_sql_and_beat_baseline_on_held_out_data(spark, data_dir):
    result = collect_by_id(queries.text_likelihoods(spark, data_dir))
    docs = queries.read_table(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", queries.in_first_fold(10))
    expected = run_documents_sql(sql.UNIGRAM_LIKELIHOODS, docs)
    assert len(result) == len(expected)
    for doc_id, *expected_metrics in expected:
        assert result[doc_id].held_out == (zlib.crc32(b"%d" % doc_id) % 10 == 0)
        assert list(result[doc_id][2:6]) == pytest.approx(expected_metrics, rel=1e-10)
    held_out_rows = [row for row in result.values() if row.held_out]
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )


def test_multi_hop_counting_matches_single_hop(spark, monkeypatch):
    docs = documents(spark, [prose(i, 100) for i in range(60)]).repartition(6)
    single_hop_scores = collect_multiset(
        score_texts(docs, F.col("doc_id") < 9, order=1)
    )
    monkeypatch.setattr(blocks, "_SHARD_ENTRIES", 150)
    monkeypatch.setattr(blocks, "_BITS_PER_HOP", 2)
    assert (
        collect_multiset(score_texts(docs, F.col("doc_id") < 9, order=1))
        == single_hop_scores
    )


def test_handles_nulls_long_texts_duplicates_and_column_name_collisions(spark):
    rows = [(None, None, 0), (1, "a", 0), (1, "a", 0), (2, "A b " * 600_000, 0)]
    docs = create_df(spark, rows, "doc_id long, text string, score int")
    result = score_texts(docs, F.col("doc_id") == 2, order=2)
    assert collect_multiset(
        result, "doc_id", "held_out", "n_tokens", "n_known", "train_tokens"
    ) == {
        (None, False, 1, 1, 5): 1,
        (1, False, 2, 2, 5): 2,
        (2, True, 1_200_001, 600_001, 5): 1,
    }
    assert all(-math.inf < row.score < 0 for row in result.collect())


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_scores = score_texts(documents(spark, ["a b"]), F.lit(True), order=2)
    assert collect_multiset(untrained_scores) == {(0, True, 3, 0, 0, 0.0, 0.0): 1}
    assert score_texts(documents(spark, []), F.lit(False), order=1).collect() == []
