"""Test that sequence packing places every token exactly once with little padding."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelflists.llm import queries
from shelflists.llm.differencing import balance_windows, fit_windows
from shelflists.llm.packing import Packer
from shelflists.llm.tokenizer import tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import collect_multiset, create_df


@pytest.fixture(scope="module")
def file():
    return tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids_of(file):
    tokenizer = Tokenizer.from_file(file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def check_packing_utilization(pieces, capacity):
    """Assert that sequences are contiguous and within capacity, and return their utilization."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths.total() / (capacity * len(sequence_lengths))


def test_differencing_matches_known_partitions():
    sizes = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(balance_windows(sizes, 2), sizes)) == [14, 16]
    assert sorted(np.bincount(balance_windows(sizes, 3), sizes)) == [8, 11, 11]


def test_window_count_increases_when_capacity_is_exceeded():
    sizes = np.array([8, 7, 6, 5, 4])
    assert [fit_windows(sizes, capacity, 5).max() + 1 for capacity in (16, 15, 10)] == [
        2,
        3,
        4,
    ]
    assert fit_windows(sizes, 15, max_windows=2) is None


@settings(deadline=None)
@given(st.lists(st.integers(1, 32), min_size=1, max_size=60))
def test_windows_are_non_empty_and_within_capacity(sizes):
    loads = np.bincount(fit_windows(np.array(sizes), 32, len(sizes)), sizes)
    assert 0 < loads.min() and loads.max() <= 32


def test_sample_and_edge_case_tokens_are_packed_exactly_once(spark, tiny_dir, ids_of):
    sample_texts = [
        doc.text for doc in queries.read_table(spark, tiny_dir, "documents").collect()
    ]
    texts = [*sample_texts, *EDGE_CASE_TEXTS, prose(1, 60_000)]
    pieces = queries.packed(documents(spark, texts)).orderBy("start").collect()
    expected_ids = [np.array(ids_of(text), "<u4") for text in texts]
    packed_counts = Counter()
    for piece in pieces:
        ids = expected_ids[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert [packed_counts[i] for i in range(len(texts))] == [
        len(ids) for ids in expected_ids
    ]
    assert check_packing_utilization(pieces, 2048) >= 0.97


def test_splits_short_documents_only_to_reduce_padding(spark, file):
    docs = documents(spark, [" a" * 34] * 200)
    assert (
        check_packing_utilization(
            Packer(file, 1, capacity=64).pieces(docs).collect(), 64
        )
        >= 0.97
    )
    assert Packer(file, 1, capacity=64, max_padding=0.5).pieces(docs).count() == 200


def test_sequences_match_pieces_regardless_of_partitioning(spark, file):
    docs = documents(spark, [prose(i, i % 40) for i in range(120)])
    packer = Packer(file, 1, capacity=32, group_size=50)
    expected = defaultdict(bytes)
    for piece in packer.pieces(docs).orderBy("offset").collect():
        expected[piece.sequence_id] += piece.ids
    for row in packer.sequences(docs.repartition(5), pad_id=0).collect():
        padded_length = row.n_tokens if row.n_tokens.bit_count() == 1 else 32
        assert row.ids == expected.pop(row.sequence_id).ljust(4 * padded_length, b"\0")
        assert sum(row.lengths) == row.n_tokens and len(row.doc_ids) == len(row.lengths)
    assert not expected


def test_handles_many_duplicates_null_ids_column_name_collisions_and_empty_input(
    spark, file
):
    rows = [(7, "a b", 0)] * 300 + [(None, None, 0)]
    docs = create_df(spark, rows, "doc_id long, text string, group int")
    pieces = Packer(file, 1, capacity=12, max_padding=0.5, group_size=20).pieces(docs)
    assert collect_multiset(pieces, "doc_id", "start", "length") == {
        (7, 0, 3): 300,
        (None, 0, 1): 1,
    }
    assert check_packing_utilization(pieces.collect(), 12) > 0.9
    assert queries.packed(documents(spark, [])).collect() == []
