"""Test the array and word-splitting helpers shared by the operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from shelflists.llm.arrays import pack, sum_segments, unpack
from shelflists.llm.words import add_text_features, split_words, text_slices
from tests.llm.support import EDGE_CASE_TEXTS, words_of
from tests.support import collect_multiset, create_df


@given(
    st.lists(
        st.text(" \t\n\x0b\x0c\r\x1c\x85\u00a0abé")
        | st.sampled_from(EDGE_CASE_TEXTS[1:])
    )
)
def test_splits_words_on_ascii_whitespace_only(texts):
    lengths, codes, vocabulary = split_words(
        pa.array(["skipped", *texts], pa.string())[1:]
    )
    assert lengths.tolist() == [len(words_of(text)) for text in texts]
    assert vocabulary.take(codes).to_pylist() == [
        word for text in texts for word in words_of(text)
    ]


@given(st.lists(st.integers(0, 2**64 - 1)))
def test_pack_unpack_round_trip(numbers):
    assert unpack(pack(np.array(numbers, np.uint64)), np.uint64).tolist() == numbers


def test_empty_segments_sum_to_zero():
    assert sum_segments(np.array([1, 2, 3]), np.array([0, 2, 0, 1, 0])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]


@given(st.lists(st.text(max_size=30)))
def test_slices_cover_each_text_once_without_splitting(texts):
    column = pa.array(texts, pa.string())
    assert [
        t
        for row_slice in text_slices(column, 16)
        for t in column[row_slice].to_pylist()
    ] == texts


def test_feature_columns_overwrite_columns_with_same_name(spark):
    docs = create_df(
        spark, [("abc", "old", 1), (None, "old", 2)], "text string, N string, `a.b` int"
    )
    result = add_text_features(
        docs, "n long", lambda texts: [[len(t) for t in texts.to_pylist()]]
    )
    assert result.columns == ["text", "a.b", "n"]
    assert collect_multiset(result, "text", "`a.b`", "n") == {
        ("abc", 1, 3): 1,
        (None, 2, 0): 1,
    }
