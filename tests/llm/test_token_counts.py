"""Test the encoder's whole-token fast path against the reference tokenizer libraries."""

from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from shelflists.llm import queries, tokenizer
from shelflists.llm.token_counts import count_tokens
from shelflists.llm.tokenizer import Encoder, tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, prose
from tests.support import collect_multiset, create_df

PIECES = "piece_bpe_32k.model"
BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
SNIPPETS = [
    *" \n\r\t\u00a0\u3000\u180e'.1éà▁\U0001f600",
    *("  ", "'s", "the", " the", "ing", ");", "<|endoftext|>", "<s>"),
]


@cache
def encoder(name):
    return Encoder(tokenizer_path(name))


@cache
def library(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    hf_tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: hf_tokenizer.encode(text, add_special_tokens=False).ids


def assert_same_ids(name, texts):
    ids, lengths = encoder(name).encode(pa.array(texts, pa.string()))
    expected = [library(name)(text) for text in texts]
    assert lengths.tolist() == [len(token_ids) for token_ids in expected]
    assert ids.tolist() == [i for token_ids in expected for i in token_ids]


@pytest.mark.parametrize("name", [PIECES, BYTES, WORDS])
@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(SNIPPETS) | st.text(max_size=3)).map("".join)
    )
)
def test_token_ids_match_reference_library(name, texts):
    assert_same_ids(name, texts)


@pytest.mark.parametrize("name", [PIECES, BYTES, WORDS])
def test_encodes_edge_case_texts_when_cache_is_full(name, monkeypatch):
    monkeypatch.setattr(tokenizer, "_MEMO_BYTES", 1)
    for _ in range(2):
        assert_same_ids(name, EDGE_CASE_TEXTS[1:])


def test_merges_only_out_of_vocabulary_pre_tokens(monkeypatch):
    uncached_encoder = Encoder(tokenizer_path(PIECES))
    merge_calls = []
    original_merge = uncached_encoder._library.merge
    monkeypatch.setattr(
        uncached_encoder._library,
        "merge",
        lambda parts: merge_calls.append(parts) or original_merge(parts),
    )
    uncached_encoder.count(pa.array(["the house, the thessinder and the thessinder."]))
    assert merge_calls == [pa.array([" thessinder"])]


def test_fast_path_skips_vocabulary_entries_that_do_not_encode_to_themselves(tmp_path):
    merges = [("a", "b"), ("b", "c"), ("a", "bc")]
    tokens = [*ByteLevel.alphabet(), *map("".join, merges)]
    toy_tokenizer = Tokenizer(BPE({token: i for i, token in enumerate(tokens)}, merges))
    toy_tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    toy_tokenizer.save(f"{tmp_path}/made-up.json")
    assert Encoder(f"{tmp_path}/made-up.json").count(
        pa.array(["abc", "ab"])
    ).tolist() == [2, 1]
    assert encoder(BYTES)._library.merger


def test_sample_token_counts_match_reference_library(spark, data_dir):
    result = collect_by_id(queries.token_counts(spark, data_dir))
    for doc in queries.read_table(spark, data_dir, "documents").collect():
        n_tokens = len(library(PIECES)(doc.text))
        assert result[doc.doc_id][1:] == (
            len(doc.text.encode()),
            n_tokens,
            n_tokens > 4096,
        )


def test_handles_nulls_long_texts_duplicates_and_column_name_collisions(spark):
    long_text = prose(1, 500_000)
    rows = [
        (None, None, "x"),
        (1, "a b", "x"),
        (1, "a b", "x"),
        (2, "a b c", None),
        (3, long_text, "x"),
    ]
    docs = create_df(spark, rows, "doc_id long, text string, n_tokens string")
    result = count_tokens(docs, tokenizer_path(PIECES), limit=2)
    assert collect_multiset(result, "doc_id", "n_bytes", "n_tokens", "over_limit") == {
        (None, 0, 0, False): 1,
        (1, 3, 2, False): 2,
        (2, 5, 3, True): 1,
        (3, len(long_text), len(library(PIECES)(long_text)), True): 1,
    }
    assert count_tokens(documents(spark, []), tokenizer_path(PIECES), 2).collect() == []
