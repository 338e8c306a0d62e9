"""Test source mixing against reference targets and check the properties of its schedule."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelflists.llm import queries
from shelflists.llm.mixing import mix_sources, named_weights
from tests.llm.support import DOCUMENTS_SCHEMA, documents, words_of
from tests.support import collect_multiset, create_df


def make_sized_documents(spark, sizes_by_source):
    pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [
        (i, "w " * size or None, None, source) for i, (source, size) in enumerate(pairs)
    ]
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


def reference_targets(sizes):
    """Allocate the budget by weight, redistributing excess until no target exceeds 2x source size."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            source: remaining_budget * w / sum(weights.values())
            for source, w in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_meets_targets(docs):
    sizes, sampled_words = Counter(), Counter()
    for doc in docs.collect():
        sizes[doc.source] += len(words_of(doc.text))
    targets = reference_targets(sizes)
    rows = queries.build_training_mix(docs).taken().collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(abs(sampled_words[source] - targets[source]) <= 0.5 for source in sizes)


def test_sample_sources_meet_targets(spark, data_dir):
    assert_meets_targets(queries.read_table(spark, data_dir, "documents"))


def test_edge_case_sources_meet_targets(spark, at_scale):
    sizes = {"": [5], "B": [0, 0], "a": [40_000, 3], None: [9000]}
    sizes |= {"\uffff": [700] * 9, "\U00010000": [1]}
    assert_meets_targets(make_sized_documents(spark, sizes))


def test_blocks_have_equal_size_and_sources_interleave_by_weight(spark):
    docs = make_sized_documents(
        spark, {"a": [7, 30, 13] * 40, "b": [11] * 200, "c": [50] * 40, "unwanted": [9]}
    )
    weights = {"a": 5, "b": 2, "c": 1}
    pieces = mix_sources(
        docs, named_weights(weights), 4000 / 6209, 2, block_size=10
    ).pieces
    slot_sizes = Counter()
    source_by_slot = {}
    word_positions = defaultdict(list)
    for piece in pieces.orderBy("slot", "offset").collect():
        assert piece.offset == slot_sizes[piece.slot]
        slot_sizes[piece.slot] += piece.length
        assert source_by_slot.setdefault(piece.slot, piece.source) == piece.source
        word_positions[piece.doc_id, piece.epoch] += range(
            piece.start, piece.start + piece.length
        )
    assert Counter(slot_sizes.values()) == {10: 400}
    assert all(
        positions == list(range(len(positions)))
        for positions in word_positions.values()
    )
    schedule = list(source_by_slot.values())
    for window_start in range(0, 400, 40):
        source_counts = Counter(schedule[window_start : window_start + 40])
        assert all(
            abs(source_counts[source] - 5 * weight) <= 3
            for source, weight in weights.items()
        )


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs = make_sized_documents(spark, {"a": [5] * 60, "b": [5] * 60})
    baseline, repartitioned, reseeded = (
        collect_multiset(mix_sources(df, F.lit(1), 0.5, seed=seed).taken())
        for df, seed in [(docs, 0), (docs.repartition(7), 0), (docs, 1)]
    )
    assert baseline == repartitioned != reseeded


def test_upsampling_repeats_whole_documents_with_all_columns(spark):
    rows = [(1, "a b", "s", 7)] * 2 + [
        (1, "c", "s", 8),
        (None, "d", "s", 9),
        (2, None, "s", 0),
    ]
    docs = create_df(spark, rows, "doc_id long, text string, source string, size int")
    result = mix_sources(docs, F.lit(1), budget=3, max_epochs=2).documents(docs)
    assert collect_multiset(result) == {rows[0]: 2, rows[2]: 2, rows[3]: 2}


def test_handles_empty_input_and_null_text(spark):
    assert queries.build_training_mix(documents(spark, [])).taken().collect() == []
    assert collect_multiset(
        queries.build_training_mix(documents(spark, [None])).taken()
    ) == {(0, 0, 0, 0.0, 0, "web"): 1}
