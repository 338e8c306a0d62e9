"""Exact corpus counts of word n-grams, looked up for every position without a broadcast.

Documents are materialized once as blocks of dictionary-encoded words. Each block sends its distinct
n-grams and their local counts to the shards that own their 64-bit hashes, and receives the corpus
totals. Responses (``answers``) follow the key order of requests (``questions``), so they omit keys.

Fan-out is limited to a few hundred shards per block. If those shards would be too large, requests
are salted into pools, pre-aggregated and forwarded to finer shards in the same way. This avoids
small messages and bounds each task's input, even for the most frequent n-gram.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflists.llm.arrays import (
    to_list_array,
    pack,
    splitmix64,
    segment_offsets,
    unpack,
    with_memory_reuse,
)
from shelflists.llm.words import hash_strings, slice_batches, split_words, text_or_empty
from shelflists.operators.joins import shuffle_partition_count
from shelflists.sources.scratch import materialize, materialize_with_metrics

# Approximate maximum number of entries that a task aggregates at a time.
_SHARD_ENTRIES = 1 << 20

# A shard id is the bit prefix of its keys. Each hop extends the prefix by at most this many bits.
_BITS_PER_HOP = 9

_BLOCK = "lengths binary, codes binary, hashes binary, n_docs long, n_words long"
_QUESTIONS = "block long, shard long, keys binary, counts binary"
_ANSWERS = "block long, shard long, totals binary, n_summed long, n_counted long"


class Block(NamedTuple):
    """A batch of ASCII-lowercased documents, as per-document word counts and per-word hashes."""

    lengths: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, row: Mapping) -> "Block":
        return cls(
            unpack(row["lengths"]),
            unpack(row["hashes"], np.uint64)[unpack(row["codes"])],
        )

    def n_grams(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each word, padded at the start of a document."""
        doc_offsets = segment_offsets(self.lengths)[self.lengths > 0]
        keys = self.words
        for _ in range(n - 1):
            prefix_hashes = np.roll(keys, 1)
            prefix_hashes[doc_offsets] = 0
            keys = splitmix64(prefix_hashes) + self.words
        return keys


def iter_block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield a partition's block rows as dicts, one at a time."""
    for batch in with_memory_reuse(batches):
        for index in range(len(batch)):
            yield batch[index : index + 1].to_pylist()[0]


class Corpus(NamedTuple):
    """Materialized blocks, with their total document and word counts."""

    blocks: DataFrame
    n_docs: int
    n_words: int

    @classmethod
    def store(cls, docs: DataFrame, passthrough_cols: Sequence[str]) -> "Corpus":
        """Tokenize each full ``text`` and materialize blocks with a list per passthrough column."""

        def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                lengths, codes, vocabulary = split_words(pc.ascii_lower(batch["text"]))
                yield pa.record_batch(
                    {
                        **{
                            name: to_list_array(batch[name], np.array([len(batch)]))
                            for name in passthrough_cols
                        },
                        "lengths": [pack(lengths)],
                        "codes": [pack(codes)],
                        "hashes": [pack(hash_strings(vocabulary))],
                        "n_docs": [len(lengths)],
                        "n_words": [len(codes)],
                    }
                )

        texts = docs.select(*passthrough_cols, text_or_empty().alias("text"))
        list_fields = (f"{name} array<{dtype}>" for name, dtype in texts.dtypes[:-1])
        blocks = texts.mapInArrow(tokenize, ", ".join([*list_fields, _BLOCK]))
        blocks, metrics = materialize_with_metrics(
            blocks.withColumn("block", F.monotonically_increasing_id()),
            "word-blocks",
            docs=F.sum("n_docs"),
            words=F.sum("n_words"),
        )
        return cls(blocks, metrics["docs"] or 0, metrics["words"] or 0)

    def totals(
        self, count_fn: Callable[[dict], tuple[np.ndarray, np.ndarray]]
    ) -> DataFrame:
        """Sum the counts that ``count_fn`` returns for each block's sorted distinct keys.

        Each output row holds one ``shard``'s ``totals`` for one ``block``. Summed over all rows,
        ``n_summed`` gives the grand total and ``n_counted`` the number of keys with nonzero totals.
        """
        n_shards = (self.n_words + self.n_docs) // _SHARD_ENTRIES + 1
        parallelism_bits = min(
            shuffle_partition_count(self.blocks.sparkSession).bit_length(),
            _BITS_PER_HOP,
        )
        shard_bits = max(_next_fanout_bits(n_shards), parallelism_bits)

        def emit_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in iter_block_rows(batches):
                keys, counts = count_fn(row)
                if len(keys):
                    yield from _build_count_requests(
                        row["block"], keys, counts, shard_bits
                    ).to_batches()

        return _resolve_count_requests(
            self.blocks.mapInArrow(emit_requests, _QUESTIONS), shard_bits, n_shards
        )

    def with_totals(self, *totals: DataFrame) -> DataFrame:
        """Left-join ``totals`` results to the blocks as ``answers``, for ``get_corpus_totals``."""
        tagged = [
            df.withColumn("which", F.lit(index)) for index, df in enumerate(totals)
        ]
        by_block = reduce(DataFrame.union, tagged).groupBy("block")
        response = F.struct("which", "shard", "totals")
        responses = by_block.agg(
            F.sort_array(F.collect_list(response)).alias("answers")
        )
        return self.blocks.join(responses.hint("shuffle_hash"), "block", "left")


def get_corpus_totals(row: Mapping, totals_index: int = 0) -> np.ndarray:
    """Return the corpus totals of a block's sorted distinct keys."""
    parts = [
        unpack(response["totals"])
        for response in row["answers"] or ()
        if response["which"] == totals_index
    ]
    return np.concatenate([np.zeros(0, np.int64), *parts])


def _next_fanout_bits(n_partitions: int) -> int:
    """Return the next hop's prefix bits, to reach ``n_partitions`` in the fewest, most even hops."""
    total_bits = max((n_partitions - 1).bit_length(), 1)
    return math.ceil(total_bits / math.ceil(total_bits / _BITS_PER_HOP))


def _resolve_count_requests(
    questions: DataFrame, shard_bits: int, n_shards: int
) -> DataFrame:
    """Materialize the responses, recursively extending ``shard_bits`` to cover ``n_shards``."""
    n_pools = math.ceil(n_shards / (1 << shard_bits))
    if n_pools == 1:
        return materialize(
            questions.groupBy("shard").applyInArrow(_serve_requests, _ANSWERS), "totals"
        )
    hop_bits = _next_fanout_bits(n_pools)

    def forward_requests(pool: pa.Table) -> pa.Table:
        keys, sums, _ = _aggregate_requests(pool)
        return _build_count_requests(
            pool["pool"][0].as_py(), keys, sums, shard_bits + hop_bits
        )

    salted = questions.withColumn("pool", F.pmod(F.xxhash64("block"), F.lit(n_pools)))
    pools = materialize(salted, "questions").groupBy("shard", "pool")
    responses = _resolve_count_requests(
        pools.applyInArrow(forward_requests, _QUESTIONS),
        shard_bits + hop_bits,
        n_shards,
    )
    pool_responses = responses.withColumn(
        "origin", F.shiftright("shard", hop_bits)
    ).groupBy("origin", "block")
    return materialize(
        pools.cogroup(pool_responses).applyInArrow(_relay_responses, _ANSWERS), "totals"
    )


def _build_count_requests(
    block: int, keys: np.ndarray, counts: np.ndarray, shard_bits: int
) -> pa.Table:
    """Build one request row per shard, delta-encoding the sorted keys."""
    shards = (keys >> np.uint64(64 - shard_bits)).astype(np.int64)
    offsets = np.flatnonzero(np.diff(shards, prepend=-1))
    spans = [slice(*bounds) for bounds in pairwise([*offsets.tolist(), len(keys)])]
    return pa.table(
        {
            "block": np.full(len(spans), block),
            "shard": shards[offsets],
            "keys": [pack(np.diff(keys[span], prepend=np.uint64(0))) for span in spans],
            "counts": [pack(counts[span]) for span in spans],
        }
    )


def _aggregate_requests(
    questions: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct keys, their summed counts and each request's indices into them."""
    request_keys = [
        np.cumsum(unpack(deltas, np.uint64)) for deltas in questions["keys"].to_pylist()
    ]
    counts = np.concatenate(
        [unpack(packed) for packed in questions["counts"].to_pylist()]
    )
    keys, codes = np.unique(np.concatenate(request_keys), return_inverse=True)
    key_indices = np.split(codes, np.cumsum([len(part) for part in request_keys])[:-1])
    return keys, np.bincount(codes, counts).astype(np.int64), key_indices


def _serve_requests(questions: pa.Table) -> pa.Table:
    _, totals, key_indices = _aggregate_requests(questions)
    return _build_responses(
        questions, totals, key_indices, totals.sum(), np.count_nonzero(totals)
    )


def _relay_responses(questions: pa.Table, answers: pa.Table) -> pa.Table:
    totals = np.concatenate(
        [*map(unpack, answers.sort_by("shard")["totals"].to_pylist())]
    )
    metrics = (answers[name].to_numpy().sum() for name in ("n_summed", "n_counted"))
    return _build_responses(
        questions, totals, _aggregate_requests(questions)[2], *metrics
    )


def _build_responses(
    questions: pa.Table,
    totals: np.ndarray,
    places: list[np.ndarray],
    n_summed: int,
    n_counted: int,
) -> pa.Table:
    is_first = (np.arange(len(places)) == 0).astype(np.int64)
    return pa.table(
        {
            "block": questions["block"],
            "shard": questions["shard"],
            "totals": [pack(totals[indices]) for indices in places],
            "n_summed": is_first * n_summed,
            "n_counted": is_first * n_counted,
        }
    )
