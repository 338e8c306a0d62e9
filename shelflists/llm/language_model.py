"""Scoring texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates
of orders 1 to n. The weights depend on a bucket: the longest context that training has seen, and
how often. They are learned by expectation-maximisation on held-out counts, for which each training
document in turn is deleted from the counts and predicted from all the others.

The counts cover every training token, are never pruned and stay spread over the cluster.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflists.llm.arrays import (
    owners,
    pack,
    sum_segments,
    splitmix64,
    segment_offsets,
    unpack,
)
from shelflists.llm.blocks import Block, Corpus, iter_block_rows, get_corpus_totals
from shelflists.llm.workspace import keeps_only_result
from shelflists.sources.scratch import materialize

_END_TOKEN = splitmix64(np.array([1]))[0]

# Added to every count by the unigram baseline.
_BASE_PSEUDO_COUNT = 0.1

# Held-out events are counted in cells, by bucket and by how many halvings each estimate lies below
# the best one. The last level stands for an estimate of zero.
_LEVEL_BITS = 5
_ZERO_LEVEL = (1 << _LEVEL_BITS) - 1
_BUCKETS_PER_ORDER = 64
MAX_ORDER = 5

_EM_STEPS = 60

_COUNTS_SCHEMA = (
    "doc_id array<long>, held_out array<boolean>, lengths binary, counts array<binary>,"
    " cell array<long>, events array<long>"
)
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double"
)


def _prepare_tokens(row: Mapping) -> tuple[Block, np.ndarray]:
    """A block with an end token after each text, and which of its tokens are for training."""
    lengths, words = Block.of(row)
    trains = np.repeat(~np.array(row["held_out"]), lengths + 1)
    return Block(lengths + 1, np.insert(words, np.cumsum(lengths), _END_TOKEN)), trains


def _count_training_ngrams(n: int, row: Mapping) -> tuple[np.ndarray, np.ndarray]:
    block, trains = _prepare_tokens(row)
    keys, codes = np.unique(block.n_grams(n), return_inverse=True)
    return keys, np.bincount(codes[trains], minlength=len(keys))


def _estimate_probabilities(
    counts: np.ndarray, lengths: np.ndarray, n_tokens, n_docs: int, n_types: int
):
    """Each token's bucket and its estimates of order 0 and up, from its counts of order 1 and up.

    The context of an n-gram is the shorter n-gram that ends one token earlier, or a text's start.
    """
    contexts = np.roll(counts, (1, 1), axis=(0, 1))
    contexts[1:, segment_offsets(lengths)] = n_docs
    contexts[0] = n_tokens
    longest = np.count_nonzero(contexts, axis=0)
    frequency = contexts[np.maximum(longest - 1, 0), np.arange(len(longest))]
    buckets = longest * _BUCKETS_PER_ORDER + np.frexp(frequency)[1]
    uniform = np.full(counts.shape[1], 1 / (n_types + 1))
    return buckets, np.vstack([uniform, counts / np.maximum(contexts, 1)])


def _quantize_estimates(buckets: np.ndarray, estimates: np.ndarray) -> np.ndarray:
    best = estimates.max(axis=0)
    for estimate in estimates:
        with np.errstate(divide="ignore"):
            halvings = np.minimum(np.rint(np.log2(best / estimate)), _ZERO_LEVEL)
        buckets = buckets << _LEVEL_BITS | halvings.astype(np.int64)
    return buckets


def _usable_orders(buckets: np.ndarray, order: int) -> np.ndarray:
    """The orders that a bucket mixes: those whose context has been seen."""
    return np.arange(order + 1) <= buckets[..., None] // _BUCKETS_PER_ORDER


def fit_mixture(
    estimates: np.ndarray, events: np.ndarray, usable: np.ndarray
) -> np.ndarray:
    """The most likely weights for rows of estimates seen ``events`` times each.

    Each usable column is credited one event, so that no token ever gets probability zero.
    """
    weights = usable / usable.sum()
    for _ in range(_EM_STEPS):
        credit = weights * ((events / (estimates @ weights)) @ estimates) + usable
        weights = credit / credit.sum()
    return weights


def _fit_bucket_weights(counted: DataFrame, order: int) -> np.ndarray:
    """The weights of every bucket. Each is fitted in a task, on a bounded number of cells."""

    def fit_bucket(cells: pa.Table) -> pa.Table:
        cells, bucket = cells.sort_by("cell"), cells["bucket"][0].as_py()
        shifts = _LEVEL_BITS * np.arange(order, -1, -1)
        levels = cells["cell"].to_numpy()[:, None] >> shifts & _ZERO_LEVEL
        estimates = np.where(levels < _ZERO_LEVEL, 0.5**levels, 0.0)
        usable = _usable_orders(np.array(bucket), order)
        weights = fit_mixture(estimates, cells["events"].to_numpy(), usable)
        return pa.table({"bucket": [bucket], "weights": [weights]})

    fitted = (
        counted.select(F.inline(F.arrays_zip("cell", "events")))
        .groupBy("cell")
        .agg(F.sum("events").alias("events"))
        .withColumn("bucket", F.shiftright("cell", _LEVEL_BITS * (order + 1)))
        .groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket long, weights array<double>")
    )
    usable = _usable_orders(np.arange((order + 1) * _BUCKETS_PER_ORDER), order)
    weights = usable / usable.sum(axis=1, keepdims=True)
    for bucket, learned in fitted.collect():
        weights[bucket] = learned
    return weights


def _count_positions(
    order: int,
    n_tokens: int,
    n_docs: int,
    n_types: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Each block's training counts at every token, and its held-out events by cell."""
    for row in iter_block_rows(batches):
        block, trains = _prepare_tokens(row)
        text = owners(block.lengths)[trains]
        counts = np.zeros((order, len(trains)), np.int64)
        others = np.zeros((order, len(text)), np.int64)
        for index in range(order):
            codes = np.unique(block.n_grams(index + 1), return_inverse=True)[1]
            counts[index] = get_corpus_totals(row, index)[codes]
            in_text = text << 32 | codes[trains]
            _, same, own = np.unique(in_text, return_inverse=True, return_counts=True)
            others[index] = counts[index, trains] - own[same]
        sizes = block.lengths[~np.array(row["held_out"])]
        deleted = _estimate_probabilities(
            others, sizes, n_tokens - block.lengths[text], n_docs - 1, n_types
        )
        cells, events = np.unique(_quantize_estimates(*deleted), return_counts=True)
        yield pa.record_batch(
            {
                "doc_id": pa.array([row["doc_id"]], pa.list_(pa.int64())),
                "held_out": [row["held_out"]],
                "lengths": [pack(block.lengths)],
                "counts": [list(map(pack, counts))],
                "cell": [cells],
                "events": [events],
            }
        )


def _score_documents(
    weights: np.ndarray,
    n_tokens: int,
    n_docs: int,
    n_types: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for row in iter_block_rows(batches):
        lengths = unpack(row["lengths"])
        counts = np.array(list(map(unpack, row["counts"])))
        buckets, estimates = _estimate_probabilities(
            counts, lengths, n_tokens, n_docs, n_types
        )
        base = (counts[0] + _BASE_PSEUDO_COUNT) / (
            n_tokens + _BASE_PSEUDO_COUNT * (n_types + 1)
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(row["doc_id"], pa.int64()),
                "held_out": row["held_out"],
                "n_tokens": lengths,
                "n_known": sum_segments(counts[0] > 0, lengths),
                "train_tokens": np.full(len(lengths), n_tokens),
                "base_score": sum_segments(np.log10(base), lengths),
                "score": sum_segments(
                    np.log10((weights[buckets].T * estimates).sum(axis=0)), lengths
                ),
            }
        )


@keeps_only_result
def score_texts(docs: DataFrame, held_out: Column, order: int = 3) -> DataFrame:
    """Score each whole ``text`` with a model of all rows that are not ``held_out``.

    The tokens are the words with A-Z lower-cased, and one end token. A row has its ``doc_id``,
    ``held_out``, ``n_tokens``, those seen in training (``n_known``), all ``train_tokens``, and its
    log10 probability under an add-0.1 unigram model (``base_score``) and this one (``score``).

    A null text is empty, so it has just the end token. A null ``held_out`` is false. Every row is a
    document of its own, also if it is repeated or its id is null. Without training rows every token
    is the one unknown word, and both scores are 0. Other columns are not read, and an empty table
    gives no rows.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
    flag = F.coalesce(held_out, F.lit(False)).alias("held_out")
    texts = docs.select(F.col("doc_id").cast("long"), flag, "text")
    corpus = Corpus.store(texts, ["doc_id", "held_out"])
    totals = [
        corpus.totals(partial(_count_training_ngrams, n + 1)) for n in range(order)
    ]

    n_training = F.size(F.array_remove("held_out", True))
    n_docs = corpus.blocks.select(F.sum(n_training)).first()[0] or 0
    n_tokens, n_types = totals[0].select(F.sum("n_summed"), F.sum("n_counted")).first()
    sizes = (n_tokens or 0, n_docs, n_types or 0)

    count = partial(_count_positions, order, *sizes)
    counted = materialize(
        corpus.with_totals(*totals).mapInArrow(count, _COUNTS_SCHEMA), "counts"
    )
    score = partial(_score_documents, _fit_bucket_weights(counted, order), *sizes)
    return counted.drop("cell", "events").mapInArrow(score, _SCORES_SCHEMA)
