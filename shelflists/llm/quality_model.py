"""Text quality classifier trained on graded ratings by ordinal regression on hashed features."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflists.llm.arrays import (
    to_list_array,
    owners,
    sum_segments,
    splitmix64,
    segment_offsets,
)
from shelflists.llm.ordinal import SparseRows, fit_ordinal, tail_probabilities
from shelflists.llm.words import (
    TokenizedWords,
    add_text_features,
    hash_strings,
    split_words,
    utf8_bytes,
)
from shelflists.llm.workspace import keeps_only_model
from shelflists.operators.joins import filter_by_keys
from shelflists.sources.scratch import materialize

_HASH_BITS = 22
_WORD, _STEM, _SHAPE, _REPETITION, _LENGTH = range(5)

# Words with the same prefix share a feature, so rare forms benefit from ratings of related forms.
_STEM_LENGTH = 5

# Features use relative frequencies so scores don't grow with text length. Word features saturate
# at this frequency, and the scales make the feature types comparable under a single penalty.
_SATURATION_FREQUENCY = 0.015
_WORD_SCALE = 5.0
_FREQUENCY_SCALE = 16.0

_MAX_REPEATS = 32

# Lookup table for word shapes: letters and digits map to their class, other bytes to themselves.
_BYTE_CLASSES = np.arange(256, dtype=np.int64)
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = ord("A")
_BYTE_CLASSES[list(string.ascii_lowercase.encode())] = ord("a")
_BYTE_CLASSES[list(string.digits.encode())] = ord("0")
_BYTE_CLASSES[128:] = ord("a")


def _hash_to_columns(feature_type: int, keys: np.ndarray) -> np.ndarray:
    hashes = splitmix64(splitmix64(keys) + np.uint64(feature_type))
    return (hashes >> np.uint64(64 - _HASH_BITS)).astype(np.int64)


def _scale_frequencies(shares: np.ndarray) -> np.ndarray:
    return _FREQUENCY_SCALE * shares


def _saturate_frequencies(shares: np.ndarray) -> np.ndarray:
    return _WORD_SCALE * np.minimum(shares / _SATURATION_FREQUENCY, 1.0)


def _encode_word_shapes(words: pa.Array) -> np.ndarray:
    """Pack the character classes of each word's first, middle and last byte into an integer."""
    data, sizes = utf8_bytes(words)
    first, middle, last = _BYTE_CLASSES[
        data[segment_offsets(sizes) + [0 * sizes, sizes // 2, sizes - 1]]
    ]
    return first << 16 | middle << 8 | last


def _count_bigram_repeats(words: TokenizedWords, doc_indices: np.ndarray) -> np.ndarray:
    """Count each bigram's occurrences within its document, returning one entry per word."""
    bigram_hashes = splitmix64(
        np.roll(words.codes, 1).astype(np.int64) << 32 | words.codes
    )
    bigram_hashes[segment_offsets(words.lengths)[words.lengths > 0]] = 0
    keys = doc_indices << 40 | (bigram_hashes >> np.uint64(24)).astype(np.int64)
    counts = np.unique(keys, return_counts=True)[1]
    return np.repeat(counts, counts)


def extract_hashed_features(texts: pa.Array) -> SparseRows:
    """Extract hashed word, stem, word shape, bigram repetition and length features per text."""
    words = split_words(texts)
    doc_indices = owners(words.lengths)
    codes = words.codes
    normalized = pc.utf8_lower(pc.ascii_trim(words.vocabulary, string.punctuation))
    stems = pc.utf8_slice_codeunits(normalized, 0, _STEM_LENGTH)
    log_repeats = np.log2(
        np.minimum(_count_bigram_repeats(words, doc_indices), _MAX_REPEATS)
    )
    feature_groups = [
        (
            _hash_to_columns(_WORD, hash_strings(normalized))[codes],
            _saturate_frequencies,
        ),
        (_hash_to_columns(_STEM, hash_strings(stems))[codes], _saturate_frequencies),
        (
            _hash_to_columns(_SHAPE, _encode_word_shapes(words.vocabulary))[codes],
            _scale_frequencies,
        ),
        (_hash_to_columns(_REPETITION, log_repeats), _scale_frequencies),
    ]
    flat_indices = [
        np.arange(len(texts)) << _HASH_BITS
        | _hash_to_columns(_LENGTH, np.log2(words.lengths + 1))
    ]
    values = [np.ones(len(texts))]
    for columns, transform in feature_groups:
        unique_indices, counts = np.unique(
            doc_indices << _HASH_BITS | columns, return_counts=True
        )
        flat_indices.append(unique_indices)
        values.append(transform(counts / words.lengths[unique_indices >> _HASH_BITS]))
    order = np.argsort(np.concatenate(flat_indices), kind="stable")
    rows, columns = np.divmod(np.concatenate(flat_indices)[order], 1 << _HASH_BITS)
    lengths = np.bincount(rows, minlength=len(texts))
    return SparseRows(lengths, columns, np.concatenate(values)[order])


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: grades in ascending order, thresholds between them and nonzero weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of each grade for each text."""
        weights = np.zeros(1 << _HASH_BITS, np.float32)
        weights[self.columns] = self.weights
        tail_probs = tail_probabilities(
            extract_hashed_features(texts).dot(weights), self.thresholds
        )
        return np.abs(np.diff(tail_probs, prepend=1.0, append=0.0))


def _build_feature_arrays(texts: pa.Array) -> list[pa.Array]:
    lengths, columns, values = extract_hashed_features(texts)
    return [
        to_list_array(columns.astype(np.int32), lengths),
        to_list_array(values.astype("f4"), lengths),
    ]


def _sample_training_data(
    docs: DataFrame, ratings: DataFrame, max_rows: int, max_entries: int
):
    """Collect features and grades of rated documents in hash order until either limit is hit."""
    rated_docs = (
        ratings.groupBy("doc_id")
        .agg(F.min("grade").cast("double").alias("grade"))
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id"))
    )
    sampled_ratings = materialize(
        rated_docs.orderBy("draw").limit(max_rows), "rated-sample"
    )
    texts = filter_by_keys(
        docs.select("doc_id", "text"), sampled_ratings, "doc_id", max_rows
    )
    texts = (
        texts.groupBy("doc_id")
        .agg(F.max("text").alias("text"))
        .join(sampled_ratings, "doc_id")
    )
    features = add_text_features(
        texts, "columns array<int>, values array<float>", _build_feature_arrays
    )
    sample = materialize(features.drop("text"), "rated-features")
    sizes = (
        sample.select("draw", F.size("columns").alias("size")).toArrow().sort_by("draw")
    )
    over_limit_hashes = sizes["draw"].filter(
        np.cumsum(sizes["size"].to_numpy()) > max_entries
    )
    if len(over_limit_hashes):
        sample = sample.filter(F.col("draw") < over_limit_hashes[0].as_py())
    return sample.toArrow().sort_by("draw")


@keeps_only_model
def learn_quality(
    docs: DataFrame,
    ratings: DataFrame,
    max_rows: int = 8000,
    max_entries: int = 2_500_000,
    l1: float = 1.0,
) -> QualityModel:
    """Fit a model to ``ratings`` (``doc_id`` and a numeric ``grade``, where higher is better).

    Training uses a deterministic sample of at most ``max_rows`` rated documents with at most
    ``max_entries`` feature values in total. Null ids, null grades and ratings of unknown documents
    are ignored. Rows are deduplicated by id, keeping the lowest grade and the text that sorts last
    by code point.
    """
    sample = _sample_training_data(docs, ratings, max_rows, max_entries)
    grades, labels = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    columns, values = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("columns", "values")
    )
    # Drop features that occur in only one document to avoid overfitting.
    is_active = np.bincount(columns, minlength=1) > 1
    mask = is_active[columns]
    lengths = sum_segments(mask, pc.list_value_length(sample["columns"]).to_numpy())
    active_columns = np.flatnonzero(is_active)
    features = SparseRows(
        lengths, np.searchsorted(active_columns, columns[mask]), values[mask]
    )
    weights, thresholds = fit_ordinal(features, labels, len(active_columns), l1)
    return QualityModel(
        grades, thresholds, active_columns[weights != 0], weights[weights != 0]
    )


def grade_quality(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of ``min_grade`` or higher) and ``kept``.

    Only the full ``text`` is scored, and null is treated as empty. A document is marked as kept if
    it has at least one word and its tail probability is at least ``min_probability``. A model
    trained without ratings returns null for both scores and keeps every non-blank text. Each row is
    scored independently, including duplicates, and empty input produces no rows. Other columns are
    preserved unless their names collide with an added column.
    """

    def score_batch(texts: pa.Array) -> list:
        has_words = pc.binary_length(pc.ascii_trim_whitespace(texts)).to_numpy() > 0
        if not len(model.grades):
            return [[None] * len(texts), [None] * len(texts), has_words]
        probabilities = model.probabilities(texts)
        tail_probs = np.minimum(
            probabilities[:, model.grades >= min_grade].sum(axis=1), 1.0
        )
        expected_grades = (probabilities * model.grades).sum(axis=1)
        return [
            expected_grades,
            tail_probs,
            has_words & (tail_probs >= min_probability),
        ]

    return add_text_features(
        docs,
        "expected_grade double, tail_probability double, kept boolean",
        score_batch,
    )
