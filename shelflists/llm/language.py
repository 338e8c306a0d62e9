"""Word-based language identification with backoff to progressively shorter character n-grams.

A word in any language's vocabulary is scored by its log relative frequency in each language. An
out-of-vocabulary word gets the mean score of its longest known n-grams. A language that lacks the
feature gets a fixed penalty (Jauhiainen, Lindén and Jauhiainen, 2016). Scores are stored as
gains relative to that penalty.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflists.llm.arrays import (
    owners,
    ranges,
    sum_segments,
    splitmix64,
    segment_offsets,
    take_segments,
)
from shelflists.llm.words import (
    TokenizedWords,
    add_text_features,
    hash_strings,
    slice_batches,
    split_words,
    text_or_empty,
    utf8_bytes,
)
from shelflists.llm.workspace import keeps_only_model
from shelflists.operators.joins import fits_broadcast, lookup
from shelflists.sources.scratch import materialize

UNDETERMINED = "und"

# Feature levels in backoff order: whole words, then character n-grams of these lengths.
_WHOLE_WORD = 0
_LEVELS = (_WHOLE_WORD, 5, 4, 3, 2, 1)

# An unseen feature is treated as ten times rarer than one that occurs once in the largest language.
_UNSEEN_LOG10_PENALTY = 1.0

# Matches everything except letters and the combining marks that follow them.
_NON_LETTER_PATTERN = r"^\p{M}+|[^\p{L}\p{M}]\P{L}*"


def _tokenize_words(texts: pa.Array) -> TokenizedWords:
    """Split texts into lower-cased sequences of letters."""
    raw = split_words(texts)
    tokens = split_words(
        pc.replace_substring_regex(
            pc.utf8_lower(raw.vocabulary), _NON_LETTER_PATTERN, " "
        )
    )
    lengths = sum_segments(tokens.lengths[raw.codes], raw.lengths)
    return TokenizedWords(
        lengths,
        take_segments(tokens.codes, tokens.lengths, raw.codes),
        tokens.vocabulary,
    )


def _extract_features(words: pa.Array, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hashes at ``level`` and the index of each feature's source word."""
    if level == _WHOLE_WORD:
        return hash_strings(words).view(np.int64), np.arange(len(words))
    # Pad with spaces to mark word boundaries, except for unigrams: a lone space carries no signal.
    padding = " " if level > 1 else ""
    padded = pc.binary_join_element_wise(padding, words, padding, "")
    code_points = np.frombuffer(
        utf8_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    sizes = pc.utf8_length(padded).to_numpy()
    ngram_counts = np.maximum(sizes - level + 1, 0)
    starts = ranges(segment_offsets(sizes), ngram_counts)
    keys = np.zeros(len(starts), np.uint64)
    for offset in range(level):
        keys = splitmix64(keys + code_points[starts + offset])
    return keys.view(np.int64), owners(ngram_counts)


class _FeatureGainTable(NamedTuple):
    """Sparse feature-by-language gains for one model level.

    For each key, ``firsts`` and ``sizes`` give the offset and length of its entries in
    ``languages`` and ``gains``.
    """

    keys: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray
    languages: np.ndarray
    gains: np.ndarray


@dataclass(frozen=True)
class LanguageProfiles:
    """A trained model: languages by descending training size, and feature gains for each level."""

    languages: tuple[str, ...]
    levels: dict[int, _FeatureGainTable]

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        """Return each word's gain per language, from the first level with a known feature."""
        gains = np.zeros((len(self.languages), len(words)))
        unscored = np.arange(len(words))
        for level, table in self.levels.items():
            keys, word_idx = _extract_features(words.take(unscored), level)
            key_idx = np.minimum(np.searchsorted(table.keys, keys), len(table.keys) - 1)
            is_known = table.keys[key_idx] == keys
            key_idx = key_idx[is_known]
            word_idx = word_idx[is_known]
            n_known = np.bincount(word_idx, minlength=len(unscored))
            entries = ranges(table.firsts[key_idx], table.sizes[key_idx])
            word_idx = np.repeat(word_idx, table.sizes[key_idx])
            flat_idx = table.languages[entries] * len(words) + unscored[word_idx]
            np.add.at(
                gains.reshape(-1), flat_idx, table.gains[entries] / n_known[word_idx]
            )
            unscored = unscored[n_known == 0]
        return gains

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and confidence score for each text."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        words = _tokenize_words(texts)
        word_gains = self._word_gains(words.vocabulary)
        totals = np.array(
            [sum_segments(gains[words.codes], words.lengths) for gains in word_gains]
        )
        # Words in a text are not independent, so n words get an effective weight of sqrt(n).
        log_ratios = (totals - totals.max(axis=0)) / np.sqrt(
            np.maximum(words.lengths, 1)
        )
        confidence = np.where(
            totals.any(axis=0), 1 / (10.0**log_ratios).sum(axis=0), 0.0
        )
        predictions = np.array(self.languages, object)[totals.argmax(axis=0)]
        return np.where(words.lengths > 0, predictions, UNDETERMINED), confidence


def _split_by_language(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    return (
        (lang, batch.filter(pc.equal(batch["lang"], lang)))
        for lang in batch["lang"].unique()
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        for lang, rows in _split_by_language(batch):
            _, codes, words = _tokenize_words(rows["text"])
            counts = np.bincount(codes, minlength=len(words))
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(words)), "text": words, "n": counts}
            )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        for lang, rows in _split_by_language(batch):
            for level in _LEVELS:
                keys, word_idx = _extract_features(rows["text"], level)
                keys, codes = np.unique(keys, return_inverse=True)
                counts = np.bincount(codes, rows["n"].to_numpy()[word_idx]).astype(
                    np.int64
                )
                columns = [
                    pa.repeat(lang, len(keys)),
                    np.full(len(keys), level),
                    keys,
                    counts,
                ]
                yield pa.record_batch(columns, ["lang", "level", "key", "n"])


def _select_top_features(features: DataFrame, max_features: int) -> DataFrame:
    """Keep the most frequent features, splitting ``max_features`` evenly by language and level.

    Adds ``total``, the sum of counts for the language and level before pruning. Cutoffs come from a
    frequency histogram, so no task has to sort a language's vocabulary.
    """
    profile_cols = ["lang", "level"]
    histogram = materialize(
        features.groupBy(*profile_cols, "n").count(), "counts-of-counts"
    )
    n_profiles = histogram.select(*profile_cols).distinct().count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*profile_cols).orderBy(F.desc("n"))
    )
    cutoffs = (
        histogram.withColumn("fits", cumulative_count * n_profiles <= max_features)
        .groupBy(*profile_cols)
        .agg(
            F.min(F.when(F.col("fits"), F.col("n"))).alias("least"),
            F.sum(F.col("n") * F.col("count")).alias("total"),
        )
    )
    features = lookup(
        features, cutoffs, profile_cols, small=fits_broadcast(cutoffs, n_profiles)
    )
    return features.filter(F.col("n") >= F.col("least")).drop("least")


@keeps_only_model
def learn_languages(docs: DataFrame, max_features: int = 600_000) -> LanguageProfiles:
    """Train language profiles on the full ``text`` of every row with a non-null ``lang``.

    All words and n-grams are counted, including those in duplicate rows. The model keeps up to
    ``max_features`` of the most frequent, which bounds the data sent to tasks. Rarer words are
    handled by backoff.
    """
    labelled = docs.select(F.col("lang").cast("string"), text_or_empty().alias("text"))
    features = (
        labelled.filter(F.col("lang").isNotNull())
        .mapInArrow(_count_words, "lang string, text string, n long")
        .groupBy("lang", "text")
        .agg(F.sum("n").alias("n"))
        .mapInArrow(_count_features, "lang string, level long, key long, n long")
        .groupBy("lang", "level", "key")
        .agg(F.sum("n").alias("n"))
    )
    top_features = _select_top_features(
        materialize(features, "language-features"), max_features
    ).toArrow()

    sizes = top_features.group_by("lang").aggregate([("total", "max")])
    languages = sizes.sort_by([("total_max", "descending"), ("lang", "ascending")])[
        "lang"
    ]
    levels = {}
    for level in _LEVELS:
        rows = top_features.filter(pc.equal(top_features["level"], level)).sort_by(
            "key"
        )
        if len(rows):
            totals = rows["total"].to_numpy()
            gains = (
                np.log10(rows["n"].to_numpy() / totals * totals.max())
                + _UNSEEN_LOG10_PENALTY
            )
            index = np.unique(
                rows["key"].to_numpy(), return_index=True, return_counts=True
            )
            lang_idx = pc.index_in(rows["lang"], languages.combine_chunks()).to_numpy()
            levels[level] = _FeatureGainTable(
                *index, lang_idx, gains.astype(np.float32)
            )
    return LanguageProfiles(tuple(languages.to_pylist()), levels)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based only on the full ``text``.

    Text that is null or has no letters gets ``und`` with score 0, as does all text if the model has
    no languages. Ties resolve to the language with the most training text; text with no known
    features is such a tie, with score 0. Every row is scored, including duplicates, and empty input
    produces no rows. Other columns pass through unless an added column has the same name.
    """
    return add_text_features(docs, "lang_pred string, score double", profiles.predict)


def is_identified(min_score: float = 0.5) -> Column:
    """Check whether ``identify_languages`` found a language scoring at least ``min_score``."""
    return (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
