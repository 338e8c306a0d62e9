"""Test language identification on held-out samples and against a reference backoff model."""

import math
import zlib
from collections import Counter

import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from shelflists.llm import queries
from shelflists.llm.language import identify_languages, is_identified, learn_languages
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
)
from tests.support import collect_multiset, create_df

TRAINING_TEXTS = {
    "north": prose(1, 900, ("sk", "ol", "var", "en", "dø", "ri")),
    "south": prose(2, 600, ("la", "mi", "en", "ção", "ri", "to")),
}


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [(1, text, lang, None) for lang, text in TRAINING_TEXTS.items()]
    rows += [
        (2, "unlabelled", None, None),
        (3, None, "north", None),
        (4, "123", "mute", None),
    ]
    return learn_languages(create_df(spark, rows, DOCUMENTS_SCHEMA))


def features(word, n):
    padded = f" {word} " if n > 1 else word
    return [padded[i : i + n] for i in range(len(padded) - n + 1)] if n else [word]


def reference_prediction(text):
    words = regex.findall(r"\p{L}[\p{L}\p{M}]*", text.lower())
    scores = Counter()
    for word in words:
        for n in (0, 5, 4, 3, 2, 1):
            counts_by_lang = {
                lang: Counter(
                    f for train_word in sample.split() for f in features(train_word, n)
                )
                for lang, sample in TRAINING_TEXTS.items()
            }
            unseen_prob = 0.1 / max(
                counts.total() for counts in counts_by_lang.values()
            )
            known_features = [
                f
                for f in features(word, n)
                if any(f in counts for counts in counts_by_lang.values())
            ]
            for lang, counts in counts_by_lang.items():
                log_probs = [
                    math.log10(counts[f] / counts.total() or unseen_prob)
                    for f in known_features
                ]
                scores[lang] += sum(log_probs) / max(len(log_probs), 1)
            if known_features:
                break
    best_lang = max(scores, key=scores.get)
    odds = [
        10 ** ((score - scores[best_lang]) / math.sqrt(len(words)))
        for score in scores.values()
    ]
    return best_lang, 1 / sum(odds)


@pytest.mark.parametrize(
    "text", ["en", "Ri, EN!", "xxskolvarxx", "qçq", "ri zzz lamito-sk", "yøy en"]
)
def test_scores_match_reference_backoff(profiles, text):
    (lang,), (score,) = profiles.predict(pa.array([text]))
    assert (lang, pytest.approx(score, rel=1e-5)) == reference_prediction(text)


def test_identifies_held_out_sample_documents(spark, data_dir):
    docs = queries.read_table(spark, data_dir, "documents")
    rows = queries.language_id(spark, data_dir).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_handles_edge_case_texts(spark, profiles):
    texts = [*EDGE_CASE_TEXTS, "日本語", "sk " * 10 + "lamito " * 400_000]
    result = collect_by_id(identify_languages(documents(spark, texts), profiles))
    for i, text in enumerate(texts):
        has_letter = bool(regex.search(r"\p{L}", text or ""))
        assert result[i].lang_pred in (TRAINING_TEXTS if has_letter else ["und"])
        assert 0 <= result[i].score <= has_letter
    assert result[len(texts) - 2][-2:] == ("north", 0.0)
    assert result[len(texts) - 1][-2:] == ("south", 1.0)


def test_handles_duplicate_rows_and_column_name_collisions(spark, profiles):
    docs = create_df(
        spark, [("skolvar", "old")] * 2 + [("7", "old")], "text string, score string"
    )
    result = identify_languages(docs, profiles).withColumn("ok", is_identified())
    assert collect_multiset(result, "lang_pred", "ok") == {
        ("north", True): 2,
        ("und", False): 1,
    }


def test_empty_training_set_predicts_undetermined(spark):
    empty_profiles = learn_languages(documents(spark, []))
    assert collect_multiset(
        identify_languages(documents(spark, ["a"]), empty_profiles), "lang_pred"
    ) == {("und",): 1}
    assert identify_languages(documents(spark, []), empty_profiles).collect() == []


def test_model_respects_max_features(spark, tiny_dir):
    docs = queries.read_table(spark, tiny_dir, "documents")
    capped_profiles = learn_languages(docs, max_features=2400)
    assert (
        1000
        < sum(len(level.gains) for level in capped_profiles.levels.values())
        <= 2400
    )
    misclassified_df = identify_languages(docs, capped_profiles).filter(
        F.col("lang") != F.col("lang_pred")
    )
    assert misclassified_df.count() <= 2
