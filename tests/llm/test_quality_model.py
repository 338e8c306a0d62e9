"""Test the ordinal quality model's fit, held-out accuracy and edge case handling."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelflists.llm import queries
from shelflists.llm.ordinal import SparseRows, fit_ordinal
from shelflists.llm.quality_model import (
    _sample_training_data,
    grade_quality,
    learn_quality,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, prose
from tests.support import collect_multiset, create_df

RATINGS_SCHEMA = "doc_id long, grade int"
GRADE_MARKERS = {1: "dreadful", 3: "passable", 4: "decent", 5: "splendid"}


def make_rated_text(seed, grade):
    return f"{prose(seed, 40)} {GRADE_MARKERS[grade]}"


@pytest.fixture(scope="module")
def model(spark):
    grades = list(GRADE_MARKERS) * 30
    docs = documents(
        spark, [make_rated_text(i, grade) for i, grade in enumerate(grades)] + [None]
    )
    ratings = [*enumerate(grades), (0, 5), (1, None), (None, 2), (999, 2), (120, 1)]
    return learn_quality(docs.union(docs), create_df(spark, ratings, RATINGS_SCHEMA))


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    x = rng.standard_normal((6000, 3))
    ranks = np.searchsorted(
        [-1.0, 0.5, 2.0], x @ [2.0, -1.0, 0.0] + rng.logistic(size=len(x))
    )
    rows = SparseRows(np.full(len(x), 3), np.tile(np.arange(3), len(x)), x.ravel())
    weights, thresholds = fit_ordinal(rows, ranks, 3, l1=1.0)
    assert weights == pytest.approx([2.0, -1.0, 0.0], abs=0.12)
    assert thresholds == pytest.approx([-1.0, 0.5, 2.0], abs=0.12)


def test_grades_unseen_texts_and_selects_by_tail_probability(spark, model):
    assert (
        model.grades.tolist() == list(GRADE_MARKERS)
        and (np.diff(model.thresholds) > 0).all()
    )
    docs = documents(
        spark, [make_rated_text(1000 + grade, grade) for grade in GRADE_MARKERS]
    )
    rows = grade_quality(docs, model, min_grade=4).orderBy("doc_id").collect()
    assert [row.expected_grade for row in rows] == pytest.approx(
        list(GRADE_MARKERS), abs=0.4
    )
    assert [row.kept for row in rows] == [False, False, True, True]


def test_rejects_junk_and_toxic_and_keeps_clean_held_out_documents(spark, large_dir):
    docs, labels = (
        queries.read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    graded_df = queries.grade_documents(docs, labels.filter(~queries.in_first_fold(3)))
    held_out_df = graded_df.join(labels.filter(queries.in_first_fold(3)), "doc_id")
    category = F.expr(
        "CASE WHEN quality = 0 THEN 'junk' WHEN toxic = 1 THEN 'toxic' ELSE 'clean' END"
    )
    keep_rates = dict(
        held_out_df.groupBy(category).agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert (
        keep_rates["clean"] > 0.99
        and keep_rates["junk"] < 0.05
        and keep_rates["toxic"] < 0.05
    )


def test_handles_edge_case_texts_duplicates_and_column_name_collisions(spark, model):
    texts = [*EDGE_CASE_TEXTS, "splendid " * 400_000, "one"]
    docs = documents(spark, texts).withColumn("kept", F.lit("old"))
    result = collect_by_id(grade_quality(docs, model, min_grade=1))
    assert all(1 <= round(row.expected_grade, 9) <= 5 for row in result.values())
    assert [result[i].kept for i in range(len(texts))] == [False] * 3 + [True] * (
        len(texts) - 3
    )
    assert result[3].expected_grade == result[len(texts) - 1].expected_grade


def test_handles_empty_ratings_and_single_grade(spark):
    docs = documents(spark, ["some words", None])
    columns = ("expected_grade", "tail_probability", "kept")
    untrained_model = learn_quality(docs, create_df(spark, [], RATINGS_SCHEMA))
    assert collect_multiset(grade_quality(docs, untrained_model, 1), *columns) == {
        (None, None, True): 1,
        (None, None, False): 1,
    }
    assert grade_quality(documents(spark, []), untrained_model, 1).collect() == []
    single_grade_model = learn_quality(docs, create_df(spark, [(0, 2)], RATINGS_SCHEMA))
    assert collect_multiset(grade_quality(docs, single_grade_model, 3), *columns) == {
        (2.0, 0.0, False): 2
    }


def test_training_sample_respects_row_and_feature_entry_limits(spark):
    docs = documents(spark, [prose(i, 50) for i in range(40)])
    ratings = create_df(spark, [(i, i % 2) for i in range(40)], RATINGS_SCHEMA)
    assert len(_sample_training_data(docs, ratings, 10, 10**6)) == 10
    assert (
        300
        < sum(map(len, _sample_training_data(docs, ratings, 10, 500)["columns"]))
        <= 500
    )
