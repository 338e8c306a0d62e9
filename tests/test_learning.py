"""Tests that the models beat baselines on held-out data and handle sparse or malformed input."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import fmean

import pytest

from shelflists.catalog import Catalog, ParquetCatalog
from shelflists.learning import queries
from shelflists.learning.audience import AUDIENCES
from shelflists.learning.recommend import CONTEXT_WINDOW, build_cooccurrence_pairs
from shelflists.learning.themes import build_theme_lists
from shelflists.operators.sql import COMMON
from tests.library import AS_OF, marc
from tests.support import to_multiset, run_sql

CUT = queries.CUT


def test_forecast_beats_mean_and_last_period_baselines(spark, large_dir):
    counts_sql = f"""{COMMON}
        SELECT record,
               count(*) FILTER (xact_start > '2016-06-03' AND xact_start <= '2016-06-17'),
               count(*) FILTER (xact_start > '2016-06-17' AND xact_start <= '2016-07-01')
        FROM titled_loans GROUP BY record HAVING min(xact_start) <= '2016-06-17'"""
    rows = queries.forecast_title_loans(spark, large_dir).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        run_sql(counts_sql, large_dir).fetchall()
    )
    assert all(row.predicted_loans >= 0 for row in rows)

    def sse(samples, predict):
        return sum((predict(row) - row.actual_loans) ** 2 for row in samples)

    mean = fmean(row.actual_loans for row in rows)
    low_demand = [row for row in rows if row.last_loans < 10]
    assert sse(rows, lambda row: row.predicted_loans) < 0.5 * sse(
        rows, lambda row: mean
    )
    assert sse(low_demand, lambda row: row.predicted_loans) < sse(
        low_demand, lambda row: row.last_loans
    )


def test_forecast_has_no_data_leakage_from_after_cutoff(spark, library):
    def get_predictions():
        rows = queries.forecast_title_loans(spark, library.write()).collect()
        return {row.record: row.predicted_loans for row in rows}

    rng = random.Random(0)
    for record in range(1, 60):
        copy = library.copy(record, create_date=CUT - timedelta(days=rng.randrange(99)))
        for _ in range(record):
            library.loan(copy, xact_start=CUT - timedelta(days=rng.randrange(120)))
    before = get_predictions()

    library.loan(copy, times=50, xact_start=CUT + timedelta(microseconds=1))
    library.loan(library.copy(5, create_date=AS_OF), times=50, xact_start=CUT)
    assert get_predictions() == pytest.approx(before, abs=1e-6)


def test_forecast_falls_back_to_last_period_without_history(spark, library):
    library.loan(library.copy(1, create_date=None), times=3, xact_start=CUT)
    assert queries.forecast_title_loans(spark, library.write()).collect() == [
        (1, 3, 0, 3.0)
    ]


def get_titles_by_borrower(input_dir, comparison):
    sql = f"""{COMMON} SELECT usr, list(DISTINCT record) FROM titled_loans
                WHERE usr IS NOT NULL AND xact_start {comparison} '2016-06-17' GROUP BY usr"""
    return {usr: set(records) for usr, records in run_sql(sql, input_dir).fetchall()}


def get_validated_recommendations(spark, input_dir):
    history = get_titles_by_borrower(input_dir, "<=")
    titles = set().union(*history.values())
    user_rows = defaultdict(list)
    for row in sorted(queries.recommend_titles(spark, input_dir).collect()):
        user_rows[row.usr].append(row)
    assert user_rows.keys() <= history.keys()
    for usr, borrowed in history.items():
        records = {row.record for row in user_rows[usr]}
        scores = [row.score for row in user_rows[usr]]
        assert len(records) == min(10, len(titles) - len(borrowed))
        assert records <= titles and not records & borrowed
        assert [row.rank for row in user_rows[usr]] == list(range(1, len(records) + 1))
        assert scores == sorted(scores, reverse=True)
    return {usr: {row.record for row in user_rows[usr]} for usr in history}


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    history = get_titles_by_borrower(data_dir, "<=")
    future = get_titles_by_borrower(data_dir, ">")
    popularity = Counter(record for borrowed in history.values() for record in borrowed)
    ranking = sorted(
        popularity, key=lambda record: (popularity[record], record), reverse=True
    )
    baseline = {
        usr: set([record for record in ranking if record not in borrowed][:10])
        for usr, borrowed in history.items()
    }

    def count_hits(titles_by_user):
        return sum(
            len(records & future.get(usr, set()))
            for usr, records in titles_by_user.items()
        )

    recommendations = get_validated_recommendations(spark, data_dir)
    assert len(set().union(*recommendations.values())) >= 100
    assert count_hits(recommendations) > 1.5 * count_hits(baseline)


def test_recommends_up_to_ten_unseen_titles_per_borrower(spark, library):
    copies = [library.copy(record) for record in range(1, 61)]
    baskets = {
        1: copies,
        2: copies[:57],
        3: copies[10:55],
        4: copies[59:],
        None: copies[:5],
    }
    for usr, basket in baskets.items():
        for copy in basket:
            library.loan(copy, usr=usr, xact_start=CUT)
    recommendations = get_validated_recommendations(spark, library.write())
    assert {usr: len(records) for usr, records in recommendations.items()} == {
        1: 0,
        2: 3,
        3: 10,
        4: 10,
    }


def test_cooccurrence_pairs_scale_linearly_for_heavy_borrowers(spark):
    def count_pairs(n_loans):
        borrowed_df = spark.range(n_loans).selectExpr(
            "id % 30 usr", "id div 7 record", "id since"
        )
        return build_cooccurrence_pairs(borrowed_df, n_loans).count()

    assert (
        count_pairs(45_000) < 2.1 * count_pairs(22_500) <= 2.1 * CONTEXT_WINDOW * 22_500
    )


def test_audience_classifier_macro_recall_on_held_out_titles(spark, large_dir):
    labels_sql = f"""{COMMON}
        SELECT r.id, if(count(DISTINCT audience) = 1, max(audience), NULL), r.id % 5 = 0
        FROM record_entry r LEFT JOIN (
            SELECT record, CASE
                WHEN regexp_matches(shelf_name, 'YA|Young Adult|YOUNG ADULT') THEN 'young_adult'
                WHEN regexp_matches(shelf_name, 'Children|CHILDREN|JUV|Juvenile|YOUTH|Youth')
                    THEN 'kids'
                ELSE 'general' END AS audience
            FROM copies WHERE id <> -1 AND shelf_name IS NOT NULL) ON record = r.id
        WHERE r.id > 0 AND marc IS NOT NULL GROUP BY r.id"""
    rows = queries.classify_title_audience(spark, large_dir).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        run_sql(labels_sql, large_dir).fetchall()
    )
    assert {row.predicted for row in rows} == set(AUDIENCES)
    recalls = [
        fmean(
            row.predicted == audience
            for row in rows
            if row.held_out and row.label == audience
        )
        for audience in AUDIENCES
    ]
    assert fmean(recalls) >= 0.7


def test_classifier_excludes_held_out_labels_from_training(spark, library):
    kids_shelf = library.shelf("JUV")
    examples = {1: ("bunny", kids_shelf), 2: ("taxes", library.main_shelf)}
    examples |= dict.fromkeys(range(5, 100, 5), ("taxes", kids_shelf))
    for record, (title, shelf) in examples.items():
        library.title(record, marc(title=title))
        library.copy(record, location=shelf)
    # Synthetic record with truncated XML.
    library.title(3, "<record")
    library.title(4, None)
    rows = queries.classify_title_audience(spark, library.write()).collect()
    predicted = {row.record: row.predicted for row in rows}
    assert predicted.pop(3) in AUDIENCES
    assert predicted == dict.fromkeys(examples, "general") | {1: "kids"}


def test_classifier_defaults_to_general_without_labels(spark, library):
    library.title(1, "")
    rows = queries.classify_title_audience(spark, library.write()).collect()
    assert rows == [(1, None, False, "general")]


def test_recovers_known_themes_from_text_and_borrower_features(library):
    rng = random.Random(0)
    true_themes = {
        "ships": range(100, 130),
        "soups": range(200, 230),
        "stars": range(300, 330),
    }
    for subject, records in true_themes.items():
        for record in records:
            # One third of the titles have no text, and another third have no loans.
            library.title(record, marc(title=f"the {subject}") if record % 3 else None)
            copy = library.copy(record)
            for usr in rng.sample(records[:8], 0 if record % 3 == 1 else 3):
                library.loan(copy, usr=usr)
    actual = defaultdict(set)
    for row in build_theme_lists(library.catalog(), themes=3).collect():
        assert row.theme_titles == 30
        actual[row.name.split(",")[0]].add(row.record)
    assert actual == {subject: set(records) for subject, records in true_themes.items()}


def test_learned_themes_predict_future_loans_better_than_chance(spark, data_dir):
    source = ParquetCatalog(spark, data_dir)
    tables = {
        name: source[name] for name in ("record_entry", "call_number", "item_copy")
    }
    tables["circulation"] = source["circulation"].filter("xact_start <= '2016-06-17'")
    rows = build_theme_lists(Catalog(spark, tables), places=10**6).collect()
    theme_by_record = {row.record: row.theme for row in rows}
    history = get_titles_by_borrower(data_dir, "<=")
    future = get_titles_by_borrower(data_dir, ">")
    pairs = [
        (theme_by_record[earlier], theme_by_record.get(later))
        for usr, borrowed in history.items()
        for later in future.get(usr, set()) - borrowed
        for earlier in borrowed
    ]
    before, after = (Counter(themes) for themes in zip(*pairs, strict=True))
    chance_agreement = (
        sum(before[theme] * after[theme] for theme in before) / len(pairs) ** 2
    )
    assert fmean(earlier == later for earlier, later in pairs) > 4 * chance_agreement


@pytest.mark.parametrize(
    "query",
    [
        queries.forecast_title_loans,
        queries.recommend_titles,
        queries.classify_title_audience,
        queries.discover_theme_lists,
    ],
)
def test_empty_tables_give_empty_results(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
