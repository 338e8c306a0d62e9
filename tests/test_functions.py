"""Test column expressions on edge cases. The malformed records are synthetic."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from shelflists.functions import marc, times
from shelflists.functions.marc_xml import extract_title_and_author
from shelflists.functions.text import TextRule
from tests.library import marc as record


def evaluate(spark, expression, texts):
    df = spark.range(1).select(F.explode(F.lit(texts)).alias("marc"))
    return [value for (value,) in df.select(expression).collect()]


def test_detects_serials_from_marc_leader_only(spark):
    texts = [
        record("m"),
        record("b"),
        record("s"),
        "<record/>",
        "<leader>00\n0🙂nas",
        None,
    ]
    assert evaluate(spark, marc.is_serial(), texts) == [
        False,
        True,
        True,
        False,
        True,
        None,
    ]
    assert evaluate(spark, marc.bibliographic_level(), texts) == [
        "m",
        "b",
        "s",
        None,
        "s",
        None,
    ]


def test_publication_year_uses_first_field_and_published_in_checks_all(spark):
    texts = [
        record(year=2015).replace('"', "'"),
        record(year=2014),
        record(year=" 201"),
        record(year="19uu") + record(year=2016),
        record()[:50],
    ]
    assert evaluate(spark, marc.publication_year(), texts) == [
        2015,
        2014,
        None,
        None,
        None,
    ]
    assert evaluate(spark, marc.publication_years(), texts) == [
        [2015],
        [2014],
        [],
        [2016],
        [],
    ]
    is_recent = evaluate(spark, marc.published_in([2015, 2016]), texts)
    assert is_recent == [True, False, False, True, False]


def test_extracts_words_from_complete_subfields_even_in_truncated_records(spark):
    text = record(title="Été &amp; " + "sea " * 20_000 + "END", author="Ode, Ana")
    words = ["ode", "ana", "été", "sea", "end"]
    assert evaluate(spark, marc.subfield_words(), [text, text[:-32], ""]) == [
        words,
        words,
        [],
    ]


def test_title_and_author_extraction_requires_well_formed_xml(spark):
    namespaced_xml = (
        "<m:record xmlns:m='urn:x'><m:datafield tag='245'><m:subfield code='b'>no</m:subfield>"
        "<m:subfield code='a'>One</m:subfield><m:subfield code='a'>Two</m:subfield>"
        "</m:datafield></m:record>"
    )
    cases = {
        record(title=" Salt &amp; S&#233;a /\n", author="Ode"): (
            " Salt & Séa /\n",
            "Ode",
        ),
        namespaced_xml: ("One", None),
        record(title="", author="Ode"): (None, "Ode"),
        record(title="Salt & Sea", author="Ode"): None,
        record(title="Salt")[:-3]: None,
        "": None,
        None: None,
    }
    assert evaluate(spark, extract_title_and_author(), list(cases)) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("rule", "passing"),
    [
        (TextRule(), ["DVD", "DVD\n", "dvd", "50%_off (a.b)", "", None]),
        (TextRule(one_of=("DVD",)), ["DVD"]),
        (TextRule(none_of=("DVD", "")), ["DVD\n", "dvd", "50%_off (a.b)"]),
        (TextRule(contains=("%_", "D.D")), ["50%_off (a.b)"]),
        (TextRule(contains_any_case=("Dvd",), lacks=("\n",)), ["DVD", "dvd"]),
        (TextRule(pattern="(DVD|d.d)"), ["DVD"]),
        (TextRule(pattern="_V%"), ["DVD", "DVD\n"]),
    ],
)
def test_text_rules_match_literally(spark, rule, passing):
    texts = ["DVD", "DVD\n", "dvd", "50%_off (a.b)", "", None]
    results = evaluate(spark, rule.test("marc"), texts)
    assert [
        text for text, passed in zip(texts, results, strict=True) if passed
    ] == passing


def test_time_functions_ignore_daylight_saving(spark):
    # DST starts on this date in the session time zone, skipping from 02:00 to 03:00.
    timestamps_df = spark.range(1).select(
        times.timestamp_ntz_lit(datetime(2016, 3, 13, 2, 30)).alias("start"),
        times.timestamp_ntz_lit(datetime(2016, 3, 14)).alias("midnight"),
    )
    assert timestamps_df.select(
        times.microseconds_between("start", "midnight") / 3_600_000_000,
        times.ceil_to_date("start"),
        times.ceil_to_date("midnight"),
        times.year_month("start"),
    ).first() == (21.5, date(2016, 3, 14), date(2016, 3, 14), 201603)


def test_rejects_timezone_aware_datetimes():
    with pytest.raises(ValueError, match="zone"):
        times.timestamp_ntz_lit(datetime(2016, 7, 1, tzinfo=UTC))
