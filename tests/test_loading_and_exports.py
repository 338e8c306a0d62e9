"""Tests for the loan quarantine and the display feed export."""

from datetime import timedelta
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pytest
from pyspark.sql import functions as F
from shelflists.jobs.feed import write_feed
from shelflists.jobs.queries import list_display_feed
from shelflists.jobs.validation import quarantine_loans
from shelflists.plans.sql import MANAGED
from tests.library import HILL, JUNE
from tests.support import to_multiset, collect_multiset, read_feed_documents, run_sql


def test_invalid_loans_are_quarantined_with_first_failed_check(
    spark, library, tmp_path
):
    copy = library.copy(1)
    library.loan(copy, times=2, checkin_scan_time=JUNE)
    library.loan(-1, xact_start=None)
    library.loan(-1, circ_lib=None)
    library.loan(None, circ_lib=777)
    library.loan(copy, circ_lib=777)
    library.loan(copy, checkin_scan_time=JUNE - timedelta(microseconds=1))
    counts_df = quarantine_loans(library.catalog(), str(tmp_path / "loans"))

    errors = [
        (HILL, "no_start"),
        (None, "placeholder_copy"),
        (777, "unknown_copy"),
        (777, "unknown_library"),
        (HILL, "returned_before_start"),
    ]
    assert collect_multiset(counts_df) == to_multiset(
        [(HILL, "accepted", 2), *((*error, 1) for error in errors)]
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "loans/area=quarantine"))
    assert collect_multiset(quarantine_df, "circ_lib", "verdict") == to_multiset(errors)
    accepted_df = spark.read.parquet(
        str(tmp_path / "loans/area=accepted/verdict=accepted")
    )
    assert collect_multiset(accepted_df) == to_multiset(
        [(copy, HILL, JUNE, JUNE, None, None)] * 2
    )


def first_subfield(marc_xml, tag):
    try:
        document = minidom.parseString(marc_xml or "")
    except ExpatError:
        return None
    for subfield in document.getElementsByTagNameNS("*", "subfield"):
        if (subfield.getAttribute("code"), subfield.parentNode.getAttribute("tag")) == (
            "a",
            tag,
        ):
            return "".join(node.data for node in subfield.childNodes) or None
    return None


@pytest.mark.parametrize("tables", ["data_dir", "hostile_dir"])
def test_feed_has_one_document_per_list(spark, request, tmp_path, tables):
    input_dir = request.getfixturevalue(tables)
    list_items_sql = f"""
        SELECT DISTINCT bucket, target_biblio_record_entry, marc
        FROM bucket_item JOIN record_bucket b ON b.id = bucket
        LEFT JOIN record_entry r ON r.id = target_biblio_record_entry
        WHERE {MANAGED} AND target_biblio_record_entry IS NOT NULL"""
    expected = [
        (
            bucket,
            record,
            first_subfield(marc_xml, "245"),
            first_subfield(marc_xml, "100"),
        )
        for bucket, record, marc_xml in run_sql(list_items_sql, input_dir).fetchall()
    ]
    assert collect_multiset(
        list_display_feed(spark, input_dir, str(tmp_path / "feed"))
    ) == to_multiset(expected)
    assert read_feed_documents(tmp_path / "feed").keys() == {
        bucket for bucket, *_ in expected
    }


def test_large_list_is_written_as_one_sorted_document(spark, tmp_path):
    entries_df = spark.range(150_001).select(
        (F.col("id") > 0).cast("long").alias("bucket"),
        (-F.col("id")).alias("record"),
        F.lit('A "title",\r\n').alias("title"),
    )
    assert (
        write_feed(entries_df, str(tmp_path / "a feed")).exceptAll(entries_df).count()
        == 0
    )
    documents = read_feed_documents(tmp_path / "a feed")
    assert documents[0] == [{"record": 0, "title": 'A "title",\r\n'}]
    assert [entry["record"] for entry in documents[1]] == list(range(-150_000, 0))
    with pytest.raises(ValueError, match="exists already"):
        write_feed(entries_df, str(tmp_path / "a feed"))


def test_feed_parses_xml_with_undeclared_namespace_prefix(spark, library):
    field = "<m:datafield tag='245'><m:subfield code='a'>Salt &amp; Sea</m:subfield></m:datafield>"
    library.title(1, f"<m:record>{field}</m:record>")
    bucket = library.bucket("newitems", stored=[1])
    assert list_display_feed(spark, library.write()).collect() == [
        (bucket, 1, "Salt & Sea", None)
    ]


def test_feed_is_empty_without_lists(spark, empty_dir):
    assert list_display_feed(spark, empty_dir).collect() == []
