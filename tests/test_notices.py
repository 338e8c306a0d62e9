"""Tests for building and parsing notice digests. Patrons and malformed XML are all synthetic."""

from datetime import date, datetime
from hashlib import sha256
from xml.etree import ElementTree

import pytest

from shelflists.notices.digests import DailyRun, all_digests, daily_digests
from shelflists.notices.queries import (
    export_notice_files,
    notice_digest_parse,
    notice_digest_parts,
)
from shelflists.notices.sql import MATCHED_OUTPUTS
from tests.support import to_multiset, collect_multiset, run_sql

DAY = date(2016, 2, 29)
END_OF_DAY = datetime(2016, 2, 29, 23, 59, 59, 999_999)


def document(body):
    return f"<?xml version='1.0' encoding='UTF-8'?>\n<file type='notice'>{body}</file>"


def add_event(library, output_id, template=1, time=END_OF_DAY):
    library.add(
        "trigger_event", event_def=template, template_output=output_id, run_time=time
    )


def test_digest_concatenates_deduplicated_outputs_in_id_order(library):
    for output_id, data in {2**40: "c & d", 3: "b\n", 2: None, -5000: "a"}.items():
        library.add("event_output", id=output_id, data=data)
        add_event(library, output_id)
    for output_id in (3, None, 777):
        add_event(library, output_id)
    add_event(library, 3, template=None)
    add_event(library, 777, template=2, time=datetime(2016, 3, 1))
    catalog = library.catalog()

    assert collect_multiset(all_digests(catalog)) == to_multiset(
        [(1, DAY, 4, document("ab\nc & d")), (2, date(2016, 3, 1), 0, document(""))]
    )
    assert collect_multiset(
        daily_digests(catalog, date(2016, 3, 2), days_back=2)
    ) == to_multiset(
        [
            (1, "2016-02-29", "02-29-2016", 4, document("ab\nc & d")),
            (2, "2016-02-29", "02-29-2016", 0, document("")),
        ]
    )
    with pytest.raises(ValueError, match="negative"):
        daily_digests(catalog, DAY, days_back=-1)


def test_only_digests_without_outputs_have_an_empty_part(library):
    for output_id in (library.add("event_output", id=9000, data="a"), None, 777):
        add_event(library, output_id)
    add_event(library, 777, template=2)
    parts_df = notice_digest_parts(library.spark, library.write())
    assert collect_multiset(parts_df) == to_multiset(
        [(1, DAY, 2, 1, "a"), (2, DAY, 0, 0, "")]
    )


def test_daily_run_filters_outputs_without_shuffle(library, capsys):
    for output_id in range(1, 6):
        library.add("event_output", id=output_id, data="text")
        add_event(
            library,
            output_id,
            time=END_OF_DAY if output_id in (2, 4) else datetime(2016, 1, 1),
        )
    outputs_df = DailyRun.select(library.catalog(), DAY, days_back=0).outputs
    outputs_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(id,2)" in plan and "hashpartitioning" not in plan
    assert collect_multiset(outputs_df, "id") == to_multiset([(2,), (4,)])


def test_export_writes_expected_documents_and_is_idempotent(library, tmp_path):
    for output_id, data in {
        2**40: "é & d",
        3: "b\n",
        2: None,
        -5000: "a" * 3_000_000,
    }.items():
        add_event(library, library.add("event_output", id=output_id, data=data))
    add_event(library, None, template=2)
    input_dir = library.write()
    output_dir = tmp_path / "out"
    manifest = sorted(
        export_notice_files(library.spark, input_dir, str(output_dir)).collect()
    )
    contents = [(output_dir / row.file_name).read_bytes() for row in manifest]
    assert contents == [
        document(body).encode() for body in ("a" * 3_000_000 + "b\né & d", "")
    ]
    assert [row[-2:] for row in manifest] == [
        (len(c), sha256(c).hexdigest()) for c in contents
    ]

    written_paths = set(output_dir.rglob("*"))
    assert collect_multiset(
        export_notice_files(library.spark, input_dir, str(output_dir))
    ) == to_multiset(manifest)
    assert set(output_dir.rglob("*")) == written_paths


def test_malformed_fragment_does_not_affect_other_outputs_of_same_day(library):
    items = (
        '<item due="2016-03-04"><title>Salt &amp; Sea</title></item><item due="soon"/>'
    )
    valid = f'<notice type="overdue"><patron>Ana</patron>{items}</notice>'
    malformed = [
        "<notice><patron>Bo & Co</patron></notice>",
        valid[:-9],
        valid + "<notice",
        "</file>",
    ]
    fragments = [valid + "<notice type='fine'/>\n", None, " \n", *malformed]
    for output_id, data in enumerate(fragments, start=1):
        add_event(library, library.add("event_output", id=output_id, data=data))
    parsed_df = notice_digest_parse(library.spark, library.write()).drop(
        "event_def", "run_day"
    )
    null_fields = (None,) * 4
    assert collect_multiset(parsed_df) == to_multiset(
        [
            (1, 1, 1, "ready", "overdue", "Ana", "Salt & Sea", date(2016, 3, 4), None),
            (1, 1, 2, "ready", "overdue", "Ana", None, None, None),
            (1, 2, 0, "no_patron", "fine", *null_fields),
            (2, 0, 0, "empty", *null_fields, None),
            (3, 0, 0, "empty", *null_fields, None),
            *(
                (output_id, 0, 0, "malformed", *null_fields, raw)
                for output_id, raw in enumerate(malformed, 4)
            ),
        ]
    )


def test_parsing_matches_elementtree(spark, data_dir):
    expected = []
    for *key, data in run_sql(MATCHED_OUTPUTS, data_dir).fetchall():
        try:
            notices = ElementTree.fromstring(document(data).encode())
        except ElementTree.ParseError:
            expected.append((*key, "malformed", None, None))
            continue
        expected += [
            (*key, "ready", notice.findtext("patron"), item.findtext("title"))
            for notice in notices
            for item in notice.findall("item")
        ] or [(*key, "empty", None, None)]
    parsed_df = notice_digest_parse(spark, data_dir)
    columns = ("event_def", "run_day", "output_id", "status", "patron", "title")
    assert collect_multiset(parsed_df, *columns) == to_multiset(expected)
