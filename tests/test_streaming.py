"""Tests for streaming jobs: state across micro-batches and recovery from a mid-batch crash."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shelflists.catalog import Catalog
from shelflists.plans import builtin
from shelflists.sources.schemas import SCHEMAS
from shelflists.sources.versioned import VersionedTable
from shelflists.streaming import queries, sql
from shelflists.streaming.inbox import ParquetStreamSource, replay_in_batches
from shelflists.streaming.job import StreamJob
from shelflists.streaming.lists import LoanLists, NewTitleLists
from shelflists.streaming.loans import LatestReturns, LoanIngestionMetrics, WeeklyCharts
from shelflists.streaming.notices import NoticeOutputs
from tests.library import AS_OF, HILL, JUNE, PORT
from tests.support import to_multiset, assert_matches_sql, collect_multiset, create_df


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a helper that appends rows to a table's streaming source and returns the stream."""

    def append_rows(table, *rows):
        source = ParquetStreamSource(spark, table, str(tmp_path / table))
        source.deliver(create_df(spark, rows, SCHEMAS[table]))
        return source.stream()

    return append_rows


@pytest.fixture
def crash_and_resume(monkeypatch):
    """Crash a job after its first table commit but before Spark commits the batch, then rerun it."""
    original_update = VersionedTable.update

    def commit_and_crash(*args, **kwargs):
        original_update(*args, **kwargs)
        raise RuntimeError("power cut")

    def run(job, stream):
        with monkeypatch.context() as patch:
            patch.setattr(VersionedTable, "update", commit_and_crash)
            with pytest.raises(StreamingQueryException, match="power cut"):
                job.catch_up(stream)
        job.catch_up(stream)

    return run


def loan(copy_id, start=JUNE, returned=None, created=None):
    return (copy_id, HILL, start, returned, None, created)


def test_replayed_returns_are_not_duplicated(library, folder, arrive, crash_and_resume):
    first, second = library.copy(1), library.copy(2)
    job = LatestReturns(library.catalog(), folder, slots=3)
    job.catch_up(arrive("circulation", *[loan(first, returned=JUNE)] * 3, loan(second)))
    crash_and_resume(job, arrive("circulation", loan(second, returned=AS_OF)))
    hill_df = job.result().filter(f"scope_id = {HILL}")
    assert collect_multiset(hill_df, "slot", "record") == to_multiset(
        [(1, 2), (2, 1), (3, 1)]
    )


def test_running_job_processes_successive_batches(library, folder, arrive):
    first, second = library.copy(1), library.copy(2)
    job = LatestReturns(library.catalog(), folder)
    query = job.start(
        arrive("circulation", loan(first, returned=JUNE)), processingTime="1 second"
    )
    try:
        query.processAllAvailable()
        arrive("circulation", loan(second, returned=AS_OF))
        query.processAllAvailable()
    finally:
        query.stop()
    hill_df = job.result().filter(f"scope_id = {HILL}")
    assert collect_multiset(hill_df, "slot", "record") == to_multiset([(1, 2), (2, 1)])


def test_late_arriving_loans_update_past_weekly_charts(
    library, folder, arrive, crash_and_resume
):
    monday = datetime(2016, 3, 14)
    first, second = (loan(library.copy(record), monday) for record in (1, 2))
    job = WeeklyCharts(library.catalog(), folder, places=1)
    job.catch_up(arrive("circulation", first, second, second, loan(second[0], AS_OF)))
    crash_and_resume(job, arrive("circulation", first, first))
    assert collect_multiset(job.result(), "as_of", "record", "loans") == to_multiset(
        [
            (date(2016, 3, 14), 1, 3),
            (date(2016, 3, 21), 1, 3),
            (date(2016, 7, 4), 2, 1),
            (date(2016, 7, 11), 2, 1),
        ]
    )


@pytest.mark.parametrize("kind", [LoanIngestionMetrics, WeeklyCharts, NoticeOutputs])
def test_state_is_stored_off_heap_without_changing_session_config(
    spark, library, folder, kind
):
    library.loan(library.copy(1))
    library.add("event_output", data="a")
    original_conf = spark.conf.getAll
    assert not any("stateStore" in key for key in original_conf)
    replay_in_batches(kind(library.catalog(), folder), batches=1)
    assert list(Path(folder).glob("checkpoint/state/**/*.changelog"))
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("name", ["stream_loan_intake", "stream_moving_windows"])
def test_interrupted_replay_resumes(spark, hostile_dir, folder, monkeypatch, name):
    original_start, started = StreamJob.start, []

    def start_only_once(*args, **kwargs):
        if started:
            raise RuntimeError("power cut")
        started.append(True)
        return original_start(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(StreamJob, "start", start_only_once)
        getattr(queries, name)(spark, hostile_dir, folder)
    resumed_df = getattr(queries, name)(spark, hostile_dir, folder)
    assert assert_matches_sql(resumed_df, getattr(sql, name.upper()), hostile_dir)


def test_batch_rewrites_only_lists_whose_ranking_changed(library, folder, arrive):
    first, second = library.copy(1), library.copy(2)
    south_copy = library.copy(3, location=library.shelf("Fiction", owning_lib=PORT))
    north, south = (library.bucket("last14daytopcirc", home) for home in (HILL, PORT))
    unmanaged = library.bucket("holiday reading", stored=[9])
    job = LoanLists(
        library.catalog(), folder, AS_OF, [builtin.TOP_14_DAYS_IN_SYSTEM], shards=64
    )
    job.catch_up(
        arrive("circulation", loan(first), (south_copy, PORT, JUNE, None, None, None))
    )
    before = job.lists.manifest()
    job.catch_up(arrive("circulation", loan(second)))
    after = job.lists.manifest()
    assert (len(before.parts), len(before.parts.items() & after.parts.items())) == (
        3,
        2,
    )
    job.catch_up(arrive("circulation", loan(second), loan(None)))
    assert job.lists.manifest().parts == after.parts
    assert collect_multiset(job.result()) == to_multiset(
        [(north, 1), (north, 2), (south, 3), (unmanaged, 9)]
    )


def test_loans_expire_from_lists_as_clock_advances(library, folder, arrive):
    older_loan = loan(library.copy(1))
    newer_loan = loan(library.copy(2), JUNE + timedelta(days=10))
    bucket = library.bucket("alllast14daytopcirc", stored=[9])
    clock = [AS_OF]
    list_types = [builtin.TOP_14_DAYS_IN_CONSORTIUM]
    job = LoanLists(library.catalog(), folder, lambda: clock[-1], list_types)
    stream = arrive("circulation", older_loan, newer_loan)
    for days, records in [(13, [1, 2]), (14, [2]), (40, [9])]:
        clock.append(JUNE + timedelta(days=days))
        job.catch_up(stream)
        assert collect_multiset(job.result()) == to_multiset(
            (bucket, record) for record in records
        )
    assert (
        VersionedTable(library.spark, f"{folder}/window", "circ_lib long")
        .read()
        .isEmpty()
    )


def test_duplicate_scans_are_detected_across_batches(
    spark, folder, arrive, crash_and_resume
):
    job = LoanIngestionMetrics(Catalog(spark, {}), folder)
    late_loan = loan(1, created=AS_OF)
    job.catch_up(arrive("circulation", loan(None), late_loan, loan(1, start=None)))
    crash_and_resume(
        job, arrive("circulation", loan(None), late_loan, loan(1, created=JUNE))
    )
    assert job.result().collect() == [(HILL, JUNE.date(), 5, 2, 2)]


def test_emptied_list_falls_back_to_original_titles(library, folder, arrive):
    visible_copy = library.copy(1)
    hidden_copy = library.copy(2, opac_visible=False)
    bucket = library.bucket("allrecentreturned", stored=[9, 9])
    job = LoanLists(library.catalog(), folder, AS_OF, [builtin.RETURNS_IN_CONSORTIUM])
    job.catch_up(arrive("circulation", loan(visible_copy, returned=JUNE)))
    assert job.result().collect() == [(bucket, 1)]
    job.catch_up(arrive("circulation", *[loan(hidden_copy, returned=AS_OF)] * 200))
    assert job.result().collect() == [(bucket, 9)] * 2


def test_crash_recovery_does_not_double_count_loans(
    library, folder, arrive, crash_and_resume
):
    first, second, third = (loan(library.copy(record)) for record in (1, 2, 3))
    bucket = library.bucket("alllast14daytopcirc")
    list_types = [replace(builtin.TOP_14_DAYS_IN_CONSORTIUM, places=2)]
    job = LoanLists(library.catalog(), folder, AS_OF, list_types)
    job.catch_up(arrive("circulation", *[first] * 3))
    crash_and_resume(job, arrive("circulation", *[second] * 2, *[third] * 9))
    assert collect_multiset(job.result()) == to_multiset([(bucket, 1), (bucket, 3)])


def test_newer_copy_evicts_oldest_title_from_list(
    library, folder, arrive, crash_and_resume
):
    def make_copy_row(record):
        created_at = JUNE + timedelta(days=record)
        flags = (True, True, True)
        return (
            record,
            library.holding(record),
            HILL,
            library.main_shelf,
            "Book",
            created_at,
            *flags,
        )

    oldest, middle, newest = map(make_copy_row, (1, 2, 3))
    library.bucket("newitemsbranch")
    job = NewTitleLists(
        library.catalog(), folder, [replace(builtin.NEW_AT_BRANCH, pool=2)]
    )
    job.catch_up(arrive("item_copy", oldest, middle))
    assert collect_multiset(job.result(), "rank", "record") == to_multiset(
        [(1, 2), (2, 1)]
    )
    crash_and_resume(job, arrive("item_copy", newest))
    assert collect_multiset(job.result(), "rank", "record") == to_multiset(
        [(1, 3), (2, 2)]
    )


def test_notice_is_written_once_regardless_of_stream_arrival_order(
    spark, folder, arrive
):
    job = NoticeOutputs(Catalog(spark, {}), folder)
    job.catch_up(
        arrive("trigger_event", (7, 1, JUNE), (7, 3, JUNE), (None, 2, JUNE)),
        arrive("event_output", (2, None), (3, "c")),
    )
    job.catch_up(
        arrive(
            "trigger_event",
            (7, 2, JUNE),
            (7, 3, JUNE + timedelta(hours=1)),
            (7, 4, JUNE),
        ),
        arrive("event_output", (1, "a"), (5, "e")),
    )
    assert collect_multiset(job.result(), "output_id", "data") == to_multiset(
        [(1, "a"), (2, ""), (3, "c")]
    )
