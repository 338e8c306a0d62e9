"""Tests for incremental tables with late, duplicate and out-of-order batches."""

from datetime import date, datetime

import pytest

from shelflists.catalog import ParquetCatalog
from shelflists.incremental.archive import LoanArchive
from shelflists.incremental.daily_loans import DailyTitleLoans
from shelflists.incremental.deliveries import split_by_month
from shelflists.incremental.loan_ledger import CHECK_IN, CHECK_OUT, LoanLedger
from shelflists.incremental.sql import MERGE_DAILY_TITLE_LOANS
from shelflists.sources.schemas import SCHEMAS
from tests.library import HILL
from tests.support import to_multiset, assert_matches_sql, collect_multiset, create_df

MAY, JUNE, JULY = (datetime(2016, month, 1) for month in (5, 6, 7))


def test_merge_applies_late_loans_and_is_idempotent(spark, library, tmp_path):
    copy = library.copy(1)
    library.copy(2, id=-1)
    catalog = library.catalog()

    def merge_batch(batch_id, *loans):
        rows = [(copy_id, HILL, start, None, None, None) for copy_id, start in loans]
        daily = DailyTitleLoans(catalog, str(tmp_path / "daily"))
        daily.merge(create_df(spark, rows, SCHEMAS["circulation"]), batch_id)
        return collect_multiset(daily.read())

    first = merge_batch(
        "first", (copy, MAY), (copy, MAY), (copy, None), (-1, MAY), (None, MAY)
    )
    assert first == to_multiset([(date(2016, 5, 1), 1, 2)])
    expected = to_multiset([(date(2016, 5, 1), 1, 3), (date(2016, 6, 1), 1, 1)])
    for _ in range(2):
        assert merge_batch("second", (copy, MAY), (copy, JUNE)) == expected
    assert merge_batch("empty") == expected


def test_incremental_backfill_matches_full_recompute(spark, hostile_dir, tmp_path):
    catalog = ParquetCatalog(spark, hostile_dir)
    daily = DailyTitleLoans(catalog, str(tmp_path))
    loans_df = catalog["circulation"]
    daily.backfill(loans_df.filter("coalesce(create_time, xact_start) < '2016-06-15'"))
    daily.backfill(loans_df)
    version = daily.table.manifest().version
    daily.backfill(loans_df)
    assert daily.table.manifest().version == version
    assert assert_matches_sql(daily.read(), MERGE_DAILY_TITLE_LOANS, hostile_dir)


def test_each_monthly_batch_reads_only_its_own_partition(spark):
    batches = split_by_month(
        create_df(spark, [(JUNE,), (None,), (MAY,)], "time timestamp_ntz"), "time"
    )
    assert [(month, df.first().time) for month, df in batches.items()] == [
        ("201605", MAY),
        ("201606", JUNE),
        ("undated", None),
    ]
    for month, df in batches.items():
        assert {file.split("/")[-2] for file in df.inputFiles()} == {f"month={month}"}


def test_archive_overwrites_batch_without_rewriting_other_partitions(spark, tmp_path):
    archive = LoanArchive(spark, str(tmp_path))

    def store_batch(batch_id, *start_times):
        rows = [(1, HILL, start, None, None, None) for start in start_times]
        archive.store(create_df(spark, rows, SCHEMAS["circulation"]), batch_id)
        return archive.table.manifest().parts

    store_batch("first", MAY, MAY, None, JULY)
    before = store_batch("second", JUNE)
    after = store_batch("second", JULY)
    assert (
        after.keys() == {"201605", "201607", "undated"}
        and after["201605"] == before["201605"]
    )
    assert collect_multiset(archive.read(), "month_start") == {
        (MAY.date(),): 2,
        (JULY.date(),): 2,
        (None,): 1,
    }
    recent_df = archive.since(datetime(2016, 6, 17))
    assert recent_df.count() == 2 and all(
        "201607" in file for file in recent_df.inputFiles()
    )


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 1)])
def test_ledger_upsert_is_independent_of_batch_order(spark, tmp_path, order):
    schema = (
        "target_copy long, circ_lib long, xact_start timestamp_ntz,"
        " kind string, changed_at timestamp_ntz"
    )
    batches = [
        [(1, HILL, MAY, CHECK_OUT, MAY), (2, HILL, MAY, CHECK_OUT, MAY)],
        [(1, HILL, MAY, CHECK_IN, JUNE), (None, HILL, MAY, CHECK_IN, JUNE)],
        [(1, HILL, MAY, CHECK_IN, JULY), (3, HILL, JUNE, CHECK_IN, JULY)],
    ]
    for position, batch_index in enumerate(order):
        ledger = LoanLedger(spark, str(tmp_path))
        ledger.upsert(
            create_df(spark, batches[batch_index], schema), f"delivery {position}"
        )
    expected = [(1, HILL, MAY, JULY), (2, HILL, MAY, None), (3, HILL, JUNE, JULY)]
    assert collect_multiset(ledger.table.read()) == to_multiset(expected)
