"""Tests for the reports, using small datasets and hand-computed expected results."""

from datetime import date, datetime, timedelta

from shelflists.ready_made import QUERIES
from tests.library import AS_OF, HILL, JUNE, LAKE, NORTH, PORT, ROOT, SOUTH, marc
from tests.support import to_multiset, collect_multiset

ONE_MICROSECOND = timedelta(microseconds=1)
TWO_WEEKS_AGO = datetime(2016, 6, 17)
NINETY_DAYS_AGO = datetime(2016, 4, 2)
MAY = datetime(2016, 5, 1)


def assert_report_rows(library, report_name, expected, predicate="true"):
    result_df = QUERIES[report_name](library.spark, library.write())
    assert collect_multiset(result_df.filter(predicate)) == to_multiset(expected)


def test_denormalized_tables_preserve_all_rows(library):
    library.title(2, marc(level="s"))
    valid = library.copy(1)
    serial = library.copy(2, holdable=None, create_date=None)
    orphan = library.copy(call_number=777, location=None)
    library.copy(1, id=-1)
    for copy in (valid, valid, -1, None):
        library.loan(copy)
    day, loan_fields = JUNE.date(), (HILL, JUNE, None)
    expected_copies = [
        (valid, 1, day, True, True, True),
        (serial, 2, None, False, True, False),
        (orphan, None, day, True, False, False),
        (-1, 1, day, False, True, True),
    ]
    assert_report_rows(library, "copy_titles", expected_copies)
    invalid_loans = [
        (-1, *loan_fields, 1, HILL, False),
        (None, *loan_fields, None, None, False),
    ]
    assert_report_rows(
        library,
        "loan_titles",
        [(valid, *loan_fields, 1, HILL, True)] * 2 + invalid_loans,
    )


def test_scopes_count_distinct_titles_and_exclude_unknown_libraries(library):
    library.loan(library.copy(1), times=2, checkin_scan_time=JUNE)
    library.loan(library.copy(1, circ_lib=LAKE, circulate=False), circ_lib=None)
    library.loan(None, circ_lib=LAKE)
    library.holding(2)
    library.holding(2, owner=None)
    system_filter = f"scope_id IN ({NORTH}, {SOUTH})"
    assert_report_rows(
        library,
        "scope_activity",
        [(NORTH, 1, 2, 1, 2, 3, 2), (SOUTH, *[0] * 6)],
        system_filter,
    )
    expected_holdings = [(NORTH, 1, 2, 2, True), (NORTH, 2, 1, 1, False)]
    assert_report_rows(
        library, "titles_held_by_scope", expected_holdings, system_filter
    )


def test_shelf_names_are_matched_literally(library):
    no, yes = False, True
    library.copy(1)
    library.copy(1, id=-1)
    expected = [
        (library.main_shelf, yes, no, no, no, no, no, 1),
        (library.shelf("PLAYAWAY Video"), yes, yes, no, no, yes, no, 0),
        (library.shelf("Juvenile Magazines"), yes, no, no, no, no, yes, 0),
        (library.shelf("Youth LARGE Print Periodicals"), yes, no, yes, yes, no, no, 0),
        (library.shelf(None, holdable=None), no, no, no, no, no, no, 0),
    ]
    assert_report_rows(library, "shelf_classes", expected)


def test_latest_holding_dates_use_highest_call_number(library):
    library.copy(1)
    latest_holding = library.holding(1, owner=PORT)
    empty_holding = library.holding(2)
    library.copy(
        call_number=latest_holding, circ_lib=PORT, create_date=JUNE - timedelta(days=5)
    )
    library.copy(call_number=latest_holding, circ_lib=PORT, create_date=None)
    older, newer = date(2016, 6, 15), JUNE.date()
    expected_overall = [
        (1, latest_holding, older, newer, 5),
        (2, empty_holding, None, None, None),
    ]
    assert_report_rows(library, "latest_holding_dates", expected_overall)
    expected_by_system = [
        (ROOT, 1, older, newer),
        (NORTH, 1, None, newer),
        (SOUTH, 1, older, older),
    ]
    assert_report_rows(library, "latest_holding_dates_system", expected_by_system)


def test_idle_titles_cutoff_is_inclusive(library):
    created_at_cutoff = {"create_date": NINETY_DAYS_AGO}
    library.loan(
        library.copy(1, **created_at_cutoff), xact_start=NINETY_DAYS_AGO, circ_lib=PORT
    )
    library.copy(1, create_date=None)
    library.loan(
        library.copy(2, **created_at_cutoff),
        xact_start=NINETY_DAYS_AGO + ONE_MICROSECOND,
    )
    library.loan(library.copy(3, **created_at_cutoff), xact_start=None)
    library.copy(4, create_date=NINETY_DAYS_AGO + ONE_MICROSECOND)
    assert_report_rows(
        library, "idle_titles", [(HILL, 1, 2, NINETY_DAYS_AGO), (HILL, 3, 1, None)]
    )


def test_top_list_overlap_counts_titles_shared_between_libraries(library):
    for unit, records in {
        HILL: [1, 2, 3],
        LAKE: [2, 3, 4],
        PORT: [5],
        None: [1],
    }.items():
        for record in records:
            library.loan(library.copy(record), circ_lib=unit)
    library.loan(library.copy(1), circ_lib=PORT, xact_start=NINETY_DAYS_AGO)
    assert_report_rows(library, "top_list_overlap", [(HILL, LAKE, 2, 0.5)])


def test_new_title_reports_by_outcome_age_and_month(library):
    for record, marc_text in {
        3: None,
        4: marc(level="s", year=1999),
        5: marc(year=2014),
    }.items():
        library.title(record, marc_text)
    for record in (None, 1, 3, 4, 5):
        library.copy(record)
    library.copy(call_number=library.holding(2, owner=PORT))
    library.copy(1, create_date=AS_OF + ONE_MICROSECOND)
    library.copy(5, create_date=datetime(2016, 1, 1) - ONE_MICROSECOND)
    hill_filter = f"scope_id = {HILL}"
    day = JUNE.date()
    outcome_counts = {
        "no_record": 1,
        "not_held": 1,
        "no_marc": 1,
        "serial": 1,
        "other_year": 2,
        "kept": 2,
    }
    assert_report_rows(
        library,
        "new_pool_losses",
        [(HILL, *outcome) for outcome in outcome_counts.items()],
        hill_filter,
    )
    expected_newest = [(HILL, 1, 5, day), (HILL, 2, 2, day), (HILL, 3, 1, day)]
    assert_report_rows(library, "new_titles_any_age", expected_newest, hill_filter)
    expected_monthly = [
        (date(2015, 12, 1), 1, 5, date(2015, 12, 31), 1),
        (date(2016, 6, 1), 1, 2, day, 1),
        (date(2016, 6, 1), 2, 1, day, 1),
        (date(2016, 7, 1), 1, 1, date(2016, 7, 1), 1),
    ]
    assert_report_rows(library, "new_titles_by_month", expected_monthly)


def test_time_window_start_is_exclusive(library):
    first = library.copy(1)
    second = library.copy(2, circ_modifier="")
    for start in (
        NINETY_DAYS_AGO,
        TWO_WEEKS_AGO,
        TWO_WEEKS_AGO + ONE_MICROSECOND,
        AS_OF + ONE_MICROSECOND,
        None,
    ):
        library.loan(first, xact_start=start)
    library.loan(second)
    library.copy(1, circ_lib=LAKE)
    north_filter = f"scope_id = {NORTH}"
    assert_report_rows(
        library, "title_loan_counts", [(NORTH, 1, 2, 3), (NORTH, 2, 1, 1)], north_filter
    )
    assert_report_rows(
        library,
        "top_loans_movers",
        [(NORTH, 1, 2, 1, 0, 1), (NORTH, 2, 1, 2, 1, 1)],
        north_filter,
    )
    expected_by_format = [(NORTH, "Book", 1, 1, 3, 1.0), (NORTH, "", 1, 2, 1, 1.0)]
    assert_report_rows(library, "top_loans_by_format", expected_by_format, north_filter)
    expected_demand = [(NORTH, 1, 1, 3, 2, 1.5), (NORTH, 2, 2, 1, 1, 1.0)]
    assert_report_rows(library, "title_demand_per_copy", expected_demand, north_filter)


def test_loans_from_out_of_scope_or_unknown_shelves_are_reported_as_excluded(library):
    library.loan(
        library.copy(1, location=library.shelf("Fiction", owning_lib=PORT)), times=2
    )
    library.loan(library.copy(2, location=None), xact_start=None)
    library.loan(library.copy(3, location=library.shelf("Fiction", owning_lib=None)))
    library.loan(library.copy(4))
    expected = [(NORTH, PORT, 2, 1), (NORTH, None, 2, 2), (ROOT, None, 2, 2)]
    assert_report_rows(library, "loans_lost_to_scope", expected)


def test_returns_are_ordered_by_time_and_then_by_title(library):
    for record, returned_at in [
        (1, MAY),
        (1, AS_OF),
        (2, JUNE),
        (3, JUNE),
        (4, None),
        (None, AS_OF),
    ]:
        library.loan(library.copy(record), checkin_scan_time=returned_at)
    expected = [(HILL, 1, 1, AS_OF), (HILL, 2, 3, JUNE), (HILL, 3, 2, JUNE)]
    assert_report_rows(
        library, "recent_returns_by_time", expected, f"scope_id = {HILL}"
    )


def test_daily_history_cuts_off_at_midnight_and_counts_null_title_toward_limit(library):
    for record in [None, *range(1, 401)]:
        library.loan(library.copy(record), xact_start=MAY)
    library.loan(library.copy(1), xact_start=MAY + ONE_MICROSECOND)
    expected = [(date(2016, 5, 1), rank, 401 - rank, 1) for rank in range(1, 100)]
    for day in range(2, 15):
        expected += [
            (date(2016, 5, day), rank, 402 - rank, 1) for rank in range(2, 100)
        ]
        expected.append((date(2016, 5, day), 1, 1, 2))
    assert_report_rows(
        library, "top_loans_daily_history", [*expected, (date(2016, 5, 15), 1, 1, 1)]
    )


def test_stored_list_reports_handle_duplicates_nulls_and_checked_out_copies(library):
    library.loan(library.copy(1), checkin_scan_time=AS_OF)
    library.loan(
        library.copy(1), xact_start=AS_OF, checkin_scan_time=AS_OF + ONE_MICROSECOND
    )
    library.copy(1, circ_lib=LAKE)
    library.copy(2, circulate=False)
    managed = library.bucket("newkids", stored=[1, 1, 2, -1, None])
    unmanaged = library.bucket(None, stored=[1])
    empty = library.bucket("newkids")
    library.add("bucket_item", bucket=777, target_biblio_record_entry=1)
    expected_checks = [
        (managed, 5, 1, 3, 1, 1),
        (unmanaged, 1, 0, 1, 0, 0),
        (empty, 0, 0, 0, 0, 0),
    ]
    assert_report_rows(library, "stored_list_check", expected_checks)
    assert_report_rows(
        library, "list_title_reach", [(1, 1, 1, 2), (2, 1, 0, 1), (-1, 1, 0, 1)]
    )
    expected_availability = [
        (managed, 1, 2, 1),
        (managed, 2, 0, 0),
        (managed, -1, 0, 0),
    ]
    assert_report_rows(library, "list_titles_on_shelf", expected_availability)


def test_backtest_builds_lists_as_of_cutoff_and_evaluates_on_later_loans(library):
    existing_copy = library.copy(1, create_date=MAY)
    new_copy = library.copy(2)
    library.loan(existing_copy, xact_start=TWO_WEEKS_AGO, checkin_scan_time=JUNE)
    library.loan(existing_copy, times=2, xact_start=AS_OF)
    library.loan(existing_copy, xact_start=AS_OF + ONE_MICROSECOND)
    library.loan(new_copy, circ_lib=PORT)
    expected = [
        (library.bucket("alllast14daytopcirc"), "alllast14daytopcirc", 1, 3, 2, 1),
        (library.bucket("last14daytopcirc"), "last14daytopcirc", 1, 2, 2, 1),
        (library.bucket("recentreturned"), "recentreturned", 0, 2, 0, 0),
        (library.bucket("newitems", home=ROOT), "newitems", 0, 0, 0, 0),
    ]
    assert_report_rows(library, "backtest_lists", expected)
