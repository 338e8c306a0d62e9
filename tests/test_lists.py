"""Tests for the list rules, using hand-built inputs and manually computed expected results."""

from collections import defaultdict
from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from shelflists.catalog import Catalog
from shelflists.functions.text import TextRule
from shelflists.plans import builtin
from shelflists.plans.list_types import Level, NewTitles, ShelfFilter, from_settings
from shelflists.plans.lists import rank_titles
from shelflists.plans.routing import describe_routes
from shelflists.plans.scoping import CONSORTIUM_SCOPE_ID
from shelflists.sources.schemas import SCHEMAS
from tests.library import AS_OF, HILL, JUNE, LAKE, NORTH, PORT, ROOT, marc
from tests.support import to_multiset, collect_multiset

HILL_SCOPE_BY_LEVEL = {
    Level.CONSORTIUM: CONSORTIUM_SCOPE_ID,
    Level.SYSTEM: NORTH,
    Level.BRANCH: HILL,
}


def get_ranked_titles(library, *types):
    """Return the titles in rank order for each list type, scoped to a list owner at HILL."""
    rankings = defaultdict(dict)
    for row in rank_titles(library.catalog(), types, AS_OF).collect():
        rankings[row.list_type, row.scope_id][row.rank] = row.record
    scoped = (
        rankings[list_type.name, HILL_SCOPE_BY_LEVEL[list_type.level]]
        for list_type in types
    )
    return [
        [ranking[rank] for rank in range(1, len(ranking) + 1)] for ranking in scoped
    ]


def test_rejected_titles_count_toward_pool_limit(library):
    library.title(1, marc(level="s"))
    for _ in range(300):
        library.copy(1)
    library.copy(2, create_date=JUNE - timedelta(days=1))
    larger_pool_type = replace(builtin.NEW_IN_CONSORTIUM, name="wider", pool=301)
    assert get_ranked_titles(library, builtin.NEW_IN_CONSORTIUM, larger_pool_type) == [
        [],
        [2],
    ]


def test_copy_with_null_create_date_sorts_as_newest(library):
    library.copy(1, create_date=JUNE - timedelta(days=1))
    library.copy(2)
    library.copy(3, create_date=None)
    assert get_ranked_titles(library, replace(builtin.NEW_IN_CONSORTIUM, pool=2)) == [
        [2]
    ]


def test_title_date_comes_from_highest_call_number_except_at_branch_level(library):
    library.copy(1, create_date=datetime(2016, 6, 30))
    library.copy(1, create_date=datetime(2016, 1, 1))
    library.copy(2, create_date=datetime(2016, 3, 1))
    library.copy(3, create_date=datetime(2016, 4, 1))
    library.copy(3, create_date=datetime(2016, 2, 1), circ_lib=PORT, opac_visible=False)
    types = (builtin.NEW_IN_CONSORTIUM, builtin.NEW_IN_SYSTEM, builtin.NEW_AT_BRANCH)
    assert get_ranked_titles(library, *types) == [[2, 3, 1], [2, 1], [1, 3, 2]]


def test_scoped_lists_require_copy_shelf_and_holding_in_scope(library):
    library.copy(1)
    library.copy(2, location=library.shelf("Adult Fiction", owning_lib=LAKE))
    library.copy(call_number=library.holding(3, owner=PORT))
    library.copy(call_number=library.holding(4), circ_lib=None)
    types = (builtin.NEW_IN_CONSORTIUM, builtin.NEW_IN_SYSTEM, builtin.NEW_AT_BRANCH)
    assert get_ranked_titles(library, *types) == [[4, 3, 2, 1], [2, 1], [1]]


def test_ties_break_by_highest_id_and_null_title_counts_toward_branch_limit(library):
    for record in range(1, 151):
        library.copy(record)
    library.copy(-1)
    system, branch = get_ranked_titles(
        library, builtin.NEW_IN_SYSTEM, builtin.NEW_AT_BRANCH
    )
    assert system == list(range(150, 50, -1))
    assert branch == list(range(150, 51, -1))


def test_new_title_lists_apply_shelf_and_format_filters(library):
    hidden_shelf = library.shelf("Back Room", opac_visible=False)
    library.copy(1, location=library.shelf("PLAYAWAY"))
    library.copy(2, location=library.shelf("young adult"))
    library.copy(3, location=library.shelf("Periodicals"))
    library.copy(
        4, location=library.shelf("Youth Room", holdable=False, owning_lib=PORT)
    )
    library.copy(5, location=library.shelf("Juvenile Magazines", circulate=False))
    library.copy(6, location=hidden_shelf, circ_modifier="DVD")
    library.copy(7, location=hidden_shelf, circ_modifier="DVD New")
    library.copy(8, location=None, circ_modifier="Audiobook CD")
    library.title(9, marc(level="s"))
    library.copy(9, location=library.shelf("New LARGE print"))
    library.title(10, marc(year=1999))
    library.copy(10, location=library.shelf("JUV"))
    library.copy(11, id=-1)
    expected = {
        builtin.NEW_IN_CONSORTIUM: [2, 1],
        builtin.NEW_IN_SYSTEM: [3, 2, 1],
        builtin.NEW_YOUNG_ADULT_IN_CONSORTIUM: [1],
        builtin.NEW_YOUNG_ADULT_IN_SYSTEM: [1],
        builtin.NEW_KIDS_IN_CONSORTIUM: [10, 4],
        builtin.NEW_KIDS_IN_SYSTEM: [4],
        builtin.NEW_VIDEO: [6],
        builtin.NEW_AUDIOBOOKS: [8],
        builtin.NEW_LARGE_PRINT: [9],
    }
    assert get_ranked_titles(library, *expected) == list(expected.values())


def test_returns_of_hidden_copies_count_toward_pool_limit(library):
    library.loan(
        library.copy(1, opac_visible=False), times=200, checkin_scan_time=AS_OF
    )
    library.loan(library.copy(2), checkin_scan_time=JUNE)
    larger_pool_type = replace(builtin.RETURNS_IN_CONSORTIUM, name="wider", pool=201)
    assert get_ranked_titles(
        library, builtin.RETURNS_IN_CONSORTIUM, larger_pool_type
    ) == [[], [2]]


def test_returned_titles_are_ordered_by_id_and_null_title_counts_toward_limit(library):
    for record in range(1, 151):
        library.loan(
            library.copy(record), checkin_scan_time=AS_OF - timedelta(hours=record)
        )
    library.loan(library.copy(500, holdable=None), checkin_scan_time=JUNE)
    assert get_ranked_titles(library, builtin.RETURNS_IN_SYSTEM) == [
        list(range(150, 51, -1))
    ]


@pytest.mark.usefixtures("at_scale")
def test_uncatalogued_returns_do_not_count_toward_pool_limit(library):
    for record, circ_lib in enumerate([HILL, None, LAKE], start=1):
        library.loan(library.copy(record), circ_lib=circ_lib, checkin_scan_time=JUNE)
    for circ_lib in (HILL, None):
        library.loan(
            library.copy(-1), times=1000, circ_lib=circ_lib, checkin_scan_time=AS_OF
        )
    types = (builtin.RETURNS_IN_CONSORTIUM, builtin.RETURNS_IN_SYSTEM)
    assert get_ranked_titles(library, *types) == [[3, 2, 1], [3, 1]]


def test_uncatalogued_loans_are_ranked_as_one_title(library):
    library.loan(library.copy(-1))
    library.loan(library.copy(call_number=None))
    for record in range(1, 101):
        library.loan(library.copy(record), times=2)
    assert get_ranked_titles(library, builtin.TOP_14_DAYS_IN_CONSORTIUM) == [
        list(range(100, 1, -1))
    ]


def test_window_has_exclusive_start_and_no_upper_bound(library):
    start = AS_OF - timedelta(days=14)
    times = [start, start + timedelta(microseconds=1), AS_OF + timedelta(days=9), None]
    for record, time in enumerate(times, start=1):
        library.loan(library.copy(record), xact_start=time)
    types = (builtin.TOP_14_DAYS_IN_SYSTEM, builtin.TOP_90_DAYS)
    assert get_ranked_titles(library, *types) == [[3, 2], [3, 2, 1]]


def test_most_borrowed_lists_apply_shelf_and_format_filters(library):
    for record, modifier in enumerate([None, "Bluray", "DVD", "Book"], start=1):
        library.loan(library.copy(record, circ_modifier=modifier))
    shelf_names = ["DVD Shelf", "ADULTOS ESPANOL REVISTAS", "Periodicals", None]
    for record, name in enumerate(shelf_names, start=5):
        library.loan(library.copy(record, location=library.shelf(name)))
    library.loan(library.copy(9), circ_lib=PORT)
    types = (
        builtin.TOP_90_DAYS,
        builtin.TOP_90_DAYS_VIDEO,
        builtin.TOP_90_DAYS_NO_VIDEO,
    )
    assert get_ranked_titles(library, *types) == [[7, 5, 4, 3, 2, 1], [5], [7, 4, 2]]


def test_routing_requires_exact_description_and_known_org_units(library):
    library.add("org_unit", id=40, parent_ou=40)
    library.add("org_unit", id=50, parent_ou=777)
    expected = [
        (library.bucket("newitems"), NORTH, 3),
        (library.bucket("newitems", home=ROOT), None, None),
        (library.bucket("newitems", home=40), 40, 1),
        (library.bucket("newitems", home=50), None, None),
        (library.bucket("newitemsbranch", home=ROOT), ROOT, 6),
        (library.bucket("newitemsbranch", home=777), None, None),
        (library.bucket("allnewitems"), None, None),
    ]
    for description in ("NewItems", "newitems ", None):
        library.bucket(description)
    routes_df = describe_routes(library.catalog(), builtin.ALL_TYPES)
    assert collect_multiset(
        routes_df, "bucket", "scope_id", "scope_units"
    ) == to_multiset(expected)


def test_catalog_accepts_dataframes_with_extra_columns_and_any_partitioning(
    spark, library
):
    for record in range(1, 30):
        library.loan(library.copy(record), times=record % 3 + 1)
    source = library.catalog()
    tables = {
        name: source[name].selectExpr("1 AS deleted", "*").repartition(5)
        for name in SCHEMAS
    }
    types = [replace(builtin.TOP_14_DAYS_IN_CONSORTIUM, places=12)]
    expected = collect_multiset(rank_titles(source, types, AS_OF))
    assert expected.total() == 12
    assert (
        collect_multiset(rank_titles(Catalog(spark, tables), types, AS_OF)) == expected
    )


def test_from_settings_parses_list_types_and_rejects_duplicates():
    settings = {
        "name": "kits",
        "family": "new",
        "level": "branch",
        "shelves": "any",
        "modifier": {"one_of": ["Kit"]},
        "years": [],
    }
    expected = NewTitles(
        name="kits",
        level=Level.BRANCH,
        shelves=ShelfFilter.ANY,
        modifier=TextRule(one_of=("Kit",)),
        years=(),
    )
    assert from_settings([settings]) == [expected]
    with pytest.raises(ValueError, match="twice"):
        from_settings([settings, settings])


@pytest.mark.parametrize(
    "fault",
    [
        {"family": "oldest"},
        {"level": "county"},
        {"places": 0},
        {"pool": "many"},
        {"days": 7},
        {"years": ["2016"]},
        {"shelf_name": {"contains": "DVD"}},
        {"shelf_name": {"rhymes_with": ["DVD"]}},
    ],
)
def test_invalid_settings_are_rejected(fault):
    with pytest.raises(ValueError, match="mine"):
        from_settings([{"name": "mine", "family": "new", "level": "system"} | fault])
