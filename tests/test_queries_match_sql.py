"""Tests that every query with an exact result matches its reference SQL."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from shelflists.ready_made import QUERIES, STEPS
from tests.support import assert_matches_sql

ALL_QUERIES = QUERIES | STEPS


def get_reference_sql(name):
    module = ALL_QUERIES[name].__module__.rsplit(".", 1)[0] + ".sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


def get_queries_with_sql(*packages):
    return [
        name
        for name, query in ALL_QUERIES.items()
        if get_reference_sql(name)
        and (not packages or query.__module__.split(".")[1] in packages)
    ]


# The dry run computes all built-in list types together, so they need no separate entries here.
CORE_QUERIES = [
    "project_list_items",
    "custom_list_types",
    "route_lists",
    "prune_stored_lists",
    "validate_catalog_links",
    "validate_loans",
    "copy_titles",
    "loan_titles",
    "merge_daily_title_loans",
    "archive_loans_by_month",
    *get_queries_with_sql("reports", "notices", "streaming"),
]


@pytest.mark.parametrize("name", get_queries_with_sql())
def test_matches_sql_on_sample_tables(spark, data_dir, name):
    assert (
        assert_matches_sql(
            ALL_QUERIES[name](spark, data_dir), get_reference_sql(name), data_dir
        )
        > 0
    )


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("name", CORE_QUERIES)
def test_matches_sql_on_edge_case_tables_without_broadcasts(spark, hostile_dir, name):
    assert (
        assert_matches_sql(
            ALL_QUERIES[name](spark, hostile_dir), get_reference_sql(name), hostile_dir
        )
        > 0
    )


@pytest.mark.parametrize(
    "name",
    [
        "refresh_changes",
        "also_borrowed",
        "validate_catalog_links",
        "validate_loans",
        "merge_daily_title_loans",
        "archive_loans_by_month",
        "export_notice_files",
        "notice_digest_days_back",
        "stream_top_loans",
        "stream_moving_windows",
    ],
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        ALL_QUERIES[name](spark, empty_dir), get_reference_sql(name), empty_dir
    )
