"""Test that sketch-based reports match the exact results within their error bounds."""

import math

import pytest

from shelflists.operators.sql import COMMON
from shelflists.reports import queries
from tests.support import run_sql


@pytest.fixture(params=["large_dir", "hostile_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows):
    return {tuple(row[:2]): tuple(row[2:]) for row in rows}


def test_approx_top_titles_within_error_bounds(spark, folder):
    exact_sql = f"""{COMMON}
        SELECT scope_id, record, count(*), sum(count(*)) OVER (PARTITION BY scope_id)
        FROM titled_loans JOIN system_scope ON org_id = circ_lib GROUP BY scope_id, record"""
    expected = index_by_key(run_sql(exact_sql, folder).fetchall())
    actual = index_by_key(queries.approx_top_titles(spark, folder).collect())
    assert {
        key for key, (loans, total) in expected.items() if loans >= 0.002 * total
    } <= actual.keys()
    for key, (estimate, scope_loans) in actual.items():
        loans, total = expected[key]
        assert scope_loans == total
        assert loans >= 0.001 * total
        assert abs(estimate - loans) <= 0.001 * total


def test_approx_scope_reach_within_error_bounds(spark, folder):
    exact_sql = f"""{COMMON}
        SELECT scope_id, date_trunc('month', xact_start)::DATE,
               count(*), count(DISTINCT record), count(DISTINCT usr)
        FROM titled_loans JOIN scope ON org_id = circ_lib
        WHERE xact_start IS NOT NULL GROUP BY ALL"""
    expected = index_by_key(run_sql(exact_sql, folder).fetchall())
    actual = index_by_key(queries.approx_scope_reach(spark, folder).collect())
    assert actual.keys() == expected.keys()
    for key, (loans, *estimates) in actual.items():
        assert loans == expected[key][0]
        for estimate, exact_count in zip(estimates, expected[key][1:], strict=True):
            assert abs(estimate - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )


def test_approx_loan_days_within_error_bounds(spark, folder):
    exact_sql = """
        SELECT l.circ_lib, circ_modifier,
               list_sort(list(date_diff('microsecond', xact_start, checkin_scan_time) / 864e8))
        FROM circulation l JOIN item_copy c ON c.id = target_copy
        WHERE c.id <> -1 AND l.circ_lib IS NOT NULL AND circ_modifier IS NOT NULL
          AND checkin_scan_time >= xact_start
        GROUP BY ALL"""
    expected = index_by_key(run_sql(exact_sql, folder).fetchall())
    actual = index_by_key(queries.approx_loan_days(spark, folder).collect())
    assert actual.keys() == expected.keys()
    for key, (loans, *estimates) in actual.items():
        (durations,) = expected[key]
        assert loans == len(durations)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(1, math.floor((quantile - 0.005) * loans))
            max_rank = min(loans, math.ceil((quantile + 0.005) * loans) + 1)
            assert durations[min_rank - 1] <= estimate <= durations[max_rank - 1]
