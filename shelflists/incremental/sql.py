"""DuckDB reference queries used by the tests to verify the incremental tables."""

from shelflists.operators.sql import COMMON

MERGE_DAILY_TITLE_LOANS = f"""{COMMON}
SELECT xact_start::DATE AS loan_day, record, count(*) AS loans
FROM titled_loans WHERE xact_start IS NOT NULL GROUP BY ALL
"""

ARCHIVE_LOANS_BY_MONTH = """
SELECT date_trunc('month', xact_start)::DATE AS month_start,
       target_copy, circ_lib, xact_start, checkin_scan_time, usr, create_time
FROM circulation
"""
