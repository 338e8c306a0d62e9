"""DuckDB reference queries used by the tests to check the streaming jobs' final results."""

from shelflists.jobs.sql import build_refresh_sql
from shelflists.notices.sql import MATCHED_OUTPUTS
from shelflists.operators.sql import COMMON
from shelflists.plans.sql import (
    NEW_TITLES_BRANCH,
    RANKINGS,
    ROUTED,
    list_items,
    top_rankings,
)

STREAM_REFRESH_LISTS = build_refresh_sql(name for name in RANKINGS if "new" not in name)

STREAM_NEW_TITLES_BRANCH = NEW_TITLES_BRANCH

STREAM_LATEST_RETURNS = f"""{COMMON}
SELECT scope_id,
       row_number() OVER (
           PARTITION BY scope_id ORDER BY checkin_scan_time DESC, target_copy DESC) AS slot,
       target_copy, checkin_scan_time, record
FROM circulation l JOIN copies c ON c.id = target_copy JOIN scope ON org_id = l.circ_lib
WHERE checkin_scan_time IS NOT NULL AND record IS NOT NULL
QUALIFY slot <= 200
"""

STREAM_TOP_LOANS = f"""{COMMON}
SELECT as_of, circ_lib,
       row_number() OVER (PARTITION BY as_of, circ_lib ORDER BY loans DESC, record DESC) AS rank,
       record, loans
FROM (SELECT date_trunc('week', xact_start)::DATE + 7 * ahead::INTEGER AS as_of, circ_lib, record,
             count(*) AS loans
      FROM titled_loans, range(3) t(ahead)
      WHERE circ_lib IS NOT NULL
        AND xact_start <= as_of::TIMESTAMP AND xact_start > as_of - INTERVAL 14 DAY
      GROUP BY ALL)
QUALIFY rank <= 100
"""

STREAM_LOAN_INTAKE = """
SELECT circ_lib, xact_start::DATE AS loan_day, count(*) AS n_rows,
       count(*) - count(DISTINCT l) AS n_repeats,
       count(*) FILTER (create_time::DATE > xact_start::DATE) AS n_late
FROM circulation l
WHERE circ_lib IS NOT NULL AND xact_start IS NOT NULL
GROUP BY ALL
"""

STREAM_NOTICE_OUTPUTS = MATCHED_OUTPUTS

_TOP_LISTS = " UNION ALL ".join(
    list_items(name, "bucket, rank, record, loans", ranking)
    for name, ranking in top_rankings("clock.as_of").items()
)

STREAM_MOVING_WINDOWS = f"""{ROUTED},
all_loans AS (FROM circulation),
clock AS (SELECT DISTINCT last_day(create_time) + 1 AS as_of FROM circulation WHERE as_of NOTNULL)
FROM clock, LATERAL (
    WITH circulation AS (FROM all_loans WHERE (create_time >= clock.as_of) IS NOT TRUE)
    {_TOP_LISTS})
"""
