"""DuckDB reference queries that provide the expected results for each step's tests."""

from shelflists.jobs.sql import build_refresh_sql, build_new_titles_cte
from shelflists.notices.sql import MATCHED_OUTPUTS, document
from shelflists.operators.sql import (
    COMMON,
    KIDS_SHELF,
    LARGE_PRINT_SHELF,
    MAGAZINE_SHELF,
    RECENT_YEAR,
    SERIAL,
    VIDEO_SHELF,
    YOUNG_ADULT_SHELF,
)
from shelflists.plans import sql as lists
from shelflists.sources.schemas import SCHEMAS


def _copies(predicate: str) -> str:
    return f"{COMMON} SELECT id, call_number, circ_lib, location FROM copies WHERE {predicate}"


def _select_columns(subquery: str, columns: str) -> str:
    return f"{COMMON} SELECT {columns} FROM ({subquery})"


FILTER_ELIGIBLE_COPIES = _copies("eligible")
FILTER_MODIFIER_IN = _copies("circ_modifier IN ('DVD', 'Bluray', 'DVD Box Set')")
FILTER_MODIFIER_LACKS = _copies("circ_modifier NOT LIKE '%DVD%'")
FILTER_ELIGIBLE_SHELVES = _copies("shelf_open")
FILTER_VISIBLE_SHELVES = _copies("shelf_visible")
FILTER_SHELF_NOT_IN = _copies(lists.GENERAL_SHELF)
FILTER_SHELF_CONTAINS = _copies(YOUNG_ADULT_SHELF)
FILTER_SHELF_LACKS = _copies(f"NOT {MAGAZINE_SHELF}")
FILTER_SHELF_ILIKE = _copies(LARGE_PRINT_SHELF)
FILTER_SHELF_PATTERN = _copies(VIDEO_SHELF)
FILTER_KIDS_SHELVES = _copies(f"shelf_visible AND {KIDS_SHELF}")
FILTER_REAL_RECORDS = """
SELECT id AS call_number, record, owning_lib FROM call_number WHERE record > 0
"""
FILTER_NON_SERIAL = f"SELECT id FROM record_entry WHERE NOT {SERIAL}"
FILTER_PUBLICATION_YEAR = f"SELECT id FROM record_entry WHERE {RECENT_YEAR}"
FILTER_RETURNED_LOANS = """
SELECT circ_lib, target_copy, checkin_scan_time FROM circulation WHERE checkin_scan_time IS NOT NULL
"""
FILTER_TRAILING_DAYS = (
    "SELECT * FROM circulation WHERE xact_start > TIMESTAMP '2016-06-17'"
)
FILTER_TEMPLATE_EVENTS = """
SELECT * FROM trigger_event WHERE event_def IS NOT NULL AND run_time::DATE = DATE '2016-06-30'
"""

JOIN_OWNER_SYSTEM = f"{lists.ROUTED} SELECT bucket, system_id AS scope_id FROM routes"
JOIN_OWNER_BRANCH = f"{lists.ROUTED} SELECT bucket, branch AS scope_id FROM routes"
JOIN_COPIES_IN_SCOPE = f"""{COMMON}
SELECT scope_id, id FROM item_copy JOIN scope ON org_id = circ_lib
"""
JOIN_LOANS_IN_SCOPE = f"""{COMMON}
SELECT scope_id, target_copy, circ_lib, xact_start
FROM circulation JOIN system_scope ON org_id = circ_lib
"""
JOIN_SHELVES_IN_SCOPE = f"""{COMMON}
SELECT scope_id, location, id FROM copies JOIN scope ON org_id = shelf_lib
"""
SEMI_TITLES_HELD = f"""{COMMON}
SELECT DISTINCT scope_id, record FROM call_number JOIN system_scope ON org_id = owning_lib
WHERE record > 0
"""
SEMI_QUALIFIED_TITLE = f"""
SELECT n.id AS call_number, record FROM call_number n JOIN record_entry r ON r.id = record
WHERE record > 0 AND {RECENT_YEAR} AND NOT {SERIAL}
"""
LOOKUP_COPY_TITLE = f"{COMMON} SELECT id, record FROM copies"
LOOKUP_LOAN_TITLE = f"""{COMMON}
SELECT target_copy, l.circ_lib, xact_start, record
FROM circulation l LEFT JOIN copies c ON c.id = target_copy AND c.id <> -1
"""
SEMI_LOAN_CATALOGUED = f"""{COMMON} {FILTER_RETURNED_LOANS}
AND target_copy IN (SELECT id FROM copies WHERE record IS NOT NULL)
"""
SEMI_LOAN_ELIGIBLE = f"""{COMMON}
SELECT target_copy, l.circ_lib, xact_start FROM circulation l JOIN copies c ON c.id = target_copy
WHERE eligible AND shelf_open AND NOT {MAGAZINE_SHELF}
"""
SEMI_EVENT_OUTPUTS = MATCHED_OUTPUTS

_RETURN_CANDIDATES = lists.return_pool("system_scope")

TOPK_NEWEST_COPIES = _select_columns(
    lists.BRANCH_POOLS, "scope_id, slot AS rank, id, create_date"
)
MAX_POOL_DAY = (
    _select_columns(lists.BRANCH_POOL_DAYS, "*") + " WHERE list_date IS NOT NULL"
)
MAX_CALL_NUMBER = """
SELECT record, max(id) AS call_number FROM call_number WHERE record > 0 GROUP BY record
"""
MAX_COPY_DAY = (
    "SELECT call_number, max(create_date::DATE) AS day FROM item_copy GROUP BY ALL"
)
LOOKUP_LATEST_HOLDING_DATE = f"""
SELECT record, day FROM ({MAX_CALL_NUMBER}) LEFT JOIN ({MAX_COPY_DAY}) USING (call_number)
"""
FILTER_DATED_TITLES = _select_columns(
    lists.new_in_system(places=300), "scope_id, record, list_date"
)
TOPK_TITLES_BY_DATE = _select_columns(
    lists.RANKINGS["newitemsbranch"], "scope_id, rank, record, list_date"
)
TOPK_LATEST_RETURNS = _select_columns(
    _RETURN_CANDIDATES, "scope_id, slot AS rank, target_copy, checkin_scan_time"
)
DISTINCT_TITLES = _select_columns(_RETURN_CANDIDATES, "DISTINCT scope_id, record")
TOPK_TITLES_BY_ID = _select_columns(
    lists.RANKINGS["recentreturned"], "scope_id, rank, record"
)
COUNT_LOANS = COMMON + lists.loan_counts(
    "system_scope", "DATE '2016-04-02'", f"NOT {MAGAZINE_SHELF}"
)
TOPK_TITLES_BY_LOANS = _select_columns(
    lists.RANKINGS["last90daytopcirc"], "scope_id, rank, record, loans"
)

LOAN_DAYS = """
SELECT target_copy, xact_start::DATE AS start_day, checkin_scan_time::DATE AS return_day
FROM circulation
"""
LOAN_WINDOWS = """
SELECT target_copy, xact_start, xact_start > TIMESTAMP '2016-06-17' AS in_14d,
       xact_start > TIMESTAMP '2016-04-02' AS in_90d
FROM circulation
"""
RECORD_MATCHES = (
    f"SELECT id, {SERIAL} AS serial, {RECENT_YEAR} AS recent FROM record_entry"
)
EVENT_DATES_BACK = """
SELECT event_def, run_time, strftime(run_time::DATE - 1, '%Y-%m-%d') AS ymd,
       strftime(run_time::DATE - 1, '%m-%d-%Y') AS mdy
FROM trigger_event
"""
OUTPUT_TEXTS = "SELECT id, coalesce(data, '') AS data FROM event_output"
OUTPUT_DOCUMENTS = f"SELECT id, {document('data')} AS xml FROM ({OUTPUT_TEXTS})"

SCAN_CATALOG = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS n_rows FROM {table}"
    for table in SCHEMAS
)
SCAN_MANAGED_LISTS = f"""
SELECT id AS bucket, owner, description AS list_type FROM record_bucket WHERE {lists.MANAGED}
"""
PROJECT_LIST_ITEMS = lists.ROUTED + " UNION ALL ".join(
    lists.list_items(name, "bucket, list_type, rank, record") for name in lists.RANKINGS
)
SINK_CLEAR_LISTS = (
    f"{lists.ROUTED} SELECT * FROM bucket_item ANTI JOIN routes USING (bucket)"
)
SINK_APPEND_ITEMS = f"{build_new_titles_cte(['last14daytopcirc'])} FROM bucket_item UNION ALL FROM fresh"
SINK_REPLACE_NONEMPTY = build_refresh_sql(["last14daytopcirc"])
