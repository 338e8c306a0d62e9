"""DuckDB reference queries that give the expected results of the batch jobs in tests."""

from collections.abc import Iterable

from shelflists.operators.sql import COMMON, RECENT_YEAR, SERIAL
from shelflists.plans.sql import RANKINGS, ROUTED, items_as_of, list_items
from shelflists.sources.schemas import SCHEMAS

_REPLACE_ITEMS_SQL = """
SELECT bucket, target_biblio_record_entry FROM bucket_item ANTI JOIN fresh USING (bucket)
UNION ALL
SELECT bucket, record FROM fresh
"""


def build_new_titles_cte(list_types: Iterable[str]) -> str:
    """Extend ``ROUTED`` with a ``fresh`` CTE of the new titles for the given list types."""
    return f"{ROUTED}, fresh AS ({' UNION ALL '.join(map(list_items, list_types))})"


def build_refresh_sql(list_types: Iterable[str]) -> str:
    """Build a query for the contents of ``bucket_item`` after refreshing the given list types."""
    return build_new_titles_cte(list_types) + _REPLACE_ITEMS_SQL


REFRESH_ALL_LISTS = build_refresh_sql(
    name for name in RANKINGS if name != "newitemsbranch"
)
REFRESH_BRANCH_LISTS = build_refresh_sql(["newitemsbranch"])
REFRESH_AFTER_STOP = build_refresh_sql(RANKINGS)
REFRESH_DATABASE_LISTS = build_refresh_sql(RANKINGS)

PUBLISH_RANKED_LISTS = f"""{ROUTED},
fresh AS ({items_as_of("DATE '2016-07-01'", "bucket, rank, record")})
FROM fresh
UNION ALL
SELECT bucket, NULL, target_biblio_record_entry FROM bucket_item ANTI JOIN fresh USING (bucket)
"""

REFRESH_AUDIT = f"""{build_new_titles_cte(RANKINGS)}
SELECT bucket, list_type,
       CASE WHEN scope_id IS NULL THEN 'no_scope'
            WHEN bucket IN (SELECT bucket FROM fresh) THEN 'refreshed'
            ELSE 'kept_empty' END AS status,
       (SELECT count(*) FROM fresh f WHERE f.bucket = r.bucket) AS n_items,
       (SELECT count(*) FROM bucket_item i WHERE i.bucket = r.bucket) AS old_rows
FROM routes r
"""

REFRESH_CHANGES = f"""{build_new_titles_cte(RANKINGS)},
before AS (
    SELECT bucket, target_biblio_record_entry AS record, count(*) AS n FROM bucket_item
    WHERE bucket IN (SELECT bucket FROM fresh) AND target_biblio_record_entry IS NOT NULL
    GROUP BY ALL
)
SELECT bucket, record,
       CASE WHEN n IS NULL THEN 'added' WHEN f.record IS NULL THEN 'removed'
            ELSE 'kept' END AS change,
       coalesce(n, 0) AS old_rows
FROM fresh f FULL JOIN before USING (bucket, record)
"""

PRUNE_STORED_LISTS = f"""{ROUTED},
fresh AS (
    SELECT DISTINCT bucket, target_biblio_record_entry AS record
    FROM bucket_item JOIN routes USING (bucket)
    WHERE target_biblio_record_entry IN (SELECT record FROM copies WHERE eligible)
){_REPLACE_ITEMS_SQL}"""

LOAD_CATALOG_SNAPSHOT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
               count(*) - count(t.{column}) AS n_null FROM {table} t"""
    for table, schema in SCHEMAS.items()
    for column in schema.names
)

VALIDATE_CATALOG_LINKS = " UNION ALL ".join(
    f"""SELECT '{link}' AS link, count(*) AS n_rows, count(*) - count({link}) AS n_null,
               count({link}) - count(t.id) AS n_dangling,
               count(DISTINCT {link}) - count(DISTINCT t.id) AS n_missing_ids
        FROM {link.split(".")[0]} LEFT JOIN {target} t ON t.id = {link}"""
    for link, target in {
        "org_unit.parent_ou": "org_unit",
        "usr.home_ou": "org_unit",
        "copy_location.owning_lib": "org_unit",
        "call_number.owning_lib": "org_unit",
        "call_number.record": "record_entry",
        "item_copy.circ_lib": "org_unit",
        "item_copy.call_number": "call_number",
        "item_copy.location": "copy_location",
        "circulation.circ_lib": "org_unit",
        "circulation.usr": "usr",
        "circulation.target_copy": "item_copy",
        "record_bucket.owner": "usr",
        "bucket_item.bucket": "record_bucket",
        "bucket_item.target_biblio_record_entry": "record_entry",
        "trigger_event.template_output": "event_output",
    }.items()
)

VALIDATE_LOANS = """
SELECT circ_lib,
       CASE WHEN xact_start IS NULL THEN 'no_start'
            WHEN target_copy = -1 THEN 'placeholder_copy'
            WHEN c.id IS NULL THEN 'unknown_copy'
            WHEN u.id IS NULL THEN 'unknown_library'
            WHEN checkin_scan_time < xact_start THEN 'returned_before_start'
            ELSE 'accepted' END AS verdict,
       count(*) AS n_rows
FROM circulation
LEFT JOIN (SELECT id FROM item_copy) c ON c.id = target_copy
LEFT JOIN org_unit u ON u.id = circ_lib
GROUP BY ALL
"""

COPY_TITLES = f"""{COMMON}
SELECT c.id AS copy_id, record, create_date::DATE AS create_day, eligible, shelf_open,
       coalesce({RECENT_YEAR} AND NOT {SERIAL}, false) AS title_passes
FROM copies c LEFT JOIN record_entry r ON r.id = c.record
"""

LOAN_TITLES = f"""{COMMON}
SELECT target_copy, l.circ_lib, xact_start, checkin_scan_time, record, shelf_lib,
       record IS NOT NULL AND eligible AND shelf_open AS listable
FROM circulation l LEFT JOIN copies c ON c.id = target_copy
"""
