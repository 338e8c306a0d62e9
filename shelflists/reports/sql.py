"""DuckDB reference queries used to test the exact (non-approximate) reports."""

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
from shelflists.plans.sql import BRANCH_POOLS, MANAGED, ROUTED, items_as_of


def _rank(partition_by: str, metric: str) -> str:
    return f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {metric} DESC, record DESC) AS rank"


ORG_DESCENDANTS = """
WITH RECURSIVE walk(org_id, scope_id, seen) AS (
    SELECT id, id, [id] FROM org_unit
    UNION ALL
    SELECT w.org_id, p.id, list_append(seen, p.id)
    FROM walk w JOIN org_unit u ON u.id = w.scope_id JOIN org_unit p ON p.id = u.parent_ou
    WHERE NOT list_contains(seen, p.id)
)
SELECT scope_id, org_id, len(seen) - 1 AS depth FROM walk
"""

ORG_TREE_CHECK = """
WITH RECURSIVE walk(id, top_id, above, seen) AS (
    SELECT id, id, parent_ou, [id] FROM org_unit
    UNION ALL
    SELECT w.id, p.id, p.parent_ou, list_prepend(p.id, seen)
    FROM walk w JOIN org_unit p ON p.id = w.above WHERE NOT list_contains(seen, p.id)
),
ended AS (FROM walk w WHERE NOT EXISTS (FROM org_unit p WHERE p.id = w.above))
SELECT u.id,
       CASE WHEN e.id IS NOT NULL THEN if(e.above IS NULL, 'rooted', 'orphaned')
            WHEN u.id IN (SELECT id FROM walk WHERE above = id) THEN 'in_cycle'
            ELSE 'under_cycle' END AS status,
       top_id, len(seen) - 1 AS depth, array_to_string(seen, '/') AS path
FROM org_unit u LEFT JOIN ended e ON e.id = u.id
"""

SCOPE_ACTIVITY = f"""{COMMON},
shelf_counts AS (
    SELECT scope_id, count(*) AS shelves
    FROM scope JOIN copy_location ON owning_lib = org_id GROUP BY ALL
),
copy_counts AS (
    SELECT scope_id, count(*) AS copies, count(*) FILTER (eligible) AS eligible_copies
    FROM scope JOIN copies ON circ_lib = org_id WHERE id <> -1 GROUP BY ALL
),
title_counts AS (
    SELECT scope_id, count(DISTINCT record) AS titles
    FROM scope JOIN call_number ON owning_lib = org_id WHERE record > 0 GROUP BY ALL
),
loan_counts AS (
    SELECT scope_id, count(*) AS loans, count(checkin_scan_time) AS returned_loans
    FROM scope JOIN circulation ON circ_lib = org_id GROUP BY ALL
)
SELECT scope_id, coalesce(shelves, 0) AS shelves, coalesce(copies, 0) AS copies,
       coalesce(eligible_copies, 0) AS eligible_copies, coalesce(titles, 0) AS titles,
       coalesce(loans, 0) AS loans, coalesce(returned_loans, 0) AS returned_loans
FROM (SELECT id AS scope_id FROM org_unit)
LEFT JOIN shelf_counts USING (scope_id) LEFT JOIN copy_counts USING (scope_id)
LEFT JOIN title_counts USING (scope_id) LEFT JOIN loan_counts USING (scope_id)
"""

TITLES_HELD_BY_SCOPE = f"""{COMMON}
SELECT scope_id, record, count(*) AS call_numbers, count(DISTINCT owning_lib) AS libraries,
       count(*) = max(total) AS sole_holder
FROM (SELECT *, count(*) OVER (PARTITION BY record) AS total FROM call_number WHERE record > 0)
JOIN scope ON org_id = owning_lib
GROUP BY scope_id, record
"""

MARC_FIXED_FIELDS = f"""
SELECT id, nullif(regexp_extract(marc, '(?s)<leader>.{{7}}(.)', 1), '') AS bib_level,
       if(regexp_full_match(year_text, '[0-9]{{4}}'), year_text, NULL)::INTEGER AS pub_year,
       coalesce(NOT {SERIAL}, false) AS non_serial,
       coalesce({RECENT_YEAR}, false) AS listed_year
FROM (SELECT *, regexp_extract(marc, '(?s)<controlfield tag=.008.>.{{7}}(.{{4}})', 1) AS year_text
      FROM record_entry)
"""

SHELF_CLASSES = f"""{COMMON}
SELECT id, coalesce(opac_visible AND holdable AND circulate, false) AS is_open,
       coalesce({YOUNG_ADULT_SHELF}, false) AS young_adult,
       coalesce({KIDS_SHELF}, false) AS kids,
       coalesce({LARGE_PRINT_SHELF}, false) AS large_print,
       coalesce({VIDEO_SHELF}, false) AS video,
       coalesce({MAGAZINE_SHELF}, false) AS magazine,
       (SELECT count(*) FROM copies c WHERE c.location = s.id AND eligible) AS eligible_copies
FROM (SELECT *, name AS shelf_name FROM copy_location) s
"""

LATEST_HOLDING_DATES = """
SELECT record, top_call_number,
       max(create_date::DATE) FILTER (n.id = top_call_number) AS list_date,
       max(create_date::DATE) AS newest_day, newest_day - list_date AS lag_days
FROM (SELECT *, max(id) OVER (PARTITION BY record) AS top_call_number FROM call_number) n
LEFT JOIN item_copy c ON c.call_number = n.id
WHERE record > 0
GROUP BY record, top_call_number
"""

LATEST_HOLDING_DATES_SYSTEM = f"""{COMMON}
SELECT scope_id, record, max(create_date::DATE) FILTER (c.call_number = t.id) AS list_date,
       max(create_date::DATE) AS newest_day
FROM copies c JOIN system_scope ON org_id = circ_lib
JOIN (SELECT record, max(id) AS id FROM call_number GROUP BY record) t USING (record)
GROUP BY ALL
"""

IDLE_TITLES = f"""{COMMON}
SELECT c.circ_lib, record, count(DISTINCT c.id) AS copies, max(xact_start) AS last_loan
FROM copies c LEFT JOIN circulation l ON l.target_copy = c.id
WHERE eligible AND c.circ_lib IS NOT NULL AND record IS NOT NULL
GROUP BY c.circ_lib, record
HAVING bool_or(create_date <= TIMESTAMP '2016-04-02')
   AND count(*) FILTER (xact_start > TIMESTAMP '2016-04-02') = 0
"""

NEW_POOL_LOSSES = f"""{COMMON},
held AS (SELECT DISTINCT scope_id, record FROM call_number JOIN scope ON org_id = owning_lib)
SELECT p.scope_id,
       CASE WHEN p.record IS NULL THEN 'no_record' WHEN h.record IS NULL THEN 'not_held'
            WHEN marc IS NULL THEN 'no_marc' WHEN {SERIAL} THEN 'serial'
            WHEN NOT {RECENT_YEAR} THEN 'other_year' ELSE 'kept' END AS outcome,
       count(*) AS copies
FROM ({BRANCH_POOLS}) p
LEFT JOIN held h ON h.scope_id = p.scope_id AND h.record = p.record
LEFT JOIN record_entry r ON r.id = p.record
GROUP BY ALL
"""

NEW_TITLES_ANY_AGE = f"""{COMMON}
SELECT scope_id, {_rank("scope_id", "list_date")}, record, list_date
FROM (SELECT scope_id, record, max(create_date::DATE) AS list_date
      FROM copies JOIN scope ON org_id = circ_lib JOIN record_entry r ON r.id = record
      WHERE eligible AND shelf_open AND create_date <= TIMESTAMP '2016-07-01' AND NOT {SERIAL}
      GROUP BY ALL)
QUALIFY rank <= 100
"""

NEW_TITLES_BY_MONTH = f"""{COMMON}
SELECT month_start, {_rank("month_start", "list_date")}, record, list_date, copies
FROM (SELECT date_trunc('month', create_date)::DATE AS month_start, record,
             max(create_date::DATE) AS list_date, count(*) AS copies
      FROM copies JOIN record_entry r ON r.id = record
      WHERE eligible AND NOT {SERIAL}
        AND regexp_matches(marc, '(?s)<controlfield tag=.008.>.{{7}}('
                                 || year(create_date) || '|' || (year(create_date) - 1) || ')')
      GROUP BY ALL)
QUALIFY rank <= 100
"""

TITLE_LOAN_COUNTS = f"""{COMMON}
SELECT s.scope_id, record, count(*) FILTER (xact_start > TIMESTAMP '2016-06-17') AS loans_14d,
       count(*) AS loans_90d
FROM titled_loans JOIN scope s ON s.org_id = circ_lib
JOIN scope o ON o.org_id = shelf_lib AND o.scope_id = s.scope_id
WHERE eligible AND shelf_open AND NOT {MAGAZINE_SHELF} AND xact_start > TIMESTAMP '2016-04-02'
GROUP BY ALL
"""

LOANS_LOST_TO_SCOPE = f"""{COMMON}
SELECT scope_id, shelf_lib, count(*) AS loans, count(DISTINCT record) AS titles
FROM titled_loans JOIN system_scope s ON s.org_id = circ_lib
WHERE NOT EXISTS (FROM scope o WHERE o.scope_id = s.scope_id AND o.org_id = shelf_lib)
GROUP BY ALL
"""

TOP_LOANS_DAILY_HISTORY = f"""{COMMON},
counts AS (
    SELECT xact_start::DATE + ahead::INTEGER AS as_of, record, count(*) AS loans
    FROM circulation JOIN copies c ON c.id = target_copy, range(15) t(ahead)
    WHERE eligible AND shelf_open AND NOT {MAGAZINE_SHELF}
      AND xact_start <= as_of::TIMESTAMP AND xact_start > as_of - INTERVAL 14 DAY
    GROUP BY ALL
)
SELECT as_of, {_rank("as_of", "loans")}, record, loans
FROM (FROM counts QUALIFY row_number() OVER (
          PARTITION BY as_of ORDER BY loans DESC, record DESC NULLS FIRST) <= 100)
WHERE record IS NOT NULL
"""

TOP_LOANS_MOVERS = f"""{COMMON}
SELECT scope_id, {_rank("scope_id", "gain")}, record, loans, loans_before, gain
FROM (SELECT scope_id, record, count(*) FILTER (xact_start > TIMESTAMP '2016-06-17') AS loans,
             count(*) - loans AS loans_before, loans - loans_before AS gain
      FROM titled_loans JOIN scope ON org_id = circ_lib
      WHERE xact_start > TIMESTAMP '2016-06-03' GROUP BY scope_id, record)
WHERE gain > 0
QUALIFY rank <= 100
"""

TOP_LOANS_BY_FORMAT = f"""{COMMON}
SELECT scope_id, circ_modifier, {_rank("scope_id, circ_modifier", "loans")}, record, loans,
       loans / sum(loans) OVER (PARTITION BY scope_id, circ_modifier) AS share
FROM (SELECT scope_id, circ_modifier, record, count(*) AS loans
      FROM titled_loans JOIN system_scope ON org_id = circ_lib
      WHERE xact_start > TIMESTAMP '2016-04-02' AND circ_modifier IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 100
"""

TITLE_DEMAND_PER_COPY = f"""{COMMON}
SELECT scope_id, {_rank("scope_id", "loans / s.copies")}, record, loans, s.copies,
       loans / s.copies AS loans_per_copy
FROM (SELECT scope_id, record, count(*) AS loans
      FROM titled_loans JOIN system_scope ON org_id = circ_lib
      WHERE xact_start > TIMESTAMP '2016-04-02' GROUP BY ALL) d
JOIN (SELECT scope_id, record, count(*) AS copies
      FROM copies JOIN system_scope ON org_id = circ_lib WHERE eligible GROUP BY ALL) s
     USING (scope_id, record)
QUALIFY rank <= 100
"""

RECENT_RETURNS_BY_TIME = f"""{COMMON}
SELECT scope_id, {_rank("scope_id", "last_return")}, record, last_return
FROM (SELECT scope_id, record, max(checkin_scan_time) AS last_return
      FROM titled_loans JOIN scope ON org_id = circ_lib
      WHERE eligible AND shelf_open AND checkin_scan_time IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 100
"""

ALSO_BORROWED = f"""{COMMON},
borrowed AS (
    SELECT DISTINCT usr, record FROM titled_loans WHERE xact_start > TIMESTAMP '2016-04-02'
)
SELECT record,
       row_number() OVER (PARTITION BY record ORDER BY borrowers DESC, other_record DESC) AS rank,
       other_record, borrowers
FROM (SELECT a.record, b.record AS other_record, count(*) AS borrowers
      FROM borrowed a JOIN borrowed b ON a.usr = b.usr AND a.record <> b.record GROUP BY ALL)
WHERE borrowers >= 2
QUALIFY rank <= 100
"""

TOP_LIST_OVERLAP = f"""{COMMON},
charts AS (
    SELECT circ_lib, list(record) AS titles
    FROM (SELECT circ_lib, record, {_rank("circ_lib", "count(*)")}
          FROM titled_loans WHERE xact_start > TIMESTAMP '2016-04-02'
          GROUP BY circ_lib, record QUALIFY rank <= 100)
    GROUP BY circ_lib
)
SELECT a.circ_lib AS lib_a, b.circ_lib AS lib_b,
       len(list_intersect(a.titles, b.titles)) AS shared_titles,
       shared_titles / len(list_distinct(a.titles || b.titles)) AS jaccard
FROM charts a JOIN charts b ON a.circ_lib < b.circ_lib
WHERE shared_titles > 0
"""

STORED_LIST_CHECK = f"""{COMMON},
items AS (
    SELECT bucket, target_biblio_record_entry AS title,
           title > 0 AND title IN (SELECT id FROM record_entry) AS known,
           EXISTS (FROM copies WHERE eligible AND record = target_biblio_record_entry) AS available
    FROM bucket_item
)
SELECT b.id AS bucket, count(i.bucket) AS n_rows, count(i.bucket) - count(title) AS n_null,
       count(DISTINCT title) AS n_titles, count(DISTINCT title) FILTER (NOT known) AS n_unknown,
       count(DISTINCT title) FILTER (known AND NOT available) AS n_unavailable
FROM record_bucket b LEFT JOIN items i ON i.bucket = b.id
GROUP BY b.id
"""

LIST_TITLE_REACH = f"""
SELECT target_biblio_record_entry AS record,
       count(DISTINCT bucket) FILTER ({MANAGED}) AS managed_lists,
       count(DISTINCT bucket) - managed_lists AS other_lists, count(DISTINCT owner) AS owners
FROM bucket_item JOIN record_bucket ON id = bucket
WHERE target_biblio_record_entry IS NOT NULL
GROUP BY target_biblio_record_entry
"""

LIST_TITLES_ON_SHELF = f"""{ROUTED},
lent AS (
    SELECT DISTINCT target_copy FROM circulation
    WHERE xact_start <= TIMESTAMP '2016-07-01'
      AND coalesce(checkin_scan_time > TIMESTAMP '2016-07-01', true)
),
stock AS (
    SELECT scope_id, record, count(*) AS owned, count(target_copy) AS on_loan
    FROM copies JOIN scope ON org_id = circ_lib LEFT JOIN lent ON target_copy = id
    WHERE eligible GROUP BY ALL
)
SELECT bucket, i.record, coalesce(owned, 0) AS copies, coalesce(owned - on_loan, 0) AS on_shelf
FROM (SELECT DISTINCT bucket, target_biblio_record_entry AS record FROM bucket_item) i
JOIN routes USING (bucket)
LEFT JOIN stock s ON s.scope_id = branch AND s.record = i.record
WHERE i.record IS NOT NULL AND branch IS NOT NULL
"""

_LISTS_AT_THE_CUT = f"""
WITH item_copy AS (FROM all_copies WHERE (create_date > '2016-06-17') IS NOT TRUE),
circulation AS (
    SELECT * REPLACE (if(checkin_scan_time > '2016-06-17', NULL, checkin_scan_time)
                      AS checkin_scan_time)
    FROM all_loans WHERE (xact_start > '2016-06-17') IS NOT TRUE)
FROM ({ROUTED} {items_as_of("DATE '2016-06-17'", "bucket, record")})"""

BACKTEST_LISTS = f"""{ROUTED},
all_copies AS (FROM item_copy),
all_loans AS (FROM circulation),
listed AS ({_LISTS_AT_THE_CUT}),
later AS (FROM titled_loans WHERE xact_start > '2016-06-17' AND xact_start <= '2016-07-01'),
in_scope AS (
    SELECT bucket, record FROM routes, later WHERE scope_level = 'consortium'
    UNION ALL
    SELECT bucket, record FROM routes JOIN scope USING (scope_id) JOIN later ON circ_lib = org_id
    WHERE scope_level <> 'consortium'),
hits AS (FROM in_scope SEMI JOIN listed USING (bucket, record))
SELECT bucket, list_type,
       (SELECT count(*) FROM listed t WHERE t.bucket = r.bucket) AS n_titles,
       (SELECT count(*) FROM in_scope t WHERE t.bucket = r.bucket) AS scope_loans,
       (SELECT count(*) FROM hits t WHERE t.bucket = r.bucket) AS list_loans,
       (SELECT count(DISTINCT record) FROM hits t WHERE t.bucket = r.bucket) AS titles_borrowed
FROM routes r
"""
