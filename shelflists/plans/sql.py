"""Reference DuckDB SQL for the list queries, used to compute expected results in tests."""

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

_OWN_SHELF = (
    "EXISTS (FROM scope o WHERE o.scope_id = s.scope_id AND o.org_id = c.shelf_lib)"
)
_HELD = """EXISTS (FROM call_number h JOIN scope o ON o.org_id = h.owning_lib
                   WHERE h.record = p.record AND o.scope_id = p.scope_id)"""
_RECENT_BOOK = f"{RECENT_YEAR} AND NOT {SERIAL}"

# Shelf filters for the general new-title lists at consortium and system level.
GENERAL_SHELF = """shelf_name NOT IN (
    'Magazines', 'MAGAZINES', 'PERIODICALS', 'Periodicals', 'ADULT MAGAZINES', 'Stacks', 'Storage',
    'CHILDREN''S MAGAZINES', 'ADULTOS ESPANOL REVISTAS')"""
_GENERAL_SYSTEM_SHELF = """shelf_name NOT IN (
    'Magazines', 'MAGAZINES', 'PERIODICALS', 'ADULT MAGAZINES', 'Adult Magazines', 'Stacks',
    'Storage', 'CHILDREN''S MAGAZINES', 'Young Adult Magazines', 'ADULTOS ESPANOL REVISTAS')"""


def _scope_join(scope_table: str | None, library_col: str) -> str:
    """Build a join to a library's scopes, aliased ``s``; the consortium is the single scope -1."""
    if scope_table is None:
        return "JOIN (SELECT -1::BIGINT AS scope_id) s ON true"
    return f"JOIN {scope_table} s ON s.org_id = {library_col}"


def _places(titles_sql: str, order_by: str, places: int) -> str:
    """Build SQL that takes the top titles per scope, drops the null record and re-ranks."""
    row_number = f"row_number() OVER (PARTITION BY scope_id ORDER BY {order_by} DESC NULLS FIRST)"
    return f"""
    SELECT *, {row_number} AS rank
    FROM (SELECT * FROM ({titles_sql}) QUALIFY {row_number} <= {places})
    WHERE record IS NOT NULL"""


def copy_pool(scope_table: str | None, copy_filter: str, pool: int = 300) -> str:
    """Build SQL for each scope's newest eligible copies that match ``copy_filter``."""
    return f"""
    SELECT s.scope_id, c.*, row_number() OVER (
        PARTITION BY s.scope_id ORDER BY c.create_date DESC NULLS FIRST, c.id DESC) AS slot
    FROM copies c {_scope_join(scope_table, "c.circ_lib")}
    WHERE c.eligible AND {copy_filter}
    QUALIFY slot <= {pool}"""


def _new_titles_ranking(
    scope_table: str | None,
    copy_filter: str,
    title_filter: str,
    pool: int = 300,
    places: int = 100,
) -> str:
    titles_sql = f"""
    SELECT t.scope_id, t.record, max(c.create_date::DATE) AS list_date
    FROM (SELECT DISTINCT scope_id, record FROM ({copy_pool(scope_table, copy_filter, pool)}) p
          LEFT JOIN record_entry r ON r.id = p.record WHERE {title_filter}) t
    JOIN (SELECT record, max(id) AS id FROM call_number GROUP BY record) n USING (record)
    JOIN item_copy c ON c.call_number = n.id {_scope_join(scope_table, "c.circ_lib")}
    WHERE s.scope_id = t.scope_id AND c.create_date IS NOT NULL
    GROUP BY ALL"""
    return _places(titles_sql, "list_date DESC, record", places)


BRANCH_POOLS = copy_pool("scope", f"shelf_open AND {_OWN_SHELF}")

BRANCH_POOL_DAYS = f"""
    SELECT scope_id, record, max(create_date::DATE) AS list_date
    FROM (SELECT scope_id, create_date, if({_HELD} AND {_RECENT_BOOK}, record, NULL) AS record
          FROM ({BRANCH_POOLS}) p LEFT JOIN record_entry r ON r.id = p.record)
    GROUP BY ALL"""


def return_pool(scope_table: str | None, pool: int = 200) -> str:
    """Build SQL for each scope's latest catalogued returns; ``record`` is null if not visible."""
    is_visible = f"eligible AND shelf_open AND {_OWN_SHELF if scope_table else 'true'}"
    return f"""
    SELECT s.scope_id, l.target_copy, l.checkin_scan_time, if({is_visible}, c.record, NULL) AS record,
           row_number() OVER (
               PARTITION BY s.scope_id ORDER BY checkin_scan_time DESC, target_copy DESC) AS slot
    FROM circulation l JOIN copies c ON c.id = l.target_copy {_scope_join(scope_table, "l.circ_lib")}
    WHERE checkin_scan_time IS NOT NULL AND c.record IS NOT NULL
    QUALIFY slot <= {pool}"""


def _recent_returns_ranking(
    scope_table: str | None, pool: int = 200, places: int = 100
) -> str:
    titles_sql = (
        f"SELECT DISTINCT scope_id, record FROM ({return_pool(scope_table, pool)})"
    )
    return _places(titles_sql, "record", places)


def loan_counts(scope_table: str | None, cutoff: str, copy_filter: str) -> str:
    """Build SQL counting loans of matching eligible copies after ``cutoff``, by scope and title."""
    return f"""
    SELECT s.scope_id, c.record, count(*) AS loans
    FROM circulation l JOIN copies c ON c.id = l.target_copy {_scope_join(scope_table, "l.circ_lib")}
    WHERE xact_start > {cutoff} AND eligible AND shelf_open AND {copy_filter}
      AND {_OWN_SHELF if scope_table else "true"}
    GROUP BY ALL"""


def _top_loans_ranking(
    scope_table: str | None, cutoff: str, copy_filter: str, places: int = 100
) -> str:
    return _places(
        loan_counts(scope_table, cutoff, copy_filter), "loans DESC, record", places
    )


def new_in_system(places: int) -> str:
    """Build SQL for each system's general ranking of new titles."""
    copy_filter = f"shelf_open AND {_OWN_SHELF} AND {_GENERAL_SYSTEM_SHELF}"
    return _new_titles_ranking(
        "system_scope", copy_filter, f"{_HELD} AND {_RECENT_BOOK}", places=places
    )


def top_rankings(as_of: str) -> dict[str, str]:
    """Return the most-borrowed ranking queries by list type; ``as_of`` is a SQL date expression."""
    cutoff_14d = f"{as_of} - 14"
    cutoff_90d = f"{as_of} - 90"
    no_video = f"NOT {VIDEO_SHELF} AND circ_modifier NOT LIKE '%DVD%'"
    return {
        "alllast14daytopcirc": _top_loans_ranking(
            None, cutoff_14d, f"NOT {MAGAZINE_SHELF}"
        ),
        "last14daytopcirc": _top_loans_ranking(
            "system_scope", cutoff_14d, f"NOT {MAGAZINE_SHELF}"
        ),
        "last90daytopcirc": _top_loans_ranking(
            "system_scope", cutoff_90d, f"NOT {MAGAZINE_SHELF}"
        ),
        "last90daytopcircdvd": _top_loans_ranking(
            "system_scope", cutoff_90d, VIDEO_SHELF
        ),
        "last90daytopcircnodvd": _top_loans_ranking(
            "system_scope", cutoff_90d, f"NOT {MAGAZINE_SHELF} AND {no_video}"
        ),
    }


# Queries that rank titles within each scope, keyed by list type.
RANKINGS = {
    "allnewitems": _new_titles_ranking(
        None, f"shelf_open AND {GENERAL_SHELF}", _RECENT_BOOK
    ),
    "newitems": new_in_system(places=100),
    "allnewyoungadult": _new_titles_ranking(
        None, f"shelf_open AND {YOUNG_ADULT_SHELF}", _RECENT_BOOK
    ),
    "newyoungadult": _new_titles_ranking(
        "system_scope",
        f"shelf_open AND {_OWN_SHELF} AND {YOUNG_ADULT_SHELF}",
        f"{_HELD} AND {_RECENT_BOOK}",
    ),
    "allnewkids": _new_titles_ranking(None, f"shelf_visible AND {KIDS_SHELF}", "true"),
    "newkids": _new_titles_ranking(
        "system_scope", f"shelf_visible AND {KIDS_SHELF}", f"{_HELD} AND {_RECENT_BOOK}"
    ),
    "allnewlp": _new_titles_ranking(
        None, f"shelf_open AND {LARGE_PRINT_SHELF}", RECENT_YEAR
    ),
    "allnewdvds": _new_titles_ranking(
        None, "circ_modifier IN ('DVD', 'Bluray', 'DVD Box Set')", RECENT_YEAR
    ),
    "allnewaudiobooks": _new_titles_ranking(
        None, "circ_modifier = 'Audiobook CD'", RECENT_YEAR
    ),
    "newitemsbranch": _places(
        f"FROM ({BRANCH_POOL_DAYS}) WHERE list_date IS NOT NULL",
        "list_date DESC, record",
        100,
    ),
    "allrecentreturned": _recent_returns_ranking(None),
    "recentreturned": _recent_returns_ranking("system_scope"),
    **top_rankings("DATE '2016-07-01'"),
}

MANAGED = f"description IN {tuple(RANKINGS)}"

# Extends COMMON with a CTE that maps each managed list to its owner's org units and its scope.
ROUTED = f"""{COMMON},
routes AS (
    SELECT b.id AS bucket, b.description AS list_type, h.id AS branch, p.id AS system_id,
           CASE WHEN description LIKE 'all%' THEN 'consortium'
                WHEN description LIKE '%branch' THEN 'branch' ELSE 'system' END AS scope_level,
           CASE scope_level WHEN 'branch' THEN h.id WHEN 'system' THEN p.id ELSE -1 END AS scope_id
    FROM record_bucket b
    LEFT JOIN usr u ON u.id = b.owner
    LEFT JOIN org_unit h ON h.id = u.home_ou
    LEFT JOIN org_unit p ON p.id = h.parent_ou
    WHERE {MANAGED}
)"""


def list_items(
    list_type: str, columns: str = "bucket, record", ranking: str | None = None
) -> str:
    """Build SQL for the refreshed items of all lists of one type. Requires the ``ROUTED`` CTEs."""
    return f"""
    SELECT {columns} FROM routes JOIN ({ranking or RANKINGS[list_type]}) t USING (scope_id)
    WHERE list_type = '{list_type}'"""


def items_as_of(as_of: str, columns: str) -> str:
    """Build SQL for the refreshed items of all managed lists, with windows ending on ``as_of``."""
    rankings = RANKINGS | top_rankings(as_of)
    return " UNION ALL ".join(
        list_items(name, columns, sql) for name, sql in rankings.items()
    )


_DATE_COLUMNS = "bucket, rank, record, list_date"
_RANK_COLUMNS = "bucket, rank, record"
_LOAN_COUNT_COLUMNS = "bucket, rank, record, loans"

NEW_TITLES_CONSORTIUM = ROUTED + list_items("allnewitems", _DATE_COLUMNS)
NEW_TITLES_SYSTEM = ROUTED + list_items("newitems", _DATE_COLUMNS)
NEW_TITLES_BRANCH = ROUTED + list_items("newitemsbranch", _DATE_COLUMNS)
NEW_YOUNG_ADULT_CONSORTIUM = ROUTED + list_items("allnewyoungadult", _DATE_COLUMNS)
NEW_YOUNG_ADULT_SYSTEM = ROUTED + list_items("newyoungadult", _DATE_COLUMNS)
NEW_KIDS_CONSORTIUM = ROUTED + list_items("allnewkids", _DATE_COLUMNS)
NEW_KIDS_SYSTEM = ROUTED + list_items("newkids", _DATE_COLUMNS)
NEW_LARGE_PRINT_CONSORTIUM = ROUTED + list_items("allnewlp", _DATE_COLUMNS)
NEW_VIDEO_CONSORTIUM = ROUTED + list_items("allnewdvds", _DATE_COLUMNS)
NEW_AUDIOBOOKS_CONSORTIUM = ROUTED + list_items("allnewaudiobooks", _DATE_COLUMNS)
RECENT_RETURNS_CONSORTIUM = ROUTED + list_items("allrecentreturned", _RANK_COLUMNS)
RECENT_RETURNS_SYSTEM = ROUTED + list_items("recentreturned", _RANK_COLUMNS)
TOP_LOANS_14D_CONSORTIUM = ROUTED + list_items(
    "alllast14daytopcirc", _LOAN_COUNT_COLUMNS
)
TOP_LOANS_14D_SYSTEM = ROUTED + list_items("last14daytopcirc", _LOAN_COUNT_COLUMNS)
TOP_LOANS_90D_SYSTEM = ROUTED + list_items("last90daytopcirc", _LOAN_COUNT_COLUMNS)
TOP_LOANS_90D_VIDEO_SYSTEM = ROUTED + list_items(
    "last90daytopcircdvd", _LOAN_COUNT_COLUMNS
)
TOP_LOANS_90D_NONVIDEO_SYSTEM = ROUTED + list_items(
    "last90daytopcircnodvd", _LOAN_COUNT_COLUMNS
)

_CUSTOM_RANKINGS = {
    "new_video": _new_titles_ranking(
        "system_scope",
        f"shelf_open AND {_OWN_SHELF} AND {VIDEO_SHELF}",
        f"""{_HELD} AND NOT {SERIAL}
            AND regexp_matches(marc, '(?s)<controlfield tag=.008.>.{{7}}201[456]')""",
        pool=500,
        places=50,
    ),
    "many_returns": _recent_returns_ranking("system_scope", pool=5000, places=1500),
    "top_kids": _top_loans_ranking(
        "system_scope",
        "DATE '2016-06-01'",
        "regexp_matches(shelf_name, 'Children|JUV')",
        places=25,
    ),
}

CUSTOM_LIST_TYPES = COMMON + " UNION ALL ".join(
    f"SELECT '{name}' AS list_type, scope_id, rank, record FROM ({ranking})"
    for name, ranking in _CUSTOM_RANKINGS.items()
)

ROUTE_LISTS = f"""{ROUTED}
SELECT bucket, list_type,
       CASE WHEN list_type LIKE '%topcirc%' THEN 'top'
            WHEN list_type LIKE '%recentreturned' THEN 'returned' ELSE 'new' END AS family,
       scope_level, s.scope_id, s.scope_units
FROM routes r
LEFT JOIN (SELECT scope_id, count(*) AS scope_units FROM scope GROUP BY ALL) s
       ON s.scope_id = r.scope_id AND scope_level <> 'consortium'
"""
