"""Shared DuckDB SQL fragments for the ``sql`` modules.

Each package's ``sql`` module is a reference implementation of its queries, independent of the
Spark code and with its own constants. Tests compare the two; no job runs this SQL.
"""

# Common table expressions: scopes, systems, copies with titles, and loans with titles.
COMMON = """
WITH RECURSIVE scope(scope_id, org_id) AS (
    SELECT id, id FROM org_unit
    UNION
    SELECT s.scope_id, u.id FROM scope s JOIN org_unit u ON u.parent_ou = s.org_id
),
system_scope AS (
    SELECT * FROM scope WHERE scope_id IN (SELECT parent_ou FROM org_unit)
),
copies AS (
    SELECT c.id, c.call_number, c.circ_lib, c.location, c.circ_modifier, c.create_date, n.record,
           (c.opac_visible AND c.holdable AND c.circulate AND c.id <> -1) IS TRUE AS eligible,
           s.name AS shelf_name, s.owning_lib AS shelf_lib, s.opac_visible AS shelf_visible,
           (s.opac_visible AND s.holdable AND s.circulate) IS TRUE AS shelf_open
    FROM item_copy c
    LEFT JOIN call_number n ON n.id = c.call_number AND n.record > 0
    LEFT JOIN copy_location s ON s.id = c.location
),
titled_loans AS (
    SELECT l.*, c.record, c.circ_modifier, c.eligible, c.shelf_name, c.shelf_lib, c.shelf_open
    FROM circulation l JOIN copies c ON c.id = l.target_copy
    WHERE c.id <> -1 AND c.record IS NOT NULL
)"""

# Filter predicates on catalogue records and shelf names.
SERIAL = "regexp_matches(marc, '(?s)<leader>.{7}[bs]')"
RECENT_YEAR = "regexp_matches(marc, '(?s)<controlfield tag=.008.>.{7}201[56]')"
MAGAZINE_SHELF = "regexp_matches(shelf_name, 'Magazines|MAGAZINES|PERIODICALS|ADULTOS ESPANOL REVISTAS')"
VIDEO_SHELF = "regexp_matches(shelf_name, 'DVD|Video')"
YOUNG_ADULT_SHELF = "regexp_matches(shelf_name, 'YA|Young Adult|YOUNG ADULT')"
KIDS_SHELF = (
    "regexp_matches(shelf_name, 'Children|CHILDREN|JUV|Juvenile|YOUTH|Youth')"
    " AND shelf_name NOT IN ('Juvenile Magazines', 'CHILDREN''S MAGAZINES')"
)
LARGE_PRINT_SHELF = "shelf_name ILIKE '%large print%'"
