"""Transformations shared by the list families.

All types in a family are computed in one pass by exploding each row into one row per applicable
*ranking*, a (list type, scope) pair. Lists with the same type and scope share a ranking, so the
cost does not grow with the number of lists.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflists.catalog import Catalog
from shelflists.functions.availability import is_eligible_copy, is_open, null_to_false
from shelflists.functions.text import TextRule
from shelflists.operators.holdings import with_shelf
from shelflists.operators.ranking import first_k
from shelflists.plans.list_types import Level, ListType, ShelfFilter, SomeType

RANKING_KEYS = ["list_type", "scope_id"]

# Sentinel scope_id for consortium rankings. It is only compared within a single list type, so it
# cannot collide with a unit id.
CONSORTIUM_SCOPE_ID = -1


def per_type(
    types: Sequence[SomeType], value_fn: Callable[[SomeType], object]
) -> Column:
    """Build a CASE expression that selects the ``value_fn`` result for the row's ``list_type``."""
    expr = F.lit(value_fn(types[0]))
    for list_type in types[1:]:
        expr = F.when(
            F.col("list_type") == list_type.name, value_fn(list_type)
        ).otherwise(expr)
    return expr


def max_scope_count(catalog: Catalog, list_type: ListType) -> int:
    """Return an upper bound on the number of scopes computed for a list type."""
    return catalog.tree.units if list_type.scoped else 1


def shelf_test(list_type: ListType) -> Column:
    """Build the list type's predicate on ``copy_location``, excluding the ownership check."""
    flag_predicates = {
        ShelfFilter.OPEN: is_open,
        ShelfFilter.VISIBLE: lambda: F.col("opac_visible"),
        ShelfFilter.ANY: lambda: F.lit(True),
    }
    return flag_predicates[list_type.shelves]() & list_type.shelf_name.test("name")


def with_accepted_flags(
    catalog: Catalog, copies: DataFrame, types: Sequence[ListType]
) -> DataFrame:
    """Add ``shelf_lib`` and ``accepted``, an array with one eligibility flag per list type.

    Shelf names are matched once per shelf rather than once per copy.
    """
    joined = with_shelf(
        catalog,
        copies,
        shelf_lib=F.col("owning_lib"),
        shelf_fits=F.array(*map(shelf_test, types)),
    )
    is_eligible = is_eligible_copy()

    def is_accepted(index: int, list_type: ListType) -> Column:
        any_shelf = (
            list_type.shelves == ShelfFilter.ANY and list_type.shelf_name == TextRule()
        )
        shelf_matches = F.lit(True) if any_shelf else F.col("shelf_fits")[index]
        return null_to_false(
            is_eligible & shelf_matches & list_type.modifier.test("circ_modifier")
        )

    accepted = F.array(
        *(is_accepted(index, list_type) for index, list_type in enumerate(types))
    )
    return joined.withColumn("accepted", accepted).drop("shelf_fits")


def type_names(types: Sequence[ListType]) -> Column:
    """Return the list type names as an array literal."""
    return F.lit([list_type.name for list_type in types])


def explode_by_type(df: DataFrame, types: Sequence[ListType]) -> DataFrame:
    """Explode ``accepted`` into one row per ``list_type``, each with that type's flag."""
    other_cols = [column for column in df.columns if column != "accepted"]
    exploded = df.select(
        *other_cols, F.posexplode("accepted").alias("list_type", "accepted")
    )
    return exploded.withColumn("list_type", type_names(types)[F.col("list_type")])


def expand_by_scope(
    catalog: Catalog, df: DataFrame, types: Sequence[ListType]
) -> DataFrame:
    """Expand each row to one row per ``scope_id`` at its type's level containing ``circ_lib``."""
    consortium_scope = F.lit(CONSORTIUM_SCOPE_ID).cast("long")
    if not any(list_type.scoped for list_type in types):
        return df.withColumn("scope_id", consortium_scope)
    is_scoped = per_type(types, lambda list_type: list_type.scoped)
    scopes = F.when(is_scoped, F.col("scopes")).otherwise(F.array(consortium_scope))
    allows_leaf_scope = per_type(
        types, lambda list_type: list_type.level != Level.SYSTEM
    )
    return (
        catalog.tree.attach(df, "circ_lib", scopes="scopes", is_system="is_system")
        .withColumn("scope_id", F.explode(scopes))
        .filter(
            (F.col("scope_id") != F.col("circ_lib"))
            | F.col("is_system")
            | allows_leaf_scope
        )
        .drop("scopes", "is_system")
    )


def apply_shelf_owner_rule(
    catalog: Catalog, df: DataFrame, types: Sequence[ListType]
) -> DataFrame:
    """Set ``accepted`` to false where ``own_shelves`` applies and ``shelf_lib`` is out of scope."""
    if not any(list_type.scoped and list_type.own_shelves for list_type in types):
        return df
    own_shelves = per_type(
        types, lambda list_type: list_type.scoped and list_type.own_shelves
    )
    flagged = catalog.tree.flag_in_scope(df, "shelf_lib", "owned")
    accepted = F.col("accepted") & (F.col("owned") | ~own_shelves)
    return flagged.withColumn("accepted", accepted).drop("owned")


def finalize_rankings(ranked: DataFrame, types: Sequence[ListType]) -> DataFrame:
    """Truncate each ranking to its type's ``places``, drop null records and renumber ``rank``.

    Rows without a usable title are ranked as a single null record, which counts toward the limit.
    """
    within_limit = F.col("rank") <= per_type(types, lambda list_type: list_type.places)
    top_titles = ranked.filter(within_limit & F.col("record").isNotNull())
    return first_k(top_titles, RANKING_KEYS, [F.asc("rank")], max_list_length(types))


def max_list_length(types: Sequence[ListType]) -> int:
    """Return the maximum list length across the given types."""
    return max(list_type.places for list_type in types)
