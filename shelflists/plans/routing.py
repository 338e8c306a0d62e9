"""Identify managed lists and resolve the organisational scope of each."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflists.catalog import Catalog
from shelflists.operators.joins import lookup
from shelflists.operators.replacing import stored_titles
from shelflists.plans.list_types import Level, ListType
from shelflists.plans.scoping import CONSORTIUM_SCOPE_ID, per_type


def is_managed(types: Sequence[ListType]) -> Column:
    """Build a predicate for lists whose description exactly matches one of the type names."""
    return F.col("description").isin(*(list_type.name for list_type in types))


def managed_lists(catalog: Catalog, types: Sequence[ListType]) -> DataFrame:
    """Return ``bucket``, ``owner`` and ``list_type`` for lists of the given types."""
    lists = catalog["record_bucket"].filter(is_managed(types))
    return lists.withColumnsRenamed({"id": "bucket", "description": "list_type"})


def managed_items(
    catalog: Catalog, types: Sequence[ListType], stored_items: DataFrame
) -> DataFrame:
    """Return the distinct pairs of ``bucket`` and non-null ``record`` stored for managed lists."""
    items = stored_titles(stored_items).filter(F.col("record").isNotNull())
    lists = managed_lists(catalog, types).select("bucket")
    can_broadcast = catalog.is_small("record_bucket")
    return lookup(items, lists, "bucket", "left_semi", small=can_broadcast).distinct()


def with_owner_units(catalog: Catalog, lists: DataFrame) -> DataFrame:
    """Add the owner's home unit as ``branch`` and its parent as ``system``, null if unknown."""
    owners = catalog["usr"].withColumnRenamed("id", "owner")
    with_home_unit = lookup(
        lists, owners, "owner", "left", small=catalog.is_small("usr")
    )
    with_lineage = catalog.tree.attach(
        with_home_unit, "home_ou", scopes="scopes", parent="parent_ou"
    )
    known_parent = F.when(F.array_contains("scopes", F.col("parent")), F.col("parent"))
    unit_cols = [F.get("scopes", 0).alias("branch"), known_parent.alias("system")]
    return with_lineage.select(*lists.columns, *unit_cols)


def assign_rankings(catalog: Catalog, types: Sequence[ListType]) -> DataFrame:
    """Map each managed ``bucket`` to its ranking keys (``list_type``, ``scope_id``).

    ``scope_id`` is null if the list requires a scope and its owner has none.
    """
    lists = managed_lists(catalog, types)
    if any(list_type.scoped for list_type in types):
        lists = with_owner_units(catalog, lists)
    scope_by_level = {
        Level.CONSORTIUM: F.lit(CONSORTIUM_SCOPE_ID).cast("long"),
        Level.SYSTEM: F.col("system"),
        Level.BRANCH: F.col("branch"),
    }
    scope_id = per_type(types, lambda list_type: scope_by_level[list_type.level])
    return lists.select("bucket", "list_type", scope_id.alias("scope_id"))


def describe_routes(catalog: Catalog, types: Sequence[ListType]) -> DataFrame:
    """Return each managed list with its family, level, scope and the scope's unit count."""
    is_scoped = per_type(types, lambda list_type: list_type.scoped)
    routes = assign_rankings(catalog, types).withColumn(
        "scope_id", F.when(is_scoped, F.col("scope_id"))
    )
    unit_counts = (
        catalog.tree.closure()
        .groupBy("scope_id")
        .agg(F.count("*").alias("scope_units"))
    )
    return lookup(
        routes, unit_counts, "scope_id", "left", small=catalog.tree.small
    ).select(
        "bucket",
        "list_type",
        per_type(types, lambda list_type: list_type.family).alias("family"),
        per_type(types, lambda list_type: list_type.level.value).alias("scope_level"),
        "scope_id",
        "scope_units",
    )
