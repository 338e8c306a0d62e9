"""Reports on the organisation tree and on holdings and loans per scope."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflists.catalog import Catalog
from shelflists.functions.availability import is_open
from shelflists.operators.holdings import (
    catalogued_call_numbers,
    non_placeholder_copies,
)
from shelflists.operators.joins import lookup


def check_org_tree(catalog: Catalog) -> DataFrame:
    """Check each org unit's ancestor chain for missing parents and cycles.

    ``status`` is ``rooted``, ``orphaned`` (the top unit's parent is unknown), ``in_cycle`` or
    ``under_cycle``. Only the first two have a ``top_id``, a ``depth`` and a ``path``.
    """
    tree = catalog.tree
    parents = tree.lineage.select("org_id", "parent_ou").toDF("top_id", "above_top")
    units = tree.lineage.withColumn("top_id", F.element_at("scopes", -1))
    top_parent_id = F.col("above_top")
    status = (
        F.when(top_parent_id.isNull(), "rooted")
        .when(top_parent_id == F.col("org_id"), "in_cycle")
        .when(F.array_contains("scopes", top_parent_id), "under_cycle")
        .otherwise("orphaned")
    )
    is_acyclic = status.isin("rooted", "orphaned")
    return lookup(units, parents, "top_id", small=tree.small).select(
        F.col("org_id").alias("id"),
        status.alias("status"),
        F.when(is_acyclic, F.col("top_id")).alias("top_id"),
        F.when(is_acyclic, F.size("scopes") - 1).cast("long").alias("depth"),
        F.when(
            is_acyclic, F.array_join(F.reverse("scopes").cast("array<string>"), "/")
        ).alias("path"),
    )


def scope_activity(catalog: Catalog) -> DataFrame:
    """Count shelves, copies, distinct titles and loans per scope by each table's library column."""
    tree = catalog.tree
    per_library = [
        catalog["copy_location"]
        .groupBy(F.col("owning_lib").alias("library"))
        .agg(F.count("*").alias("shelves")),
        non_placeholder_copies(catalog)
        .groupBy(F.col("circ_lib").alias("library"))
        .agg(
            F.count("*").alias("copies"), F.count_if(is_open()).alias("eligible_copies")
        ),
        catalog["circulation"]
        .groupBy(F.col("circ_lib").alias("library"))
        .agg(
            F.count("*").alias("loans"),
            F.count("checkin_scan_time").alias("returned_loans"),
        ),
        catalog["org_unit"].select(F.col("id").alias("library")),
    ]
    additive_counts = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), per_library
    )
    title_counts = (
        tree.in_scopes(catalogued_call_numbers(catalog), "owning_lib")
        .groupBy("scope_id")
        .agg(F.count_distinct("record").alias("titles"))
    )
    measures = (
        "shelves",
        "copies",
        "eligible_copies",
        "titles",
        "loans",
        "returned_loans",
    )
    return (
        tree.in_scopes(additive_counts, "library")
        .unionByName(title_counts, allowMissingColumns=True)
        .groupBy("scope_id")
        .agg(
            *(
                F.coalesce(F.sum(measure), F.lit(0)).alias(measure)
                for measure in measures
            )
        )
    )


def titles_held(catalog: Catalog) -> DataFrame:
    """Return each scope's titles, with ``sole_holder`` flagging those held only in that scope."""
    per_library = (
        catalogued_call_numbers(catalog)
        .groupBy("record", "owning_lib")
        .agg(F.count("*").alias("here"))
        .withColumn("everywhere", F.sum("here").over(Window.partitionBy("record")))
    )
    return (
        catalog.tree.in_scopes(per_library, "owning_lib")
        .groupBy("scope_id", "record")
        .agg(
            F.sum("here").alias("call_numbers"),
            F.count("*").alias("libraries"),
            (F.sum("here") == F.max("everywhere")).alias("sole_holder"),
        )
    )
