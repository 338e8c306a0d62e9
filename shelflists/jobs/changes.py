"""Audit, diff and apply the changes that a refresh makes to the stored lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflists.operators.joins import lookup
from shelflists.operators.replacing import replace_nonempty, stored_titles
from shelflists.plans.lists import ListContents


def audit(contents: ListContents, stored: DataFrame) -> DataFrame:
    """Return each managed list's ``status`` and its new (``n_items``) and old (``old_rows``) size."""
    old_counts = stored.groupBy("bucket").agg(F.count("*").alias("old_rows"))
    outcomes = contents.outcomes().select("bucket", "list_type", "status", "n_items")
    return outcomes.join(old_counts, "bucket", "left").fillna(0, ["old_rows"])


def diff_list_titles(contents: ListContents, stored: DataFrame) -> DataFrame:
    """Label titles in refreshed lists as ``added``, ``removed`` or ``kept``, with ``old_rows``."""
    old_items = lookup(
        stored_titles(stored).filter(F.col("record").isNotNull()),
        contents.refreshed.select("bucket"),
        "bucket",
        "left_semi",
        small=contents.catalog.is_small("record_bucket"),
    )
    new_items = contents.items().select("bucket", "record", F.lit(True).alias("is_new"))
    change_type = (
        F.when(~F.col("is_new"), "removed")
        .when(F.col("old_rows") == 0, "added")
        .otherwise("kept")
    )
    return (
        new_items.unionByName(old_items.withColumn("is_new", F.lit(False)))
        .groupBy("bucket", "record")
        .agg(
            F.count_if(~F.col("is_new")).alias("old_rows"),
            F.max("is_new").alias("is_new"),
        )
        .select("bucket", "record", change_type.alias("change"), "old_rows")
    )


def apply_changes(
    stored: DataFrame, changes: DataFrame, *, small: bool = False
) -> DataFrame:
    """Return the stored rows with the changes applied. This operation is idempotent.

    ``small`` indicates whether the set of affected lists is small enough to broadcast.
    """
    return replace_nonempty(
        stored, changes.filter(F.col("change") != "removed"), small=small
    )
