"""Reports on the contents of stored lists."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflists.catalog import Catalog
from shelflists.functions.availability import is_real_record, null_to_false
from shelflists.functions.times import timestamp_ntz_lit
from shelflists.operators.holdings import (
    available_records,
    eligible_copies,
    with_record,
)
from shelflists.operators.joins import lookup
from shelflists.operators.replacing import stored_titles
from shelflists.plans.builtin import ALL_TYPES
from shelflists.plans.list_types import ListType
from shelflists.plans.routing import is_managed, managed_lists, with_owner_units
from shelflists.sources.scratch import materialize


def check_stored_lists(catalog: Catalog) -> DataFrame:
    """Count each list's rows, nulls, titles, unknown titles and titles with no eligible copy."""
    available = available_records(catalog).withColumn("available", F.lit(True))
    known_records = (
        catalog["record_entry"]
        .select(F.col("id").alias("record"))
        .filter(is_real_record())
        .join(available, "record", "left")
        .withColumn("available", null_to_false("available"))
    )
    items = stored_titles(catalog["bucket_item"])
    has_title = F.col("record").isNotNull()
    counts = (
        lookup(
            items,
            known_records,
            "record",
            "left",
            small=catalog.is_small("record_entry"),
        )
        .groupBy("bucket", "record", "available")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(~has_title, F.col("count"))).alias("n_null"),
            F.count("record").alias("n_titles"),
            F.count_if(has_title & F.col("available").isNull()).alias("n_unknown"),
            F.count_if(~F.col("available")).alias("n_unavailable"),
        )
    )
    lists = catalog["record_bucket"].select(F.col("id").alias("bucket"))
    return lists.join(counts, "bucket", "left").fillna(0)


def title_reach(catalog: Catalog, types: Sequence[ListType] = ALL_TYPES) -> DataFrame:
    """Count the managed lists, manually curated lists and distinct list owners per title."""
    lists = catalog["record_bucket"].select(
        F.col("id").alias("bucket"),
        "owner",
        null_to_false(is_managed(types)).alias("managed"),
    )
    items = stored_titles(catalog["bucket_item"]).dropna()
    return (
        lookup(items, lists, "bucket", small=catalog.is_small("record_bucket"))
        .distinct()
        .groupBy("record")
        .agg(
            F.count_if("managed").alias("managed_lists"),
            F.count_if(~F.col("managed")).alias("other_lists"),
            F.count_distinct("owner").alias("owners"),
        )
    )


def _copies_on_loan(catalog: Catalog, as_of: datetime) -> DataFrame:
    """Return the ``id`` of each copy on loan at ``as_of``."""
    as_of_ts = timestamp_ntz_lit(as_of)
    checkin_ts = F.col("checkin_scan_time")
    is_active = (F.col("xact_start") <= as_of_ts) & (
        checkin_ts.isNull() | (checkin_ts > as_of_ts)
    )
    return (
        catalog["circulation"]
        .filter(is_active)
        .select(F.col("target_copy").alias("id"))
        .distinct()
    )


def titles_on_shelf(
    catalog: Catalog, as_of: datetime, types: Sequence[ListType] = ALL_TYPES
) -> DataFrame:
    """Count eligible and on-shelf copies of each managed list's titles at its owner's branch."""
    on_loan = _copies_on_loan(catalog, as_of).withColumn("out", F.lit(True))
    copies = with_record(catalog, eligible_copies(catalog)).join(on_loan, "id", "left")
    inventory = (
        catalog.tree.in_scopes(copies, "circ_lib")
        .groupBy(F.col("scope_id").alias("branch"), "record")
        .agg(
            F.count("*").alias("copies"),
            F.count_if(F.col("out").isNull()).alias("on_shelf"),
        )
    )
    lists = with_owner_units(catalog, managed_lists(catalog, types)).select(
        "bucket", "branch"
    )
    items = stored_titles(catalog["bucket_item"]).dropna()
    branch_items = lookup(
        items, lists.dropna(), "bucket", small=catalog.is_small("record_bucket")
    )
    branch_items = materialize(branch_items.distinct(), "placed-items")
    item_inventory = lookup(
        branch_items, inventory, ["branch", "record"], "left", small=False
    )
    return item_inventory.select("bucket", "record", "copies", "on_shelf").fillna(0)
