"""Denormalized copy and loan tables, with titles pre-joined for analysts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflists.catalog import Catalog
from shelflists.functions.availability import is_eligible_copy, is_open, null_to_false
from shelflists.operators.holdings import (
    catalogued_call_numbers,
    with_record,
    with_shelf,
)
from shelflists.operators.joins import lookup
from shelflists.plans.builtin import NEW_IN_CONSORTIUM
from shelflists.plans.new_titles import record_predicate


def denormalize_copies(catalog: Catalog) -> DataFrame:
    """Return every copy with its record ID and a flag for each new-title eligibility check."""
    eligible_records = catalog["record_entry"].filter(
        record_predicate(NEW_IN_CONSORTIUM)
    )
    eligible_records = eligible_records.select(
        F.col("id").alias("record"), F.lit(True).alias("passes")
    )
    holdings = catalogued_call_numbers(catalog).drop("owning_lib")
    holdings = lookup(
        holdings,
        eligible_records,
        "record",
        "left",
        small=catalog.is_small("record_entry"),
    )
    can_broadcast = catalog.is_small("call_number")
    copies = lookup(
        catalog["item_copy"], holdings, "call_number", "left", small=can_broadcast
    )
    return with_shelf(catalog, copies, shelf_open=is_open()).select(
        F.col("id").alias("copy_id"),
        "record",
        F.to_date("create_date").alias("create_day"),
        null_to_false(is_eligible_copy()).alias("eligible"),
        null_to_false("shelf_open").alias("shelf_open"),
        null_to_false("passes").alias("title_passes"),
    )


def denormalize_loans(catalog: Catalog) -> DataFrame:
    """Return every loan with its record ID, shelf owner and loan-list eligibility flag."""
    copies = with_record(catalog, catalog["item_copy"], "left")
    copies = with_shelf(
        catalog, copies, shelf_lib=F.col("owning_lib"), shelf_open=is_open()
    )
    is_listable = F.col("record").isNotNull() & is_eligible_copy() & F.col("shelf_open")
    copies = copies.select(
        F.col("id").alias("target_copy"),
        "record",
        "shelf_lib",
        is_listable.alias("listable"),
    )
    can_broadcast = catalog.is_small("item_copy")
    return lookup(
        catalog["circulation"], copies, "target_copy", "left", small=can_broadcast
    ).select(
        "target_copy",
        "circ_lib",
        "xact_start",
        "checkin_scan_time",
        "record",
        "shelf_lib",
        null_to_false("listable").alias("listable"),
    )
