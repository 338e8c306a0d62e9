"""Standalone steps that join lists to scopes, and copies and loans to titles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflists.catalog import ParquetCatalog
from shelflists.notices.digests import matched_outputs
from shelflists.operators import holdings
from shelflists.operators.joins import lookup
from shelflists.plans import builtin
from shelflists.plans.new_titles import record_predicate
from shelflists.plans.recent_returns import catalogued_returns, filter_returned
from shelflists.plans.routing import managed_lists, with_owner_units
from shelflists.plans.top_loans import counted_copies

_LOAN = ["target_copy", "circ_lib", "xact_start"]


def _owner_units(spark: SparkSession, data_dir: str, unit: str) -> DataFrame:
    catalog = ParquetCatalog(spark, data_dir)
    lists = with_owner_units(catalog, managed_lists(catalog, builtin.ALL_TYPES))
    return lists.select("bucket", F.col(unit).alias("scope_id"))


def join_owner_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each managed list to the parent of its owner's home unit (null if unmatched)."""
    return _owner_units(spark, data_dir, "system")


def join_owner_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each managed list to its owner's home unit (null if unmatched)."""
    return _owner_units(spark, data_dir, "branch")


def join_copies_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each copy to every scope that contains its circulating library."""
    catalog = ParquetCatalog(spark, data_dir)
    return catalog.tree.in_scopes(catalog["item_copy"], "circ_lib").select(
        "scope_id", "id"
    )


def join_loans_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each loan to every system that contains its circulating library."""
    catalog = ParquetCatalog(spark, data_dir)
    return catalog.tree.in_systems(catalog["circulation"], "circ_lib").select(
        "scope_id", *_LOAN
    )


def join_shelves_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each copy to every scope that contains its shelf's owning library."""
    catalog = ParquetCatalog(spark, data_dir)
    copies = holdings.with_shelf(
        catalog, catalog["item_copy"], shelf_lib=F.col("owning_lib")
    )
    return catalog.tree.in_scopes(copies, "shelf_lib").select(
        "scope_id", "location", "id"
    )


def semi_titles_held(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct (system, title) pairs where the system owns a call number for the title."""
    catalog = ParquetCatalog(spark, data_dir)
    call_numbers = catalog.tree.in_systems(
        holdings.catalogued_call_numbers(catalog), "owning_lib"
    )
    return call_numbers.select("scope_id", "record").distinct()


def semi_qualified_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return call numbers of recently published, non-serial titles."""
    catalog = ParquetCatalog(spark, data_dir)
    eligible_records = catalog["record_entry"].filter(
        record_predicate(builtin.NEW_IN_CONSORTIUM)
    )
    return lookup(
        holdings.catalogued_call_numbers(catalog),
        eligible_records.select(F.col("id").alias("record")),
        "record",
        "left_semi",
        small=catalog.is_small("record_entry"),
    ).select("call_number", "record")


def lookup_copy_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each copy's catalogued title (null if unmatched)."""
    catalog = ParquetCatalog(spark, data_dir)
    return holdings.with_record(catalog, catalog["item_copy"], "left").select(
        "id", "record"
    )


def lookup_loan_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each loan's title (null if the copy or title is missing or a placeholder)."""
    catalog = ParquetCatalog(spark, data_dir)
    records = holdings.copy_records(catalog)
    is_small = catalog.is_small("item_copy")
    joined = lookup(
        catalog["circulation"], records, "target_copy", "left", small=is_small
    )
    return joined.select(*_LOAN, "record")


def semi_loan_catalogued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checked-in loans whose copy has a catalogued title, making them pool candidates."""
    catalog = ParquetCatalog(spark, data_dir)
    returns = filter_returned(catalog["circulation"])
    return catalogued_returns(catalog, returns).select(returns.columns)


def semi_loan_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans whose copy and shelf qualify for most-borrowed lists, regardless of date."""
    catalog = ParquetCatalog(spark, data_dir)
    copies = counted_copies(catalog, [builtin.TOP_14_DAYS_IN_CONSORTIUM])
    return lookup(
        catalog["circulation"],
        copies.select(F.col("id").alias("target_copy")),
        "target_copy",
        "left_semi",
        small=catalog.is_small("item_copy"),
    ).select(_LOAN)


def semi_event_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rendered outputs referenced by events, deduplicated per template and day."""
    catalog = ParquetCatalog(spark, data_dir)
    return matched_outputs(catalog["trigger_event"], catalog["event_output"])
