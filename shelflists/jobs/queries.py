"""Entry points for running the batch jobs on a directory of Parquet tables.

Each job writes under ``output``, which defaults to a new subdirectory of the session's
checkpoint directory, and returns the written data.
"""

from contextlib import nullcontext
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelflists.catalog import ParquetCatalog
from shelflists.defaults import AS_OF
from shelflists.jobs import changes, feed, flat_tables, validation
from shelflists.jobs.prune import prune
from shelflists.jobs.store import ListStore
from shelflists.operators.replacing import stored_titles
from shelflists.plans.builtin import ALL_TYPES
from shelflists.plans.lists import ListContents
from shelflists.session import run_in_parallel
from shelflists.sources.scratch import output_path, write_table


def refresh_audit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write an audit row per managed list: whether a refresh replaces it, or why it is skipped."""
    catalog = ParquetCatalog(spark, data_dir)
    audit_df = changes.audit(
        ListContents.compute(catalog, ALL_TYPES, as_of), catalog["bucket_item"]
    )
    return write_table(audit_df, output or output_path(spark, "audit"))


def refresh_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Merge a refresh into the stored lists and report the added, removed and kept titles."""
    output = output or output_path(spark, "changes")
    catalog = ParquetCatalog(spark, data_dir)
    store = ListStore(f"{output}/lists", catalog["bucket_item"])
    contents = ListContents.compute(catalog, ALL_TYPES, as_of)
    changes_df = write_table(
        changes.diff_list_titles(contents, store.read()), f"{output}/changes"
    )
    can_broadcast = catalog.is_small("record_bucket")
    store.update(
        partial(changes.apply_changes, changes=changes_df, small=can_broadcast)
    )
    return changes_df


def prune_stored_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remove titles that can no longer be borrowed from managed lists, never emptying a list."""
    catalog = ParquetCatalog(spark, data_dir)
    return prune(
        catalog,
        ListStore(output or output_path(spark, "pruned"), catalog["bucket_item"]),
    )


def validate_catalog_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and dangling values of every foreign key."""
    return validation.check_referential_integrity(ParquetCatalog(spark, data_dir))


def validate_loans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split loans into valid and quarantined rows, and count both per lending library."""
    catalog = ParquetCatalog(spark, data_dir)
    catalog.verify("circulation")
    return validation.quarantine_loans(
        catalog, output or output_path(spark, "checked-loans")
    )


def copy_titles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a denormalized table of copies with their title and new-title list eligibility."""
    copies_df = flat_tables.denormalize_copies(ParquetCatalog(spark, data_dir))
    return write_table(copies_df, output or output_path(spark, "copy-titles"))


def loan_titles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a denormalized table of loans with their title and loan list eligibility."""
    loans_df = flat_tables.denormalize_loans(ParquetCatalog(spark, data_dir))
    return write_table(loans_df, output or output_path(spark, "loan-titles"))


def list_display_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the managed lists with each title's name and author, one JSON document per list."""
    catalog = ParquetCatalog(spark, data_dir)
    entries_df = feed.build_display_entries(catalog, catalog["bucket_item"])
    return feed.write_feed(entries_df, output or output_path(spark, "feed"))
