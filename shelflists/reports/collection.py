"""Reports on how the list rules apply to records, shelves and holdings."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflists.catalog import Catalog
from shelflists.defaults import LONG_WINDOW_DAYS
from shelflists.functions import marc, shelf_names
from shelflists.functions.availability import is_open, null_to_false
from shelflists.functions.times import days_before
from shelflists.operators.holdings import (
    catalogued_call_numbers,
    eligible_copies,
    latest_copy_days,
    max_call_numbers,
    with_record,
)
from shelflists.plans.list_types import NewTitles

_SHELF_CLASSES = {
    "young_adult": shelf_names.YOUNG_ADULT,
    "kids": shelf_names.KIDS,
    "large_print": shelf_names.LARGE_PRINT,
    "video": shelf_names.VIDEO,
    "magazine": shelf_names.MAGAZINE,
}


def fixed_fields(catalog: Catalog, years: Sequence[int] = NewTitles.years) -> DataFrame:
    """Return each record's bibliographic level, publication year and new-title filter flags."""
    return catalog["record_entry"].select(
        "id",
        marc.bibliographic_level().alias("bib_level"),
        marc.publication_year().alias("pub_year"),
        null_to_false(~marc.is_serial()).alias("non_serial"),
        null_to_false(marc.published_in(years)).alias("listed_year"),
    )


def shelf_classes(catalog: Catalog) -> DataFrame:
    """Classify each shelf by name and count its eligible copies."""
    copy_counts = (
        eligible_copies(catalog).groupBy(F.col("location").alias("id")).count()
    )
    return (
        catalog["copy_location"]
        .join(copy_counts, "id", "left")
        .select(
            "id",
            null_to_false(is_open()).alias("is_open"),
            *(
                null_to_false(rule.test("name")).alias(name)
                for name, rule in _SHELF_CLASSES.items()
            ),
            F.coalesce("count", F.lit(0)).alias("eligible_copies"),
        )
    )


def holding_dates(catalog: Catalog) -> DataFrame:
    """Return each title's consortium ranking date and its latest copy date (``newest_day``).

    The ranking date (``list_date``) uses only the highest call number, so it can lag or be null.
    """
    copy_dates = latest_copy_days(catalog["item_copy"], "call_number")
    return (
        catalogued_call_numbers(catalog)
        .join(copy_dates, "call_number", "left")
        .groupBy("record")
        .agg(
            F.max("call_number").alias("top_call_number"),
            F.max_by("day", "call_number").alias("list_date"),
            F.max("day").alias("newest_day"),
        )
        .withColumn("lag_days", F.datediff("newest_day", "list_date").cast("long"))
    )


def system_holding_dates(catalog: Catalog) -> DataFrame:
    """Return ``list_date`` and ``newest_day`` per title, using only each system's own copies.

    A null ``list_date`` means the title cannot appear in the system's new-title lists.
    """
    call_numbers = catalogued_call_numbers(catalog)
    per_library = (
        latest_copy_days(catalog["item_copy"], "call_number", "circ_lib")
        .join(call_numbers, "call_number")
        .groupBy("record", "circ_lib")
        .agg(
            F.max("call_number").alias("highest_here"),
            F.max_by("day", "call_number").alias("day_of_highest"),
            F.max("day").alias("day"),
        )
        .join(max_call_numbers(call_numbers), "record")
    )
    list_date = F.when(
        F.col("highest_here") == F.col("call_number"), F.col("day_of_highest")
    )
    return (
        catalog.tree.in_systems(per_library, "circ_lib")
        .groupBy("scope_id", "record")
        .agg(F.max(list_date).alias("list_date"), F.max("day").alias("newest_day"))
    )


def idle_titles(
    catalog: Catalog, as_of: datetime, days: int = LONG_WINDOW_DAYS
) -> DataFrame:
    """Return titles a library has held for at least ``days`` days with no loans in that window."""
    cutoff = days_before(as_of, days)
    last_loans = (
        catalog["circulation"]
        .groupBy(F.col("target_copy").alias("id"))
        .agg(F.max("xact_start").alias("last_loan"))
    )
    return (
        with_record(
            catalog, eligible_copies(catalog).filter(F.col("circ_lib").isNotNull())
        )
        .join(last_loans, "id", "left")
        .groupBy("circ_lib", "record")
        .agg(
            F.count("*").alias("copies"),
            F.max("last_loan").alias("last_loan"),
            F.min("create_date").alias("offered_since"),
        )
        .filter(F.col("offered_since") <= cutoff)
        .filter(~null_to_false(F.col("last_loan") > cutoff))
        .drop("offered_since")
    )
