"""Standalone steps that each apply one list filter and return the matching rows."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflists.catalog import ParquetCatalog
from shelflists.defaults import AS_OF, SHORT_WINDOW_DAYS
from shelflists.functions import marc, shelf_names
from shelflists.functions.availability import is_eligible_copy, is_open
from shelflists.functions.text import TextRule
from shelflists.functions.times import started_within
from shelflists.notices.digests import ran_on
from shelflists.operators.holdings import catalogued_call_numbers, filter_by_shelf
from shelflists.plans import builtin
from shelflists.plans.recent_returns import filter_returned
from shelflists.plans.scoping import shelf_test

_COPY = ["id", "call_number", "circ_lib", "location"]
_YESTERDAY = AS_OF.date() - timedelta(days=1)


def _copies(spark: SparkSession, data_dir: str, test: Column) -> DataFrame:
    return ParquetCatalog(spark, data_dir)["item_copy"].filter(test).select(_COPY)


def _copies_on_shelves(spark: SparkSession, data_dir: str, test: Column) -> DataFrame:
    catalog = ParquetCatalog(spark, data_dir)
    return filter_by_shelf(catalog, catalog["item_copy"], test).select(_COPY)


def filter_eligible_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-placeholder copies that are visible, holdable and circulating."""
    return _copies(spark, data_dir, is_eligible_copy())


def filter_modifier_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return copies whose circulation modifier exactly matches a video disc format."""
    return _copies(spark, data_dir, builtin.NEW_VIDEO.modifier.test("circ_modifier"))


def filter_modifier_lacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return copies whose circulation modifier is non-null and does not contain "DVD"."""
    return _copies(
        spark, data_dir, builtin.TOP_90_DAYS_NO_VIDEO.modifier.test("circ_modifier")
    )


def filter_eligible_shelves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return copies on shelves that are visible, holdable and circulating."""
    return _copies_on_shelves(spark, data_dir, is_open())


def filter_visible_shelves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return copies on visible shelves. Children's lists require no other shelf flag."""
    return _copies_on_shelves(spark, data_dir, F.col("opac_visible"))


def filter_shelf_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return copies whose shelf name does not exactly match a magazine or storage shelf name."""
    return _copies_on_shelves(
        spark, data_dir, shelf_names.GENERAL_IN_CONSORTIUM.test("name")
    )


def filter_shelf_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return copies whose shelf name contains a young-adult keyword."""
    return _copies_on_shelves(spark, data_dir, shelf_names.YOUNG_ADULT.test("name"))


def filter_shelf_lacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return copies whose shelf name contains no magazine keyword."""
    return _copies_on_shelves(spark, data_dir, shelf_names.NO_MAGAZINE.test("name"))


def filter_shelf_ilike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return copies whose shelf name contains "large print" (case-insensitive)."""
    return _copies_on_shelves(spark, data_dir, shelf_names.LARGE_PRINT.test("name"))


def filter_shelf_pattern(
    spark: SparkSession, data_dir: str, pattern: str = "%(DVD|Video)%"
) -> DataFrame:
    """Return copies whose full shelf name matches ``pattern``, to preview it for a list type."""
    return _copies_on_shelves(spark, data_dir, TextRule(pattern=pattern).test("name"))


def filter_kids_shelves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return copies whose shelf satisfies every shelf predicate of the children's lists."""
    return _copies_on_shelves(
        spark, data_dir, shelf_test(builtin.NEW_KIDS_IN_CONSORTIUM)
    )


def filter_real_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return call numbers that belong to a catalogued title."""
    return catalogued_call_numbers(ParquetCatalog(spark, data_dir))


def filter_non_serial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that are not marked as serials in a MARC leader."""
    return (
        ParquetCatalog(spark, data_dir)["record_entry"]
        .filter(~marc.is_serial())
        .select("id")
    )


def filter_publication_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose publication year is eligible for new-title lists."""
    is_recent = marc.published_in(builtin.NEW_IN_CONSORTIUM.years)
    return (
        ParquetCatalog(spark, data_dir)["record_entry"].filter(is_recent).select("id")
    )


def filter_returned_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans that have been checked in."""
    return filter_returned(ParquetCatalog(spark, data_dir)["circulation"])


def filter_trailing_days(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = SHORT_WINDOW_DAYS,
) -> DataFrame:
    """Return loans that started within the trailing window."""
    return ParquetCatalog(spark, data_dir)["circulation"].filter(
        started_within(days, as_of)
    )


def filter_template_events(
    spark: SparkSession,
    data_dir: str,
    day: date = _YESTERDAY,
    template: int | None = None,
) -> DataFrame:
    """Return the notice events that ran on ``day``, optionally filtered to one template."""
    template_id = F.col("event_def")
    template_filter = (
        template_id.isNotNull() if template is None else template_id == template
    )
    return ParquetCatalog(spark, data_dir)["trigger_event"].filter(
        template_filter & ran_on(day)
    )
