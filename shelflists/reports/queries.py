"""Predefined reports over a directory of Parquet tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelflists.catalog import ParquetCatalog
from shelflists.defaults import AS_OF, SHORT_WINDOW_DAYS
from shelflists.plans.builtin import ALL_TYPES
from shelflists.reports import (
    affinity,
    arrivals,
    backtest,
    collection,
    estimates,
    history,
    lending,
    organisation,
    stored_lists,
)


def org_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closure table pairing each org unit with itself and its descendants."""
    return ParquetCatalog(spark, data_dir).tree.closure()


def org_tree_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each org unit's root path, flagging orphans and cycles that distort list scopes."""
    return organisation.check_org_tree(ParquetCatalog(spark, data_dir))


def scope_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up shelf, copy, title and loan counts through the organisation tree."""
    return organisation.scope_activity(ParquetCatalog(spark, data_dir))


def titles_held_by_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles held in each scope, flagging those held nowhere else."""
    return organisation.titles_held(ParquetCatalog(spark, data_dir))


def marc_fixed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's bibliographic level, publication year and new-title eligibility."""
    return collection.fixed_fields(ParquetCatalog(spark, data_dir))


def shelf_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each shelf by name using the list rules, and count its eligible copies."""
    return collection.shelf_classes(ParquetCatalog(spark, data_dir))


def latest_holding_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's consortium list ranking date and its lag behind the newest copy."""
    return collection.holding_dates(ParquetCatalog(spark, data_dir))


def latest_holding_dates_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's ranking date per system, showing titles that system lists omit."""
    return collection.system_holding_dates(ParquetCatalog(spark, data_dir))


def idle_titles(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each library's eligible titles with no loans in the last 90 days."""
    return collection.idle_titles(ParquetCatalog(spark, data_dir), as_of)


def new_pool_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pool candidates excluded by each title filter, to explain short branch lists."""
    return arrivals.count_pool_exclusions(ParquetCatalog(spark, data_dir))


def new_titles_any_age(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each org unit's newly added titles, regardless of publication year."""
    return arrivals.newest_of_any_age(ParquetCatalog(spark, data_dir), as_of)


def new_titles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's new titles, filtered by publication year relative to that month."""
    return arrivals.monthly_archive(ParquetCatalog(spark, data_dir))


def title_loan_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count loans per scope and title over both trailing windows, with no top-N limit."""
    return lending.title_loan_counts(ParquetCatalog(spark, data_dir), as_of)


def loans_lost_to_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans excluded from system lists because the copy's shelf is owned elsewhere."""
    return lending.loans_lost_to_scope(ParquetCatalog(spark, data_dir))


def top_loans_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consortium's 14-day most-borrowed list for each day of the loan history."""
    return history.daily_history(ParquetCatalog(spark, data_dir))


def top_loans_movers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each org unit's top titles by loan growth from the prior 14 days to the last 14."""
    return lending.top_movers(ParquetCatalog(spark, data_dir), as_of)


def top_loans_by_format(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the most-borrowed titles per system and format over the last 90 days."""
    return lending.top_by_format(ParquetCatalog(spark, data_dir), as_of)


def title_demand_per_copy(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each system's top titles by loans per copy, as candidates for extra copies."""
    return lending.demand_per_copy(ParquetCatalog(spark, data_dir), as_of)


def recent_returns_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each org unit's 100 most recently returned titles, ranked by return time."""
    return lending.latest_returned_titles(ParquetCatalog(spark, data_dir))


def also_borrowed(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """For each title, return the other titles its borrowers took out in the last 90 days."""
    return affinity.also_borrowed(ParquetCatalog(spark, data_dir), as_of)


def top_list_overlap(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Measure overlap between libraries' most-borrowed lists, to show where local lists help."""
    return affinity.list_overlap(ParquetCatalog(spark, data_dir), as_of)


def approx_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each system's all-time most-borrowed titles, with approximate counts."""
    return estimates.frequent_titles(ParquetCatalog(spark, data_dir))


def approx_scope_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct title and borrower counts per org unit and month."""
    return estimates.monthly_reach(ParquetCatalog(spark, data_dir))


def approx_loan_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate loan duration percentiles per library and format."""
    return estimates.loan_duration_percentiles(ParquetCatalog(spark, data_dir))


def stored_list_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stored list for duplicate, unknown and unavailable titles."""
    return stored_lists.check_stored_lists(ParquetCatalog(spark, data_dir))


def list_title_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the managed and manually curated lists that contain each title."""
    return stored_lists.title_reach(ParquetCatalog(spark, data_dir))


def list_titles_on_shelf(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the branch's eligible and on-shelf copies of each title on a managed list."""
    return stored_lists.titles_on_shelf(ParquetCatalog(spark, data_dir), as_of)


def backtest_lists(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rebuild each managed list as of two weeks earlier and count its titles' subsequent loans."""
    cutoff = as_of - timedelta(days=SHORT_WINDOW_DAYS)
    return backtest.backtest(ParquetCatalog(spark, data_dir), ALL_TYPES, cutoff, as_of)
