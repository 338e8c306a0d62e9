"""Standalone ranking steps for each list family: candidate pools, dates, counts and top-k."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelflists.catalog import Catalog, ParquetCatalog
from shelflists.defaults import AS_OF
from shelflists.operators import holdings
from shelflists.plans import builtin, new_titles, recent_returns, top_loans
from shelflists.plans.list_types import NewTitles

_RETURNED = [builtin.RETURNS_IN_SYSTEM]
_TOP = [builtin.TOP_90_DAYS]


def _copy_pools(catalog: Catalog, list_type: NewTitles) -> DataFrame:
    candidates = new_titles.pool_candidates(catalog, [list_type], catalog["item_copy"])
    return new_titles.newest_copies(candidates, [list_type])


def _dated_titles(catalog: Catalog, list_type: NewTitles) -> DataFrame:
    pooled_titles = new_titles.PooledTitles.resolve(
        catalog, _copy_pools(catalog, list_type)
    )
    return new_titles.dated_titles(pooled_titles, [list_type]).drop("list_type")


def _return_pools(catalog: Catalog) -> DataFrame:
    candidates = recent_returns.pool_candidates(
        catalog, _RETURNED, catalog["circulation"]
    )
    return recent_returns.latest_returns(candidates, _RETURNED)


def topk_newest_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate pool of newest copies for each unit's branch list."""
    pools = _copy_pools(ParquetCatalog(spark, data_dir), builtin.NEW_AT_BRANCH)
    return pools.select("scope_id", "rank", "id", "create_date")


def max_pool_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest copy date per title in each branch pool, including the null title."""
    return _dated_titles(ParquetCatalog(spark, data_dir), builtin.NEW_AT_BRANCH)


def max_call_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum call number ID for each title."""
    call_numbers = holdings.catalogued_call_numbers(ParquetCatalog(spark, data_dir))
    return holdings.max_call_numbers(call_numbers)


def max_copy_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest copy creation date for each call number."""
    return holdings.latest_copy_days(
        ParquetCatalog(spark, data_dir)["item_copy"], "call_number"
    )


def lookup_latest_holding_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the latest copy creation date for each title's maximum call number ID."""
    call_numbers = max_call_number(spark, data_dir)
    copy_dates = max_copy_day(spark, data_dir)
    return call_numbers.join(copy_dates, "call_number", "left").select("record", "day")


def filter_dated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eligible titles with a non-null date in each system's pool, before the top-k limit."""
    return _dated_titles(ParquetCatalog(spark, data_dir), builtin.NEW_IN_SYSTEM)


def topk_titles_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank new titles at branch level for every unit, including units without a list."""
    ranked = new_titles.rank_new_titles(
        ParquetCatalog(spark, data_dir), builtin.BRANCH_TYPES
    )
    return ranked.select("scope_id", "rank", "record", "list_date")


def topk_latest_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate pool of latest returns for each system's list."""
    pools = _return_pools(ParquetCatalog(spark, data_dir))
    return pools.select("scope_id", "rank", "target_copy", "checkin_scan_time")


def distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct titles in each system's pool of returns, including the null title."""
    pools = _return_pools(ParquetCatalog(spark, data_dir))
    return recent_returns.pooled_titles(pools).drop("list_type")


def topk_titles_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank recently returned titles for every system, including systems without a list."""
    ranked = recent_returns.rank_recent_returns(
        ParquetCatalog(spark, data_dir), _RETURNED
    )
    return ranked.select("scope_id", "rank", "record")


def count_loans(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count loans per system and title over the 90-day window, including the null title."""
    catalog = ParquetCatalog(spark, data_dir)
    return top_loans.count_loans(catalog, _TOP, catalog["circulation"], as_of).drop(
        "list_type"
    )


def topk_titles_by_loans(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank the most-borrowed titles for every system, including systems without a list."""
    ranked = top_loans.rank_top_loans(ParquetCatalog(spark, data_dir), _TOP, as_of)
    return ranked.select("scope_id", "rank", "record", "loans")
