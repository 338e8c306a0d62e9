"""Predefined list queries over a directory of Parquet tables."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelflists.catalog import ParquetCatalog
from shelflists.defaults import AS_OF
from shelflists.plans import builtin
from shelflists.plans.list_types import ListType, from_settings
from shelflists.plans.lists import ListContents, rank_titles
from shelflists.plans.routing import describe_routes

# One example user-defined type per family, in the settings file format.
EXAMPLE_SETTINGS = (
    {
        "name": "new_video",
        "family": "new",
        "level": "system",
        "shelf_name": {"contains": ["DVD", "Video"]},
        "years": [2014, 2015, 2016],
        "pool": 500,
        "places": 50,
    },
    {
        "name": "many_returns",
        "family": "returned",
        "level": "system",
        "pool": 5000,
        "places": 1500,
    },
    {
        "name": "top_kids",
        "family": "top",
        "level": "system",
        "shelf_name": {"contains": ["Children", "JUV"]},
        "days": 30,
        "places": 25,
    },
)


def _lists_of_type(
    spark: SparkSession, data_dir: str, list_type: ListType, as_of: datetime = AS_OF
) -> DataFrame:
    """Return ``bucket``, ``rank``, ``record`` and any ranking metric for all lists of one type."""
    catalog = ParquetCatalog(spark, data_dir)
    items = ListContents(
        catalog, [list_type], rank_titles(catalog, [list_type], as_of)
    ).items()
    metric_cols = [
        column for column in ("list_date", "loans") if column in items.columns
    ]
    return items.select("bucket", "rank", "record", *metric_cols)


def new_titles_consortium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the newest recently published, non-serial titles in the consortium."""
    return _lists_of_type(spark, data_dir, builtin.NEW_IN_CONSORTIUM)


def new_titles_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the newest recently published, non-serial titles in the owner's system."""
    return _lists_of_type(spark, data_dir, builtin.NEW_IN_SYSTEM)


def new_titles_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the newest recently published, non-serial titles at the owner's branch."""
    return _lists_of_type(spark, data_dir, builtin.NEW_AT_BRANCH)


def new_young_adult_consortium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the newest recently published titles on young-adult shelves in the consortium."""
    return _lists_of_type(spark, data_dir, builtin.NEW_YOUNG_ADULT_IN_CONSORTIUM)


def new_young_adult_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the newest recently published titles on young-adult shelves in the owner's system."""
    return _lists_of_type(spark, data_dir, builtin.NEW_YOUNG_ADULT_IN_SYSTEM)


def new_kids_consortium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the newest titles of any publication year on children's shelves in the consortium."""
    return _lists_of_type(spark, data_dir, builtin.NEW_KIDS_IN_CONSORTIUM)


def new_kids_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the newest recently published titles on children's shelves in the owner's system."""
    return _lists_of_type(spark, data_dir, builtin.NEW_KIDS_IN_SYSTEM)


def new_large_print_consortium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the newest recently published titles on large-print shelves in the consortium."""
    return _lists_of_type(spark, data_dir, builtin.NEW_LARGE_PRINT)


def new_video_consortium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the newest recently published video discs in the consortium."""
    return _lists_of_type(spark, data_dir, builtin.NEW_VIDEO)


def new_audiobooks_consortium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the newest recently published audiobooks on CD in the consortium."""
    return _lists_of_type(spark, data_dir, builtin.NEW_AUDIOBOOKS)


def recent_returns_consortium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently returned titles in the consortium."""
    return _lists_of_type(spark, data_dir, builtin.RETURNS_IN_CONSORTIUM)


def recent_returns_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently returned titles for loans made in the owner's system."""
    return _lists_of_type(spark, data_dir, builtin.RETURNS_IN_SYSTEM)


def top_loans_14d_consortium(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top titles by 14-day loan count in the consortium, excluding magazines."""
    return _lists_of_type(spark, data_dir, builtin.TOP_14_DAYS_IN_CONSORTIUM, as_of)


def top_loans_14d_system(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top titles by 14-day loan count in the owner's system, excluding magazines."""
    return _lists_of_type(spark, data_dir, builtin.TOP_14_DAYS_IN_SYSTEM, as_of)


def top_loans_90d_system(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top titles by 90-day loan count in the owner's system, excluding magazines."""
    return _lists_of_type(spark, data_dir, builtin.TOP_90_DAYS, as_of)


def top_loans_90d_video_system(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top titles by 90-day loan count from video shelves in the owner's system."""
    return _lists_of_type(spark, data_dir, builtin.TOP_90_DAYS_VIDEO, as_of)


def top_loans_90d_nonvideo_system(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top non-DVD, non-magazine titles by 90-day loan count in the owner's system."""
    return _lists_of_type(spark, data_dir, builtin.TOP_90_DAYS_NO_VIDEO, as_of)


def custom_list_types(
    spark: SparkSession,
    data_dir: str,
    settings: Iterable[Mapping[str, Any]] = EXAMPLE_SETTINGS,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rank titles for user-defined types in every scope, including scopes that no list uses."""
    titles = rank_titles(
        ParquetCatalog(spark, data_dir), from_settings(settings), as_of
    )
    return titles.select("list_type", "scope_id", "rank", "record")


def route_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each managed list with its family and organisational scope."""
    return describe_routes(ParquetCatalog(spark, data_dir), builtin.ALL_TYPES)
