"""Diagnostics for short new-title lists, and new-title rankings without a candidate pool."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflists.catalog import Catalog
from shelflists.defaults import MAX_LIST_SIZE
from shelflists.functions import marc
from shelflists.functions.times import month_start, timestamp_ntz_lit
from shelflists.operators.holdings import browsable_copies, eligible_copies, with_record
from shelflists.operators.ranking import highest_first, top_k
from shelflists.plans.builtin import NEW_AT_BRANCH
from shelflists.plans.new_titles import PooledTitles, newest_copies, pool_candidates


def count_pool_exclusions(catalog: Catalog) -> DataFrame:
    """Count the copies in each org unit's branch pool by outcome: kept, or the exclusion reason."""
    types = [NEW_AT_BRANCH]
    pools = newest_copies(pool_candidates(catalog, types, catalog["item_copy"]), types)
    pooled = PooledTitles.resolve(catalog, pools)
    flagged_copies = pooled.with_record_facts(
        pooled.with_held(pooled.copies),
        serial=marc.is_serial(),
        right_year=marc.published_in(NEW_AT_BRANCH.years),
    )
    outcome = (
        F.when(F.col("record").isNull(), "no_record")
        .when(~F.col("held"), "not_held")
        .when(F.col("serial").isNull(), "no_marc")
        .when(F.col("serial"), "serial")
        .when(~F.col("right_year"), "other_year")
        .otherwise("kept")
    )
    return flagged_copies.groupBy("scope_id", outcome.alias("outcome")).agg(
        F.count("*").alias("copies")
    )


def _non_serial_entries(catalog: Catalog) -> DataFrame:
    return (
        catalog["record_entry"]
        .filter(~marc.is_serial())
        .withColumnRenamed("id", "record")
    )


def newest_of_any_age(
    catalog: Catalog, as_of: datetime, top_n: int = MAX_LIST_SIZE
) -> DataFrame:
    """Return each scope's most recently added non-serial titles, regardless of publication year."""
    copies = browsable_copies(catalog).filter(
        F.col("create_date") <= timestamp_ntz_lit(as_of)
    )
    per_library = (
        with_record(catalog, copies)
        .groupBy("record", "circ_lib")
        .agg(F.max("create_date").alias("create_date"))
        .join(_non_serial_entries(catalog), "record", "left_semi")
    )
    title_dates = (
        catalog.tree.in_scopes(per_library, "circ_lib")
        .groupBy("scope_id", "record")
        .agg(F.to_date(F.max("create_date")).alias("list_date"))
    )
    ranked = top_k(title_dates, ["scope_id"], highest_first("list_date"), top_n)
    return ranked.select("scope_id", "rank", "record", "list_date")


def monthly_archive(catalog: Catalog, top_n: int = MAX_LIST_SIZE) -> DataFrame:
    """Return each month's newest non-serial titles published that year or the year before."""
    copies = eligible_copies(catalog).filter(F.col("create_date").isNotNull())
    years = _non_serial_entries(catalog).select(
        "record", marc.publication_years().alias("years")
    )
    year = F.year("month_start")
    recent_titles = (
        with_record(catalog, copies)
        .groupBy(month_start("create_date").alias("month_start"), "record")
        .agg(
            F.to_date(F.max("create_date")).alias("list_date"),
            F.count("*").alias("copies"),
        )
        .join(years, "record")
        .filter(F.array_contains("years", year) | F.array_contains("years", year - 1))
    )
    ranked = top_k(recent_titles, ["month_start"], highest_first("list_date"), top_n)
    return ranked.select("month_start", "rank", "record", "list_date", "copies")
