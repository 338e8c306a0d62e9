"""Loan counts and loan-based title rankings."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflists.catalog import Catalog
from shelflists.defaults import MAX_LIST_SIZE, LONG_WINDOW_DAYS, SHORT_WINDOW_DAYS
from shelflists.functions.times import started_within
from shelflists.operators.holdings import (
    browsable_copies,
    eligible_copies,
    loan_totals,
    non_placeholder_copies,
    with_copy,
    with_record,
    with_shelf,
)
from shelflists.operators.ranking import highest_first, top_k
from shelflists.plans.builtin import TOP_90_DAYS
from shelflists.plans.top_loans import counted_copies


def _sums(*measures: str) -> list[Column]:
    return [F.sum(measure).alias(measure) for measure in measures]


def _loans_within(catalog: Catalog, days: int, as_of: datetime) -> DataFrame:
    return catalog["circulation"].filter(started_within(days, as_of))


def _count_loans_per_copy_and_library(loans: DataFrame) -> DataFrame:
    return loans.groupBy("target_copy", "circ_lib").agg(F.count("*").alias("loans"))


def title_loan_counts(catalog: Catalog, as_of: datetime) -> DataFrame:
    """Count 14-day and 90-day loans per scope and title, using the most-borrowed list filters."""
    per_copy = (
        _loans_within(catalog, LONG_WINDOW_DAYS, as_of)
        .groupBy("target_copy", "circ_lib")
        .agg(
            F.count_if(started_within(SHORT_WINDOW_DAYS, as_of)).alias("loans_14d"),
            F.count("*").alias("loans_90d"),
        )
    )
    copies = counted_copies(catalog, [TOP_90_DAYS]).filter(F.col("record").isNotNull())
    enriched_loans = with_copy(catalog, per_copy, copies, "record", "shelf_lib")
    scoped_loans = catalog.tree.in_scopes(enriched_loans, "circ_lib")
    return (
        catalog.tree.flag_in_scope(scoped_loans, "shelf_lib", "shelf_in_scope")
        .filter("shelf_in_scope")
        .groupBy("scope_id", "record")
        .agg(*_sums("loans_14d", "loans_90d"))
    )


def loans_lost_to_scope(catalog: Catalog) -> DataFrame:
    """Count loans excluded because the shelf is out of scope, per system and shelf owner."""
    copies = with_record(catalog, non_placeholder_copies(catalog))
    copies = with_shelf(catalog, copies, shelf_lib=F.col("owning_lib"))
    per_copy = _count_loans_per_copy_and_library(catalog["circulation"])
    enriched_loans = with_copy(catalog, per_copy, copies, "record", "shelf_lib")
    scoped_loans = catalog.tree.in_systems(enriched_loans, "circ_lib")
    return (
        catalog.tree.flag_in_scope(scoped_loans, "shelf_lib", "shelf_in_scope")
        .filter(~F.col("shelf_in_scope"))
        .groupBy("scope_id", "shelf_lib")
        .agg(*_sums("loans"), F.count_distinct("record").alias("titles"))
    )


def top_movers(
    catalog: Catalog,
    as_of: datetime,
    days: int = SHORT_WINDOW_DAYS,
    top_n: int = MAX_LIST_SIZE,
) -> DataFrame:
    """Return each scope's titles with the largest ``gain`` in loans over the previous window."""
    loans = _loans_within(catalog, 2 * days, as_of)
    previous_count = F.count_if(~started_within(days, as_of))
    totals = loan_totals(catalog, loans, "circ_lib", loans_before=previous_count)
    trending_titles = (
        catalog.tree.in_scopes(totals, "circ_lib")
        .withColumn("loans", F.col("loans") - F.col("loans_before"))
        .groupBy("scope_id", "record")
        .agg(*_sums("loans", "loans_before"))
        .withColumn("gain", F.col("loans") - F.col("loans_before"))
        .filter(F.col("gain") > 0)
    )
    ranked = top_k(trending_titles, ["scope_id"], highest_first("gain"), top_n)
    return ranked.select("scope_id", "rank", "record", "loans", "loans_before", "gain")


def top_by_format(
    catalog: Catalog,
    as_of: datetime,
    days: int = LONG_WINDOW_DAYS,
    top_n: int = MAX_LIST_SIZE,
) -> DataFrame:
    """Return the top titles per system and format, with their ``share`` of the group's loans."""
    copies = with_record(
        catalog,
        non_placeholder_copies(catalog).filter(F.col("circ_modifier").isNotNull()),
    )
    per_copy = _count_loans_per_copy_and_library(_loans_within(catalog, days, as_of))
    enriched_loans = with_copy(catalog, per_copy, copies, "record", "circ_modifier")
    group_keys = ["scope_id", "circ_modifier"]
    scoped_loans = catalog.tree.in_systems(enriched_loans, "circ_lib")
    counts = scoped_loans.groupBy(*group_keys, "record").agg(*_sums("loans"))
    totals = counts.groupBy(*group_keys).agg(F.sum("loans").alias("total"))
    share = (F.col("loans") / F.col("total")).alias("share")
    ranked = top_k(counts, group_keys, highest_first("loans"), top_n)
    return ranked.join(totals, group_keys).select(
        *group_keys, "rank", "record", "loans", share
    )


def demand_per_copy(
    catalog: Catalog,
    as_of: datetime,
    days: int = LONG_WINDOW_DAYS,
    top_n: int = MAX_LIST_SIZE,
) -> DataFrame:
    """Rank each system's titles by the ratio of recent loans to eligible copies in that system."""
    demand = loan_totals(catalog, _loans_within(catalog, days, as_of), "circ_lib")
    supply = with_record(catalog, eligible_copies(catalog))
    combined = demand.select("circ_lib", "record", "loans").unionByName(
        supply.select("circ_lib", "record", F.lit(1).alias("copies")),
        allowMissingColumns=True,
    )
    ratios = (
        catalog.tree.in_systems(combined, "circ_lib")
        .groupBy("scope_id", "record")
        .agg(*_sums("loans", "copies"))
        .dropna()
        .withColumn("loans_per_copy", F.col("loans") / F.col("copies"))
    )
    ranked = top_k(ratios, ["scope_id"], highest_first("loans_per_copy"), top_n)
    return ranked.select(
        "scope_id", "rank", "record", "loans", "copies", "loans_per_copy"
    )


def latest_returned_titles(catalog: Catalog, top_n: int = MAX_LIST_SIZE) -> DataFrame:
    """Rank each scope's titles by their latest check-in time, most recent first."""
    per_copy = (
        catalog["circulation"]
        .filter(F.col("checkin_scan_time").isNotNull())
        .groupBy("target_copy", "circ_lib")
        .agg(F.max("checkin_scan_time").alias("last_return"))
    )
    enriched_returns = with_copy(
        catalog, per_copy, with_record(catalog, browsable_copies(catalog)), "record"
    )
    latest_returns = (
        catalog.tree.in_scopes(enriched_returns, "circ_lib")
        .groupBy("scope_id", "record")
        .agg(F.max("last_return").alias("last_return"))
    )
    ranked = top_k(latest_returns, ["scope_id"], highest_first("last_return"), top_n)
    return ranked.select("scope_id", "rank", "record", "last_return")
