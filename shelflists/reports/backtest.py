"""Backtest lists by computing them as of a past cutoff and counting subsequent loans."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflists.catalog import Catalog
from shelflists.functions.times import timestamp_ntz_lit
from shelflists.operators.holdings import loan_totals
from shelflists.operators.joins import fits_broadcast, lookup, filter_by_keys
from shelflists.plans.list_types import ListType
from shelflists.plans.lists import ListContents
from shelflists.plans.scoping import (
    RANKING_KEYS,
    expand_by_scope,
    max_scope_count,
    type_names,
)
from shelflists.sources.scratch import materialize

_COUNT_COLUMNS = ["scope_loans", "list_loans", "titles_borrowed"]


def catalog_as_of(catalog: Catalog, cutoff: datetime) -> Catalog:
    """Exclude copies, loans and returns after ``cutoff``, keeping rows with null timestamps."""

    def filter_to_cutoff(table: str, time_col: str) -> DataFrame:
        return catalog[table].filter(
            F.col(time_col).isNull() | (F.col(time_col) <= timestamp_ntz_lit(cutoff))
        )

    checkin_time = F.when(
        F.col("checkin_scan_time") <= timestamp_ntz_lit(cutoff),
        F.col("checkin_scan_time"),
    )
    loans = filter_to_cutoff("circulation", "xact_start").withColumn(
        "checkin_scan_time", checkin_time
    )
    copies = filter_to_cutoff("item_copy", "create_date")
    return catalog.with_tables(
        {"circulation": loans, "item_copy": copies}, no_larger=True
    )


def backtest(
    catalog: Catalog, types: Sequence[ListType], cutoff: datetime, end_time: datetime
) -> DataFrame:
    """Return each managed list's ``n_titles`` at ``cutoff`` and loans from then to ``end_time``.

    ``scope_loans`` counts all loans of catalogued titles in the list's scope, ``list_loans`` counts
    loans of listed titles, and ``titles_borrowed`` counts listed titles with at least one loan.
    Only listed titles are exploded by scope.
    """
    contents = ListContents.compute(catalog_as_of(catalog, cutoff), types, cutoff)
    start = F.col("xact_start")
    holdout_loans = catalog["circulation"].filter(
        (start > timestamp_ntz_lit(cutoff)) & (start <= timestamp_ntz_lit(end_time))
    )
    loan_sum = F.sum("loans").alias("loans")
    totals = (
        loan_totals(catalog, holdout_loans, "circ_lib")
        .groupBy("circ_lib", "record")
        .agg(loan_sum)
    )
    totals = materialize(totals, "later-loans")

    def expand_by_ranking(df: DataFrame) -> DataFrame:
        per_list_type = df.withColumn("list_type", F.explode(type_names(types)))
        return expand_by_scope(catalog, per_list_type, types)

    max_rankings = sum(max_scope_count(catalog, list_type) for list_type in types)
    max_titles = sum(
        max_scope_count(catalog, list_type) * list_type.places for list_type in types
    )
    list_counts = (
        expand_by_ranking(filter_by_keys(totals, contents.titles, "record", max_titles))
        .join(contents.titles, [*RANKING_KEYS, "record"], "left_semi")
        .groupBy(*RANKING_KEYS)
        .agg(F.sum("loans"), F.count_distinct("record"))
    )
    scope_counts = (
        expand_by_ranking(totals.groupBy("circ_lib").agg(loan_sum))
        .groupBy(*RANKING_KEYS)
        .agg(loan_sum)
    )
    counts = scope_counts.join(list_counts, RANKING_KEYS, "left").toDF(
        *RANKING_KEYS, *_COUNT_COLUMNS
    )
    can_broadcast = fits_broadcast(counts, max_rankings)
    lists = lookup(
        contents.outcomes(), counts, RANKING_KEYS, "left", small=can_broadcast
    ).fillna(0, _COUNT_COLUMNS)
    return lists.select(
        "bucket", "list_type", F.col("n_items").alias("n_titles"), *_COUNT_COLUMNS
    )
