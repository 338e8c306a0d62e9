"""Most-borrowed lists: loans per title over a trailing window."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflists.catalog import Catalog
from shelflists.functions.times import started_within
from shelflists.operators.holdings import eligible_copies, with_copy, with_record
from shelflists.operators.ranking import highest_first, top_k
from shelflists.plans.list_types import Level, TopLoans
from shelflists.plans.scoping import (
    CONSORTIUM_SCOPE_ID,
    RANKING_KEYS,
    finalize_rankings,
    max_list_length,
    type_names,
    with_accepted_flags,
)

COUNT_SCHEMA = "list_type string, scope_id long, record long, loans long"

# Copy columns required to count loans.
COPY_ATTRIBUTES = ("record", "shelf_lib", "accepted")


def _accepted_copies(catalog: Catalog, types: Sequence[TopLoans]) -> DataFrame:
    flagged_copies = with_accepted_flags(catalog, eligible_copies(catalog), types)
    return flagged_copies.filter(F.array_contains("accepted", True))


def counted_copies(catalog: Catalog, types: Sequence[TopLoans]) -> DataFrame:
    """Return copies whose loans count for at least one list type; ``record`` may be null."""
    return with_record(catalog, _accepted_copies(catalog, types), "left")


def sum_counts(counts: DataFrame) -> DataFrame:
    """Sum ``loans`` per ranking and title."""
    return counts.groupBy(*RANKING_KEYS, "record").agg(F.sum("loans").alias("loans"))


def _sum_per_ranking(
    catalog: Catalog, types: Sequence[TopLoans], copy_loans: DataFrame
) -> DataFrame:
    """Sum per-copy loans by scope and title, with one column per list type, then unpivot."""
    scopes = F.array(F.lit(CONSORTIUM_SCOPE_ID).cast("long"))
    if any(list_type.scoped for list_type in types):
        copy_loans = catalog.tree.attach(
            copy_loans, "circ_lib", scopes="scopes", is_system="is_system"
        )
        scopes = F.concat(scopes, F.coalesce("scopes", F.array()))
    if any(list_type.scoped and list_type.own_shelves for list_type in types):
        copy_loans = catalog.tree.attach(copy_loans, "shelf_lib", shelf_scopes="scopes")
    scope_id = F.col("scope_id")

    def loans_for_type(index: int, list_type: TopLoans) -> Column:
        is_counted = F.col("accepted")[index] & (
            (F.col("place") > 0) == list_type.scoped
        )
        if list_type.level == Level.SYSTEM:
            is_counted &= (scope_id != F.col("circ_lib")) | F.col("is_system")
        if list_type.scoped and list_type.own_shelves:
            is_counted &= F.array_contains("shelf_scopes", scope_id)
        return F.when(is_counted, F.col(f"loans_{list_type.days}")).otherwise(0)

    loan_cols = {
        f"type_{i}": loans_for_type(i, list_type) for i, list_type in enumerate(types)
    }
    return (
        copy_loans.select("*", F.posexplode(scopes).alias("place", "scope_id"))
        .withColumns(loan_cols)
        .filter(sum(map(F.col, loan_cols)) > 0)
        .groupBy("scope_id", "record")
        .agg(*(F.sum(name).alias(name) for name in loan_cols))
        .select(
            "scope_id",
            "record",
            F.posexplode(F.array(*loan_cols)).alias("type", "loans"),
        )
        .filter(F.col("loans") > 0)
        .select(
            type_names(types)[F.col("type")].alias("list_type"),
            "scope_id",
            "record",
            "loans",
        )
    )


def count_loans(
    catalog: Catalog,
    types: Sequence[TopLoans],
    loans: DataFrame,
    as_of: datetime,
    copies: DataFrame | None = None,
) -> DataFrame:
    """Count loans per ranking and title, grouping uncatalogued copies under a null ``record``.

    Loans are scanned once for all windows and pre-aggregated per copy before the join. Titles are
    looked up only for copies borrowed in the window. For repeated calls, materialize
    ``counted_copies`` once and pass the result as ``copies``.
    """
    window_days = {list_type.days for list_type in types}
    per_copy = (
        loans.filter(started_within(max(window_days), as_of))
        .groupBy("target_copy", "circ_lib")
        .agg(
            *(
                F.count_if(started_within(days, as_of)).alias(f"loans_{days}")
                for days in window_days
            )
        )
    )
    if copies is None:
        accepted = _accepted_copies(catalog, types)
        copy_loans = with_copy(
            catalog, per_copy, accepted, "call_number", "shelf_lib", "accepted"
        )
        enriched_loans = with_record(catalog, copy_loans, "left")
    else:
        enriched_loans = with_copy(catalog, per_copy, copies, *COPY_ATTRIBUTES)
    return _sum_per_ranking(catalog, types, enriched_loans)


def rank_counts(types: Sequence[TopLoans], counts: DataFrame) -> DataFrame:
    """Rank titles by loan count in descending order."""
    return finalize_rankings(
        top_k(counts, RANKING_KEYS, highest_first("loans"), max_list_length(types)),
        types,
    )


def rank_top_loans(
    catalog: Catalog, types: Sequence[TopLoans], as_of: datetime
) -> DataFrame:
    """Return ``rank``, ``record`` and ``loans`` for the top titles per list type and scope."""
    return rank_counts(
        types, count_loans(catalog, types, catalog["circulation"], as_of)
    )
