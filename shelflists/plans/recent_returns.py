"""Rankings for recently-returned lists.

Each ranking selects a pool of the latest returns of catalogued copies, then ranks the titles
whose returned copy is available by descending record id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflists.catalog import Catalog
from shelflists.operators.holdings import catalogued_call_numbers, with_record
from shelflists.operators.joins import broadcast_if_fits, lookup, filter_by_keys
from shelflists.operators.ranking import first_k, salted_top_k, top_k
from shelflists.plans.list_types import RecentReturns
from shelflists.plans.scoping import (
    RANKING_KEYS,
    apply_shelf_owner_rule,
    finalize_rankings,
    expand_by_scope,
    explode_by_type,
    max_list_length,
    per_type,
    with_accepted_flags,
)
from shelflists.sources.scratch import materialize, materialize_with_count

POOL_SCHEMA = (
    "list_type string, scope_id long, target_copy long, checkin_scan_time timestamp_ntz,"
    " record long"
)

# Factor by which returns are over-fetched before falling back to joining a library's full history.
_HEADROOM = 2


def latest_returns_first() -> list[Column]:
    """Build the latest-first sort order for returns. Tied rows are interchangeable."""
    return [F.desc("checkin_scan_time"), F.desc("target_copy")]


def filter_returned(loans: DataFrame) -> DataFrame:
    """Filter to returned loans and select their library, copy and check-in time."""
    returned = loans.filter(F.col("checkin_scan_time").isNotNull())
    return returned.select("circ_lib", "target_copy", "checkin_scan_time")


def _copy_details(copies: DataFrame) -> DataFrame:
    return copies.drop("circ_lib", "create_date").withColumnRenamed("id", "target_copy")


def catalogued_returns(catalog: Catalog, returns: DataFrame) -> DataFrame:
    """Inner-join returns to catalogued copies, adding the copy's columns and ``record``."""
    copies = _copy_details(with_record(catalog, catalog["item_copy"]))
    return lookup(returns, copies, "target_copy", small=catalog.is_small("item_copy"))


def _top_returns_per_library(returns: DataFrame, k: int) -> DataFrame:
    return salted_top_k(returns, ["circ_lib"], latest_returns_first(), k).drop("rank")


def latest_returns_by_library(catalog: Catalog, loans: DataFrame, k: int) -> DataFrame:
    """Select up to ``2 * k`` catalogued returns per library, always including its latest ``k``.

    Nearly all returns are catalogued, so the latest are checked first to avoid shuffling loans
    or copies. Only libraries with too few matches fall back to the full join.
    """
    returns = filter_returned(loans)
    if catalog.is_small("item_copy"):
        return _top_returns_per_library(catalogued_returns(catalog, returns), k)

    limit = _HEADROOM * k
    latest, n_returns = materialize_with_count(
        _top_returns_per_library(returns, limit), "returns"
    )
    copies = filter_by_keys(
        _copy_details(catalog["item_copy"]), latest, "target_copy", n_returns
    )
    copies = materialize(copies, "returned-copies")
    records = filter_by_keys(
        catalogued_call_numbers(catalog), copies, "call_number", n_returns
    )
    copies = copies.join(
        broadcast_if_fits(records.drop("owning_lib"), n_returns), "call_number"
    )
    latest = materialize(latest.join(copies, "target_copy", "left"), "returns")

    fallback_libs = (
        latest.groupBy(F.col("circ_lib").alias("short_lib"))
        .agg(((F.count("*") == limit) & (F.count("record") < k)).alias("is_short"))
        .filter("is_short")
    )
    matched = latest.filter(F.col("record").isNotNull())
    fallback_libs, n_fallback = materialize_with_count(fallback_libs, "short-libraries")
    if n_fallback == 0:
        return matched
    same_library = F.col("circ_lib").eqNullSafe(F.col("short_lib"))
    history = returns.join(
        broadcast_if_fits(fallback_libs, n_fallback), same_library, "left_semi"
    )
    fallback_returns = _top_returns_per_library(catalogued_returns(catalog, history), k)
    return matched.join(fallback_libs, same_library, "left_anti").unionByName(
        fallback_returns
    )


def pool_candidates(
    catalog: Catalog, types: Sequence[RecentReturns], loans: DataFrame
) -> DataFrame:
    """Select the candidate returns for each pool; ``record`` is null for ineligible copies."""
    latest = latest_returns_by_library(
        catalog, loans, max(list_type.pool for list_type in types)
    )
    flagged = with_accepted_flags(
        catalog, latest.withColumn("id", F.col("target_copy")), types
    )
    by_scope = expand_by_scope(catalog, explode_by_type(flagged, types), types)
    by_scope = apply_shelf_owner_rule(catalog, by_scope, types)
    record = F.when(F.col("accepted"), F.col("record")).alias("record")
    return by_scope.select(*RANKING_KEYS, "target_copy", "checkin_scan_time", record)


def latest_returns(candidates: DataFrame, types: Sequence[RecentReturns]) -> DataFrame:
    """Select the ``pool`` latest returns per ranking. Duplicate rows count toward the limit."""
    ranked = top_k(
        candidates,
        RANKING_KEYS,
        latest_returns_first(),
        max(list_type.pool for list_type in types),
    )
    return ranked.filter(
        F.col("rank") <= per_type(types, lambda list_type: list_type.pool)
    )


def pooled_titles(pools: DataFrame) -> DataFrame:
    """Return the distinct ``record`` values in each pool, including null."""
    return pools.select(*RANKING_KEYS, "record").distinct()


def rank_pools(types: Sequence[RecentReturns], pools: DataFrame) -> DataFrame:
    """Rank the titles in each pool of returns by descending ``record``."""
    order = [F.desc_nulls_first("record")]
    return finalize_rankings(
        first_k(pooled_titles(pools), RANKING_KEYS, order, max_list_length(types)),
        types,
    )


def rank_recent_returns(catalog: Catalog, types: Sequence[RecentReturns]) -> DataFrame:
    """Return ``rank`` and ``record`` of the recently returned titles for every type and scope."""
    candidates = pool_candidates(catalog, types, catalog["circulation"])
    return rank_pools(types, latest_returns(candidates, types))
