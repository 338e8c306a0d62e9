"""Rankings for new-title lists.

Each ranking selects a pool of its newest copies before applying title filters. Copies of
rejected titles still count toward the pool size, so a list may have fewer titles than its limit.
Pools are small, so the catalogue tables are only scanned for pooled titles and never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflists.catalog import Catalog
from shelflists.functions import marc
from shelflists.functions.availability import is_eligible_copy, null_to_false
from shelflists.operators.holdings import (
    catalogued_call_numbers,
    latest_copy_days,
    max_call_numbers,
)
from shelflists.operators.joins import (
    broadcast_if_fits,
    fits_broadcast,
    lookup,
    filter_by_keys,
)
from shelflists.operators.ranking import first_k, highest_first, salted_top_k, top_k
from shelflists.plans.list_types import NewTitles
from shelflists.plans.scoping import (
    RANKING_KEYS,
    apply_shelf_owner_rule,
    finalize_rankings,
    expand_by_scope,
    explode_by_type,
    max_list_length,
    per_type,
    type_names,
    with_accepted_flags,
)
from shelflists.sources.scratch import materialize, materialize_with_count

POOL_SCHEMA = "list_type string, scope_id long, id long, call_number long, create_date timestamp_ntz"


def _newest_first() -> list[Column]:
    return [F.desc_nulls_first("create_date"), F.desc("id")]


def pool_candidates(
    catalog: Catalog, types: Sequence[NewTitles], copies: DataFrame
) -> DataFrame:
    """Return the candidate copies for each pool, one row per copy and ranking.

    Copies with the same library, shelf owner and ``accepted`` flags qualify for the same pools,
    so each such group is pruned to the largest pool size before exploding by type and scope.
    """
    flagged = with_accepted_flags(catalog, copies.filter(is_eligible_copy()), types)
    accepted = flagged.filter(F.array_contains("accepted", True))
    library_cols = ["circ_lib", "shelf_lib"] if any(t.scoped for t in types) else []
    max_pool_size = max(list_type.pool for list_type in types)
    top_copies = salted_top_k(
        accepted, [*library_cols, "accepted"], _newest_first(), max_pool_size
    )
    by_type = explode_by_type(top_copies, types).filter("accepted")
    by_scope = apply_shelf_owner_rule(
        catalog, expand_by_scope(catalog, by_type, types), types
    )
    return by_scope.filter("accepted").select(
        *RANKING_KEYS, "id", "call_number", "create_date"
    )


def newest_copies(candidates: DataFrame, types: Sequence[NewTitles]) -> DataFrame:
    """Return the ``pool`` newest copies per ranking. Null dates sort as newest."""
    ranked = top_k(
        candidates,
        RANKING_KEYS,
        _newest_first(),
        max(list_type.pool for list_type in types),
    )
    return ranked.filter(
        F.col("rank") <= per_type(types, lambda list_type: list_type.pool)
    )


@dataclass(frozen=True)
class PooledTitles:
    """Pooled copies with their ``record``, and lookups restricted to those titles.

    ``size`` is the number of pooled copies, an upper bound for any table with one row per title.
    """

    catalog: Catalog
    copies: DataFrame
    size: int

    @classmethod
    def resolve(cls, catalog: Catalog, pools: DataFrame) -> "PooledTitles":
        """Look up each pooled copy's ``record``, which is null for uncatalogued copies."""
        pools, n_copies = materialize_with_count(pools, "pools")
        call_numbers = filter_by_keys(
            catalogued_call_numbers(catalog), pools, "call_number", n_copies
        )
        records = broadcast_if_fits(
            call_numbers.select("call_number", "record"), n_copies
        )
        return cls(
            catalog,
            materialize(pools.join(records, "call_number", "left"), "pools"),
            n_copies,
        )

    @cached_property
    def _holdings(self) -> DataFrame:
        """All call numbers of the pooled titles."""
        return filter_by_keys(
            catalogued_call_numbers(self.catalog), self.copies, "record", self.size
        )

    def with_record_facts(self, df: DataFrame, **columns: Column) -> DataFrame:
        """Add columns derived from each title's ``record_entry``, or nulls if it has no entry."""
        entries = self.catalog["record_entry"].withColumnRenamed("id", "record")
        pooled_entries = filter_by_keys(entries, self.copies, "record", self.size)
        attributes = pooled_entries.select("record", *columns.values()).toDF(
            "record", *columns
        )
        return df.join(broadcast_if_fits(attributes, self.size), "record", "left")

    def with_held(self, df: DataFrame) -> DataFrame:
        """Add ``held``, true if a library in the row's scope owns a call number for the title."""
        owners = self.catalog.tree.in_scopes(self._holdings, "owning_lib")
        held = owners.select("scope_id", "record", F.lit(True).alias("held")).distinct()
        return df.join(held, ["scope_id", "record"], "left").withColumn(
            "held", null_to_false("held")
        )

    def with_holding_day(self, df: DataFrame, types: Sequence[NewTitles]) -> DataFrame:
        """Add ``holding_day``, the date of the newest copy on the title's highest call number.

        That call number may belong to any library, but only copies in the row's scope count.
        """
        top_call_numbers = max_call_numbers(self._holdings)
        can_broadcast = fits_broadcast(top_call_numbers, self.size)
        copies = lookup(
            self.catalog["item_copy"],
            top_call_numbers,
            "call_number",
            small=can_broadcast,
        )
        by_library = latest_copy_days(copies, "record", "circ_lib")
        by_type = by_library.withColumn("list_type", F.explode(type_names(types)))
        by_scope = expand_by_scope(self.catalog, by_type, types)
        days = by_scope.groupBy(*RANKING_KEYS, "record").agg(
            F.max("day").alias("holding_day")
        )
        return df.join(days, [*RANKING_KEYS, "record"], "left")


def record_predicate(list_type: NewTitles) -> Column:
    """Build the list type's publication-year and serial predicate on ``record_entry``."""
    year_matches = (
        marc.published_in(list_type.years) if list_type.years else F.lit(True)
    )
    return year_matches if list_type.serials else year_matches & ~marc.is_serial()


def nullify_unqualified_titles(
    pooled: PooledTitles, types: Sequence[NewTitles]
) -> DataFrame:
    """Return the pooled copies with a null ``record`` where the title fails its type's filters."""
    df = pooled.copies
    predicate_cols = {
        list_type: f"passes_{index}"
        for index, list_type in enumerate(types)
        if list_type.years or not list_type.serials
    }
    if predicate_cols:
        predicates = {
            column: record_predicate(t) for t, column in predicate_cols.items()
        }
        df = pooled.with_record_facts(df, **predicates)
    if any(list_type.scoped for list_type in types):
        df = pooled.with_held(df)

    def is_qualified(list_type: NewTitles) -> Column:
        passes = (
            F.col(predicate_cols[list_type])
            if list_type in predicate_cols
            else F.lit(True)
        )
        return passes & F.col("held") if list_type.scoped else passes

    return df.withColumn(
        "record", F.when(per_type(types, is_qualified), F.col("record"))
    )


def dated_titles(pooled: PooledTitles, types: Sequence[NewTitles]) -> DataFrame:
    """Return each pool's distinct titles that have a non-null ``list_date``."""
    titles = latest_copy_days(
        nullify_unqualified_titles(pooled, types), *RANKING_KEYS, "record"
    )
    if holding_dated_types := [
        list_type for list_type in types if not list_type.dated_by_pool
    ]:
        titles = pooled.with_holding_day(titles, holding_dated_types)
    list_date = per_type(
        types, lambda t: F.col("day" if t.dated_by_pool else "holding_day")
    )
    dated = titles.select(*RANKING_KEYS, "record", list_date.alias("list_date"))
    return dated.filter(F.col("list_date").isNotNull())


def rank_pools(
    catalog: Catalog, types: Sequence[NewTitles], pools: DataFrame
) -> DataFrame:
    """Rank the titles in each pool of copies, newest first."""
    titles = dated_titles(PooledTitles.resolve(catalog, pools), types)
    ranked = first_k(
        titles, RANKING_KEYS, highest_first("list_date"), max_list_length(types)
    )
    return finalize_rankings(ranked, types)


def rank_new_titles(catalog: Catalog, types: Sequence[NewTitles]) -> DataFrame:
    """Return ``rank``, ``record`` and ``list_date`` of the new titles for every type and scope."""
    candidates = pool_candidates(catalog, types, catalog["item_copy"])
    return rank_pools(catalog, types, newest_copies(candidates, types))
