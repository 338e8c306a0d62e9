"""Compute the new contents of each managed list from its list type."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflists.catalog import Catalog
from shelflists.operators.joins import fits_broadcast, lookup, shuffle_partition_count
from shelflists.operators.replacing import append_items, clear_lists
from shelflists.plans.list_types import (
    ListType,
    NewTitles,
    RecentReturns,
    TopLoans,
    filter_by_family,
)
from shelflists.plans.new_titles import rank_new_titles
from shelflists.plans.recent_returns import rank_recent_returns
from shelflists.plans.routing import assign_rankings
from shelflists.plans.scoping import RANKING_KEYS, max_scope_count
from shelflists.plans.top_loans import rank_top_loans
from shelflists.session import run_in_parallel
from shelflists.sources.scratch import materialize


def rank_titles(
    catalog: Catalog, types: Sequence[ListType], as_of: datetime | None
) -> DataFrame:
    """Return ``list_type``, ``scope_id``, ``rank`` and ``record`` for every type and scope.

    New-title rankings also include ``list_date``. Top-loan rankings also include ``loans`` and
    are the only ones that require ``as_of``.
    """
    if len({list_type.name for list_type in types}) != len(types) or not types:
        raise ValueError("give at least one list type, and each name only once")
    plans_by_family = {
        NewTitles: rank_new_titles,
        RecentReturns: rank_recent_returns,
        TopLoans: partial(rank_top_loans, as_of=as_of),
    }
    rank_fns = [
        partial(plan, catalog, family_types)
        for family_cls, plan in plans_by_family.items()
        if (family_types := filter_by_family(types, family_cls))
    ]
    return rank_families_in_parallel(catalog.spark, rank_fns)


def rank_families_in_parallel(
    spark: SparkSession, rank_fns: Sequence[Callable[[], DataFrame]]
) -> DataFrame:
    """Union the families' rankings, computing them concurrently since each takes many steps."""
    if len(rank_fns) == 1:
        return rank_fns[0]()
    rankings = run_in_parallel(
        spark, lambda rank_fn: materialize(rank_fn(), "titles"), rank_fns
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rankings)


@dataclass(frozen=True)
class ListContents:
    """Ranked ``titles`` and their assignment to managed lists."""

    catalog: Catalog
    types: Sequence[ListType]
    titles: DataFrame

    @classmethod
    def compute(
        cls, catalog: Catalog, types: Sequence[ListType], as_of: datetime | None
    ) -> "ListContents":
        """Rank and materialize the titles so that the other methods don't recompute them."""
        return cls(
            catalog, types, materialize(rank_titles(catalog, types, as_of), "titles")
        )

    @cached_property
    def _routes(self) -> DataFrame:
        return assign_rankings(self.catalog, self.types)

    @cached_property
    def _small(self) -> bool:
        max_rows = sum(max_scope_count(self.catalog, t) * t.places for t in self.types)
        return fits_broadcast(self.titles, max_rows)

    def _hand_out(self, lists: DataFrame) -> DataFrame:
        # The join fans each list out to many rows, so repartition even small inputs for parallelism.
        repartitioned = lists.repartition(
            shuffle_partition_count(self.catalog.spark), "bucket"
        )
        return lookup(repartitioned, self.titles, RANKING_KEYS, small=self._small)

    def items(self) -> DataFrame:
        """Return one row per ``bucket`` and ranked title."""
        return self._hand_out(self._routes)

    def outcomes(self) -> DataFrame:
        """Return each managed ``bucket`` with its ranking keys, ``status`` and ``n_items``."""
        item_counts = self.titles.groupBy(*RANKING_KEYS).agg(
            F.count("*").alias("n_items")
        )
        status = (
            F.when(F.col("scope_id").isNull(), "no_scope")
            .when(F.col("n_items").isNull(), "kept_empty")
            .otherwise("refreshed")
        )
        lists = lookup(
            self._routes, item_counts, RANKING_KEYS, "left", small=self._small
        )
        return lists.withColumn("status", status).fillna(0, ["n_items"])

    @cached_property
    def refreshed(self) -> DataFrame:
        """Materialized outcomes of the lists with at least one ranked title."""
        return materialize(self.outcomes().filter(F.col("n_items") > 0), "refreshed")

    def by_ranking(self) -> tuple[DataFrame, DataFrame]:
        """Return the refreshed lists and their titles, with a numeric ``ranking`` join key."""
        ranking_ids = self.refreshed.groupBy(*RANKING_KEYS).agg(
            F.min("bucket").alias("ranking")
        )
        add_ranking_id = partial(
            lookup, table=ranking_ids, on=RANKING_KEYS, small=self._small
        )
        return add_ranking_id(self.refreshed), add_ranking_id(self.titles)

    def applied_to(
        self, stored_items: DataFrame, lists: DataFrame | None = None
    ) -> DataFrame:
        """Return the updated ``bucket_item`` table. Lists without new titles are unchanged.

        Pass ``lists`` to update only a subset of the refreshed lists.
        """
        lists = self.refreshed if lists is None else lists
        retained = clear_lists(
            stored_items, lists, small=self.catalog.is_small("record_bucket")
        )
        return append_items(retained, self._hand_out(lists))
