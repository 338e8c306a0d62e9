"""Streaming state for title rankings, partitioned so a batch rewrites only the parts it affects."""

from collections.abc import Callable, Collection, Sequence
from contextvars import Context
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflists.catalog import Catalog
from shelflists.functions.times import started_within
from shelflists.operators.ranking import prefilter_top_k
from shelflists.plans import top_loans
from shelflists.plans.list_types import ListType, TopLoans
from shelflists.plans.scoping import RANKING_KEYS, max_scope_count, max_list_length
from shelflists.sources.scratch import materialize, materialize_with_metrics
from shelflists.sources.versioned import Batch, VersionedTable

Clock = Callable[[], datetime]

_EPOCH = datetime(1970, 1, 1)

# Batches write to a week's partitions round-robin, so each rewrites only part of the week's loans.
_SPLITS_PER_WEEK = 4


@dataclass(frozen=True)
class Shards:
    """Hash sharding of one family's rankings. Must stay fixed for the life of a stream's state."""

    family: str
    count: int

    @classmethod
    def of(cls, types: Sequence[ListType], num_shards: int) -> "Shards":
        return cls(types[0].family, num_shards)

    @property
    def names(self) -> list[str]:
        return [f"{self.family}-{shard_id}" for shard_id in range(self.count)]

    @property
    def column(self) -> Column:
        """The shard name for each row, derived from a hash of its ranking key."""
        shard_id = F.pmod(F.xxhash64("list_type", "scope_id"), self.count)
        return F.concat_ws("-", F.lit(self.family), shard_id)


@dataclass(frozen=True)
class RankingState:
    """Candidate pools or counts per ranking, with functions to derive, merge and rank updates."""

    types: Sequence[ListType]
    shards: Shards
    table: VersionedTable
    changes: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]
    rank: Callable[[DataFrame], DataFrame]

    def absorb(self, batch_df: DataFrame, batch: Batch) -> Collection[str]:
        """Merge a batch into the state idempotently and return the affected shards."""
        changes, metrics = materialize_with_metrics(
            self.changes(batch_df), "changes", shards=self.table.touched_parts()
        )
        if metrics["shards"]:
            self.table.merge(changes, self.combine, batch, metrics["shards"])
        return metrics["shards"]

    def titles(self, shards: Collection[str]) -> DataFrame:
        """Return the ranked titles for the given shards."""
        return self.rank(self.table.read(shards))


class LoanWindow:
    """Stores the loans in a sliding window, partitioned by week so expired ones are cheap to drop."""

    def __init__(
        self,
        catalog: Catalog,
        path: str,
        types: Sequence[TopLoans],
        clock: Clock,
        shards: int = 1,
    ) -> None:
        self.types = types
        self.shards = Shards.of(types, shards)
        self.clock = clock
        self._catalog = catalog
        self._days = max(list_type.days for list_type in types)
        schema = "target_copy long, circ_lib long, xact_start timestamp_ntz"
        self.table = VersionedTable(catalog.spark, path, schema, part=self._piece(0))

    @staticmethod
    def _piece(batch_number: int) -> Column:
        week = F.floor(F.unix_date(F.to_date("xact_start")) / 7)
        return F.concat_ws("_", week, F.lit(batch_number % _SPLITS_PER_WEEK))

    @cached_property
    def _copies(self) -> DataFrame:
        copies = top_loans.counted_copies(self._catalog, self.types)
        # Materialize in an empty context because the copies must outlive any active scratch scope.
        return Context().run(
            materialize, copies.select("id", *top_loans.COPY_ATTRIBUTES), "copies"
        )

    def absorb(self, loans: DataFrame, batch: Batch) -> Collection[str]:
        """Merge a batch into the state idempotently.

        Returns no affected shards, because rankings only change when the clock is read.
        """
        loans_in_window = loans.filter(started_within(self._days, self.clock()))
        partition_expr = self._piece(batch.number)
        table = VersionedTable(
            self.table.spark, self.table.path, self.table.schema, partition_expr
        )
        table.merge(loans_in_window, lambda df: df, batch)
        return []

    def titles(self, shards: Collection[str]) -> DataFrame:
        """Return the ranked titles for the given shards at the current clock time."""
        return self.titles_at(self.clock()).filter(self.shards.column.isin(*shards))

    def titles_at(self, as_of: datetime) -> DataFrame:
        """Drop partitions older than the longest window, then rank the titles at ``as_of``."""
        first_week = (as_of - timedelta(days=self._days) - _EPOCH).days // 7
        partitions = self.table.manifest().parts
        if expired := [
            name for name in partitions if int(name.partition("_")[0]) < first_week
        ]:
            self.table.replace(self.table.read(parts=[]), expired)
        loans = self.table.read()
        counts = top_loans.count_loans(
            self._catalog, self.types, loans, as_of, self._copies
        )
        if not self._catalog.is_small("item_copy"):
            max_rankings = sum(
                max_scope_count(self._catalog, list_type) for list_type in self.types
            )
            counts = materialize(counts, "counts")
            counts = prefilter_top_k(
                counts, RANKING_KEYS, "loans", max_list_length(self.types), max_rankings
            )
        return top_loans.rank_counts(self.types, counts)
