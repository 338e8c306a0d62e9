"""Streaming jobs that update managed lists from loans or copies, reusing the batch job plans."""

from abc import abstractmethod
from collections.abc import Callable, Collection, Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelflists.catalog import Catalog
from shelflists.functions.times import timestamp_ntz_lit
from shelflists.jobs.store import RANKED_ITEMS_SCHEMA
from shelflists.operators.joins import lookup
from shelflists.operators.replacing import STORED_TITLE
from shelflists.plans import new_titles, recent_returns, top_loans
from shelflists.plans.builtin import BRANCH_TYPES, LOAN_TYPES
from shelflists.plans.list_types import (
    ListType,
    NewTitles,
    RecentReturns,
    TopLoans,
    filter_by_family,
)
from shelflists.plans.lists import ListContents
from shelflists.plans.scoping import per_type
from shelflists.session import run_in_parallel
from shelflists.sources.scratch import materialize_with_metrics, scratch_scope
from shelflists.sources.versioned import Batch
from shelflists.streaming.job import StreamJob, foreach_batch
from shelflists.streaming.rankings import Clock, LoanWindow, RankingState, Shards

SHARDS_PER_FAMILY = 8

# Shard for static rows that are not affected by any ranking.
_FIXED_WINDOW = "fixed"

_TOP_LOAN_TYPES = tuple(filter_by_family(LOAN_TYPES, TopLoans))


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


class _ShardedLists(StreamJob):
    """Base class for jobs that partition both their lists and their state by ranking shard.

    Each batch re-ranks only the shards whose state it updates, and rewrites only those whose
    titles changed. A checksum of each shard's titles is committed together with its lists.
    """

    def __init__(
        self,
        catalog: Catalog,
        folder: str,
        types: Sequence[ListType],
        shards: int,
        name: str,
        schema: str,
    ) -> None:
        super().__init__(catalog, folder)
        self._types, self._n_shards = types, shards
        self.lists = self._table(name, f"{schema}, shard string", part=F.col("shard"))
        self._states: list[RankingState | LoanWindow] = []

    @abstractmethod
    def _stored_rows(self, contents: ListContents, shard_filter: Column) -> DataFrame:
        """Return the rows to write for the shards matching ``shard_filter``."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return foreach_batch(
            stream, lambda df, batch: self._publish(lambda s: s.absorb(df, batch))
        )

    def _add_state(
        self, types: Sequence[ListType], name: str, schema: str, **transforms
    ) -> None:
        shards = Shards.of(types, self._n_shards)
        table = self._table(name, schema, part=shards.column)
        self._states.append(RankingState(types, shards, table, **transforms))

    def _with_shard(self, lists: DataFrame) -> DataFrame:
        shard = per_type(self._types, lambda t: Shards.of([t], self._n_shards).column)
        return lists.withColumn("shard", shard)

    def _publish(
        self, update_fn: Callable[[RankingState | LoanWindow], Collection[str]]
    ) -> None:
        # Checksums are absent on the first run and after another job overwrites the whole table.
        old_checksums = self.lists.manifest().notes

        def rerank(state: RankingState | LoanWindow) -> tuple[DataFrame, dict] | None:
            shards = update_fn(state)
            if old_checksums and not shards:
                return None
            shards = shards if old_checksums else state.shards.names
            titles = state.titles(shards).drop("loans")
            row_hash = F.xxhash64(*titles.columns)
            checksums = {
                name: F.bit_xor(F.when(state.shards.column == name, row_hash))
                for name in shards
            }
            return materialize_with_metrics(titles, "titles", **checksums)

        ranked = list(
            filter(None, run_in_parallel(self.catalog.spark, rerank, self._states))
        )
        checksums = {
            name: checksum
            for _, metrics in ranked
            for name, checksum in metrics.items()
        }
        if changed_shards := [
            name for name, _ in checksums.items() - old_checksums.items()
        ]:
            contents = ListContents(
                self.catalog, self._types, _union_by_name([df for df, _ in ranked])
            )
            shard_filter = (
                F.col("shard").isin(changed_shards) if old_checksums else F.lit(True)
            )
            rows = self._stored_rows(contents, shard_filter)
            self.lists.replace(
                rows, changed_shards if old_checksums else None, notes=checksums
            )


class LoanLists(_ShardedLists):
    """Updates the stored recently-returned and most-borrowed lists as loans arrive.

    The state holds each ranking's candidate pool of returns, and its loan counts for a fixed
    ``as_of``. If ``as_of`` is a clock, the windows slide with it and the state holds the loans
    within them. A list whose ranking becomes empty falls back to its original titles.
    """

    def __init__(
        self,
        catalog: Catalog,
        folder: str,
        as_of: datetime | Clock,
        types: Sequence[RecentReturns | TopLoans] = LOAN_TYPES,
        shards: int = SHARDS_PER_FAMILY,
    ) -> None:
        super().__init__(
            catalog, folder, types, shards, "bucket_item", RANKED_ITEMS_SCHEMA
        )
        self.follows_clock = callable(as_of)
        if recent_return_types := filter_by_family(types, RecentReturns):
            self._add_state(
                recent_return_types,
                "pools",
                recent_returns.POOL_SCHEMA,
                changes=partial(
                    recent_returns.pool_candidates, catalog, recent_return_types
                ),
                combine=partial(
                    recent_returns.latest_returns, types=recent_return_types
                ),
                rank=partial(recent_returns.rank_pools, recent_return_types),
            )
        top_loan_types = filter_by_family(types, TopLoans)
        if top_loan_types and self.follows_clock:
            window = LoanWindow(
                catalog, f"{self.folder}/window", top_loan_types, as_of, shards
            )
            self._states.append(window)
        elif top_loan_types:
            self._add_state(
                top_loan_types,
                "counts",
                top_loans.COUNT_SCHEMA,
                changes=partial(
                    top_loans.count_loans, catalog, top_loan_types, as_of=as_of
                ),
                combine=top_loans.sum_counts,
                rank=partial(top_loans.rank_counts, top_loan_types),
            )

    def tick(self) -> None:
        with scratch_scope(self.catalog.spark):
            self._publish(
                lambda state: (
                    state.shards.names if isinstance(state, LoanWindow) else []
                )
            )

    def result(self) -> DataFrame:
        version = self.lists.manifest().version
        items = self.lists.read() if version else self.catalog["bucket_item"]
        return items.select("bucket", STORED_TITLE)

    def _stored_rows(self, contents: ListContents, shard_filter: Column) -> DataFrame:
        lists = self._with_shard(contents.outcomes()).select(
            "bucket", "n_items", "shard"
        )
        is_small = self.catalog.is_small("record_bucket")
        original = lookup(
            self.catalog["bucket_item"], lists, "bucket", "left", small=is_small
        )
        original = original.fillna({"n_items": 0, "shard": _FIXED_WINDOW}).filter(
            "n_items = 0"
        )
        new_items = self._with_shard(contents.items()).withColumnRenamed(
            "record", STORED_TITLE
        )
        return _union_by_name([original, new_items]).filter(shard_filter)


class NewTitleLists(_ShardedLists):
    """Updates new-title lists as copies are catalogued, keeping only candidate pools as state."""

    tables = ("item_copy",)

    def __init__(
        self,
        catalog: Catalog,
        folder: str,
        types: Sequence[NewTitles] = BRANCH_TYPES,
        shards: int = SHARDS_PER_FAMILY,
    ) -> None:
        if not all(list_type.dated_by_pool for list_type in types):
            raise ValueError(
                "only types that are dated by their pool can follow a stream"
            )
        schema = "bucket long, rank long, record long, list_date date"
        super().__init__(catalog, folder, types, shards, "lists", schema)
        self._add_state(
            types,
            "pools",
            new_titles.POOL_SCHEMA,
            changes=partial(new_titles.pool_candidates, catalog, types),
            combine=partial(new_titles.newest_copies, types=types),
            rank=partial(new_titles.rank_pools, catalog, types),
        )

    def result(self) -> DataFrame:
        return self.lists.read().drop("shard")

    def _stored_rows(self, contents: ListContents, shard_filter: Column) -> DataFrame:
        return self._with_shard(contents.items()).filter(shard_filter)


class MovingTopLoans(StreamJob):
    """Snapshots the most-borrowed lists whenever the clock advances, retaining earlier snapshots.

    The clock must be monotonic, because loans that have expired from every window are evicted.
    """

    follows_clock = True

    def __init__(
        self,
        catalog: Catalog,
        folder: str,
        clock: Clock = datetime.now,
        types: Sequence[TopLoans] = _TOP_LOAN_TYPES,
    ) -> None:
        super().__init__(catalog, folder)
        self.window = LoanWindow(catalog, f"{self.folder}/window", types, clock)
        schema = "as_of timestamp_ntz, bucket long, rank long, record long, loans long, edition long"
        self._lists = self._table("lists", schema, part=F.col("edition"))

    def writer(self, loans: DataFrame) -> DataStreamWriter:
        return foreach_batch(loans, self.window.absorb)

    def result(self) -> DataFrame:
        return self._lists.read().drop("edition")

    def tick(self) -> None:
        as_of = self.window.clock()
        batch = Batch("clock", (as_of - datetime.min) // timedelta(microseconds=1))
        if self._lists.manifest().has(batch):
            return
        with scratch_scope(self.catalog.spark):
            titles = self.window.titles_at(as_of)
            items = ListContents(self.catalog, self.window.types, titles).items()
            snapshot_columns = {
                "as_of": timestamp_ntz_lit(as_of),
                "edition": F.lit(batch.number),
            }
            self._lists.replace(
                items.withColumns(snapshot_columns), [str(batch.number)], batch
            )
