"""Versioned storage for the contents of all lists."""

from collections.abc import Callable, Iterable
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflists.operators.replacing import STORED_TITLE
from shelflists.sources import files
from shelflists.sources.versioned import Batch, VersionedTable

RANKED_ITEMS_SCHEMA = f"bucket long, {STORED_TITLE} long, rank long"


class ListStore:
    """The ``bucket_item`` table under ``path``. Reads return ``initial`` until the first write.

    ``rank`` is set for rows written by a refresh and is null for all other rows.
    With multiple ``shards``, lists are hash-partitioned and a refresh commits each shard
    separately, so a restart reprocesses only the interrupted shard.
    """

    def __init__(self, path: str, initial: DataFrame, shards: int = 1) -> None:
        if shards < 1:
            raise ValueError("a store needs at least one shard")
        self.path = path.rstrip("/")
        self.shards = [f"{number}-of-{shards}" for number in range(1, shards + 1)]
        self._shard = F.lit(self.shards)[F.pmod(F.xxhash64("bucket"), shards)]
        self.table = VersionedTable(
            initial.sparkSession,
            f"{self.path}/bucket_item",
            RANKED_ITEMS_SCHEMA,
            part=self._shard if shards > 1 else None,
            initial=initial.withColumn("rank", F.lit(None).cast("long")),
        )

    def read(self) -> DataFrame:
        """Return the current rows of all lists with the ``bucket_item`` schema."""
        return self.table.read().drop("rank")

    def ranked(self) -> DataFrame:
        """Return the current rows of all lists, including ``rank``."""
        return self.table.read()

    def register_types(self, list_types: Iterable[str]) -> set[str]:
        """Register list types as refreshed in this store and return all registered types."""
        spark = self.table.spark
        marker_dir = f"{self.path}/list-types"
        markers = (
            filename.partition("-") for filename in files.list_folder(spark, marker_dir)
        )
        registered_types = {
            unquote(name) for prefix, _, name in markers if prefix == "type"
        }
        for name in (new_types := set(list_types) - registered_types):
            files.write_text_atomically(
                spark, f"{marker_dir}/type-{quote(name, safe='')}", name
            )
        return registered_types | new_types

    def in_shard(self, shard: str) -> Column:
        """Return a predicate matching rows whose ``bucket`` belongs to the shard."""
        return self._shard == shard if len(self.shards) > 1 else F.lit(True)

    def update(
        self, transform: Callable[[DataFrame], DataFrame], batch: Batch | None = None
    ) -> None:
        """Apply ``transform`` to the current rows of all lists and commit the result."""
        self.table.update(transform, batch=batch)

    def update_shard(
        self, shard: str, transform: Callable[[DataFrame], DataFrame], batch: Batch
    ) -> None:
        """Apply ``transform`` to one shard and commit it, unless the batch was already applied."""
        if len(self.shards) == 1:
            self.update(transform, batch)
            return
        manifest = self.table.manifest()
        if not manifest.version or manifest.parts.keys() - set(self.shards):
            # The table is new or has a different shard layout, so rewrite it in these shards first.
            self.update(lambda df: df)
        self.table.update(transform, [shard], batch)
