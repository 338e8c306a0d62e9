"""Base class and shared helpers for streaming jobs.

No job uses a watermark, because loans reach the database weeks late and must still be counted.
State therefore grows with the data, so every job uses the RocksDB state store regardless of the
session default. Each job commits its output together with the micro-batch ID, so writes are
idempotent when Spark replays a batch after a restart.
"""

import time
from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelflists.catalog import Catalog
from shelflists.session import session_settings
from shelflists.sources.scratch import materialize, scratch_scope
from shelflists.sources.versioned import Batch, VersionedTable

_ROCKSDB_CONF_PREFIX = "spark.sql.streaming.stateStore.rocksdb"
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # An executor's state stores share one cache, capped by maxMemoryUsageMB (default 500).
    f"{_ROCKSDB_CONF_PREFIX}.boundedMemoryUsage": "true",
    f"{_ROCKSDB_CONF_PREFIX}.changelogCheckpointing.enabled": "true",
    f"{_ROCKSDB_CONF_PREFIX}.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A resumable streaming job that stores its checkpoint, state and output under ``folder``.

    ``tables`` names the streaming inputs. All other tables are read from the catalog.
    """

    tables: ClassVar[tuple[str, ...]] = ("circulation",)
    follows_clock = False

    def __init__(self, catalog: Catalog, folder: str) -> None:
        self.catalog = catalog
        self.folder = folder.rstrip("/")

    def _table(
        self, name: str, schema: str, part: Column | None = None
    ) -> VersionedTable:
        return VersionedTable(self.catalog.spark, f"{self.folder}/{name}", schema, part)

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the writer that processes the job's input streams."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the currently stored output."""

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query with a trigger such as ``processingTime="5 minutes"``."""
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        # A query copies the session config on start, so the caller's can be restored immediately.
        with session_settings(self.catalog.spark, _ROCKSDB_STATE_STORE_CONF):
            return writer.trigger(**trigger).start()

    def tick(self) -> None:
        """Refresh the output as of the current clock time. Only clock-driven jobs override this."""

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available input, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()
        if self.follows_clock:
            self.tick()

    def run_every(self, interval: str, *streams: DataFrame) -> None:
        """Run indefinitely at an interval such as "5 minutes".

        Spark only triggers a batch on new rows, so clock-driven jobs call ``catch_up`` in a loop.
        """
        if not self.follows_clock:
            self.start(*streams, processingTime=interval).awaitTermination()
            return
        interval_end = F.timestamp_seconds(F.lit(0)) + F.lit(interval).cast("interval")
        seconds = (
            self.catalog.spark.range(1).select(interval_end.cast("double")).first()[0]
        )
        while True:
            self.catch_up(*streams)
            time.sleep(seconds)


def foreach_batch(
    stream: DataFrame, handler: Callable[[DataFrame, Batch], None]
) -> DataStreamWriter:
    """Call ``handler`` on each micro-batch's new or updated rows, then clean up scratch tables."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handler(batch_df, Batch("stream", batch_id))

    return stream.writeStream.outputMode("update").foreachBatch(process_batch)


def merge_into(
    table: VersionedTable, updates: DataFrame, combine: Callable[[DataFrame], DataFrame]
) -> DataStreamWriter:
    """Merge each micro-batch of updates from a stateful stream into ``table``."""

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Reading the batch updates Spark's state, so materialize it exactly once, even on replay.
        table.merge(materialize(batch_df, "updates"), combine, batch)

    return foreach_batch(updates, merge_batch)
