"""A versioned Parquet table with atomic commits.

Each commit writes rows to a new directory, then publishes a small numbered manifest listing the
table's data directories. A failed write leaves only unreferenced files. Nothing is overwritten
or deleted, so readers always see a consistent snapshot.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelflists.sources import files

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"


class ConcurrentWriteError(RuntimeError):
    """Raised when a commit is rejected because its base version is no longer the latest."""


class Batch(NamedTuple):
    """An idempotency key for a write. Batch numbers increase monotonically per source."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version: each partition's directory and each source's last batch.

    ``notes`` holds writer-supplied metadata about the contents, retained until a full rewrite.
    """

    version: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def has(self, batch: Batch) -> bool:
        """Return whether the batch has been applied as of this version."""
        return self.applied.get(batch.source, -1) >= batch.number


def fingerprint(*columns: str) -> Column:
    """Return an aggregate expression for an order-independent checksum of a multiset of rows."""
    row_hash = F.xxhash64(*columns, *(F.isnull(column) for column in columns))
    return F.concat_ws("/", F.count("*"), F.sum(row_hash.cast("decimal(20)")))


class VersionedTable:
    """A versioned table stored under ``path``.

    ``part`` is an optional expression giving each row a short partition value, such as its month,
    so updates rewrite only the affected partitions. Reads return the ``initial`` rows, if given,
    until the first commit, which must then write the whole table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        part: Column | None = None,
        initial: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._part = part
        self._initial = initial

    def manifest(self, version: int | None = None) -> Manifest:
        """Return a version's manifest, by default the latest. Version 0 precedes any write."""
        version = self._latest_version() if version is None else version
        if version == 0:
            return Manifest()
        return Manifest(
            **json.loads(files.read_text(self.spark, self._manifest_path(version)))
        )

    def read(
        self, parts: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the whole table or the given partitions, optionally at an earlier version."""
        return self._rows(self.manifest(version), parts)

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        parts: Collection[str] | None = None,
        batch: Batch | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Apply ``transform`` to the whole table or the given partitions and commit the result.

        Does nothing if the batch has already been applied.
        """
        base = self.manifest()
        if batch and base.has(batch):
            return
        part_paths = self._write(
            transform(self._rows(base, parts)).select(*self.schema.names)
        )
        if parts is not None:
            if unexpected := part_paths.keys() - set(parts):
                raise ValueError(
                    f"rows belong to parts that aren't replaced: {sorted(unexpected)}"
                )
            part_paths |= {
                part: path for part, path in base.parts.items() if part not in parts
            }
        applied = base.applied | ({batch.source: batch.number} if batch else {})
        merged_notes = ({} if parts is None else base.notes) | dict(notes or {})
        self._publish(Manifest(base.version + 1, part_paths, applied, merged_notes))

    def replace(
        self,
        df: DataFrame,
        parts: Collection[str] | None = None,
        batch: Batch | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Replace the contents of the whole table or the given partitions with ``df``."""
        self.update(lambda _: df, parts, batch, notes)

    def touched_parts(self) -> Column:
        """Return an aggregate expression that collects the distinct partition values."""
        return F.collect_set(self._part.cast("string"))

    def parts_of(self, df: DataFrame) -> list[str] | None:
        """Return the partition values in ``df``, or ``None`` if the table is unpartitioned."""
        if self._part is None:
            return None
        return df.agg(self.touched_parts()).first()[0]

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: Batch,
        parts: Collection[str] | None = None,
    ) -> None:
        """Merge a batch of rows into the table, unless it has already been applied.

        ``combine`` receives the union of the affected partitions and ``changes``, and returns the
        new contents of those partitions. Passing ``parts`` avoids an extra scan of ``changes``.
        """
        if self.manifest().has(batch):
            return
        self.update(
            lambda existing_df: combine(
                existing_df.unionByName(changes, allowMissingColumns=True)
            ),
            self.parts_of(changes) if parts is None else parts,
            batch,
        )

    def unused_folders(self) -> list[str]:
        """List data directories not referenced by the current version, for retention cleanup."""
        referenced = {folder.split("/")[0] for folder in self.manifest().parts.values()}
        names = files.list_folder(self.spark, f"{self.path}/data")
        return [f"{self.path}/data/{name}" for name in names if name not in referenced]

    def _rows(self, manifest: Manifest, parts: Collection[str] | None) -> DataFrame:
        if manifest.version == 0 and self._initial is not None:
            return self._initial
        folders = [
            f"{self.path}/data/{folder}"
            for part, folder in manifest.parts.items()
            if parts is None or part in parts
        ]
        if not folders:
            nulls = (
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in self.schema
            )
            return self.spark.range(0).select(*nulls).limit(0)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _publish(self, manifest: Manifest) -> None:
        path = self._manifest_path(manifest.version)
        try:
            files.write_text_atomically(self.spark, path, json.dumps(asdict(manifest)))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"another job changed {self.path} meanwhile"
            ) from error

    def _write(self, df: DataFrame) -> dict[str, str]:
        write_id = uuid.uuid4().hex
        folder = f"{self.path}/data/{write_id}"
        if self._part is None:
            df.write.parquet(folder)
            return {_DEFAULT_PARTITION: write_id}
        df.withColumn(_PARTITION_COLUMN, self._part).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(folder)
        return {
            entry.removeprefix(f"{_PARTITION_COLUMN}="): f"{write_id}/{entry}"
            for entry in files.list_folder(self.spark, folder)
            if entry.startswith(f"{_PARTITION_COLUMN}=")
        }

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"

    def _latest_version(self) -> int:
        # Versions are contiguous, so an exponential search finds the latest without listing
        # the thousands of manifests that a streaming job creates.
        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)
