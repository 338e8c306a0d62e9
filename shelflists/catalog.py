"""Catalogs that provide the source tables for a run."""

from collections.abc import Mapping
from contextvars import Context
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from shelflists.operators.joins import broadcast_threshold
from shelflists.operators.tree import OrgTree
from shelflists.sources import files
from shelflists.sources.schemas import SCHEMAS, check_schema


class Catalog:
    """Source tables by name, projected to their declared columns. Unused tables may be omitted."""

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
        for name, table in tables.items():
            check_schema(name, table.schema)
        self.spark = spark
        self._tables = {
            name: table.select(*SCHEMAS[name].names) for name, table in tables.items()
        }
        self._tree: OrgTree | None = None
        self._tree_lock = Lock()

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name]

    def is_small(self, name: str) -> bool:
        """Return whether the table is small enough to broadcast, or False if its size is unknown."""
        return False

    def verify(self, name: str) -> None:
        """Validate the table's schema, raising if a column is missing or has the wrong type."""
        check_schema(name, self[name].schema)

    def with_tables(
        self, tables: Mapping[str, DataFrame], *, no_larger: bool = False
    ) -> "Catalog":
        """Return a catalog with ``tables`` overridden. ``no_larger`` reuses the base size checks."""
        return _OverlayCatalog(self, tables, no_larger)

    @property
    def tree(self) -> OrgTree:
        """The organisation tree, expanded lazily and cached."""
        with self._tree_lock:
            if self._tree is None:
                # Use an empty context because the tree must outlive any active scratch scope.
                self._tree = Context().run(OrgTree.expand, self["org_unit"])
            return self._tree


class _OverlayCatalog(Catalog):
    def __init__(
        self, base: Catalog, tables: Mapping[str, DataFrame], no_larger: bool
    ) -> None:
        super().__init__(base.spark, tables)
        self._base, self._no_larger = base, no_larger

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name] if name in self._tables else self._base[name]

    def is_small(self, name: str) -> bool:
        return (self._no_larger or name not in self._tables) and self._base.is_small(
            name
        )

    @property
    def tree(self) -> OrgTree:
        return super().tree if "org_unit" in self._tables else self._base.tree


class ParquetCatalog(Catalog):
    """A catalog backed by a directory with one ``<table>.parquet`` file or directory per table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, {})
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the table's storage path."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self.spark.read.schema(SCHEMAS[name]).parquet(
                self.path(name)
            )
        return self._tables[name]

    def is_small(self, name: str) -> bool:
        """Return whether the table's size on disk is within the session's broadcast threshold."""
        return files.is_within_size(
            self.spark, self.path(name), broadcast_threshold(self.spark)
        )

    def verify(self, name: str) -> None:
        """Validate the stored schema against the declared schema.

        Spark reads a missing Parquet column as nulls, so jobs validate before publishing.
        """
        check_schema(name, self.spark.read.parquet(self.path(name)).schema)
