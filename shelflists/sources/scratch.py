"""Intermediate tables in the cluster's shared checkpoint directory.

Results reused by several steps are materialized once as Parquet. Unlike cached data, they survive
executor loss and give Spark accurate size statistics for planning downstream steps.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelflists.sources.files import TemporaryFolder

_application_folders: dict[str, TemporaryFolder] = {}
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelflists-"))
    return sc.getCheckpointDir()


def _application_folder(spark: SparkSession) -> TemporaryFolder:
    parent = shared_folder(spark)
    if parent not in _application_folders:
        _application_folders[parent] = TemporaryFolder(spark, parent)
    return _application_folders[parent]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up when its scratch scope or the application ends."""
    folder = _scope_folder.get() or _application_folder(spark)
    return f"{folder.path}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit. Required for long-running jobs."""
    folder = TemporaryFolder(spark, shared_folder(spark))
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def output_path(spark: SparkSession, label: str) -> str:
    """Return a unique default path for a job's persistent output."""
    return f"{shared_folder(spark)}/shelflists-output/{label}-{uuid.uuid4().hex}"


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows as Parquet and read them back. The path must not already exist."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the rows to scratch storage to avoid recomputation and truncate their lineage."""
    return write_table(rows, scratch_path(rows.sparkSession, label))


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return materialize(rows.observe(observation, *metric_exprs), label), observation.get


def materialize_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize the rows and count them in the same pass."""
    materialized_df, metrics = materialize_with_metrics(
        rows, label, n_rows=F.count("*")
    )
    return materialized_df, metrics["n_rows"]
