"""Parquet streaming sources, and helpers for replaying stored tables through them."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflists.incremental.deliveries import UNDATED, split_by_month
from shelflists.sources import files
from shelflists.sources.schemas import SCHEMAS
from shelflists.sources.scratch import scratch_scope
from shelflists.streaming.job import StreamJob
from shelflists.streaming.rankings import Clock


@dataclass(frozen=True)
class ParquetStreamSource:
    """A landing directory for Parquet files containing new rows of one source table."""

    spark: SparkSession
    table: str
    folder: str
    batch_bytes: int = 64 * 2**30

    def stream(self) -> DataFrame:
        """Stream the files with the declared schema, reading up to ``batch_bytes`` per trigger."""
        reader = self.spark.readStream.schema(SCHEMAS[self.table])
        reader = reader.option("maxBytesPerTrigger", self.batch_bytes)
        return reader.parquet(self.folder, recursiveFileLookup=True)

    def deliver(self, df: DataFrame, name: str | None = None) -> None:
        """Atomically write ``df`` to a subdirectory, skipping the write if it already exists."""
        path = f"{self.folder}/{name or uuid.uuid4().hex}"
        if not files.exists(self.spark, path):
            with files.publish_folder(self.spark, path) as staging_path:
                df.write.parquet(staging_path)


def get_stream_sources(job: StreamJob, folder: str) -> list[ParquetStreamSource]:
    """Return one source per input table of the job, located at ``<folder>/<table>``."""
    return [
        ParquetStreamSource(job.catalog.spark, table, f"{folder}/{table}")
        for table in job.tables
    ]


def replay_in_batches(job: StreamJob, batches: int = 3) -> DataFrame:
    """Replay all stored rows of a job's input tables in batches and return its result.

    The job stops after every batch and resumes from its checkpoint for the next. The landing
    directories are inside the job's folder, so an interrupted replay can be safely rerun.
    """
    sources = get_stream_sources(job, f"{job.folder}/inbox")
    for batch_index in range(batches):
        for source in sources:
            df = job.catalog[source.table]
            in_batch = F.pmod(F.xxhash64(*df.columns), batches) == batch_index
            source.deliver(df.filter(in_batch), f"{batch_index + 1}-of-{batches}")
        job.catch_up(*(source.stream() for source in sources))
    return job.result()


def replay_by_month(job_factory: Callable[[Clock], StreamJob]) -> DataFrame:
    """Replay the stored loans one ``create_time`` month at a time and return the job's result.

    ``job_factory`` builds the job from a simulated clock, which is set to the end of the month
    being replayed. Rows with a null ``create_time`` are processed with the first month.
    """
    now = datetime.min
    job = job_factory(lambda: now)
    [source] = get_stream_sources(job, f"{job.folder}/inbox")
    with scratch_scope(job.catalog.spark):
        monthly_batches = split_by_month(job.catalog[source.table], "create_time")
        if UNDATED in monthly_batches:
            source.deliver(monthly_batches.pop(UNDATED), UNDATED)
        for year_month, df in monthly_batches.items():
            year, month = divmod(int(year_month), 100)
            now = datetime(year + month // 12, month % 12 + 1, 1)
            source.deliver(df, year_month)
            job.catch_up(source.stream())
    return job.result()
