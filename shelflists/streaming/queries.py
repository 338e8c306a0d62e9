"""Entry points that replay a directory of Parquet tables through the streaming jobs.

Each function stores its state under ``output`` (by default, a new subdirectory of the session's
checkpoint directory) and returns the job's final result. Calling it again with the same ``output``
resumes the job.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflists.catalog import ParquetCatalog
from shelflists.defaults import AS_OF
from shelflists.sources.scratch import output_path
from shelflists.streaming.inbox import replay_in_batches, replay_by_month
from shelflists.streaming.lists import LoanLists, MovingTopLoans, NewTitleLists
from shelflists.streaming.loans import LatestReturns, LoanIngestionMetrics, WeeklyCharts
from shelflists.streaming.notices import NoticeOutputs


def stream_refresh_lists(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Incrementally update the stored recently-returned and most-borrowed lists as loans arrive."""
    catalog = ParquetCatalog(spark, data_dir)
    return replay_in_batches(
        LoanLists(catalog, output or output_path(spark, "loan-lists"), as_of)
    )


def stream_new_titles_branch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each branch's new-titles list as newly catalogued copies arrive."""
    catalog = ParquetCatalog(spark, data_dir)
    return replay_in_batches(
        NewTitleLists(catalog, output or output_path(spark, "new-title-lists"))
    )


def stream_latest_returns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a live feed of the 200 latest returns for each org unit."""
    catalog = ParquetCatalog(spark, data_dir)
    return replay_in_batches(
        LatestReturns(catalog, output or output_path(spark, "latest-returns"))
    )


def stream_top_loans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank each library's most borrowed titles weekly over a 14-day sliding window."""
    catalog = ParquetCatalog(spark, data_dir)
    return replay_in_batches(
        WeeklyCharts(catalog, output or output_path(spark, "weekly-charts"))
    )


def stream_loan_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count each library's daily loan rows, duplicates and rows too late for the next refresh."""
    catalog = ParquetCatalog(spark, data_dir)
    return replay_in_batches(
        LoanIngestionMetrics(catalog, output or output_path(spark, "loan-intake"))
    )


def stream_notice_outputs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join notice events to their outputs and emit each notice once per template and day."""
    catalog = ParquetCatalog(spark, data_dir)
    return replay_in_batches(
        NoticeOutputs(catalog, output or output_path(spark, "notice-outputs"))
    )


def stream_moving_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return a snapshot of the sliding-window most-borrowed lists after each month's loans."""
    catalog = ParquetCatalog(spark, data_dir)
    output_dir = output or output_path(spark, "moving-lists")
    snapshots = replay_by_month(partial(MovingTopLoans, catalog, output_dir))
    return snapshots.withColumn("as_of", F.to_date("as_of"))
