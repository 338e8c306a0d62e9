"""Built-in incremental queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from shelflists.catalog import ParquetCatalog
from shelflists.incremental.archive import LoanArchive
from shelflists.incremental.daily_loans import DailyTitleLoans
from shelflists.sources.scratch import output_path


def merge_daily_title_loans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill daily loan counts per title from monthly batches and return the stored table."""
    catalog = ParquetCatalog(spark, data_dir)
    daily_loans = DailyTitleLoans(
        catalog, output or output_path(spark, "daily-title-loans")
    )
    daily_loans.backfill(catalog["circulation"])
    return daily_loans.read()


def archive_loans_by_month(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the month-partitioned loan archive in batches and return its contents."""
    archive = LoanArchive(spark, output or output_path(spark, "loan-archive"))
    archive.backfill(ParquetCatalog(spark, data_dir)["circulation"])
    return archive.read()
