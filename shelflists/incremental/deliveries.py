"""Split historical data into monthly batches (deliveries) and commit batches idempotently."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflists.functions.times import year_month
from shelflists.sources import files
from shelflists.sources.scratch import scratch_path
from shelflists.sources.versioned import VersionedTable, fingerprint

UNDATED = "undated"


def month_partition_key(time_col: str) -> Column:
    """Return the month as a string partition key such as 201606, or ``undated`` for null."""
    return F.coalesce(year_month(time_col).cast("string"), F.lit(UNDATED))


def split_by_month(df: DataFrame, time_col: str) -> dict[str, DataFrame]:
    """Split rows into DataFrames keyed by month, in chronological order with undated rows last.

    The input is scanned once and written partitioned by month, so each batch reads one partition.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "deliveries")
    df.withColumn("month", month_partition_key(time_col)).write.partitionBy(
        "month"
    ).parquet(path)
    partition_specs = (name.partition("=") for name in files.list_folder(spark, path))
    months = [month for column, _, month in partition_specs if column == "month"]
    months.sort(key=lambda month: float("inf") if month == UNDATED else int(month))
    return {
        month: spark.read.schema(df.schema).parquet(f"{path}/month={month}")
        for month in months
    }


def commit_delivery(
    table: VersionedTable,
    delivery_id: str,
    batch: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
) -> None:
    """Commit a batch to a partitioned table, unless it matches the last commit for its delivery ID.

    ``merge`` maps existing rows to updated rows for the partitions affected by the current or
    previous version of the batch. Its fingerprint and partitions are committed with the data.
    """
    checksum, partitions = batch.select(
        fingerprint(*batch.columns), table.touched_parts()
    ).first()
    prev_checksum, prev_partitions = table.manifest().notes.get(delivery_id, (None, []))
    if checksum != prev_checksum:
        table.update(
            merge,
            {*partitions, *prev_partitions},
            notes={delivery_id: (checksum, partitions)},
        )
