"""Full loan history, partitioned by month so trailing-window queries can prune partitions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflists.functions.times import month_start
from shelflists.incremental.deliveries import (
    UNDATED,
    split_by_month,
    month_partition_key,
    commit_delivery,
)
from shelflists.sources.schemas import SCHEMAS
from shelflists.sources.versioned import VersionedTable

_LOAN_SCHEMA = SCHEMAS["circulation"]


class LoanArchive:
    """A loan archive stored at ``path`` and partitioned by the month of ``xact_start``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"month_start date, {_LOAN_SCHEMA.toDDL()}, delivery string"
        self.table = VersionedTable(
            spark, path, schema, part=month_partition_key("month_start")
        )

    def store(self, loans: DataFrame, delivery_id: str) -> None:
        """Store a batch of ``circulation`` rows, replacing any with the same delivery ID."""
        month = month_start("xact_start").alias("month_start")
        batch = loans.select(
            month, *_LOAN_SCHEMA.names, F.lit(delivery_id).alias("delivery")
        )
        is_other_delivery = F.col("delivery") != delivery_id
        commit_delivery(
            self.table,
            delivery_id,
            batch,
            lambda df: df.filter(is_other_delivery).union(batch),
        )

    def backfill(self, loans: DataFrame) -> None:
        """Backfill loan history in monthly batches by ``create_time``, with undated rows last."""
        for delivery_id, batch in split_by_month(loans, "create_time").items():
            self.store(batch, delivery_id)

    def read(self) -> DataFrame:
        """Read all loans, including the ``month_start`` date of their partition."""
        return self.table.read().drop("delivery")

    def since(self, timestamp: datetime) -> DataFrame:
        """Read ``circulation`` rows from the timestamp's month onward, pruning other partitions."""
        start_month = timestamp.year * 100 + timestamp.month
        months = self.table.manifest().parts.keys() - {UNDATED}
        partitions = [month for month in months if int(month) >= start_month]
        return self.table.read(partitions).select(_LOAN_SCHEMA.names)
