"""Daily loan counts per title, updated incrementally to account for late-arriving data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflists.catalog import Catalog
from shelflists.functions.times import year_month
from shelflists.incremental.deliveries import split_by_month, commit_delivery
from shelflists.operators.holdings import copy_records
from shelflists.operators.joins import broadcast_if_fits
from shelflists.sources.scratch import materialize_with_count
from shelflists.sources.versioned import VersionedTable

_KEY_COLUMNS = ["loan_day", "record"]
_SCHEMA = "loan_day date, record long, loans long, shares array<struct<delivery:string,loans:long>>"


class DailyTitleLoans:
    """Daily loan counts stored at ``path``. A batch rewrites only the affected month partitions.

    ``shares`` tracks each delivery's contribution to a count, so it can be retracted later.
    """

    def __init__(self, catalog: Catalog, path: str) -> None:
        self.table = VersionedTable(
            catalog.spark, path, _SCHEMA, part=year_month("loan_day")
        )
        self._records = broadcast_if_fits(
            *materialize_with_count(copy_records(catalog), "copy-records")
        )

    def read(self) -> DataFrame:
        """Read the ``loans`` count for each ``loan_day`` and ``record``."""
        return self.table.read().drop("shares")

    def merge(self, loans: DataFrame, delivery_id: str) -> None:
        """Merge a batch of ``circulation`` rows, replacing any with the same delivery ID."""
        batch = loans.select(
            "target_copy", F.to_date("xact_start").alias("loan_day")
        ).dropna()
        copy_counts = batch.groupBy("target_copy", "loan_day").count()
        counts_with_record = copy_counts.join(self._records, "target_copy")
        new_shares = counts_with_record.groupBy(*_KEY_COLUMNS).agg(
            F.lit(delivery_id), F.sum("count")
        )

        def merge_counts(stored: DataFrame) -> DataFrame:
            other_shares = stored.select(*_KEY_COLUMNS, F.inline("shares")).filter(
                F.col("delivery") != delivery_id
            )
            shares = F.collect_list(F.struct("delivery", "loans")).alias("shares")
            return (
                other_shares.union(new_shares)
                .groupBy(*_KEY_COLUMNS)
                .agg(F.sum("loans").alias("loans"), shares)
            )

        commit_delivery(self.table, delivery_id, batch, merge_counts)

    def backfill(self, loans: DataFrame) -> None:
        """Backfill loan history in monthly batches by ``create_time``, with undated rows last."""
        for delivery_id, batch in split_by_month(loans, "create_time").items():
            self.merge(batch, delivery_id)
