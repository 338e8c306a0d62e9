"""A replica of the loan table, maintained from check-out and check-in change events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflists.functions.times import year_month
from shelflists.incremental.deliveries import commit_delivery
from shelflists.sources.versioned import VersionedTable

LOAN_KEY = ["target_copy", "circ_lib", "xact_start"]
CHECK_OUT = "check_out"
CHECK_IN = "check_in"

_SCHEMA = "target_copy long, circ_lib long, xact_start timestamp_ntz, checkin_scan_time timestamp_ntz"


def _deduplicate_loans(loans: DataFrame) -> DataFrame:
    return loans.groupBy(*LOAN_KEY).agg(
        F.max("checkin_scan_time").alias("checkin_scan_time")
    )


class LoanLedger:
    """One row per loan, stored at ``path``. A batch rewrites only affected start-month partitions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, _SCHEMA, part=year_month("xact_start"))

    def upsert(self, changes: DataFrame, delivery_id: str) -> None:
        """Upsert a batch of change events, skipping an identical replay of the same delivery ID.

        Each event has the loan key, a ``kind`` and a ``changed_at`` timestamp. Either kind inserts
        a missing loan and the latest check-in wins, so upserts are idempotent and order-independent.
        Events with a null in any key column are ignored.
        """
        checkin_time = F.when(F.col("kind") == CHECK_IN, F.col("changed_at")).alias(
            "checkin_scan_time"
        )
        loans = changes.dropna(subset=LOAN_KEY).select(*LOAN_KEY, checkin_time)
        commit_delivery(
            self.table,
            delivery_id,
            loans,
            lambda df: _deduplicate_loans(df.union(loans)),
        )
