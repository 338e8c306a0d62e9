"""Streaming jobs over the loan stream: latest returns, weekly charts and ingestion metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelflists.catalog import Catalog
from shelflists.defaults import MAX_LIST_SIZE, SHORT_WINDOW_DAYS
from shelflists.functions.availability import is_real_copy
from shelflists.functions.times import previous_instant, year_month
from shelflists.operators.holdings import copy_records
from shelflists.operators.joins import fits_broadcast, find_hot_keys, salted_join
from shelflists.operators.ranking import highest_first, top_k
from shelflists.plans.list_types import RecentReturns
from shelflists.plans.recent_returns import (
    latest_returns_by_library,
    latest_returns_first,
)
from shelflists.sources.schemas import SCHEMAS
from shelflists.sources.scratch import materialize_with_count
from shelflists.sources.versioned import Batch
from shelflists.streaming.job import StreamJob, foreach_batch, merge_into

# Windows are aligned to the Unix epoch, a Thursday; this offset makes them end on Mondays.
_MONDAY_WINDOW_OFFSET = "4 days"


class LatestReturns(StreamJob):
    """Maintains the latest returns of catalogued copies per scope.

    The output table also serves as the job's state.
    """

    def __init__(
        self, catalog: Catalog, folder: str, slots: int = RecentReturns.pool
    ) -> None:
        super().__init__(catalog, folder)
        self._slots = slots
        schema = (
            "scope_id long, slot long, target_copy long, checkin_scan_time timestamp_ntz,"
            " record long"
        )
        self._feed = self._table("feed", schema)

    def writer(self, loans: DataFrame) -> DataStreamWriter:
        return foreach_batch(loans, self._absorb)

    def result(self) -> DataFrame:
        return self._feed.read()

    def _absorb(self, loans: DataFrame, batch: Batch) -> None:
        latest = latest_returns_by_library(self.catalog, loans, self._slots)
        self._feed.merge(
            self.catalog.tree.in_scopes(latest, "circ_lib"), self._keep_latest, batch
        )

    def _keep_latest(self, returns: DataFrame) -> DataFrame:
        ranked = top_k(returns, ["scope_id"], latest_returns_first(), self._slots)
        return ranked.withColumn("slot", F.col("rank"))


class WeeklyCharts(StreamJob):
    """Ranks each library's most borrowed titles over 14-day windows ending on Mondays (``as_of``).

    Spark's state store holds the counts and emits only the updated ones. Counts never decrease, so
    the new top k can be computed from the previous top k and the updated counts.
    """

    def __init__(
        self, catalog: Catalog, folder: str, places: int = MAX_LIST_SIZE
    ) -> None:
        super().__init__(catalog, folder)
        self._places = places
        schema = "as_of date, circ_lib long, rank long, record long, loans long"
        self._charts = self._table("charts", schema, part=year_month("as_of"))

        # A stream cannot be sampled, so detect hot join keys from the stored loan history.
        records, row_count = materialize_with_count(
            copy_records(catalog), "copy-records"
        )
        can_broadcast = fits_broadcast(records, row_count)
        self._records = F.broadcast(records) if can_broadcast else records
        self._hot = (
            {}
            if can_broadcast
            else find_hot_keys(catalog["circulation"], ["target_copy"])
        )

    def writer(self, loans: DataFrame) -> DataStreamWriter:
        valid_loans = loans.dropna(subset=["circ_lib", "xact_start"]).filter(
            is_real_copy("target_copy")
        )
        window = F.window(
            previous_instant("xact_start"),
            f"{SHORT_WINDOW_DAYS} days",
            "7 days",
            _MONDAY_WINDOW_OFFSET,
        )
        counts = (
            salted_join(valid_loans, self._records, ["target_copy"], "inner", self._hot)
            .select(window, "circ_lib", "record")
            .groupBy(F.to_date("window.end").alias("as_of"), "circ_lib", "record")
            .agg(F.count("*").alias("loans"))
        )
        return merge_into(self._charts, counts, self._rank_newest_counts)

    def result(self) -> DataFrame:
        return self._charts.read()

    def _rank_newest_counts(self, entries: DataFrame) -> DataFrame:
        chart_keys = ["as_of", "circ_lib"]
        counts = entries.groupBy(*chart_keys, "record").agg(
            F.max("loans").alias("loans")
        )
        return top_k(counts, chart_keys, highest_first("loans"), self._places)


class LoanIngestionMetrics(StreamJob):
    """Counts total, duplicate and late rows per library and loan day.

    A row is late if it was created after its loan day. Spark's state store counts every distinct
    row, so duplicates are detected however far apart they arrive, and heavily duplicated rows are
    partially aggregated before the shuffle. The table stores a total per library and day (with a
    null ``scan``), plus each ``scan`` seen more than once.
    """

    _DAY = ("circ_lib", "loan_day")

    def __init__(self, catalog: Catalog, folder: str) -> None:
        super().__init__(catalog, folder)
        scan_type = SCHEMAS["circulation"].simpleString()
        schema = (
            f"circ_lib long, loan_day date, scan {scan_type}, n_rows long, n_late long"
        )
        self._counts = self._table("counts", schema, part=year_month("loan_day"))

    def writer(self, loans: DataFrame) -> DataStreamWriter:
        is_late = F.to_date("create_time") > F.col("loan_day")
        row_and_total_keys = F.array(
            F.struct(*SCHEMAS["circulation"].names), F.lit(None)
        )
        counts = (
            loans.dropna(subset=["circ_lib", "xact_start"])
            .withColumn("loan_day", F.to_date("xact_start"))
            .withColumn("scan", F.explode(row_and_total_keys))
            .groupBy(*self._DAY, "scan")
            .agg(F.count("*").alias("n_rows"), F.count_if(is_late).alias("n_late"))
            .filter(F.col("scan").isNull() | (F.col("n_rows") > 1))
        )
        return merge_into(self._counts, counts, self._newest_counts)

    def result(self) -> DataFrame:
        is_total = F.col("scan").isNull()
        return (
            self._counts.read()
            .groupBy(*self._DAY)
            .agg(
                F.max(F.when(is_total, F.col("n_rows"))).alias("n_rows"),
                F.sum(F.when(is_total, 0).otherwise(F.col("n_rows") - 1)).alias(
                    "n_repeats"
                ),
                F.max(F.when(is_total, F.col("n_late"))).alias("n_late"),
            )
        )

    def _newest_counts(self, counts: DataFrame) -> DataFrame:
        max_exprs = (F.max(name).alias(name) for name in ("n_rows", "n_late"))
        return counts.groupBy(*self._DAY, "scan").agg(*max_exprs)
