"""Compute the consortium's most-borrowed list for every day of the loan history in one job."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflists.catalog import Catalog
from shelflists.functions.times import ceil_to_date
from shelflists.operators.holdings import with_copy
from shelflists.operators.joins import broadcast_if_fits
from shelflists.operators.ranking import first_k, highest_first, top_k
from shelflists.plans.builtin import TOP_14_DAYS_IN_CONSORTIUM
from shelflists.plans.list_types import TopLoans
from shelflists.plans.top_loans import counted_copies
from shelflists.sources.scratch import materialize, materialize_with_count

_CANDIDATES_PER_RANK = 3


def _daily_loans(catalog: Catalog, list_type: TopLoans) -> DataFrame:
    """Count ``loans`` per title and ``day``, the first date whose window includes the loan.

    ``nearby`` is a rolling sum of the title's loans over all days that share a window with ``day``.
    """
    by_day = Window.partitionBy("record").orderBy(F.unix_date("day"))
    through_end = by_day.rangeBetween(Window.unboundedPreceding, list_type.days - 1)
    before_start = by_day.rangeBetween(Window.unboundedPreceding, -list_type.days)
    rolling_sum = F.sum("loans").over(through_end) - F.coalesce(
        F.sum("loans").over(before_start), F.lit(0)
    )
    per_copy = (
        catalog["circulation"]
        .filter(F.col("xact_start").isNotNull())
        .groupBy("target_copy", ceil_to_date("xact_start").alias("day"))
        .agg(F.count("*").alias("loans"))
    )
    return (
        with_copy(catalog, per_copy, counted_copies(catalog, [list_type]), "record")
        .groupBy("record", "day")
        .agg(F.sum("loans").alias("loans"))
        .withColumn("nearby", rolling_sum)
    )


def _explode_windows(daily_counts: DataFrame, list_type: TopLoans) -> DataFrame:
    exploded = daily_counts.withColumn(
        "offset", F.explode(F.lit(list(range(list_type.days))))
    )
    return exploded.withColumn("as_of", F.date_add("day", "offset"))


def _rank_per_window(windowed_loans: DataFrame, list_type: TopLoans) -> DataFrame:
    counts = windowed_loans.groupBy("as_of", "record").agg(
        F.sum("loans").alias("loans")
    )
    return top_k(counts, ["as_of"], highest_first("loans"), list_type.places)


def _rank_thresholds(
    daily_counts: DataFrame, list_type: TopLoans
) -> tuple[DataFrame, int]:
    """Rank the top daily candidates to get a lower bound (``bar``) on listed counts per date."""
    n_candidates = _CANDIDATES_PER_RANK * list_type.places
    candidates = top_k(
        daily_counts, ["day"], highest_first("nearby"), n_candidates
    ).drop("rank")
    last_ranked = _rank_per_window(
        _explode_windows(candidates, list_type), list_type
    ).filter(F.col("rank") == list_type.places)
    return materialize_with_count(
        last_ranked.select("as_of", F.col("loans").alias("bar")), "bars"
    )


def _min_daily_thresholds(thresholds: DataFrame, list_type: TopLoans) -> DataFrame:
    """Return the minimum threshold across each day's windows, or null if any window lacks one."""
    exploded = thresholds.withColumn(
        "offset", F.explode(F.lit(list(range(list_type.days))))
    )
    min_threshold = F.when(F.count("*") == list_type.days, F.min("bar")).alias("lowest")
    return exploded.groupBy(F.date_sub("as_of", "offset").alias("day")).agg(
        min_threshold
    )


def daily_history(
    catalog: Catalog, list_type: TopLoans = TOP_14_DAYS_IN_CONSORTIUM
) -> DataFrame:
    """Return the list as of every midnight (``as_of``) whose window contains a loan.

    Each loan falls in many sliding windows. A title whose ``nearby`` count is below the threshold
    of all those windows cannot rank in any, so the long tail is pruned before exploding by window.
    """
    daily_counts = materialize(_daily_loans(catalog, list_type), "daily-loans")
    thresholds, n_thresholds = _rank_thresholds(daily_counts, list_type)
    with_thresholds = daily_counts.join(
        broadcast_if_fits(
            _min_daily_thresholds(thresholds, list_type), n_thresholds * list_type.days
        ),
        "day",
        "left",
    )
    candidates = with_thresholds.filter(
        F.col("nearby") >= F.coalesce("lowest", F.lit(0))
    )
    windowed_loans = _explode_windows(candidates, list_type)
    top_titles = _rank_per_window(windowed_loans, list_type).filter(
        F.col("record").isNotNull()
    )
    ranked = first_k(top_titles, ["as_of"], [F.asc("rank")], list_type.places)
    return ranked.select("as_of", "rank", "record", "loans")
