"""Co-borrowed titles and overlap between libraries' most-borrowed titles."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflists.catalog import Catalog
from shelflists.defaults import MAX_LIST_SIZE, LONG_WINDOW_DAYS
from shelflists.functions.times import started_within
from shelflists.operators.holdings import borrowed_titles, loan_totals
from shelflists.operators.joins import broadcast_if_fits
from shelflists.operators.partners import top_co_borrowed, count_shared_groups
from shelflists.operators.ranking import highest_first, top_k
from shelflists.sources.scratch import materialize, materialize_with_count


def also_borrowed(
    catalog: Catalog,
    as_of: datetime,
    days: int = LONG_WINDOW_DAYS,
    top_n: int = MAX_LIST_SIZE,
) -> DataFrame:
    """For each title, return the titles that share the most recent-window borrowers with it."""
    loans = catalog["circulation"].filter(started_within(days, as_of))
    return top_co_borrowed(
        materialize(borrowed_titles(catalog, loans), "borrowed"), top_n
    )


def list_overlap(
    catalog: Catalog,
    as_of: datetime,
    days: int = LONG_WINDOW_DAYS,
    top_n: int = MAX_LIST_SIZE,
) -> DataFrame:
    """Return the overlap size and Jaccard similarity for library pairs that share top titles."""
    loans = catalog["circulation"].filter(started_within(days, as_of))
    counts = (
        loan_totals(catalog, loans.filter(F.col("circ_lib").isNotNull()), "circ_lib")
        .groupBy("circ_lib", "record")
        .agg(F.sum("loans").alias("loans"))
    )
    top_titles = top_k(counts, ["circ_lib"], highest_first("loans"), top_n)
    top_titles, n_rows = materialize_with_count(
        top_titles.select("circ_lib", "record"), "charts"
    )
    list_sizes = broadcast_if_fits(top_titles.groupBy("circ_lib").count(), n_rows)
    union_size = F.col("low_length") + F.col("high_length") - F.col("shared")
    return (
        count_shared_groups(top_titles, "record", "circ_lib", n_rows)
        .filter(F.col("low") < F.col("high"))
        .join(list_sizes.toDF("low", "low_length"), "low")
        .join(list_sizes.toDF("high", "high_length"), "high")
        .select("low", "high", "shared", F.col("shared") / union_size)
        .toDF("lib_a", "lib_b", "shared_titles", "jaccard")
    )
