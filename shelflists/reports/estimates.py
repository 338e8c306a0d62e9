"""Approximate statistics over the full loan history, using fixed-size sketches.

Sketches are built per library and merged up the org tree, which avoids exploding loans by scope
or shuffling them by title or borrower.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflists.catalog import Catalog
from shelflists.functions.times import (
    MICROSECONDS_PER_DAY,
    microseconds_between,
    month_start,
)
from shelflists.operators.holdings import non_placeholder_copies, titled_loans
from shelflists.operators.joins import lookup
from shelflists.session import session_settings
from shelflists.sources.scratch import materialize

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14

# The relative rank error of each quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}

# By default a task falls back to sort-based aggregation after 128 groups. These sketches use at
# most about 20 kB per group, so the higher threshold still needs under 100 MB.
_SKETCH_AGG_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}


def _materialize_sketches(df: DataFrame) -> DataFrame:
    """Materialize a sketch aggregation with a higher threshold to avoid sort-based fallback."""
    with session_settings(df.sparkSession, _SKETCH_AGG_SETTINGS):
        return materialize(df, "sketches")


def frequent_titles(catalog: Catalog, support: float = 0.002) -> DataFrame:
    """Find each system's frequently borrowed titles using a frequent-items sketch.

    Every title whose share of loans is at least ``support`` is reported, and none below half of
    it. A sketch with m counters has an error of at most 3.5 / m of the total loan count.
    """
    threshold = 0.75 * support
    n_counters = F.lit(math.ceil(3.5 / (support - threshold)))
    max_titles = F.lit(math.ceil(2 / support))
    per_library = (
        titled_loans(catalog, catalog["circulation"])
        .groupBy("circ_lib")
        .agg(
            F.count("*").alias("loans"),
            F.call_function(
                "approx_top_k_accumulate", F.col("record"), n_counters
            ).alias("sketch"),
        )
    )
    top_titles = F.call_function("approx_top_k_estimate", F.col("sketch"), max_titles)
    return (
        catalog.tree.in_systems(per_library, "circ_lib")
        .groupBy("scope_id")
        .agg(
            F.sum("loans").alias("scope_loans"),
            F.call_function("approx_top_k_combine", F.col("sketch"), n_counters).alias(
                "sketch"
            ),
        )
        .select(
            "scope_id", F.inline(top_titles).alias("record", "est_loans"), "scope_loans"
        )
        .filter(F.col("est_loans") >= threshold * F.col("scope_loans"))
    )


def monthly_reach(catalog: Catalog) -> DataFrame:
    """Count loans and estimate distinct titles and borrowers per scope and month."""
    loans = titled_loans(
        catalog, catalog["circulation"].filter(F.col("xact_start").isNotNull())
    )
    per_library = loans.groupBy(
        "circ_lib", month_start("xact_start").alias("month_start")
    ).agg(
        F.count("*").alias("loans"),
        F.hll_sketch_agg("record", _REGISTER_BITS).alias("titles"),
        F.hll_sketch_agg("usr", _REGISTER_BITS).alias("borrowers"),
    )
    return (
        catalog.tree.in_scopes(_materialize_sketches(per_library), "circ_lib")
        .groupBy("scope_id", "month_start")
        .agg(
            F.sum("loans").alias("loans"),
            F.hll_sketch_estimate(F.hll_union_agg("titles")).alias("est_titles"),
            F.hll_sketch_estimate(F.hll_union_agg("borrowers")).alias("est_borrowers"),
        )
    )


def loan_duration_percentiles(catalog: Catalog) -> DataFrame:
    """Estimate the p50, p90 and p99 loan duration in days, per lending library and format."""
    returned_loans = catalog["circulation"].filter(
        F.col("circ_lib").isNotNull()
        & (F.col("checkin_scan_time") >= F.col("xact_start"))
    )
    duration = microseconds_between("xact_start", "checkin_scan_time").alias("length")
    durations = returned_loans.select("target_copy", "circ_lib", duration)
    formats = non_placeholder_copies(catalog).select(
        F.col("id").alias("target_copy"), "circ_modifier"
    )
    formats = formats.filter(F.col("circ_modifier").isNotNull())
    quantiles = F.percentile_approx(
        "length", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantiles_in_days = (
        (F.col("quantiles")[i] / MICROSECONDS_PER_DAY).alias(name)
        for i, name in enumerate(_QUANTILES)
    )
    return _materialize_sketches(
        lookup(durations, formats, "target_copy", small=catalog.is_small("item_copy"))
        .groupBy("circ_lib", "circ_modifier")
        .agg(F.count("*").alias("loans"), quantiles.alias("quantiles"))
        .select("circ_lib", "circ_modifier", "loans", *quantiles_in_days)
    )
