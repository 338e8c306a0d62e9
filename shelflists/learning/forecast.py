"""Loan demand forecasting per title.

A linear model is trained one horizon before the cutoff, where the outcome is already known, and
then applied at the cutoff. It uses only loans and copies dated up to the cutoff.
"""

from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflists.catalog import Catalog
from shelflists.defaults import SHORT_WINDOW_DAYS
from shelflists.functions.availability import null_to_false
from shelflists.functions.times import (
    MICROSECONDS_PER_DAY,
    days_before,
    microseconds_between,
    timestamp_ntz_lit,
)
from shelflists.operators.holdings import non_placeholder_copies, with_copy, with_record
from shelflists.sources.scratch import materialize_with_metrics

# Loans are binned into half-horizon periods, counted back from the cutoff. Each loan feature sums
# the periods between two consecutive bounds, so recent loans have finer granularity.
_PERIODS_PER_HORIZON = 2
_FEATURE_PERIOD_BOUNDS = (0, 1, 2, 4, 8, 16)
_NEW_COPY_DAYS = 28

# Forecast origins, in horizons before the cutoff: "past" for training, "present" for prediction.
_ORIGIN_OFFSETS = {"past": 1, "present": 0}


def _sum_loans_in_periods(start: int, stop: int, loans_col: str = "loans") -> Column:
    return F.sum(
        F.when(F.col("period").between(start, stop - 1), F.col(loans_col)).otherwise(0)
    )


def _build_loan_features(
    catalog: Catalog, copies_df: DataFrame, cutoff: datetime, horizon_days: int
) -> DataFrame:
    """Compute loan totals and lag features at both origins per title borrowed by the cutoff."""
    period_micros = horizon_days * MICROSECONDS_PER_DAY // _PERIODS_PER_HORIZON
    period = F.floor(microseconds_between("xact_start", "cut") / period_micros)
    # No feature looks further back than this, so all earlier loans share one period.
    period = F.least(period, F.lit(_FEATURE_PERIOD_BOUNDS[-1] + _PERIODS_PER_HORIZON))
    copy_loans_df = (
        catalog["circulation"]
        .filter(
            F.col("xact_start")
            <= timestamp_ntz_lit(cutoff + timedelta(days=horizon_days))
        )
        .withColumn("cut", timestamp_ntz_lit(cutoff))
        .groupBy("target_copy", period.alias("period"))
        .agg(F.count("*").alias("loans"))
    )
    created_after_cutoff = null_to_false(
        F.col("create_date") > timestamp_ntz_lit(cutoff)
    )

    def build_features(origin: str) -> Column:
        bounds = (
            bound + _ORIGIN_OFFSETS[origin] * _PERIODS_PER_HORIZON
            for bound in _FEATURE_PERIOD_BOUNDS
        )
        sums = (
            _sum_loans_in_periods(start, stop, "known_loans")
            for start, stop in pairwise(bounds)
        )
        return F.array(*sums).alias(f"{origin}_loans")

    return (
        with_copy(catalog, copy_loans_df, copies_df, "record", "create_date")
        .withColumn(
            "known_loans", F.when(created_after_cutoff, 0).otherwise(F.col("loans"))
        )
        .groupBy("record")
        .agg(
            *map(build_features, _ORIGIN_OFFSETS),
            _sum_loans_in_periods(0, _PERIODS_PER_HORIZON).alias("last_loans"),
            _sum_loans_in_periods(-_PERIODS_PER_HORIZON, 0).alias("actual_loans"),
            _sum_loans_in_periods(0, _PERIODS_PER_HORIZON, "known_loans").alias(
                "label"
            ),
            F.max(F.col("period") >= 0).alias("borrowed"),
            F.max(
                (F.col("period") >= _PERIODS_PER_HORIZON) & ~created_after_cutoff
            ).alias("is_example"),
        )
        .filter("borrowed")
    )


def _build_inventory_features(
    copies_df: DataFrame, cutoff: datetime, horizon_days: int
) -> DataFrame:
    """Count each title's total and newly added copies at both forecast origins."""

    def build_features(origin: str) -> Column:
        origin_time = cutoff - timedelta(days=_ORIGIN_OFFSETS[origin] * horizon_days)
        is_owned = F.col("create_date") <= timestamp_ntz_lit(origin_time)
        is_new = is_owned & (
            F.col("create_date") > days_before(origin_time, _NEW_COPY_DAYS)
        )
        return F.array(F.count_if(is_owned), F.count_if(is_new)).alias(
            f"{origin}_stock"
        )

    return copies_df.groupBy("record").agg(*map(build_features, _ORIGIN_OFFSETS))


def _assemble_features(history_df: DataFrame, origin: str) -> DataFrame:
    feature_array = F.concat(f"{origin}_loans", f"{origin}_stock").cast("array<double>")
    return history_df.withColumn("features", array_to_vector(feature_array))


def forecast_loans(
    catalog: Catalog, cutoff: datetime, horizon_days: int = SHORT_WINDOW_DAYS
) -> DataFrame:
    """Return ``predicted_loans`` for the next ``horizon_days`` per title borrowed by the cutoff.

    ``last_loans`` covers the horizon up to the cutoff and ``actual_loans`` the one after it, so
    a past cutoff gives a backtest. With too little history to train on, this falls back to a
    naive forecast that repeats the last horizon.
    """
    copies_df = with_record(catalog, non_placeholder_copies(catalog))
    history_df, label_stats = materialize_with_metrics(
        _build_loan_features(catalog, copies_df, cutoff, horizon_days).join(
            _build_inventory_features(copies_df, cutoff, horizon_days), "record"
        ),
        "loan-history",
        variance=F.var_pop(F.when(F.col("is_example"), F.col("label"))),
    )
    if label_stats["variance"]:
        # The variance of a count grows roughly with its mean, so downweight high-volume titles.
        total_loans = F.aggregate(
            "past_loans", F.lit(0.0), lambda acc, loans: acc + loans
        )
        weight = 1 / (
            1 + total_loans * _PERIODS_PER_HORIZON / _FEATURE_PERIOD_BOUNDS[-1]
        )
        training_df = _assemble_features(
            history_df.filter("is_example"), "past"
        ).withColumn("weight", weight)
        model = LinearRegression(
            weightCol="weight", solver="normal", regParam=1e-6
        ).fit(training_df)
        forecast_df = model.transform(_assemble_features(history_df, "present"))
    else:
        forecast_df = history_df.withColumn("prediction", F.col("label").cast("double"))
    predicted_loans = F.greatest("prediction", F.lit(0.0)).alias("predicted_loans")
    return forecast_df.select("record", "last_loans", "actual_loans", predicted_loans)
