"""Standalone steps for the row-level derived columns that the jobs use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflists.catalog import ParquetCatalog
from shelflists.defaults import AS_OF, LONG_WINDOW_DAYS, SHORT_WINDOW_DAYS
from shelflists.functions import marc
from shelflists.functions.text import null_to_empty
from shelflists.functions.times import format_date_columns, started_within
from shelflists.notices.digests import wrap_document
from shelflists.plans.list_types import NewTitles


def loan_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each loan's start date and return date."""
    return ParquetCatalog(spark, data_dir)["circulation"].select(
        "target_copy",
        F.to_date("xact_start").alias("start_day"),
        F.to_date("checkin_scan_time").alias("return_day"),
    )


def loan_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each loan started within the 14-day and 90-day windows."""
    return ParquetCatalog(spark, data_dir)["circulation"].select(
        "target_copy",
        "xact_start",
        started_within(SHORT_WINDOW_DAYS, AS_OF).alias("in_14d"),
        started_within(LONG_WINDOW_DAYS, AS_OF).alias("in_90d"),
    )


def record_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each record matches the serial and year patterns (null without MARC text)."""
    return ParquetCatalog(spark, data_dir)["record_entry"].select(
        "id",
        marc.is_serial().alias("serial"),
        marc.published_in(NewTitles.years).alias("recent"),
    )


def event_dates_back(
    spark: SparkSession, data_dir: str, days_back: int = 1
) -> DataFrame:
    """Return each notice event's run date minus ``days_back``, in YMD and MDY formats."""
    label_date = F.date_sub(F.to_date("run_time"), days_back)
    events = ParquetCatalog(spark, data_dir)["trigger_event"]
    return events.select("event_def", "run_time", *format_date_columns(label_date))


def output_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rendered output's digest text, replacing nulls with empty strings."""
    outputs = ParquetCatalog(spark, data_dir)["event_output"]
    return outputs.select("id", null_to_empty("data").alias("data"))


def output_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap each rendered output in its own XML notice document so it can be resent."""
    outputs = ParquetCatalog(spark, data_dir)["event_output"]
    return outputs.select("id", wrap_document("data").alias("xml"))
