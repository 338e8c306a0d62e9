"""Entry points for running the models on a directory of Parquet tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelflists.catalog import ParquetCatalog
from shelflists.defaults import AS_OF, SHORT_WINDOW_DAYS
from shelflists.learning.audience import classify_audience
from shelflists.learning.forecast import forecast_loans
from shelflists.learning.recommend import personal_lists
from shelflists.learning.themes import build_theme_lists

# The training cutoff is one window before AS_OF, which holds out later loans for evaluation.
CUT = AS_OF - timedelta(days=SHORT_WINDOW_DAYS)


def forecast_title_loans(
    spark: SparkSession, data_dir: str, cut: datetime = CUT
) -> DataFrame:
    """Forecast each title's loans over the next 14 days, for lists of upcoming popular titles."""
    return forecast_loans(ParquetCatalog(spark, data_dir), cut)


def recommend_titles(
    spark: SparkSession, data_dir: str, cut: datetime = CUT
) -> DataFrame:
    """Recommend ten titles to each borrower, excluding titles they have already borrowed."""
    return personal_lists(ParquetCatalog(spark, data_dir), cut)


def classify_title_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each title's audience from its record, so lists need not rely on shelf names."""
    return classify_audience(ParquetCatalog(spark, data_dir))


def discover_theme_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose themed lists by clustering titles on shared borrowers and record words."""
    return build_theme_lists(ParquetCatalog(spark, data_dir))
