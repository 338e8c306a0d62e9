"""Entry points for notice queries over a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelflists.catalog import ParquetCatalog
from shelflists.defaults import AS_OF
from shelflists.notices import digests
from shelflists.notices.export import export_documents
from shelflists.notices.parsing import parse_notices
from shelflists.sources.scratch import output_path


def notice_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one XML document of notices per template and day."""
    return digests.all_digests(ParquetCatalog(spark, data_dir))


def notice_digest_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digest bodies as numbered, bounded-size chunks to support any daily volume."""
    catalog = ParquetCatalog(spark, data_dir)
    return digests.digest_parts(catalog["trigger_event"], catalog["event_output"])


def notice_digest_days_back(
    spark: SparkSession, data_dir: str, today: date | None = None, days_back: int = 1
) -> DataFrame:
    """Return each template's daily digest for the date ``days_back`` days before ``today``."""
    return digests.daily_digests(
        ParquetCatalog(spark, data_dir), today or AS_OF.date(), days_back
    )


def notice_digest_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each daily document into notice rows with patron, title and due date for delivery."""
    catalog = ParquetCatalog(spark, data_dir)
    return parse_notices(
        digests.matched_outputs(catalog["trigger_event"], catalog["event_output"])
    )


def export_notice_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one XML file of notices per template and day, and return the manifest."""
    catalog = ParquetCatalog(spark, data_dir)
    events = catalog["trigger_event"]
    output_dir = output or output_path(spark, "notice-files")
    matched = digests.matched_outputs(events, catalog["event_output"])
    return export_documents(digests.distinct_digest_keys(events), matched, output_dir)
