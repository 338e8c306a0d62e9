"""Standalone steps for the source reads and store writes that make up a list refresh."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflists.catalog import Catalog, ParquetCatalog
from shelflists.defaults import AS_OF
from shelflists.jobs.store import ListStore
from shelflists.operators.replacing import append_items, clear_lists, replace_nonempty
from shelflists.plans.builtin import ALL_TYPES, TOP_14_DAYS_IN_SYSTEM
from shelflists.plans.lists import ListContents
from shelflists.plans.routing import managed_lists
from shelflists.session import run_in_parallel
from shelflists.sources.schemas import SCHEMAS
from shelflists.sources.scratch import output_path


def _apply_and_read_store(
    catalog: Catalog, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    store = ListStore(output_path(catalog.spark, "lists"), catalog["bucket_item"])
    store.update(transform)
    return store.read()


def _compute_top_borrowed_items(catalog: Catalog) -> DataFrame:
    return ListContents.compute(catalog, [TOP_14_DAYS_IN_SYSTEM], AS_OF).items()


def scan_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every source table against its declared schema and return the row counts."""
    catalog = ParquetCatalog(spark, data_dir)
    run_in_parallel(spark, catalog.verify, SCHEMAS)
    row_counts = (
        catalog[table].select(F.lit(table), F.count("*")) for table in SCHEMAS
    )
    return reduce(DataFrame.union, row_counts).toDF("table_name", "n_rows")


def scan_managed_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lists whose description exactly matches a built-in list type."""
    return managed_lists(ParquetCatalog(spark, data_dir), ALL_TYPES)


def project_list_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run both refreshes and return the ranked titles for every managed list."""
    contents = ListContents.compute(ParquetCatalog(spark, data_dir), ALL_TYPES, AS_OF)
    return contents.items().select("bucket", "list_type", "rank", "record")


def sink_clear_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of ``bucket_item`` with all managed lists cleared."""
    catalog = ParquetCatalog(spark, data_dir)
    lists = managed_lists(catalog, ALL_TYPES)
    is_small = catalog.is_small("record_bucket")
    return _apply_and_read_store(
        catalog, partial(clear_lists, lists=lists, small=is_small)
    )


def sink_append_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of ``bucket_item`` with new titles appended to the 14-day system lists."""
    catalog = ParquetCatalog(spark, data_dir)
    return _apply_and_read_store(
        catalog, partial(append_items, items=_compute_top_borrowed_items(catalog))
    )


def sink_replace_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of ``bucket_item``, overwriting the 14-day system lists that have new titles."""
    catalog = ParquetCatalog(spark, data_dir)
    items = _compute_top_borrowed_items(catalog)
    is_small = catalog.is_small("record_bucket")
    return _apply_and_read_store(
        catalog, partial(replace_nonempty, items=items, small=is_small)
    )
