"""Export the managed lists with titles and authors as a JSON feed for library websites."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflists.catalog import Catalog
from shelflists.functions.marc_xml import extract_title_and_author
from shelflists.operators.joins import fits_broadcast, lookup, filter_by_keys
from shelflists.plans.builtin import ALL_TYPES
from shelflists.plans.list_types import ListType
from shelflists.plans.routing import managed_items
from shelflists.sources import files
from shelflists.sources.documents import write_documents
from shelflists.sources.scratch import materialize, materialize_with_count

_HEAD, _ENTRIES, _TAIL = range(3)


def build_display_entries(
    catalog: Catalog, stored: DataFrame, types: Sequence[ListType] = ALL_TYPES
) -> DataFrame:
    """Enrich managed list items with ``title`` and ``author``, parsing each listed record once."""
    items = materialize(managed_items(catalog, types, stored), "items")
    record_ids, n_records = materialize_with_count(
        items.select("record").distinct(), "listed"
    )
    records = catalog["record_entry"].withColumnRenamed("id", "record")
    records = filter_by_keys(records, record_ids, "record", n_records)
    display_fields = records.select("record", extract_title_and_author().alias("names"))
    enriched = lookup(items, display_fields, "record", "left", small=False)
    return enriched.select(*items.columns, "names.title", "names.author")


def write_feed(entries: DataFrame, output_dir: str) -> DataFrame:
    """Write each list to ``<bucket>.json`` and return the entries read back from those files.

    Entries are sorted by ``rank`` if that column is present, then by ``record``.
    Writing one entry per line allows lists of any length to be streamed on write and read.
    """
    spark = entries.sparkSession
    if files.exists(spark, output_dir):
        raise ValueError(f"{output_dir} exists already; results go to new folders only")
    entries = materialize(entries, "entries")
    entry_schema = entries.drop("bucket").schema
    sort_key = F.struct(
        *(name for name in ("rank", "record") if name in entry_schema.names)
    )
    lists = entries.groupBy("bucket").agg(F.max(sort_key).alias("last"))
    lists, n_lists = materialize_with_count(lists, "feed-lists")

    def build_fragments(
        df: DataFrame, section: int, order: Column, text: Column
    ) -> DataFrame:
        position = F.struct(F.lit(section).alias("section"), order.alias("order"))
        fragments = df.select(F.col("bucket").cast("string"), position, text)
        return fragments.toDF("name", "position", "text")

    joined = lookup(entries, lists, "bucket", small=fits_broadcast(lists, n_lists))
    last_key = F.col("last")
    separator = F.when(sort_key == last_key, "\n").otherwise(",\n")
    line = F.concat(F.to_json(F.struct(*entry_schema.names)), separator)
    header = build_fragments(
        lists, _HEAD, last_key, F.format_string('{"bucket":%d,"entries":[\n', "bucket")
    )
    body = build_fragments(joined, _ENTRIES, sort_key, line)
    footer = build_fragments(lists, _TAIL, last_key, F.lit("]}\n"))
    write_documents(header.union(body).union(footer), output_dir, "{name}.json")

    bucket = (
        F.substring_index("_metadata.file_name", ".", 1).cast("long").alias("bucket")
    )
    entry = F.from_json(F.rtrim("value", F.lit(",")), entry_schema).alias("entry")
    lines = spark.read.text(output_dir).filter(
        ~F.col("value").rlike(r'^(\{"bucket"|\])')
    )
    return lines.select(bucket, entry).select("bucket", "entry.*")
