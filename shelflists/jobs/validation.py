"""Data quality checks for rows that would otherwise be silently dropped from the lists."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflists.catalog import Catalog
from shelflists.functions.availability import is_real_copy
from shelflists.operators.joins import lookup

# Maps each parent table to the foreign keys, as table.column, that reference its id.
FOREIGN_KEYS = {
    "org_unit": (
        "org_unit.parent_ou",
        "usr.home_ou",
        "copy_location.owning_lib",
        "call_number.owning_lib",
        "item_copy.circ_lib",
        "circulation.circ_lib",
    ),
    "usr": ("record_bucket.owner", "circulation.usr"),
    "record_bucket": ("bucket_item.bucket",),
    "record_entry": ("call_number.record", "bucket_item.target_biblio_record_entry"),
    "call_number": ("item_copy.call_number",),
    "copy_location": ("item_copy.location",),
    "item_copy": ("circulation.target_copy",),
    "event_output": ("trigger_event.template_output",),
}


def check_referential_integrity(catalog: Catalog) -> DataFrame:
    """Count the rows, nulls, dangling references and distinct missing ids per foreign key."""

    def select_key_values(foreign_key: str) -> DataFrame:
        table, column = foreign_key.split(".")
        return catalog[table].select(
            F.lit(foreign_key).alias("link"), F.col(column).alias("id")
        )

    def resolve_references(parent_table: str) -> DataFrame:
        key_counts_df = (
            reduce(DataFrame.union, map(select_key_values, FOREIGN_KEYS[parent_table]))
            .groupBy("link", "id")
            .count()
        )
        return key_counts_df.join(
            catalog[parent_table].select("id", F.lit(True).alias("found")), "id", "left"
        )

    # Add a zero-count row per foreign key so that keys of empty tables still appear in the result.
    key_names = F.lit([key for keys in FOREIGN_KEYS.values() for key in keys])
    zero_counts_df = catalog.spark.range(1).select(
        F.explode(key_names).alias("link"), F.lit(0).alias("count")
    )
    is_dangling = F.col("id").isNotNull() & F.col("found").isNull()
    return (
        reduce(DataFrame.union, map(resolve_references, FOREIGN_KEYS))
        .unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy("link")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(F.col("id").isNull(), F.col("count")).otherwise(0)).alias(
                "n_null"
            ),
            F.sum(F.when(is_dangling, F.col("count")).otherwise(0)).alias("n_dangling"),
            F.count_if(is_dangling).alias("n_missing_ids"),
        )
    )


def classify_loans(catalog: Catalog) -> DataFrame:
    """Add a ``verdict`` to each ``circulation`` row: its first failed check, or ``accepted``."""
    loans_df = joined_df = catalog["circulation"]
    for table, join_key in (("item_copy", "target_copy"), ("org_unit", "circ_lib")):
        ids_df = catalog[table].select("id", F.lit(True)).toDF(join_key, f"in_{table}")
        joined_df = lookup(
            joined_df, ids_df, join_key, "left", small=catalog.is_small(table)
        )
    verdict = (
        F.when(F.col("xact_start").isNull(), "no_start")
        .when(~is_real_copy("target_copy"), "placeholder_copy")
        .when(F.col("in_item_copy").isNull(), "unknown_copy")
        .when(F.col("in_org_unit").isNull(), "unknown_library")
        .when(F.col("checkin_scan_time") < F.col("xact_start"), "returned_before_start")
        .otherwise("accepted")
    )
    return joined_df.select(*loans_df.columns, verdict.alias("verdict"))


def quarantine_loans(catalog: Catalog, output_dir: str) -> DataFrame:
    """Split valid and invalid loans in one pass and count written rows per library and verdict.

    Valid rows are written unchanged to ``area=accepted`` under ``output_dir``, and invalid rows
    to ``area=quarantine``, partitioned by verdict.
    """
    area = F.when(F.col("verdict") == "accepted", "accepted").otherwise("quarantine")
    classified_df = classify_loans(catalog).withColumn("area", area)
    classified_df.write.partitionBy("area", "verdict").parquet(output_dir)
    written_df = catalog.spark.read.schema(classified_df.schema).parquet(output_dir)
    return written_df.groupBy("circ_lib", "verdict").agg(F.count("*").alias("n_rows"))
