"""Transformations that take the stored list contents and return the updated state."""

from pyspark.sql import DataFrame

from shelflists.operators.joins import lookup

STORED_TITLE = "target_biblio_record_entry"


def stored_titles(stored: DataFrame) -> DataFrame:
    """Return ``bucket_item`` rows with the title column renamed to ``record``."""
    return stored.withColumnRenamed(STORED_TITLE, "record")


def clear_lists(stored: DataFrame, lists: DataFrame, *, small: bool) -> DataFrame:
    """Remove the stored rows that belong to ``lists``, which must be unique by ``bucket``.

    ``small`` indicates whether ``lists`` is small enough to broadcast.
    """
    return lookup(stored, lists.select("bucket"), "bucket", "left_anti", small=small)


def append_items(stored: DataFrame, items: DataFrame) -> DataFrame:
    """Append ``items`` with ``bucket``, ``record`` and, if the stored schema has it, ``rank``."""
    new_items = items.withColumnRenamed("record", STORED_TITLE)
    return stored.unionByName(new_items, allowMissingColumns=True).select(
        *stored.columns
    )


def replace_nonempty(stored: DataFrame, items: DataFrame, *, small: bool) -> DataFrame:
    """Overwrite the contents of each list present in ``items``, leaving other lists unchanged."""
    lists = items.select("bucket").distinct()
    return append_items(clear_lists(stored, lists, small=small), items)
