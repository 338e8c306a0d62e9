"""Predicates for whether a shelf, copy or title may be shown to borrowers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel copy ID used for loans of uncatalogued items.
PLACEHOLDER_COPY_ID = -1


def is_open() -> Column:
    """Match shelves or copies that are visible, holdable and circulating. Null flags don't match."""
    return F.col("opac_visible") & F.col("holdable") & F.col("circulate")


def is_real_copy(copy_id_col: str = "id") -> Column:
    """Match copies other than the placeholder."""
    return F.col(copy_id_col) != PLACEHOLDER_COPY_ID


def is_eligible_copy() -> Column:
    """Match non-placeholder ``item_copy`` rows that are available to borrowers."""
    return is_open() & is_real_copy()


def is_real_record(record_col: str = "record") -> Column:
    """Match catalogued titles; IDs below 1 are placeholders."""
    return F.col(record_col) > 0


def null_to_false(condition: Column | str) -> Column:
    """Coalesce a nullable boolean to false."""
    return F.coalesce(condition, F.lit(False))
