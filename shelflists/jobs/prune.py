"""Remove titles that can no longer be borrowed from the lists between refreshes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelflists.catalog import Catalog
from shelflists.jobs.store import ListStore
from shelflists.operators.holdings import available_records
from shelflists.operators.joins import lookup
from shelflists.operators.replacing import replace_nonempty, stored_titles
from shelflists.plans.builtin import ALL_TYPES
from shelflists.plans.list_types import ListType
from shelflists.plans.routing import managed_items
from shelflists.sources.scratch import materialize


def prune(
    catalog: Catalog, store: ListStore, types: Sequence[ListType] = ALL_TYPES
) -> DataFrame:
    """Remove titles with no eligible copy from each managed list and return the stored lists.

    Lists that would become empty are left unchanged.
    """

    def drop_unavailable(stored: DataFrame) -> DataFrame:
        available_items = lookup(
            managed_items(catalog, types, stored),
            available_records(catalog),
            "record",
            "left_semi",
            small=catalog.is_small("call_number"),
            like=stored_titles(stored),
        )
        available_items = materialize(available_items, "survivors")
        return replace_nonempty(
            stored, available_items, small=catalog.is_small("record_bucket")
        )

    store.update(drop_unavailable)
    return store.read()
