"""Tests for refreshing stored lists: replacement, audit logging and state after an interruption."""

from dataclasses import replace
from types import SimpleNamespace

import pytest

from shelflists.jobs.changes import apply_changes, audit, diff_list_titles
from shelflists.jobs.prune import prune
from shelflists.jobs.store import ListStore
from tests.library import PORT, ROOT


def get_records_by_bucket(stored_df):
    records_by_bucket = {}
    for bucket, record in stored_df.collect():
        records_by_bucket.setdefault(bucket, []).append(record)
    return {
        bucket: sorted(records, key=str)
        for bucket, records in records_by_bucket.items()
    }


@pytest.fixture
def case(library, tmp_path):
    """Create eight lists that refresh to titles 1 and 2, and four kinds that must not change."""
    for record in (1, 2):
        library.loan(library.copy(record))
    stale = [2, 9, 9, None]
    refreshed = [library.bucket("last14daytopcirc", stored=stale) for _ in range(8)]
    empty = library.bucket("last14daytopcirc", home=PORT, stored=stale)
    unscoped = library.bucket("last14daytopcirc", home=ROOT, stored=stale)
    unmanaged = library.bucket("holiday reading", stored=stale)
    library.add("bucket_item", bucket=None, target_biblio_record_entry=9)
    old = dict.fromkeys([*refreshed, empty, unscoped, unmanaged], stale) | {None: [9]}
    return SimpleNamespace(
        refreshed=refreshed,
        empty=empty,
        unscoped=unscoped,
        old=old,
        new=old | {bucket: [1, 2] for bucket in refreshed},
        target=str(tmp_path / "lists"),
        log=str(tmp_path / "log"),
    )


def test_pruning_never_empties_a_list(library, tmp_path):
    library.copy(1, location=None, circ_lib=PORT)
    library.copy(2, circulate=False)
    expected = {
        library.bucket("newkids", stored=[1, 1, 2, 3, None]): [1],
        library.bucket("newkids", stored=[2, 2, None]): [2, 2, None],
        library.bucket("holiday reading", stored=[1, 2]): [1, 2],
    }
    catalog = library.catalog()
    store = ListStore(str(tmp_path / "lists"), catalog["bucket_item"])
    for _ in range(2):
        assert get_records_by_bucket(prune(catalog, store)) == expected
