"""Tests that advancing a window avoids catalog rescans and sorts only top-k candidates."""

import random
from datetime import timedelta

from shelflists.operators.ranking import prefilter_top_k
from shelflists.plans import builtin
from shelflists.sources.schemas import SCHEMAS
from shelflists.sources.scratch import scratch_scope
from shelflists.sources.versioned import Batch
from shelflists.streaming.rankings import LoanWindow
from tests.library import AS_OF, HILL, JUNE
from tests.support import to_multiset, collect_multiset, create_df


def test_later_batches_do_not_reprocess_catalog_or_previous_batch(
    spark, library, tmp_path
):
    loan = (library.copy(1), HILL, JUNE, None, None, None)
    loans_df = create_df(spark, [loan], SCHEMAS["circulation"])
    types = [builtin.TOP_14_DAYS_IN_CONSORTIUM]
    window = LoanWindow(
        library.catalog(), str(tmp_path / "window"), types, lambda: AS_OF
    )
    for batch_id in range(6):
        before = window.table.manifest().parts
        window.absorb(loans_df, Batch("stream", batch_id))
        assert not before or before.items() & window.table.manifest().parts.items()
    for days in (0, 1):
        with scratch_scope(spark):
            titles_df = window.titles_at(AS_OF + timedelta(days=days))
            assert collect_multiset(titles_df, "record", "loans") == to_multiset(
                [(1, 6)]
            )
            assert not any("call_number" in file for file in titles_df.inputFiles())
    assert window.titles_at(AS_OF + timedelta(days=30)).isEmpty()
    assert not window.table.manifest().parts


def test_prefilter_top_k_keeps_top_rows_including_ties(spark):
    rng = random.Random(0)
    rows = [
        (size, rng.randrange(12)) for size in (1, 5, 6, 20, 200) for _ in range(size)
    ]
    expected = [
        (group, loans)
        for group, loans in rows
        if sum(
            other_group == group and other_loans > loans
            for other_group, other_loans in rows
        )
        < 5
    ]
    actual_df = prefilter_top_k(
        create_df(spark, rows, "scope long, loans long"), ["scope"], "loans", 5, 5
    )
    assert collect_multiset(actual_df) == to_multiset(expected)
