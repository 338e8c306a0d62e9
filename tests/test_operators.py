"""Tests that the scalable operators match naive implementations and handle data skew."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from shelflists.operators import joins
from shelflists.operators.partners import top_co_borrowed, count_shared_groups
from shelflists.operators.ranking import with_global_position, salted_top_k, top_k
from shelflists.reports.organisation import check_org_tree
from shelflists.session import session_settings
from shelflists.sources.scratch import materialize
from tests.library import HILL, ROOT
from tests.support import to_multiset, collect_multiset, create_df


def test_org_tree_handles_deep_hierarchies_and_cycles(library):
    for unit in range(2000, 2150):
        library.add("org_unit", id=unit, parent_ou=unit - 1)
    for offset in range(23):
        library.add("org_unit", id=3000 + offset, parent_ou=3000 + (offset + 1) % 23)
    library.add("org_unit", id=3100, parent_ou=3005)
    library.add("org_unit", id=40, parent_ou=40)
    parents = {row["id"]: row["parent_ou"] for row in library.rows["org_unit"]}
    expected = []
    for start in parents:
        ancestors, unit = [], start
        while unit in parents and unit not in ancestors:
            ancestors.append(unit)
            unit = parents[unit]
        expected += [(scope, start, depth) for depth, scope in enumerate(ancestors)]

    catalog = library.catalog()
    assert collect_multiset(catalog.tree.closure()) == to_multiset(expected)
    results_by_unit = {row.id: row[1:] for row in check_org_tree(catalog).collect()}
    assert results_by_unit[HILL] == ("rooted", ROOT, 2, "1/10/101")
    assert results_by_unit[2149][:3] == ("orphaned", 2000, 149)
    assert (
        results_by_unit[40] == results_by_unit[3007] == ("in_cycle", None, None, None)
    )
    assert results_by_unit[3100] == ("under_cycle", None, None, None)


@pytest.fixture
def skewed(spark):
    """Return three million rows, one third with key 7 and one third with a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 5000)
    return spark.range(3_000_000, numPartitions=8).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(6000).select(
        (F.col("id") % 4000).alias("key"), F.col("id").alias("value")
    )

    def compute_checksum(df):
        return df.select(F.count("*"), F.sum(F.hash(*df.columns))).first()

    salted_df = joins.lookup(skewed, lookup_df, "key", how, small=False)
    assert compute_checksum(salted_df) == compute_checksum(
        skewed.join(lookup_df, "key", how)
    )


def test_salted_join_balances_hot_and_null_keys_across_partitions(spark, skewed):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        assert len(joins.find_hot_keys(skewed, ["key"])) == 2
        joined_df = joins.lookup(
            skewed, spark.range(10).toDF("key"), "key", "left", small=False
        )
        partition_ids_df = joined_df.select(F.spark_partition_id().alias("task"))
        partition_sizes = [
            size for _, size in partition_ids_df.groupBy("task").count().collect()
        ]
    assert len(partition_sizes) == 8
    assert max(partition_sizes) < 1.2 * min(partition_sizes)


def test_hot_key_sample_is_cached_and_salt_count_is_based_on_row_count(
    spark, monkeypatch
):
    df = spark.range(60_000).select(F.lit(7).alias("key"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        [salt_count] = joins.find_hot_keys(df, ["key"]).values()
        monkeypatch.delattr(joins, "_sample_heaviest")
        assert [salt_count] == list(joins.find_hot_keys(df, ["key"]).values())
    assert 20 < salt_count < 40


@pytest.mark.parametrize(
    ("threshold", "rows", "fits"),
    [
        ("10m", 600_000, True),
        ("10MB", 700_000, False),
        ("-1", 0, False),
        ("1g", 10**7, True),
    ],
)
def test_fits_broadcast_respects_session_threshold(spark, threshold, rows, fits):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert joins.fits_broadcast(spark.range(1), rows) == fits


@pytest.mark.parametrize("k", [3, 1500])
@pytest.mark.parametrize("rank", [top_k, salted_top_k])
def test_top_k_keeps_duplicate_rows_and_null_groups(spark, rank, k):
    df = spark.range(6000, numPartitions=13).select(
        F.when(F.col("id") % 3 > 0, 1).alias("chart"),
        (F.col("id") % 700).alias("value"),
    )
    values_by_group = defaultdict(list)
    for group, value in df.collect():
        values_by_group[group].append(value)
    expected = [
        (group, value, position)
        for group in values_by_group
        for position, value in enumerate(
            sorted(values_by_group[group], reverse=True)[:k], start=1
        )
    ]
    assert collect_multiset(rank(df, ["chart"], [F.desc("value")], k)) == to_multiset(
        expected
    )


def test_global_position_is_consecutive_across_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        df = with_global_position(spark.range(5000, numPartitions=7), [F.desc("id")])
    assert collect_multiset(df) == to_multiset(
        (value, 5000 - value) for value in range(5000)
    )


def test_count_shared_groups_counts_pairs_across_blocks_of_large_group(spark):
    memberships = [(1, member) for member in range(600)] + [(2, 5), (2, 599), (3, 1000)]
    df = create_df(spark, memberships, "chart long, member long")
    expected = Counter((low, high) for low in range(600) for high in range(low, 600))
    expected.update([(5, 5), (5, 599), (599, 599), (1000, 1000)])
    actual_df = count_shared_groups(df, "chart", "member", len(memberships))
    assert collect_multiset(actual_df) == to_multiset(
        (*pair, count) for pair, count in expected.items()
    )


def brute_force_partners(baskets, k):
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    co_borrowed = defaultdict(list)
    for (record, other), borrowers in pair_counts.items():
        if borrowers > 1:
            co_borrowed[record].append((borrowers, other))
    return to_multiset(
        (record, rank, other, borrowers)
        for record, candidates in co_borrowed.items()
        for rank, (borrowers, other) in enumerate(
            sorted(candidates, reverse=True)[:k], start=1
        )
    )


@pytest.mark.parametrize("heavy_titles", [0, 8, 100, 1000])
def test_top_co_borrowed_is_independent_of_heavy_borrower_threshold(
    spark, heavy_titles
):
    rng = random.Random(heavy_titles)
    sizes = [120, 70, 60, 25, 20, 12] + [rng.randint(1, 8) for _ in range(40)]
    baskets = [rng.sample(range(120), size) for size in sizes]
    borrowed = [
        (usr, record) for usr, basket in enumerate(baskets) for record in basket
    ]
    actual_df = top_co_borrowed(
        create_df(spark, borrowed, "usr long, record long"), 4, heavy_titles
    )
    assert collect_multiset(actual_df) == brute_force_partners(baskets, 4)


@pytest.mark.usefixtures("at_scale")
def test_top_co_borrowed_handles_heavy_borrowers_without_broadcasts(spark):
    rng = random.Random(1)
    baskets = [
        rng.sample(range(200), rng.choice([2, 5, 40, 40, 150])) for _ in range(30)
    ]
    borrowed = [
        (usr, record) for usr, basket in enumerate(baskets) for record in basket
    ]
    actual_df = top_co_borrowed(
        create_df(spark, borrowed, "usr long, record long"), 100, heavy_titles=10
    )
    assert collect_multiset(actual_df) == brute_force_partners(baskets, 100)


def test_top_co_borrowed_avoids_pair_explosion_for_very_large_baskets(spark):
    # A self-join on these two borrowers' titles would produce five billion rows.
    borrowed_df = spark.range(100_000).selectExpr("id % 2 AS usr", "id div 2 AS record")
    actual_df = top_co_borrowed(materialize(borrowed_df, "borrowed"), 2)
    top_match_counts_df = (
        actual_df.filter("rank = 1").groupBy("other_record", "borrowers").count()
    )
    assert collect_multiset(top_match_counts_df) == to_multiset(
        [(49_999, 2, 49_999), (49_998, 2, 1)]
    )
