"""The recommender minimizes shuffling and returns the same lists regardless of partitioning."""

import random
import re

import pytest
from pyspark.sql import functions as F

from shelflists.learning import queries
from shelflists.learning.recommend import (
    CONTEXT_WINDOW,
    _find_nearest_neighbours,
    build_cooccurrence_pairs,
)
from shelflists.operators import joins
from shelflists.operators.grouping import (
    repartition_and_explode,
    group_items,
    scaled_shuffle_partitions,
)
from tests.support import to_multiset, collect_multiset, create_df


def test_title_pairs_are_partitioned_by_title_not_by_pair(spark, capsys):
    loans_df = spark.range(1000).selectExpr(
        "id div 100 usr", "id % 300 record", "id since"
    )
    _find_nearest_neighbours(build_cooccurrence_pairs(loans_df, 10**7)).explain()
    plan = capsys.readouterr().out
    assert not re.search(r"hashpartitioning\(low#\w+, high#", plan)
    assert re.search(r"hashpartitioning\(low#\w+, 100\)", plan)


@pytest.mark.usefixtures("at_scale")
def test_titles_are_paired_with_subsequent_titles_in_context_window(spark):
    rng = random.Random(0)
    histories = [
        rng.sample(range(1, 90), length) for length in (1, 2, 20, 21, 22, 42, 80, 89)
    ]
    rows = [
        (usr, record, since)
        for usr, titles in enumerate(histories)
        for since, record in enumerate(titles)
    ]
    expected = to_multiset(
        sorted((title, context_title))
        for titles in histories
        for position, title in enumerate(titles, start=1)
        for context_title in titles[position : position + CONTEXT_WINDOW]
    )
    loans_df = create_df(spark, rows, "usr long, record long, since long")
    assert (
        collect_multiset(build_cooccurrence_pairs(loans_df, len(rows)), "low", "high")
        == expected
    )


def test_hot_key_is_split_across_partitions_and_aggregated_correctly(spark):
    rows = [(7, list(range(400)), [2] * 400)] * 3 + [
        (7, [], []),
        (8, [1, 2], [5, None]),
    ]
    rows = create_df(spark, rows, "key long, item array<long>, score array<long>")
    hot_key_hashes = rows.filter("key = 7").select(F.xxhash64("key")).first()
    items_df = repartition_and_explode(
        rows, "key", ["item", "score"], 1202, hot_key_hashes
    )
    assert max(collect_multiset(items_df, F.spark_partition_id()).values()) < 300
    sums_df = group_items(items_df, "key", "item").agg(F.sum("score").alias("score"))
    expected = [*((7, item, 6) for item in range(400)), (8, 1, 5), (8, 2, None)]
    assert collect_multiset(sums_df, "key", "item", "score") == to_multiset(expected)


def test_shuffle_partitions_are_scaled_up_then_restored(spark):
    with scaled_shuffle_partitions(spark, 10**8):
        assert joins.shuffle_partition_count(spark) == 200
    assert joins.shuffle_partition_count(spark) == 8


def test_recommendations_are_unchanged_with_64_bit_ids_and_hot_keys(
    spark, library, request
):
    rng = random.Random(0)
    copies = [library.copy(record) for record in range(1, 70)]
    for usr in range(40):
        for copy in rng.sample(copies, rng.choice([1, 5, 30, 62])):
            library.loan(copy, usr=usr, xact_start=queries.CUT)
    baseline = collect_multiset(queries.recommend_titles(spark, library.write()))
    for holding in library.rows["call_number"]:
        holding["record"] += 2**40
    request.getfixturevalue("at_scale")
    large_ids_df = queries.recommend_titles(spark, library.write())
    assert (
        collect_multiset(large_ids_df.withColumn("record", F.col("record") - 2**40))
        == baseline
    )
