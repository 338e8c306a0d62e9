"""Group exploded rows without shuffling or spilling the expanded data."""

import math
from collections.abc import Collection, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from shelflists.operators.joins import SALT, shuffle_partition_count
from shelflists.session import session_settings

# Per-task limits that fit in memory: items to aggregate and sort, and short-array rows to shuffle.
_ITEMS_PER_TASK = 2_000_000
_ROWS_PER_TASK = 500_000


def scaled_shuffle_partitions(
    spark: SparkSession, n_rows: int
) -> AbstractContextManager[None]:
    """Temporarily raise the shuffle partition count if it is too low for ``n_rows`` rows.

    Spark sizes tasks by input bytes and cannot predict how much the data will expand.
    """
    n_partitions = math.ceil(n_rows / _ROWS_PER_TASK)
    settings = {
        "spark.sql.shuffle.partitions": str(n_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return session_settings(
        spark, settings if n_partitions > shuffle_partition_count(spark) else {}
    )


def repartition_and_explode(
    df: DataFrame,
    key: str,
    array_cols: Sequence[str],
    max_items: int,
    hot_key_hashes: Collection[int],
) -> DataFrame:
    """Explode equal-length arrays by position, for grouping by ``key`` and the first array's items.

    Arrays are shuffled intact and exploded in the task that aggregates them. Arrays of hot keys
    are split and salted by item before the shuffle, so no single task receives an entire hot key.
    """
    keys = [key]
    if hot_key_hashes:
        length = F.size(array_cols[0])
        should_split = F.xxhash64(key).isin(*hot_key_hashes) & (length > 0)
        positions = F.when(should_split, F.sequence(F.lit(1), length))
        df = df.withColumn("place", F.explode_outer(positions)).select(
            key,
            F.get(array_cols[0], F.col("place") - 1).alias(SALT),
            *(
                F.coalesce(F.slice(name, "place", 1), name).alias(name)
                for name in array_cols
            ),
        )
        keys.append(SALT)
    n_partitions = max(
        shuffle_partition_count(df.sparkSession), math.ceil(max_items / _ITEMS_PER_TASK)
    )
    exploded = df.repartition(n_partitions, *keys).select(
        *keys, F.posexplode(array_cols[0]), *array_cols[1:]
    )
    aligned_cols = (F.col(name)[F.col("pos")].alias(name) for name in array_cols[1:])
    return exploded.select(*keys, F.col("col").alias(array_cols[0]), *aligned_cols)


def group_items(items: DataFrame, key: str, item_col: str) -> GroupedData:
    """Group rows by key and item. Output of ``repartition_and_explode`` needs no extra shuffle."""
    return items.groupBy(key, item_col, *({SALT} & set(items.columns)))
