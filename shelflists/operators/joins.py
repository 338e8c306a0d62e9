"""Join helpers that broadcast tables passing a size check and salt hot keys otherwise."""

import math
import re
from collections.abc import Mapping, Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SALT = "_salt"

# A key is hot if its row count, estimated from a sample, reaches this threshold. Keys outside
# the top 1,000 each hold under 0.1% of the rows and are joined unsalted.
HOT_KEY_ROWS = 50_000
_HOT_KEY_SAMPLE = 0.01
_MAX_HOT_KEYS = 1000

# Salt buckets are hash-partitioned, so balancing tasks takes many buckets. Each one replicates
# the key's matching lookup rows, though, so keys near the hot threshold get only a few.
_PIECES_PER_TASK = 128
_PIECES_WHEN_JUST_HOT = 25

# A catalog reuses its DataFrame instances, so each table is sampled once per join key.
_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], dict[int, int]]] = (
    WeakKeyDictionary()
)


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def fits_broadcast(table: DataFrame, max_rows: int) -> bool:
    """Estimate whether ``max_rows`` rows fit within the broadcast threshold.

    Assumes the columns are ids, flags, timestamps or short strings.
    """
    row_bytes = 8 + sum(
        32 if data_type == "string" else 8 for _, data_type in table.dtypes
    )
    return max_rows * row_bytes <= broadcast_threshold(table.sparkSession)


def broadcast_if(small: bool, table: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``small`` is true; otherwise let Spark choose the join strategy."""
    return F.broadcast(table) if small else table


def broadcast_if_fits(table: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if the table's upper bound of ``max_rows`` rows fits the threshold."""
    return broadcast_if(fits_broadcast(table, max_rows), table)


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_partition_salt(rows: DataFrame) -> DataFrame:
    """Add a salt column that splits each group by its rows' partition ids."""
    return rows.withColumn(
        SALT, F.spark_partition_id() % shuffle_partition_count(rows.sparkSession)
    )


def _sample_heaviest(rows: DataFrame, on: Sequence[str]) -> dict[int, int]:
    counts = (
        rows.select(F.xxhash64(*on).alias("key"))
        .sample(_HOT_KEY_SAMPLE, seed=0)
        .groupBy("key")
        .count()
        .filter(F.col("count") >= HOT_KEY_ROWS * _HOT_KEY_SAMPLE)
    )
    return dict(counts.orderBy(F.desc("count")).take(_MAX_HOT_KEYS))


def find_hot_keys(rows: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Return a mapping from each hot key's hash to its number of salt buckets.

    Hot keys are estimated from a sample. They affect a join's partitioning, never its result.
    """
    cached_counts = _hot_key_cache.setdefault(rows, {})
    if tuple(on) not in cached_counts:
        cached_counts[tuple(on)] = _sample_heaviest(rows, on)
    counts = cached_counts[tuple(on)]
    min_bucket_size = max(1, HOT_KEY_ROWS * _HOT_KEY_SAMPLE / _PIECES_WHEN_JUST_HOT)
    target_bucket_size = sum(counts.values()) / (
        _PIECES_PER_TASK * shuffle_partition_count(rows.sparkSession)
    )
    return {
        key: math.ceil(count / max(min_bucket_size, target_bucket_size))
        for key, count in counts.items()
    }


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    hot_keys: Mapping[int, int],
) -> DataFrame:
    """Join with hot keys salted, replicating their matches in ``table`` to every salt bucket."""
    if not hot_keys:
        return rows.join(table, list(on), how)
    key_hash = F.xxhash64(*on)
    buckets_by_key = F.map_from_arrays(
        F.lit(list(hot_keys)), F.lit(list(hot_keys.values()))
    )
    n_buckets = F.when(
        key_hash.isin(*hot_keys), buckets_by_key.cast("map<long,int>")[key_hash]
    ).otherwise(1)
    # The partition id separates even identical rows; one non-key column splits rows within a
    # partition. Neither depends on row order, so the salt is deterministic across task retries.
    non_key_cols = [column for column in rows.columns if column not in on]
    salt = F.pmod(F.hash(F.spark_partition_id(), *non_key_cols[:1]), n_buckets)
    replicated = table.withColumn(SALT, F.explode(F.sequence(F.lit(0), n_buckets - 1)))
    return rows.withColumn(SALT, salt).join(replicated, [*on, SALT], how).drop(SALT)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    small: bool,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, whose join key may be skewed, to the lookup ``table``.

    ``small`` is the result of a size check on ``table``: true selects a broadcast join, false a
    salted shuffle join. ``how`` must be an inner, left, semi or anti join. If ``rows`` is expensive
    to recompute, pass a stored table with the same hot keys as ``like`` to sample instead.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if small:
        return rows.join(F.broadcast(table), keys, how)
    return salted_join(
        rows, table, keys, how, find_hot_keys(rows if like is None else like, keys)
    )


def filter_by_keys(
    table: DataFrame, keys_df: DataFrame, key: str, max_rows: int
) -> DataFrame:
    """Semi-join a large table to ``keys_df``, which has at most ``max_rows`` rows.

    If the keys are small enough to broadcast, the large table is filtered without a shuffle.
    """
    keys = keys_df.select(key)
    small = fits_broadcast(keys, max_rows)
    return lookup(
        table, keys if small else keys.distinct(), key, "left_semi", small=small
    )
