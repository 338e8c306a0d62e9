"""Rank rows and select the top k per group."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflists.operators.joins import SALT, fits_broadcast, lookup, with_partition_salt
from shelflists.sources.scratch import materialize


def highest_first(measure: str) -> list[Column]:
    """Return a sort order of ``measure`` descending, then ``record`` descending with nulls first."""
    return [F.desc(measure), F.desc_nulls_first("record")]


def first_k(
    rows: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with their ``rank``. Intended for small groups."""
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    ranked = rows.withColumn("rank", rank).filter(F.col("rank") <= k)
    return ranked.withColumn("rank", F.col("rank").cast("long"))


def salted_top_k(
    rows: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group of a raw table, for any table or group size.

    Rows are ranked within salt buckets first, so the final task sees at most ``k`` per bucket.
    """
    candidates = first_k(with_partition_salt(rows), [*groups, SALT], order, k).drop(
        SALT, "rank"
    )
    return first_k(candidates, groups, order, k)


def top_k(
    rows: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group of already shuffled data, for any group size.

    Groups are already spread across partitions, and Spark's window group limit trims each to ``k``
    rows per partition. Salting is used instead when ``k`` exceeds that optimization's threshold.
    """
    limit = rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    return (first_k if k <= int(limit) else salted_top_k)(rows, groups, order, k)


def prefilter_top_k(
    rows: DataFrame, groups: Sequence[str], measure: str, k: int, max_groups: int
) -> DataFrame:
    """Keep the top ``k`` rows per group by a count, including ties, without sorting the rows.

    Counts have low cardinality, so a small histogram gives each group's threshold.
    ``rows`` is read twice, and its grouping and count columns must not be null.
    """
    window = Window.partitionBy(*groups).orderBy(F.desc(measure))
    thresholds = (
        rows.groupBy(*groups, measure)
        .count()
        .withColumn("ahead", F.sum("count").over(window) - F.col("count"))
        .filter(F.col("ahead") < k)
        .groupBy(*groups)
        .agg(F.min(measure).alias("threshold"))
    )
    with_threshold = lookup(
        rows, thresholds, groups, small=fits_broadcast(thresholds, max_groups)
    )
    return with_threshold.filter(F.col(measure) >= F.col("threshold")).drop("threshold")


def with_global_position(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add a 1-based global row number as ``position``, without a single-partition sort.

    Rows are range-partitioned, numbered within each partition, and offset by the number of rows
    in preceding partitions.
    """
    partitioned = rows.repartitionByRange(*order).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    sizes = dict(partitioned.groupBy("range").count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    offset = F.lit(list(offsets)).cast("array<long>")[F.col("range")]
    local_rank = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return partitioned.withColumn("position", offset + local_rank).drop("range")
