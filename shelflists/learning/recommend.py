"""Item-based collaborative filtering on title co-occurrence in borrowing histories.

Each title in a borrower's history is paired with a fixed number of subsequent titles. This keeps
the cost linear in the number of loans, even for very long histories, without dropping any loans.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflists.catalog import Catalog
from shelflists.functions.times import timestamp_ntz_lit
from shelflists.operators.grouping import (
    repartition_and_explode,
    group_items,
    scaled_shuffle_partitions,
)
from shelflists.operators.holdings import titled_loans
from shelflists.operators.joins import fits_broadcast, find_hot_keys, lookup
from shelflists.operators.ranking import (
    first_k,
    highest_first,
    with_global_position,
    top_k,
)
from shelflists.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Number of nearest neighbours the model keeps per title.
NUM_NEIGHBOURS = 20

# Number of subsequent titles in a borrower's history that each title is paired with.
CONTEXT_WINDOW = 20

# Longer histories are split by title hash, so that no task holds an entire oversized history.
_MAX_HISTORY_TITLES = 512

# Added to a title's borrower count to shrink scores that are based on very few borrowers.
_SHRINKAGE = 10

# Scores are summed as fixed-point integers, so totals and ranks don't depend on summation order.
_SCORE_SCALE = 10**7


def _select_top_unborrowed(candidates_df: DataFrame, k: int) -> DataFrame:
    """Return each borrower's top ``k`` titles by total ``score``. A null score excludes a title."""
    exclusion_count = F.count_if(F.col("score").isNull()).alias("taken")
    scores_df = group_items(candidates_df, "usr", "record").agg(
        F.sum("score").alias("score"), exclusion_count
    )
    scores_df = scores_df.filter(F.col("taken") == 0)
    return top_k(scores_df, ["usr"], highest_first("score"), k).select(
        "usr", "record", "score"
    )


def build_cooccurrence_pairs(history_df: DataFrame, max_rows: int) -> DataFrame:
    """Return a (``low``, ``high``) title pair for each co-occurrence in a borrower's history.

    ``history_df`` has at most ``max_rows`` rows, unique on ``usr`` and ``record``, each with a
    ``since`` timestamp.
    """
    split_counts_df = history_df.groupBy("usr").agg(
        F.ceil(F.count("*") / _MAX_HISTORY_TITLES).alias("strands")
    )
    long_histories_df = split_counts_df.filter(F.col("strands") > 1)
    can_broadcast = fits_broadcast(long_histories_df, max_rows // _MAX_HISTORY_TITLES)
    window_start = F.greatest(F.col("place") - CONTEXT_WINDOW, F.lit(0))
    window_titles = F.slice(
        "titles", window_start + 1, F.col("place") + CONTEXT_WINDOW + 1 - window_start
    )
    contexts_df = (
        lookup(history_df, long_histories_df, "usr", "left", small=can_broadcast)
        .groupBy("usr", F.pmod(F.xxhash64(F.col("record").cast("long")), "strands"))
        .agg(
            F.sort_array(F.collect_list(F.struct("since", "record")))["record"].alias(
                "titles"
            )
        )
        .select("titles", F.posexplode("titles").alias("place", "low"))
        .select(
            "low",
            F.filter(window_titles, lambda record: record > F.col("low")).alias("high"),
        )
    )
    return repartition_and_explode(
        contexts_df,
        "low",
        ["high"],
        max_rows * CONTEXT_WINDOW,
        find_hot_keys(history_df, ["record"]),
    )


def _find_nearest_neighbours(pairs_df: DataFrame) -> DataFrame:
    """Return each title's top neighbours by co-occurrence count (``borrowers``, at least two)."""
    pair_counts_df = group_items(pairs_df, "low", "high").agg(
        F.count("*").alias("borrowers")
    )
    symmetric_pairs = F.stack(F.lit(2), "low", "high", "high", "low").alias(
        "record", "other_record"
    )
    neighbours_df = pair_counts_df.filter(F.col("borrowers") > 1).select(
        symmetric_pairs, "borrowers"
    )
    return top_k(
        neighbours_df,
        ["record"],
        [F.desc("borrowers"), F.desc("other_record")],
        NUM_NEIGHBOURS,
    )


def _generate_neighbour_candidates(
    history_df: DataFrame, pairs_df: DataFrame, popularity_df: DataFrame
) -> DataFrame:
    """Score each borrowed title's neighbours by the share of its borrowers who borrowed both.

    ``record`` and ``score`` are arrays. They start with the borrowed title and a null score,
    which marks it for exclusion.
    """
    similarity = (F.col("borrowers") / (F.col("audience") + _SHRINKAGE)).cast(
        "decimal(8,7)"
    )
    candidate = F.struct(
        "other_record", (similarity * _SCORE_SCALE).cast("int").alias("score")
    )
    neighbours_df = _find_nearest_neighbours(pairs_df).join(popularity_df, "record")
    neighbours_df = neighbours_df.groupBy("record").agg(
        F.collect_list(candidate).alias("offers")
    )
    neighbours_df = neighbours_df.select(
        "record", "offers.other_record", "offers.score"
    )
    neighbours_df, metrics = materialize_with_metrics(
        neighbours_df, "neighbours", size=F.sum(F.size("score"))
    )
    can_broadcast = fits_broadcast(neighbours_df, metrics["size"] or 0)
    return lookup(
        history_df, neighbours_df, "record", "left", small=can_broadcast
    ).select(
        "usr",
        F.concat(F.array("record"), F.coalesce("other_record", F.array())).alias(
            "record"
        ),
        F.concat(F.array(F.lit(None)), F.coalesce("score", F.array())).alias("score"),
    )


def _generate_popular_candidates(
    borrowed_df: DataFrame, popularity_df: DataFrame, k: int
) -> DataFrame:
    """Return fallback candidates that cover each borrower's ``k`` most popular unborrowed titles.

    Scores are negative. In the popularity ranking, each such title is within ``k`` positions of
    the top or of a borrowed title, so only those positions are generated.
    """
    ranking_df, n_titles = materialize_with_count(
        with_global_position(popularity_df, highest_first("audience")), "chart"
    )
    can_broadcast = fits_broadcast(ranking_df, n_titles)
    positions_df = (
        lookup(borrowed_df, ranking_df, "record", small=can_broadcast)
        .select("usr", F.explode(F.array(F.lit(0), "position")).alias("after"))
        .select("usr", F.explode(F.sequence(F.col("after") + 1, F.col("after") + k)))
        .toDF("usr", "position")
        .distinct()
    )
    candidates_df = lookup(positions_df, ranking_df, "position", small=can_broadcast)
    return candidates_df.select(
        "usr", "record", (-1 / F.col("audience")).alias("score")
    )


def personal_lists(catalog: Catalog, cutoff: datetime, k: int = 10) -> DataFrame:
    """Rank the top ``k`` titles for each borrower, excluding those they borrowed by the cutoff.

    Lists with too few recommendations are padded with popular titles, whose ``score``
    is negative.
    """
    loans_df = catalog["circulation"].filter(
        F.col("xact_start") <= timestamp_ntz_lit(cutoff)
    )
    title_loans_df = titled_loans(catalog, loans_df.filter(F.col("usr").isNotNull()))
    history_df = title_loans_df.groupBy("usr", "record").agg(
        F.min("xact_start").alias("since")
    )
    history_df, metrics = materialize_with_metrics(
        history_df,
        "borrowed",
        size=F.count("*"),
        wide=F.count_if(F.col("record") >= 2**31),
    )
    n_rows = metrics["size"]
    if not metrics["wide"]:
        # Title ids dominate the shuffle size, so downcast them to 32-bit integers if they all fit.
        history_df = history_df.withColumn("record", F.col("record").cast("int"))
    borrowed_df = history_df.drop("since")
    popularity_df = borrowed_df.groupBy("record").agg(F.count("*").alias("audience"))
    with scaled_shuffle_partitions(catalog.spark, n_rows):
        candidates_df = _generate_neighbour_candidates(
            history_df, build_cooccurrence_pairs(history_df, n_rows), popularity_df
        )
        hot_keys = find_hot_keys(history_df, ["usr"])
        candidates_df = repartition_and_explode(
            candidates_df,
            "usr",
            ["record", "score"],
            n_rows * (NUM_NEIGHBOURS + 1),
            hot_keys,
        )
        recommendations_df = _select_top_unborrowed(candidates_df, k)
        recommendations_df = materialize(
            recommendations_df.withColumn("score", F.col("score") / _SCORE_SCALE),
            "picks",
        )

    complete_users_df = (
        recommendations_df.groupBy("usr").count().filter(F.col("count") == k)
    )
    fallback_users_df = (
        borrowed_df.select("usr").distinct().join(complete_users_df, "usr", "left_anti")
    )
    fallback_users_df, n_fallback_users = materialize_with_count(
        fallback_users_df, "short"
    )
    if n_fallback_users:
        fallback_history_df = lookup(
            borrowed_df,
            fallback_users_df,
            "usr",
            "left_semi",
            small=fits_broadcast(fallback_users_df, n_fallback_users),
        )
        excluded_df = fallback_history_df.unionByName(
            recommendations_df.drop("score").join(fallback_users_df, "usr", "left_semi")
        )
        candidates_df = _generate_popular_candidates(
            fallback_history_df, popularity_df, k
        )
        candidates_df = candidates_df.unionByName(excluded_df, allowMissingColumns=True)
        recommendations_df = recommendations_df.unionByName(
            _select_top_unborrowed(candidates_df, k)
        )
    ranked_df = first_k(recommendations_df, ["usr"], highest_first("score"), k)
    return ranked_df.select("usr", "rank", F.col("record").cast("long"), "score")
