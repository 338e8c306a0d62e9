"""Theme discovery by clustering titles that share borrowers and vocabulary.

Borrowers and record words are both *features* of a title (the ``trait`` column). Each title's
embedding is randomly initialized and repeatedly replaced by the average over titles that share
its features, so related titles converge (power iteration clustering; Lin and Cohen, 2010).
Averaging through the features avoids pairwise comparisons and keeps the cost linear. K-means
then clusters the embeddings into themes.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer, StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflists.catalog import Catalog
from shelflists.defaults import MAX_LIST_SIZE
from shelflists.functions import marc
from shelflists.functions.availability import is_real_record
from shelflists.learning.tiles import TiledGraph, estimate_block_count
from shelflists.operators.holdings import borrowed_titles
from shelflists.operators.joins import (
    broadcast_if_fits,
    fits_broadcast,
    find_hot_keys,
    salted_join,
)
from shelflists.operators.ranking import highest_first, salted_top_k, top_k
from shelflists.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_EMBEDDING_COLUMNS = [f"axis_{dim}" for dim in range(16)]
_AVERAGING_PASSES = 3
_MIN_WEIGHT = 0.01
_WORDS_PER_THEME_NAME = 3


def _count_borrowers() -> Column:
    return F.count_if(F.col("word").isNull()).alias("borrowers")


class _TitleFeatureGraph:
    """Bipartite graph of titles and features. ``word`` is null where the feature is a borrower."""

    def __init__(self, catalog: Catalog) -> None:
        records_df = catalog["record_entry"].filter(is_real_record("id"))
        words_df = records_df.select("id", F.explode(marc.subfield_words())).toDF(
            "record", "word"
        )
        edges_df = words_df.unionByName(
            borrowed_titles(catalog, catalog["circulation"]), allowMissingColumns=True
        )
        edges_df = edges_df.select(
            "record", F.xxhash64("word", "usr").alias("trait"), "word"
        )
        self.links, self._sizes = materialize_with_metrics(
            edges_df,
            "traits",
            links=F.count("*"),
            titles=F.approx_count_distinct("record"),
            traits=F.approx_count_distinct("trait"),
        )
        self._titles = self._sizes["titles"]

    def join(self, table: DataFrame, join_key: str) -> DataFrame:
        """Join the edges to a table with one row per title or per feature, salting hot keys."""
        return salted_join(
            self.links,
            table,
            [join_key],
            "inner",
            find_hot_keys(self.links, [join_key]),
        )

    def place_titles(self, seed: int) -> DataFrame:
        """Compute each title's embedding and its number of ``borrowers``."""
        random_bits = F.xxhash64("record", F.lit(seed))
        if fits_broadcast(self.links, self._sizes["links"]):
            return self._average_by_joins(random_bits)
        titles_df = self.links.groupBy("record").agg(
            F.count("*").alias("links"), _count_borrowers()
        )
        titles_df = titles_df.withColumn(
            "start", F.pmod(random_bits, 2 ** len(_EMBEDDING_COLUMNS))
        )
        tiled_graph = TiledGraph(
            self.links, titles_df, estimate_block_count(**self._sizes)
        )
        return tiled_graph.averaged(
            _EMBEDDING_COLUMNS, _AVERAGING_PASSES, self._titles, _MIN_WEIGHT
        )

    def _average_by_joins(self, random_bits: Column) -> DataFrame:
        """Embed a small graph using joins, which shuffle up to one vector per edge twice a pass."""
        # Downweight best-sellers and stop words, which would otherwise merge all clusters.
        title_weight = (1 / F.sqrt(F.count("*"))).alias("weight")
        idf = F.log(F.lit(self._titles) / F.count("*"))
        feature_weight = F.greatest(idf, F.lit(_MIN_WEIGHT)).alias("weight")
        weighted_means = [
            (F.sum(F.col(x) * F.col("weight")) / F.sum("weight")).alias(x)
            for x in _EMBEDDING_COLUMNS
        ]
        initial_embedding = {
            column: F.getbit(random_bits, F.lit(bit))
            for bit, column in enumerate(_EMBEDDING_COLUMNS)
        }

        titles_df = (
            self.links.groupBy("record")
            .agg(title_weight)
            .withColumns(initial_embedding)
        )
        for _ in range(_AVERAGING_PASSES):
            features_df = (
                self.join(titles_df, "record")
                .groupBy("trait")
                .agg(feature_weight, *weighted_means)
            )
            edges_by_title = self.join(features_df, "trait").groupBy("record")
            titles_df = edges_by_title.agg(
                title_weight, _count_borrowers(), *weighted_means
            )
        return titles_df


def _assign_themes(embeddings_df: DataFrame, themes: int, seed: int) -> DataFrame:
    """Cluster the title embeddings with k-means and add the cluster id as ``theme``."""
    embeddings_df, n_titles = materialize_with_count(embeddings_df, "title-points")
    if min(n_titles, themes) < 2:
        return embeddings_df.withColumn("theme", F.lit(1).cast("long"))
    vectors_df = VectorAssembler(
        inputCols=_EMBEDDING_COLUMNS, outputCol="point"
    ).transform(embeddings_df)
    scaler = StandardScaler(inputCol="point", outputCol="centred", withMean=True).fit(
        vectors_df
    )
    vectors_df = Normalizer(inputCol="centred", outputCol="features").transform(
        scaler.transform(vectors_df)
    )
    clustered_df = (
        KMeans(k=themes, seed=seed, maxIter=10).fit(vectors_df).transform(vectors_df)
    )
    return clustered_df.withColumn("theme", (F.col("prediction") + 1).cast("long"))


def _generate_theme_names(theme_edges_df: DataFrame) -> DataFrame:
    """Build each theme's ``name`` from words that are both frequent in it and specific to it."""
    relevance = (
        F.col("count")
        * F.col("count")
        / F.sum("count").over(Window.partitionBy("word"))
    )
    word_counts_df = (
        theme_edges_df.dropna(subset="word").groupBy("theme", "word").count()
    )
    sort_order = [F.desc("telling"), F.asc("word")]
    top_words_df = top_k(
        word_counts_df.withColumn("telling", relevance),
        ["theme"],
        sort_order,
        _WORDS_PER_THEME_NAME,
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    return top_words_df.groupBy("theme").agg(
        F.array_join(ranked_words, ", ").alias("name")
    )


def build_theme_lists(
    catalog: Catalog, themes: int = 20, places: int = MAX_LIST_SIZE, seed: int = 1
) -> DataFrame:
    """Build up to ``themes`` lists, each with its theme's top ``places`` titles by ``borrowers``.

    ``name`` holds the theme's most distinctive words and ``theme_titles`` its total title count.
    """
    graph = _TitleFeatureGraph(catalog)
    assignments_df = _assign_themes(graph.place_titles(seed), themes, seed)
    assignments_df = materialize(
        assignments_df.select("record", "theme", "borrowers"), "themes"
    )
    theme_sizes_df = assignments_df.groupBy("theme").agg(
        F.count("*").alias("theme_titles")
    )
    return (
        salted_top_k(assignments_df, ["theme"], highest_first("borrowers"), places)
        .join(broadcast_if_fits(theme_sizes_df, themes), "theme")
        .join(
            broadcast_if_fits(
                _generate_theme_names(graph.join(assignments_df, "record")), themes
            ),
            "theme",
            "left",
        )
        .select("theme", "name", "theme_titles", "rank", "record", "borrowers")
    )
