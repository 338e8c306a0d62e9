"""Tiled title embeddings for large graphs match the join-based ones, with far less shuffling."""

import re

import numpy as np
import pytest

from shelflists.catalog import ParquetCatalog
from shelflists.learning.themes import (
    _EMBEDDING_COLUMNS,
    _TitleFeatureGraph,
    build_theme_lists,
)
from shelflists.session import session_settings
from tests.library import marc

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def assert_same_points(spark, catalog):
    graph = _TitleFeatureGraph(catalog)

    def collect_embeddings():
        return sorted(
            graph.place_titles(seed=1)
            .select("record", "borrowers", *_EMBEDDING_COLUMNS)
            .collect()
        )

    joined = collect_embeddings()
    with session_settings(spark, NO_BROADCAST_CONF):
        tiled = collect_embeddings()
    assert joined and [row[:2] for row in tiled] == [row[:2] for row in joined]
    np.testing.assert_allclose(
        [row[2:] for row in tiled], [row[2:] for row in joined], atol=1e-6
    )


def test_tiled_embeddings_match_join_based_embeddings(spark, hostile_dir):
    assert_same_points(spark, ParquetCatalog(spark, hostile_dir))


def test_tiled_embeddings_handle_empty_tiles(spark, library):
    library.title(1, marc(title="ships"))
    library.loan(library.copy(2**40), usr=5, times=2)
    assert_same_points(spark, library.catalog())


@pytest.mark.usefixtures("at_scale")
def test_empty_graph_has_no_themes(spark, empty_dir):
    assert build_theme_lists(ParquetCatalog(spark, empty_dir)).isEmpty()


@pytest.mark.usefixtures("at_scale")
def test_partial_embedding_sums_are_not_shuffled_per_title(spark, hostile_dir, capsys):
    _TitleFeatureGraph(ParquetCatalog(spark, hostile_dir)).place_titles(
        seed=1
    ).explain()
    assert not re.search(r"keys=\[record#\w+\].*partial_sum", capsys.readouterr().out)
