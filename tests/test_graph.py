"""Tests for connected components and hashtag polarity propagation."""

import random
from itertools import pairwise

import pytest

from gleanery.operators import graph
from gleanery.operators.graph import connected_components
from gleanery.operators.hashtags import MAX_PAIRED_TAGS, propagate_hashtag_polarity
from gleanery.sources.scratch import store
from tests.support import assert_rows_equal


@pytest.mark.parametrize("finishing_edges", [0, 30, 1000])
def test_long_chains_and_stars_are_single_components(
    spark, monkeypatch, finishing_edges
):
    monkeypatch.setattr(graph, "FINISHING_EDGES", finishing_edges)
    shuffled_nodes = random.Random(7).sample(range(60), 60)
    components = [shuffled_nodes, list(range(100, 140)), list(range(200, 220))]
    edges = [
        *pairwise(components[0]),
        *pairwise(components[1]),
        *((219, n) for n in components[2][:-1]),
    ]
    actual_df = connected_components(
        spark.createDataFrame(edges, "a int, b int").checkpoint()
    )
    assert_rows_equal(
        actual_df,
        [(node, min(component)) for component in components for node in component],
    )


@pytest.mark.parametrize("bridges", [[], [(49, 99)]])
def test_coalesces_only_edges_remaining_after_contraction(spark, monkeypatch, bridges):
    star_edges = [(hub, hub + spoke) for hub in (0, 50) for spoke in range(1, 50)]
    edges_df = spark.createDataFrame(star_edges + bridges, "a int, b int").checkpoint()
    coalesced_row_counts = []
    original_coalesce = type(edges_df).coalesce

    def coalesce_spy(df, num_partitions):
        coalesced_row_counts.append(df.count())
        return original_coalesce(df, num_partitions)

    monkeypatch.setattr(type(edges_df), "coalesce", coalesce_spy)
    expected = [(node, 0 if bridges or node < 50 else 50) for node in range(100)]
    assert_rows_equal(connected_components(edges_df), expected)
    assert sum(coalesced_row_counts) == len(bridges)


@pytest.mark.parametrize(
    ("edges", "expected"),
    [([], []), ([(1, 1), (3, 2), (2, 3), (2, 3)], [(1, 1), (2, 2), (3, 2)])],
)
def test_handles_empty_graph_self_loops_and_duplicate_edges(spark, edges, expected):
    actual_df = connected_components(
        store(spark.createDataFrame(edges, "a int, b int"))
    )
    assert_rows_equal(actual_df, expected)


def test_post_over_hashtag_limit_matches_pairwise_propagation(spark, at_scale):
    hashtags = [f"#tag{n}" for n in range(MAX_PAIRED_TAGS + 4)]
    # These posts are synthetic test data.
    texts = [" ".join(["#joy", *hashtags]), "#fear #rain", "#far #away"]
    edge_weight = 1 / len(hashtags)
    expected = [
        (tag, edge_weight + (1 - edge_weight) * edge_weight, 0.0) for tag in hashtags
    ]
    expected += [("#joy", 1.0, 0.0), ("#fear", 0.0, 1.0), ("#rain", 0.0, 1.0)]
    expected += [("#far", 0.0, 0.0), ("#away", 0.0, 0.0)]
    posts_df = spark.createDataFrame(texts, "string").toDF("text")
    assert_rows_equal(propagate_hashtag_polarity(posts_df, steps=2), expected)
