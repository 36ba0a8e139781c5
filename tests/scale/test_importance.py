"""PageRank and HITS scores stay packed in blocks across all iterations."""

import pytest

from linklore.graph import importance
from tests import brute_force
from tests.helpers import make_adjacency, collect_by_key

GRAPH = {1: [2, 2, 3], 2: [2, 3], 3: [1, 4], 4: [], 5: [1], 6: []}
LINES = [f"{page}: {' '.join(map(str, targets))}" for page, targets in GRAPH.items()]


def test_page_rank_does_not_materialize_page_rows_per_iteration(spark, stored_tables):
    scores = collect_by_key(importance.page_rank(make_adjacency(spark, LINES)))
    assert scores == pytest.approx(brute_force.page_rank(GRAPH, GRAPH), rel=1e-9)
    assert len(stored_tables) < 10


def test_league_page_rank_does_not_materialize_page_rows_per_iteration(
    spark, stored_tables
):
    scores = collect_by_key(
        importance.page_rank(make_adjacency(spark, LINES), [2, 6, 7])
    )
    assert scores == pytest.approx(brute_force.page_rank(GRAPH, {2, 6}), rel=1e-9)
    assert len(stored_tables) < 10


def test_hits_does_not_materialize_page_rows_per_iteration(spark, stored_tables):
    scores = importance.hubs_and_authorities(make_adjacency(spark, LINES))
    for score_col, expected in zip(
        ["hub", "authority"], brute_force.hubs_and_authorities(GRAPH), strict=True
    ):
        assert collect_by_key(scores.select("page_id", score_col)) == pytest.approx(
            expected, rel=1e-9
        )
    assert len(stored_tables) < 10


def test_sparse_league_page_rank_scores_are_stored_compactly(spark, stored_tables):
    ring = spark.range(20_000).selectExpr(
        "id AS page_id", "array((id + 1) % 20000) AS links"
    )
    scores = collect_by_key(
        importance.page_rank(ring, [0], iterations=2).filter("score > 0")
    )
    assert scores == pytest.approx({0: 0.15, 1: 0.15 * 0.85, 2: 0.85**2}, rel=1e-9)
    assert (
        max(table.size_bytes for table in stored_tables if "data" in table.df.columns)
        < 20_000
    )
