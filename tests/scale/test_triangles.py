"""Triangle counting attaches to each edge only the candidate vertices that could close a triangle."""

import pytest

from linklore.graph import triangles
from linklore.plans.hot_keys import HotKeys
from linklore.plans.settings import overriding
from tests.conftest import LARGE_SCALE_SETTINGS
from tests.helpers import make_adjacency, collect_by_key


def test_clique_generates_one_candidate_per_triangle(spark, monkeypatch):
    candidate_counts = []
    original_lookup = triangles.lookup

    def spy_lookup(edges, *args, **kwargs):
        candidate_counts.append(edges.selectExpr("sum(size(above_lowest))").first()[0])
        return original_lookup(edges, *args, **kwargs)

    monkeypatch.setattr(triangles, "lookup", spy_lookup)
    clique = make_adjacency(spark, [f"{page}: 0 1 2 3 4 5" for page in range(6)])
    assert collect_by_key(triangles.page_triangles(clique)) == dict.fromkeys(
        range(6), (5, 10, 1.0)
    )
    assert candidate_counts == [20]


def test_detects_hot_keys_once_without_materializing_edges(
    spark, as_if_huge, stored_tables, monkeypatch
):
    hot_key_results = []
    original_from_counts = HotKeys.from_counts

    def spy_from_counts(*args, **kwargs):
        hot_key_results.append(original_from_counts(*args, **kwargs))
        return hot_key_results[-1]

    monkeypatch.setattr(HotKeys, "from_counts", spy_from_counts)
    wheel_graph = make_adjacency(
        spark, [f"{page}: 99 {(page + 1) % 20}" for page in range(20)]
    )
    expected_rim = dict.fromkeys(range(20), (3, 2, 2 / 3))
    assert collect_by_key(triangles.page_triangles(wheel_graph)) == expected_rim | {
        99: (20, 20, 20 / 190)
    }
    assert max(table.rows for table in stored_tables) <= 21
    assert [bool(hot_keys) for hot_keys in hot_key_results] == [True]


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_SETTINGS], ids=["small", "huge"])
def test_nulls_duplicates_and_self_links_add_no_neighbours(spark, settings):
    linked_rows = [
        (1, [2, 3]),
        (1, [2, 3]),
        (2, [3, 1, 2, None]),
        (4, [3] * 9),
        (3, []),
    ]
    isolated_rows = [(5, [5, 5]), (6, []), (7, None), (8, [None]), (None, [1, 9])]
    adjacency = spark.createDataFrame(
        linked_rows + isolated_rows, "page_id bigint, links array<bigint>"
    )
    with overriding(spark, settings):
        result = collect_by_key(triangles.page_triangles(adjacency))
    expected_linked = {1: (2, 1, 1.0), 2: (2, 1, 1.0), 3: (3, 1, 1 / 3), 4: (1, 0, 0.0)}
    assert result == expected_linked | dict.fromkeys([5, 6, 7, 8, None], (0, 0, 0.0))
