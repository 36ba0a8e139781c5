"""The giant component is contracted into a single vertex before any join on edges."""

import pytest

from linklore.graph.components import strong_components
from linklore.graph.flooding import merge_around_hub
from tests import brute_force
from tests.helpers import make_adjacency, collect_by_key


def adjacency(spark, graph):
    return make_adjacency(
        spark,
        [f"{page}: {' '.join(map(str, targets))}" for page, targets in graph.items()],
    )


def test_giant_component_edges_are_not_materialized_as_rows(spark, stored_tables):
    graph = {page: [*range(40)] for page in range(40)} | {
        page: [page + 1] for page in range(100, 125)
    }
    graph |= {0: [*range(40), 50, 100], 125: [1], 50: [], 60: [2, 61], 61: []}
    assert collect_by_key(
        strong_components(adjacency(spark, graph))
    ) == brute_force.strong_components(graph)
    assert max(table.rows for table in stored_tables) < 2 * len(graph)


@pytest.mark.background
def test_traversal_continues_while_expanding_quickly(spark):
    tree = {
        page: [2 * page, 2 * page + 1] if page < 1024 else [1]
        for page in range(1, 2048)
    }
    result = merge_around_hub(adjacency(spark, tree))
    assert (result.hub, result.size, collect_by_key(result.adjacency)) == (
        1,
        len(tree),
        {1: []},
    )


@pytest.mark.background
def test_sinks_and_sources_of_hub_component_are_classified_relative_to_core(spark):
    graph = {
        1: [2, 3, 40],
        2: [1, 3],
        3: [1, 2, 41],
        40: [],
        41: [],
        50: [3, 10],
        51: [3],
        60: [],
    }
    graph |= {10: [11, 40], 11: [12], 12: [10]}
    assert collect_by_key(
        strong_components(adjacency(spark, graph))
    ) == brute_force.strong_components(graph)
