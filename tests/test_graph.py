"""The iterative graph algorithms match their brute-force reference implementations."""

import random
from itertools import pairwise, permutations

import pytest

from linklore.graph import peeling
from linklore.graph.components import link_islands, strong_components
from linklore.graph.forwarding import resolve_forwarding_pages
from linklore.graph.importance import hubs_and_authorities, page_rank
from linklore.graph.peeling import link_core
from linklore.operators.links import link_edges
from linklore.sources.crawl import Crawl
from linklore.sources.folders import Folder
from tests import brute_force
from tests.helpers import (
    make_adjacency,
    collect_by_key,
    rows,
    run_sql,
    runs,
    targets_by_page,
)


def from_edges(spark, edges):
    """Build an adjacency DataFrame and the equivalent adjacency dict from an edge list."""
    graph = {page: [] for edge in edges for page in edge}
    for src, dst in edges:
        graph[src].append(dst)
    return make_adjacency(spark, [f"{src}: {dst}" for src, dst in edges]), graph


@runs("page_rank")
def test_page_rank(query):
    graph = targets_by_page(query.data_dir)
    scores = collect_by_key(query.result)
    assert scores == pytest.approx(brute_force.page_rank(graph, graph), rel=1e-9)
    assert sum(scores.values()) == pytest.approx(1)


@runs("league_page_rank")
def test_league_page_rank(query):
    graph = targets_by_page(query.data_dir)
    members = {
        page for (page,) in rows(run_sql("league_pages", query.data_dir))
    } & graph.keys()
    expected = brute_force.page_rank(graph, members)
    assert collect_by_key(query.result) == pytest.approx(expected, rel=1e-9)


def test_page_rank_is_empty_if_no_league_member_is_in_graph(spark):
    assert page_rank(make_adjacency(spark, ["1: 2"]), league=[3]).collect() == []


@runs("hubs_and_authorities")
def test_hubs_and_authorities(query):
    graph = targets_by_page(query.data_dir)
    hubs, authorities = brute_force.hubs_and_authorities(graph)
    scores = collect_by_key(query.result)
    assert {page: hub for page, (hub, _) in scores.items()} == pytest.approx(
        hubs, rel=1e-9
    )
    assert {
        page: authority for page, (_, authority) in scores.items()
    } == pytest.approx(authorities, rel=1e-9)


def test_hits_scores_are_zero_without_links(spark):
    scores = hubs_and_authorities(make_adjacency(spark, ["1: 1", "2:"]), iterations=2)
    assert rows(scores) == [(1, 0.0, 0.0), (2, 0.0, 0.0)]


@runs("link_islands")
def test_connected_components(query):
    graph = targets_by_page(query.data_dir)
    assert collect_by_key(query.result) == brute_force.connected_components(graph)


@pytest.mark.background
def test_long_chain_is_one_connected_component(spark):
    adjacency, _ = from_edges(spark, list(pairwise(range(5, 505))))
    assert set(collect_by_key(link_islands(adjacency)).values()) == {(5, 500)}


@runs("strong_components")
def test_strong_components(query):
    graph = targets_by_page(query.data_dir)
    assert collect_by_key(query.result) == brute_force.strong_components(graph)


@pytest.mark.background
def test_core_need_not_contain_highest_degree_page(spark):
    clique = list(permutations([1, 2, 3], 2))
    cycles = [
        edge
        for start in (10, 20)
        for edge in pairwise([*range(start, start + 4), start])
    ]
    bridges = [(3, 10), (11, 20), (21, 30), (30, 31), (31, 30), (2, 40)]
    adjacency, graph = from_edges(spark, clique + cycles + bridges)
    components = collect_by_key(strong_components(adjacency))
    assert components == brute_force.strong_components(graph)
    assert components[21] == (20, 4, "core")


def test_strong_components_converge_in_few_iterations_on_long_chain(
    spark, stored_tables
):
    chain = [*range(1000), 5000, *range(1000, 1999)]
    components = collect_by_key(
        strong_components(from_edges(spark, list(pairwise(chain)))[0])
    )
    regions = ["in"] * 1000 + ["core"] + ["out"] * 999
    assert components == {
        page: (page, 1, region) for page, region in zip(chain, regions, strict=True)
    }
    assert len(stored_tables) < 80


@pytest.mark.background
def test_core_is_highest_page_id_when_graph_has_no_links(spark):
    components = strong_components(make_adjacency(spark, ["1: 1", "2:"]))
    assert rows(components) == [(1, 1, 1, "other"), (2, 2, 1, "core")]


@runs("orphan_cascade")
def test_orphan_cascade(query):
    graph = targets_by_page(query.data_dir)
    sources = {page for _, page, _ in rows(run_sql("adjacency", query.data_dir))}
    expected = brute_force.orphan_cascade(graph, sources)
    assert collect_by_key(query.result) == expected


@pytest.mark.usefixtures("as_if_huge")
def test_later_cascade_iterations_materialize_only_affected_pages(
    spark, stored_tables, monkeypatch
):
    monkeypatch.setattr(peeling, "WAVES_PER_MERGE", 3)
    adjacency, _ = from_edges(spark, list(pairwise([*range(1000), 10])))
    assert collect_by_key(peeling.orphan_cascade(adjacency)) == {
        page: page + 1 for page in range(10)
    }
    assert max(table.rows for table in stored_tables[3:]) <= 10
    assert sum(Folder(spark, table.path).exists() for table in stored_tables) <= 5


@runs("link_core", on=["sample"])
def test_link_core(query):
    expected = brute_force.core(targets_by_page(query.data_dir), 8)
    assert expected
    assert collect_by_key(query.result) == expected


@pytest.mark.background(as_if_huge=True)
def test_link_core_with_custom_k(spark, awkward_dir):
    expected = brute_force.core(targets_by_page(awkward_dir), 4)
    assert expected
    assert (
        collect_by_key(link_core(Crawl(spark, awkward_dir).adjacency(), 4)) == expected
    )


@runs("resolve_forwarding_pages")
def test_resolve_forwarding_pages(query):
    graph = targets_by_page(query.data_dir)
    assert collect_by_key(query.result) == brute_force.resolve_redirects(graph)


@runs("resolved_in_degree")
def test_resolved_in_degree(query):
    assert collect_by_key(query.result) == brute_force.resolved_in_degree(
        targets_by_page(query.data_dir)
    )


@pytest.mark.background
def test_redirect_resolution_handles_long_chains_and_cycles(spark):
    cycle_with_tail = pairwise([*range(1000, 1040), 1008])
    adjacency, graph = from_edges(spark, [*pairwise(range(300)), *cycle_with_tail])
    assert collect_by_key(
        resolve_forwarding_pages(adjacency)
    ) == brute_force.resolve_redirects(graph)


@runs("page_triangles")
def test_page_triangles(query):
    graph = targets_by_page(query.data_dir)
    assert collect_by_key(query.result) == brute_force.triangles(graph)
