"""Weakly and strongly connected components of the link graph."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from linklore.graph.contraction import connected_components
from linklore.graph.flooding import HubMerge, merge_around_hub
from linklore.graph.forwarding import resolve_forwarding_pages
from linklore.graph.iteration import (
    EdgeIndex,
    advance_state,
    label_ends,
    assign_component_ids,
    iterate_until_converged,
)
from linklore.graph.search import search_levels
from linklore.operators.joins import lookup
from linklore.operators.links import (
    all_pages,
    distinct_links,
    neighbour_pairs,
    reverse_edges,
)
from linklore.plans.materialize import Materialized, materialize, read_union

FORWARD, BACKWARD = 1, 2
BOTH_DIRECTIONS = FORWARD | BACKWARD
# Region names, indexed by the bitmask of directions in which a search from the core reaches a page.
REGIONS = ("other", "out", "in", "core")
# Trimming repeats while each pass retains at most this fraction of the edges.
TRIM_RATIO_THRESHOLD = 0.7


def link_islands(adjacency: DataFrame) -> DataFrame:
    """Return the weakly connected components as ``(page_id, island_id, island_size)``."""
    adjacency_df = materialize(adjacency).df
    labels = connected_components(neighbour_pairs(adjacency_df)).df.withColumnRenamed(
        "node", "page_id"
    )
    pages = all_pages(adjacency_df).join(labels, "page_id", "left")
    return assign_component_ids(
        pages.withColumn("label", coalesce("label", "page_id")),
        "island_id",
        "island_size",
    )


def strong_components(adjacency: DataFrame) -> DataFrame:
    """Return the strongly connected components as ``(page_id, component_id, component_size, region)``.

    The largest component is the ``core``. Other pages reach it (``in``), are reachable from it
    (``out``) or neither (``other``). Link graphs typically have a giant component, so most of it is first
    merged into one page, leaving few edges. Chains are then contracted in O(log n) steps. A forward and
    backward search finds the rest of the giant component, and the small remainder is split by colouring.
    """
    hub_merge = merge_around_hub(adjacency)
    adjacency_df = hub_merge.adjacency
    links = materialize(distinct_links(adjacency_df)).df
    endpoints = (
        _add_reverse_edges(links)
        .select("src", "open")
        .union(adjacency_df.select("page_id", lit(0)))
    )
    n_out, n_in = (
        count_if(col("open") == direction) for direction in (FORWARD, BACKWARD)
    )
    degree_aggs = (n_in + n_out).alias("degree"), least(n_in, n_out).alias("through")
    is_hub = col("page_id") == hub_merge.hub
    hub_size = when(is_hub, hub_merge.size)
    pages = materialize(
        endpoints.groupBy(col("src").alias("page_id")).agg(*degree_aggs),
        pivot=F.max(struct(greatest("through", hub_size), "page_id"))["page_id"],
    )
    pivot = pages.metrics["pivot"]
    nodes, edges = _contract_chains(pages.df, links, pivot)
    reachability = _compute_reachability(edges, nodes, pivot)

    # A component never spans two regions, so edges between regions can be dropped.
    remaining_edges = label_ends(edges, reachability, "reached", "degree").filter(
        f"src_label = dst_label AND src_label != {BOTH_DIRECTIONS}"
    )
    label = when(col("reached") == BOTH_DIRECTIONS, pivot).otherwise(
        coalesce("label", "page_id")
    )
    small_components = _label_components_by_colouring(
        remaining_edges.select("src", "dst")
    )
    labelled = reachability.df.join(small_components, "page_id", "left").withColumn(
        "label", label
    )
    node_components = assign_component_ids(labelled, "group", "n_nodes").selectExpr(
        "page_id AS node", "reached", "group", "n_nodes"
    )
    # The pages of a chain are strongly connected only if the chain lies on a cycle.
    cycle_label = when(col("closed") | (col("n_nodes") > 1), col("group"))
    expanded = lookup(nodes, node_components, "node").withColumn(
        "label", coalesce(cycle_label, "page_id")
    )
    components = assign_component_ids(
        expanded.select("page_id", "label", "reached"), "component_id", "component_size"
    )
    components = _adjust_for_merged_pages(materialize(components).df, hub_merge)

    core = components.orderBy(desc("component_size"), desc("component_id")).first()
    if core and core.reached != BOTH_DIRECTIONS:
        nodes, edges = _contract_chains(pages.df, links, core.page_id)
        reached = _compute_reachability(edges, nodes, core.page_id).df.selectExpr(
            "page_id AS node", "reached"
        )
        components = components.drop("reached").join(
            lookup(nodes, reached, "node"), "page_id"
        )
    if hub := components.filter(is_hub).first():
        is_merged = col("reached") == BOTH_DIRECTIONS
        columns = {
            "component_id": when(is_merged, hub.component_id).otherwise(col("page_id")),
            "component_size": when(is_merged, hub.component_size).otherwise(1),
            "reached": col("reached").bitwiseAND(hub.reached),
        }
        components = components.select("page_id", *columns).unionByName(
            hub_merge.settled.withColumns(columns)
        )
    region = lit(list(REGIONS))[col("reached")].alias("region")
    return components.select("page_id", "component_id", "component_size", region)


def _adjust_for_merged_pages(components: DataFrame, hub_merge: HubMerge) -> DataFrame:
    """Update the id and size of the hub's component to include the pages merged into the hub."""
    hub = components.filter(col("page_id") == hub_merge.hub).first()
    if not hub:
        return components
    updates = {
        "component_id": min(hub.component_id, hub_merge.least_id),
        "component_size": hub.component_size + hub_merge.size - 1,
    }
    contains_hub = col("component_id") == hub.component_id
    return components.withColumns(
        {
            name: when(contains_hub, updates[name]).otherwise(col(name))
            for name in updates
        }
    )


def _contract_chains(
    pages: DataFrame, links: DataFrame, pivot: int | None
) -> tuple[Materialized, DataFrame]:
    """Contract chains and return the page-to-``node`` mapping and the edges between nodes.

    A chain of pages with in-degree and out-degree 1 becomes one node, marked ``closed`` if it is a cycle.
    The search ``pivot`` is never contracted.
    """
    chain_pages = materialize(
        pages.filter("degree = 2 AND through = 1").filter(col("page_id") != pivot)
    )
    chain_edges = materialize(
        label_ends(links, chain_pages, "degree", "degree").select("src", "dst")
    ).df
    chain_ends = resolve_forwarding_pages(
        chain_edges.select("src", array("dst")).toDF("page_id", "links")
    )
    cycle_edges = chain_edges.join(
        chain_ends.filter("final_id IS NULL").select(col("page_id").alias("src")), "src"
    )
    cycle_labels = connected_components(cycle_edges).df.toDF("page_id", "loop")
    nodes = materialize(
        pages.join(chain_ends, "page_id", "left")
        .join(cycle_labels, "page_id", "left")
        .selectExpr(
            "page_id",
            "degree",
            "coalesce(loop, final_id, page_id) AS node",
            "loop IS NOT NULL AS closed",
        )
    )
    edges = (
        label_ends(links, nodes, "node", "degree")
        .select("src_label", "dst_label")
        .toDF("src", "dst")
    )
    return nodes, materialize(edges.filter("src != dst")).df


def _add_reverse_edges(links: DataFrame) -> DataFrame:
    """Return each edge and its reverse, with ``open`` set to the search direction that may traverse it."""
    backward = reverse_edges(links).withColumn("open", lit(BACKWARD))
    return links.withColumn("open", lit(FORWARD)).unionByName(backward)


def _compute_reachability(
    links: DataFrame, nodes: Materialized, pivot: int | None
) -> Materialized:
    """Return ``(page_id, degree, reached)``, with a bitmask of the directions reaching each node from ``pivot``."""
    pages = nodes.df.filter("page_id = node").select("page_id", "degree")
    start = pages.filter(col("page_id") == pivot).selectExpr(
        "page_id", f"{BOTH_DIRECTIONS}L AS searches"
    )
    visited = read_union(search_levels(_add_reverse_edges(links), start))
    reached = visited.groupBy("page_id").agg(bit_or("searches").alias("reached"))
    return materialize(pages.join(reached, "page_id", "left").fillna(0, ["reached"]))


def _label_components_by_colouring(links: DataFrame) -> DataFrame:
    """Return ``(page_id, label)`` for at least the pages on a cycle; each label is a page in the component.

    Each page is coloured with its minimum ancestor and minimum descendant in a pseudo-random order.
    If both are the same page, it belongs to that page's component. An edge whose endpoints have
    different colours cannot lie on a cycle and is dropped before the next iteration.
    """
    label_tables = [materialize(links.limit(0).toDF("page_id", "label"))]
    edges = _trim_edges(links)
    while edges.rows:
        colours = _find_min_ancestor_and_descendant(edges.df, seed=len(label_tables))
        resolved = colours.filter("ancestor = descendant")
        label_tables.append(
            materialize(
                resolved.select("page_id", col("ancestor.page_id").alias("label"))
            )
        )
        pair = struct("ancestor", "descendant").alias("pair")
        unresolved = colours.filter("ancestor != descendant").select("page_id", pair)
        same_colour_edges = label_ends(edges.df, unresolved, "pair").filter(
            "src_label = dst_label"
        )
        edges = _trim_edges(same_colour_edges.select("src", "dst"))
    return read_union(label_tables)


def _trim_edges(links: DataFrame) -> Materialized:
    """Repeatedly drop the edges of source and sink pages until a pass removes too few."""
    edges = materialize(links)
    while previous_count := edges.rows:
        edges = advance_state(edges, partial(_drop_source_and_sink_edges, edges.df))
        if edges.rows > TRIM_RATIO_THRESHOLD * previous_count:
            break
    return edges


def _drop_source_and_sink_edges(edges: DataFrame) -> DataFrame:
    pages = (
        _add_reverse_edges(edges)
        .groupBy(col("src").alias("page_id"))
        .agg(
            (bit_or("open") == BOTH_DIRECTIONS).alias("passable"),
            count("*").alias("degree"),
        )
    )
    return (
        label_ends(edges, pages, "passable", "degree")
        .filter("src_label AND dst_label")
        .select("src", "dst")
    )


def _find_min_ancestor_and_descendant(links: DataFrame, seed: int) -> DataFrame:
    """Return ``(page_id, ancestor, descendant)``: the minimum of each by hash, including the page itself."""
    sort_key = struct(xxhash64(lit(seed), "page_id").alias("priority"), "page_id")
    pages = _add_reverse_edges(links).select(col("src").alias("page_id")).distinct()
    initial_state = pages.withColumns(
        {"ancestor": sort_key, "descendant": sort_key, "changed": lit(True)}
    )
    is_forward = col("open") == FORWARD

    def propagate_colours(state: DataFrame, _iteration: int) -> DataFrame:
        messages = index.follow(state.filter("changed")).select(
            "page_id",
            when(is_forward, col("ancestor")).alias("ancestor"),
            when(~is_forward, col("descendant")).alias("descendant"),
        )
        previous_state = state.withColumn("before", struct("ancestor", "descendant"))
        return (
            previous_state.unionByName(messages, allowMissingColumns=True)
            .groupBy("page_id")
            .agg(
                *(
                    F.min(name).alias(name)
                    for name in ("ancestor", "descendant", "before")
                )
            )
            .withColumn("changed", struct("ancestor", "descendant") != col("before"))
            .drop("before")
        )

    with EdgeIndex(_add_reverse_edges(links)) as index:
        return iterate_until_converged(initial_state, propagate_colours, col("changed"))
