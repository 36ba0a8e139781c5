"""Triangle counts and local clustering coefficients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    sort_array,
    struct,
    when,
)

from linklore.graph.iteration import label_ends
from linklore.operators.joins import lookup
from linklore.operators.links import neighbour_pairs
from linklore.plans.hot_keys import HotKeys
from linklore.plans.materialize import (
    Materialized,
    materialize,
    materialize_by_condition,
)
from linklore.plans.parallelism import repartition_for_aggregation


def page_triangles(adjacency: DataFrame) -> DataFrame:
    """Return ``(page_id, n_neighbours, n_triangles, clustering)`` for every page.

    ``clustering`` is the local clustering coefficient: the fraction of neighbour pairs that are linked.
    """
    graph = materialize(adjacency, n_links=F.sum(array_size("links")))
    isolated, linked = materialize_by_condition(
        _count_links(graph.df), col("n_links") == 0
    )
    hot_keys = HotKeys.from_counts(
        linked.df, ["page_id"], "n_links", total=graph.metrics["n_links"]
    )
    oriented = materialize(
        _build_oriented_adjacency(neighbour_pairs(graph.df), linked, hot_keys)
    )
    partial_counts = (
        isolated.df.selectExpr("page_id", "0 AS n_neighbours", "0 AS n_triangles")
        .union(
            _emit_endpoint_counts(oriented.df, col("above")).selectExpr(
                "page_id", "n", "0"
            )
        )
        .union(
            _find_triangle_vertices(oriented, hot_keys).selectExpr("page_id", "0", "1")
        )
    )
    degree = col("n_neighbours").cast("double")
    clustering = when(
        degree > 1, col("n_triangles") / (degree * (degree - 1) / 2)
    ).otherwise(0.0)
    return (
        partial_counts.groupBy("page_id")
        .agg(
            F.sum("n_neighbours").alias("n_neighbours"),
            F.sum("n_triangles").alias("n_triangles"),
        )
        .withColumn("clustering", clustering)
    )


def _count_links(adjacency: DataFrame) -> DataFrame:
    """Count each page's links to and from other pages as ``n_links``, including duplicates."""
    non_self_links = coalesce(
        F.filter("links", lambda target: target != col("page_id")), array()
    )
    return (
        _emit_endpoint_counts(adjacency, non_self_links)
        .groupBy("page_id")
        .agg(F.sum("n").alias("n_links"))
    )


def _emit_endpoint_counts(pages: DataFrame, targets: Column) -> DataFrame:
    """Emit ``(page_id, n)`` for each row's page with its number of ``targets``, and for each target with 1."""
    endpoints = pages.select("page_id", targets.alias("targets")).selectExpr(
        "size(targets) AS n_targets",
        "posexplode(concat(array(page_id), targets)) AS (place, page_id)",
    )
    return endpoints.selectExpr("page_id", "if(place = 0, n_targets, 1) AS n")


def _build_oriented_adjacency(
    pairs: DataFrame, link_counts: Materialized, hot_keys: HotKeys
) -> DataFrame:
    """List each edge once, under its lower-degree endpoint, with ``above`` sorted by ascending rank.

    Any page has at most sqrt(2 * links) higher-ranked neighbours. Including duplicate links in the
    degree preserves that bound and allows pages to be ranked before ``pairs`` is computed.
    """
    src = col("src")
    dst = col("dst")
    src_ranks_lower = col("src_label") <= col("dst_label")
    edges = label_ends(pairs, link_counts, label="n_links", hot=hot_keys).select(
        when(src_ranks_lower, src).otherwise(dst).alias("page_id"),
        greatest("src_label", "dst_label").alias("n_links"),
        when(src_ranks_lower, dst).otherwise(src).alias("upper"),
    )
    higher_neighbours = sort_array(collect_list(struct("n_links", "upper")))["upper"]
    return (
        repartition_for_aggregation(edges, "page_id")
        .groupBy("page_id")
        .agg(higher_neighbours.alias("above"))
    )


def _find_triangle_vertices(oriented: Materialized, hot_keys: HotKeys) -> DataFrame:
    """Return a ``page_id`` row per triangle vertex, finding each triangle once from its lowest-ranked vertex.

    Intersecting the adjacency lists of an edge's endpoints gives the third vertices. All lists share
    one sort order, so each edge only needs the suffix after its higher-ranked endpoint.
    """
    triangles = lookup(
        _build_triangle_candidates(oriented.df), oriented, "page_id", hot=hot_keys
    ).select(
        "lowest",
        "page_id",
        explode(array_intersect("above_lowest", "above")).alias("highest"),
    )
    return triangles.select(
        explode(array("lowest", "page_id", "highest")).alias("page_id")
    )


def _build_triangle_candidates(oriented: DataFrame) -> DataFrame:
    """Return ``(lowest, page_id, above_lowest)``: each edge with its candidate highest-ranked vertices."""
    edges = oriented.selectExpr(
        "page_id AS lowest", "above", "posexplode(above) AS (place, page_id)"
    )
    return edges.filter("place + 1 < size(above)").selectExpr(
        "lowest", "page_id", "slice(above, place + 2, size(above)) AS above_lowest"
    )
