"""Connected components of an undirected graph by randomized contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from linklore.graph.iteration import advance_state, compose_merges, label_ends
from linklore.operators.links import symmetrize_edges
from linklore.plans.materialize import Materialized, materialize, scratch_scope


def connected_components(edges: DataFrame) -> Materialized:
    """Return ``(node, label)`` for all ``(src, dst)`` endpoints; each label is a node in the component.

    Nodes may be of any orderable type but must not be null. Each pass maps every node to the minimum of
    itself and its neighbours. The first pass uses natural ordering, which immediately collapses cliques and
    stars centred on their smallest node. Each later pass uses a new pseudo-random order and shrinks the
    graph by a constant factor, so even a long chain needs only O(log n) passes.
    """
    with scratch_scope(edges.sparkSession) as scope:
        graph = materialize(edges.select("src", "dst"))
        if not graph.rows:
            return scope.keep(materialize(graph.df.toDF("node", "label")))
        merges = []
        while graph.rows:
            merges.append(materialize(_find_min_neighbours(graph.df, seed=len(merges))))
            graph = advance_state(graph, partial(_contract_edges, graph.df, merges[-1]))
        labels = (
            compose_merges(merges[0].df, merges[1:])
            .select("page_id", "label")
            .toDF("node", "label")
        )
        return scope.keep(materialize(labels))


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(page_id, degree, label)``, where ``label`` is the minimum of a node and its neighbours."""

    def sort_key(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col) if seed else col(node_col)

    label = when(sort_key("first") < sort_key("src"), col("first")).otherwise(
        col("src")
    )
    return (
        symmetrize_edges(edges)
        .groupBy("src")
        .agg(count("*").alias("degree"), min_by("dst", sort_key("dst")).alias("first"))
        .select(col("src").alias("page_id"), "degree", label.alias("label"))
    )


def _contract_edges(edges: DataFrame, merge: Materialized) -> DataFrame:
    endpoints = least("src_label", "dst_label"), greatest("src_label", "dst_label")
    contracted = (
        label_ends(edges, merge, "label", "degree")
        .select(*endpoints)
        .toDF("src", "dst")
    )
    return contracted.filter("src != dst").distinct()
