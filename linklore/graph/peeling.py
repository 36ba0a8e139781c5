"""Graph peeling: iteratively remove pages until all remaining pages meet a minimum degree."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from linklore.graph.iteration import EdgeIndex
from linklore.operators.joins import lookup
from linklore.operators.links import (
    symmetrize_edges,
    link_edges,
    neighbour_pairs,
    page_mentions,
)
from linklore.operators.statistics import count_by
from linklore.plans.materialize import (
    Materialized,
    materialize,
    read_union,
    materialize_step,
)

# Compact the per-round change tables into one once this many have accumulated.
WAVES_PER_MERGE = 16


def orphan_cascade(adjacency: DataFrame) -> DataFrame:
    """Return ``(page_id, round_no)`` for orphans (round 1), pages orphaned by their removal (2), and so on.

    Pages that have no adjacency row or are reachable from a cycle are never removed.
    """
    adjacency_df = materialize(adjacency).df
    support = col("in_degree") + (col("n_lines") == 0).cast("long")
    with EdgeIndex(link_edges(adjacency_df)) as index:
        peeled = peel(
            index,
            page_mentions(adjacency_df).select("page_id", support.alias("support")),
            1,
        )
    return peeled.filter("wave IS NOT NULL").select(
        "page_id", col("wave").alias("round_no")
    )


def link_core(adjacency: DataFrame, min_neighbours: int = 8) -> DataFrame:
    """Return the k-core: the largest subgraph in which each page has at least ``min_neighbours`` neighbours."""
    edges = materialize(symmetrize_edges(neighbour_pairs(adjacency)))
    with EdgeIndex(edges) as index:
        peeled = peel(
            index, count_by(edges.df, "dst").toDF("page_id", "support"), min_neighbours
        )
    return peeled.filter("wave IS NULL").select(
        "page_id", col("support").alias("n_core_neighbours")
    )


def peel(index: EdgeIndex, pages: DataFrame, min_support: int) -> DataFrame:
    """Iteratively remove pages whose ``support`` (incoming edge count) is below ``min_support``.

    Returns each page with its remaining ``support`` and ``wave``, the 1-based round that removed it or
    null if retained. ``pages`` must include every edge target. Only pages removed in the previous round send
    messages, so no edge is traversed twice, and each round materializes only the pages whose support decreased.
    """
    spark = pages.sparkSession
    removed_count = count("wave")
    first = latest = materialize(
        _mark_removed_pages(pages, min_support, wave=1), fallen=removed_count
    )
    changes, wave = [], 1
    while latest.metrics["fallen"]:
        wave += 1
        losses = count_by(
            index.follow(latest.df.filter("wave IS NOT NULL").select("page_id")),
            "page_id",
        )
        latest = materialize_step(
            spark,
            partial(_decrement_support, first, changes, losses, min_support, wave),
            fallen=removed_count,
        )
        if len(changes) == WAVES_PER_MERGE:
            compacted = materialize(_get_latest_records(read_union(changes)))
            for table in changes:
                table.release()
            changes = [compacted]
        changes.append(latest)
    return _get_latest_records(read_union([first, *changes]))


def _mark_removed_pages(pages: DataFrame, min_support: int, wave: int) -> DataFrame:
    # An array literal keeps the round number out of the generated code, so Spark can reuse that code.
    wave_values = lit([None, wave]).cast("array<bigint>")
    return pages.withColumn(
        "wave", wave_values[(col("support") < min_support).cast("int")]
    )


def _get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each page. Support only decreases, and a page is removed at most once."""
    return records.groupBy("page_id").agg(
        F.min("support").alias("support"), F.max("wave").alias("wave")
    )


def _decrement_support(
    first: Materialized,
    changes: list[Materialized],
    losses: DataFrame,
    min_support: int,
    wave: int,
) -> DataFrame:
    """Return updated records for the remaining pages in ``losses``, with support reduced by ``cnt``."""
    affected = lookup(
        read_union([first, *changes]), losses, "page_id", summary_of=first
    )
    current = affected.groupBy("page_id", "cnt").agg(F.min("support").alias("before"))
    updated = current.filter(col("before") >= min_support).selectExpr(
        "page_id", "before - cnt AS support"
    )
    return _mark_removed_pages(updated, min_support, wave)
