"""Resolve forwarding pages, which link to exactly one other page."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    when,
)

from linklore.graph.iteration import advance_state
from linklore.operators.joins import lookup
from linklore.operators.links import link_weights
from linklore.plans.materialize import Materialized, materialize


def resolve_forwarding_pages(adjacency: DataFrame) -> DataFrame:
    """Return ``(page_id, final_id, n_hops)`` for each page with exactly one target other than itself.

    ``final_id`` is the first non-forwarding page in the chain. Both it and ``n_hops`` are null if the
    chain enters a cycle. Pointer jumping resolves a chain of length n in O(log n) steps.
    """
    non_self_links = array_remove("links", col("page_id"))
    pointers = (
        adjacency.groupBy("page_id")
        .agg(
            F.min(array_min(non_self_links)).alias("target"),
            F.max(array_max(non_self_links)).alias("last"),
        )
        .filter("target = last")
        .select(
            "page_id",
            "target",
            lit(1).cast("long").alias("n_hops"),
            lit(False).alias("done"),
        )
    )
    state = materialize(pointers, done=count_if("done"))
    # A terminating chain has a page at every distance from its end, so if an iteration resolves no
    # new pages, all remaining chains lead to cycles.
    previous_done_count = -1
    while previous_done_count < state.metrics["done"] < state.rows:
        previous_done_count = state.metrics["done"]
        state = advance_state(
            state, partial(_jump_pointers, state), done=count_if("done")
        )
    return state.df.select(
        "page_id",
        when(col("done"), col("target")).alias("final_id"),
        when(col("done"), col("n_hops")).alias("n_hops"),
    )


def resolved_in_degree(adjacency: DataFrame) -> DataFrame:
    """Return each page's ``in_degree`` and its ``resolved_in_degree`` after resolving forwarding chains.

    Forwarding pages whose chain terminates are omitted. Their outgoing links are dropped and their incoming
    links are credited to the final target, so a page's count includes links to all of its aliases.
    """
    adjacency_df = materialize(adjacency).df
    redirects = materialize(
        resolve_forwarding_pages(adjacency_df)
        .filter("final_id IS NOT NULL")
        .drop("n_hops")
    )
    flagged = lookup(adjacency_df, redirects, "page_id", "left").selectExpr(
        "page_id", "links", "final_id IS NULL AS kept"
    )
    degrees = (
        link_weights(flagged)
        .groupBy("page_id")
        .agg(
            F.sum("weight").alias("in_degree"),
            count_if(expr("kept AND weight > 0")).alias("n_kept"),
        )
    )
    return (
        degrees.join(redirects.df, "page_id", "left")
        .groupBy(coalesce("final_id", "page_id").alias("page_id"))
        .agg(
            F.sum(when(col("final_id").isNull(), col("in_degree"))).alias("in_degree"),
            F.sum("n_kept").alias("resolved_in_degree"),
        )
    )


def _jump_pointers(pointers: Materialized) -> DataFrame:
    """Replace each page's pointer with its target's pointer. A target with no pointer ends the chain."""
    paths = pointers.df.select("page_id", "target", "n_hops").toDF(
        "origin", "page_id", "walked"
    )
    return lookup(paths, pointers, "page_id", "left").select(
        col("origin").alias("page_id"),
        coalesce("target", "page_id").alias("target"),
        (col("walked") + coalesce("n_hops", lit(0))).alias("n_hops"),
        coalesce("done", lit(True)).alias("done"),
    )
