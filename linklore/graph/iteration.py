"""Shared helpers for iterative graph algorithms: pre-partitioned edges and fixed-point iteration."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from linklore.operators.joins import lookup
from linklore.plans.hot_keys import SALT, HotKeys
from linklore.plans.materialize import (
    Materialized,
    materialize,
    ensure_materialized,
    materialize_step,
)
from linklore.plans.settings import partitions_for

EDGES_PER_PARTITION = 50_000


class EdgeIndex:
    """``(src, dst, ...)`` rows, partitioned by source and cached for the duration of a ``with`` block.

    Each iteration then shuffles only page values and pre-aggregated messages. Hot source keys are
    salted to spread their edges across all partitions. The cache is built from a materialized table,
    from which Spark can recompute lost partitions.
    """

    def __init__(self, edges: DataFrame | Materialized) -> None:
        materialized = ensure_materialized(edges)
        self._own_copy = None if materialized is edges else materialized
        self._hot = HotKeys.find(materialized, ["src"])
        self._keys = self._hot.join_keys
        n_partitions = partitions_for(
            materialized.df.sparkSession, materialized.rows, EDGES_PER_PARTITION
        )
        salted = self._hot.scatter(materialized.df)
        self._edges = salted.repartition(
            n_partitions, *self._keys
        ).sortWithinPartitions(self._keys)

    def __enter__(self) -> EdgeIndex:
        # Populate the cache eagerly so later query plans can use its partitioning and sort order.
        self._edges.persist().write.format("noop").mode("append").save()
        return self

    def __exit__(self, *_: object) -> None:
        self._edges.unpersist()
        if self._own_copy:
            self._own_copy.release()

    def follow(self, pages: DataFrame) -> DataFrame:
        """Send each row of ``pages`` along the outgoing edges of its ``page_id``.

        In the result, ``page_id`` is the receiver and ``src`` is the sender.
        """
        senders = self._hot.replicate(pages.withColumnRenamed("page_id", "src"))
        messages = self._edges.join(senders.hint("merge"), self._keys)
        return messages.drop(SALT).withColumnRenamed("dst", "page_id")


def iterate_until_converged(
    initial_state: DataFrame,
    step: Callable[[DataFrame, int], DataFrame],
    is_active: Column,
) -> DataFrame:
    """Apply ``step(state, iteration)``, counting from 1 with no limit, until no row matches ``is_active``."""
    state = materialize(initial_state, active=count_if(is_active))
    iteration = 1
    while state.metrics["active"]:
        state = advance_state(
            state, partial(step, state.df, iteration), active=count_if(is_active)
        )
        iteration += 1
    return state.df


def advance_state(
    state: Materialized,
    next_state: DataFrame | Callable[[], DataFrame],
    **metrics: Column,
) -> Materialized:
    """Materialize ``next_state``, then release the previous state.

    Pass a callable if the step materializes intermediate tables, so that those are released too.
    """
    if isinstance(next_state, DataFrame):
        materialized = materialize(next_state, **metrics)
    else:
        materialized = materialize_step(state.df.sparkSession, next_state, **metrics)
    state.release()
    return materialized


def label_ends(
    edges: DataFrame,
    labels: DataFrame | Materialized,
    label: str,
    degree_col: str | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``src_label`` and ``dst_label`` from ``labels``. Edges with an unmatched endpoint are dropped.

    ``degree_col`` optionally names a column of ``labels`` with each page's approximate degree. If the
    hot keys are already known, pass them as ``hot`` instead.
    """
    label_table = ensure_materialized(labels)
    for side in ("src", "dst"):
        keyed = edges.withColumnRenamed(side, "page_id")
        joined = lookup(
            keyed, label_table, "page_id", row_count=degree_col, hot=hot
        ).withColumnRenamed("page_id", side)
        edges = joined.select(*edges.columns, col(label).alias(f"{side}_label"))
    return edges


def apply_merges(pages: DataFrame, merges: Sequence[Materialized]) -> DataFrame:
    """Return each page's final ``label`` after applying the ``(page_id, label)`` merges in order."""
    return compose_merges(
        pages.select("page_id", col("page_id").alias("label")), merges
    )


def compose_merges(
    initial_labels: DataFrame, merges: Sequence[Materialized]
) -> DataFrame:
    """Compose ``initial_labels`` and the subsequent ``merges`` into one ``(page_id, label)`` mapping.

    Composition starts from the last mapping, which is the smallest, so each is joined only once.
    """
    *earlier_mappings, labels = [initial_labels, *(merge.df for merge in merges)]
    for mapping, next_merge in zip(
        reversed(earlier_mappings), reversed(merges), strict=True
    ):
        final_labels = labels.select("page_id", "label").toDF("label", "final")
        joined = lookup(mapping, final_labels, "label", "left", summary_of=next_merge)
        labels = joined.select("page_id", coalesce("final", "label").alias("label"))
    return labels


def assign_component_ids(pages: DataFrame, id_col: str, size_col: str) -> DataFrame:
    """Replace each page's ``label`` with its component's minimum page id and size."""
    labelled = materialize(pages)
    components = labelled.df.groupBy("label").agg(
        F.min("page_id").alias(id_col), count("*").alias(size_col)
    )
    return lookup(
        labelled.df, components, "label", row_count=size_col, summary_of=labelled
    ).drop("label")
