"""Merge a well-connected hub with the pages that reach it and are reachable from it within a few hops.

These pages are in the hub's strongly connected component, so merging preserves reachability. The search
runs between blocks of pages, in both directions at once, and sends at most one bit per edge and direction.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
)

from linklore.graph.blocks import (
    BACKWARD,
    FORWARD,
    PAGES,
    SOURCES,
    TARGETS,
    LinkBlocks,
    arrivals,
    routes,
)
from linklore.graph.labels import received_labels, sent_labels
from linklore.links.degrees import compute_degrees
from linklore.operators.links import link_edges
from linklore.plans.materialize import Materialized, materialize, scratch_scope
from linklore.plans.parcels import PARCEL_SCHEMA, number_of, only, parcels

DIRECTIONS = (FORWARD, BACKWARD)
MERGED = 3
STEPS_PER_ROUND = 8
ROUND_SCHEMA = f"{PARCEL_SCHEMA}, forward_pace long, backward_pace long, lead long"

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class HubMerge(NamedTuple):
    """A reduced ``adjacency`` in which ``hub`` represents ``size`` pages, whose minimum id is ``least_id``.

    ``settled`` holds ``(page_id, reached)`` for the pages removed from it. ``reached`` is a bitmask: 1 if
    the hub reaches the page, plus 2 if the page reaches the hub.
    """

    hub: int | str | None
    size: int
    least_id: int | str | None
    settled: DataFrame
    adjacency: DataFrame


def merge_around_hub(adjacency: DataFrame) -> HubMerge:
    """Merge the best-connected page with as much of its strong component as a short search finds.

    If no other component can be as large, isolated pages and any visited dead ends and orphans also move to
    ``settled``. All other pages and the links between them remain, except self-links and some duplicates.
    """
    with scratch_scope(adjacency.sparkSession) as scope:
        non_self_links = array_remove("links", col("page_id")).alias("links")
        adjacency_df = materialize(adjacency.select("page_id", non_self_links)).df
        hub_expr = F.max(struct(least("in_degree", "out_degree"), "page_id"))["page_id"]
        pages = materialize(
            compute_degrees(adjacency_df), hub=hub_expr, n_links=F.sum("out_degree")
        )
        hub = pages.metrics["hub"]
        with LinkBlocks(
            link_edges(adjacency_df), pages.metrics["n_links"] or 0, pages
        ) as blocks:
            search_state = _search_from_hub(blocks, hub)
            send_ids = partial(
                _send_merged_ids, hub, (search_state.metrics["lead"] or 0) > 1
            )
            messages = blocks.deliver(search_state.df, send_ids, sides=[PAGES, SOURCES])
            schema = f"page_id {blocks.id_type}, target {blocks.id_type}, reached long"
            relabelled = blocks.deliver(
                messages, partial(_relabel_block, hub), schema, [PAGES, TARGETS]
            )
            member_id = when(col("reached") == MERGED, col("page_id"))
            graph = scope.keep(
                materialize(
                    relabelled, size=count(member_id), least_id=F.min(member_id)
                )
            )
        is_retained = col("reached").isNull() | (col("page_id") == hub)
        links = array_compact(array("target")).alias("links")
        reduced_adjacency = scope.keep(
            materialize(graph.df.filter(is_retained).select("page_id", links))
        ).df
    settled = graph.df.filter(~is_retained).select("page_id", "reached")
    return HubMerge(
        hub,
        graph.metrics["size"],
        graph.metrics["least_id"],
        settled,
        reduced_adjacency,
    )


def _search_from_hub(blocks: LinkBlocks, hub: int | str | None) -> Materialized:
    """Search breadth-first from ``hub`` and return one parcel per block with its visited flags by direction.

    Another round runs if, at the last step's growth rate, it would double the pages visited in either direction.
    The ``lead`` metric is the count of pages visited in both directions minus all others that could lie on a cycle.
    """
    messages = blocks.visit(partial(_run_first_step, hub))
    while True:
        for _ in range(STEPS_PER_ROUND - 1):
            messages = blocks.deliver(messages, _run_next_step)
        growth = greatest(F.sum("forward_pace"), F.sum("backward_pace"), lit(0))
        result = materialize(
            blocks.deliver(messages, _run_last_step, ROUND_SCHEMA),
            pace=growth,
            lead=F.sum("lead"),
        )
        if not result.metrics["pace"]:
            return result
        messages = blocks.deliver(
            result.df,
            lambda layout, state: parcels(_encode_messages(layout, only(state, PAGES))),
        )


def _run_first_step(hub: int | str, layout: pa.Table) -> pa.Table:
    return parcels(
        _encode_messages(
            layout, np.stack([only(layout, PAGES)["page_id"] == hub] * len(DIRECTIONS))
        )
    )


def _run_next_step(layout: pa.Table, incoming: pa.Table) -> pa.Table:
    return parcels(_encode_messages(layout, _decode_reached_flags(layout, incoming)))


def _run_last_step(layout: pa.Table, incoming: pa.Table) -> pa.Table:
    visited = _decode_reached_flags(layout, incoming)
    n_visited = visited.sum(axis=1)
    n_previous = only(incoming, PAGES).sum(axis=1)
    forward_growth, backward_growth = (
        STEPS_PER_ROUND * (n_visited - n_previous) - n_visited
    )
    pages = only(layout, PAGES)
    is_merged = visited.all(axis=0)
    is_cycle_candidate = (
        (pages["in_degree"] > 0) & (pages["out_degree"] > 0) & ~is_merged
    )
    state = parcels([(number_of(layout), 0, PAGES, visited)])
    state = state.append_column("forward_pace", [[forward_growth]]).append_column(
        "backward_pace", [[backward_growth]]
    )
    return state.append_column("lead", [[is_merged.sum() - is_cycle_candidate.sum()]])


def _encode_messages(layout: pa.Table, visited: np.ndarray) -> Iterator[tuple]:
    block_id = number_of(layout)
    yield block_id, 0, PAGES, visited
    for flags, (send_side, receive_side) in zip(visited, DIRECTIONS, strict=True):
        for target_block_id, page_indices, slots, n_slots in routes(layout, send_side):
            message = np.zeros(n_slots, bool)
            message[slots[flags[page_indices]]] = True
            yield target_block_id, block_id, receive_side, np.packbits(message)


def _decode_reached_flags(layout: pa.Table, incoming: pa.Table) -> np.ndarray:
    visited = only(incoming, PAGES).copy()
    for flags, (_, receive_side) in zip(visited, DIRECTIONS, strict=True):
        for page_indices, slots, message in arrivals(layout, incoming, receive_side):
            flags[page_indices[np.unpackbits(message).view(bool)[slots]]] = True
    return visited


def _send_merged_ids(
    hub: int | str, is_largest: bool, layout: pa.Table, state: pa.Table
) -> pa.Table:
    """Send the post-merge id of each page that is not dropped to its link targets."""
    pages, (forward, backward) = only(layout, PAGES), only(state, PAGES)
    reached = forward + 2 * backward
    is_source = pages["in_degree"] == 0
    is_sink = pages["out_degree"] == 0
    is_dropped = is_largest & np.where(
        reached > 0, is_source | is_sink, is_source & is_sink
    )
    new_ids = np.where(reached == MERGED, hub, pages["page_id"])[~is_dropped]
    local_state = number_of(layout), 0, PAGES, (reached, is_dropped)
    return parcels(
        chain(
            [local_state],
            sent_labels(layout, [FORWARD], ~is_dropped, new_ids, np.ones(len(new_ids))),
        )
    )


def _relabel_block(hub: int | str, layout: pa.Table, incoming: pa.Table) -> pa.Table:
    """Return one row per page in the block, plus one row with a ``target`` per remaining incoming edge."""
    ids, (reached, is_dropped) = only(layout, PAGES)["page_id"], only(incoming, PAGES)
    new_ids = np.where(reached == MERGED, hub, ids)
    edge_batches = [(ids[:0], ids[:0])]
    for page_indices, sources, _ in received_labels(layout, incoming, [FORWARD]):
        is_retained = (sources != new_ids[page_indices]) & ~is_dropped[page_indices]
        edge_batches.append((sources[is_retained], new_ids[page_indices[is_retained]]))
    pages = pa.table(
        {
            "page_id": ids,
            "reached": pa.array(reached, mask=(reached != MERGED) & ~is_dropped),
        }
    )
    columns = [
        pa.array(np.concatenate(chunks), pages["page_id"].type)
        for chunks in zip(*edge_batches, strict=True)
    ]
    links = pa.table(columns, ["page_id", "target"])
    unique_links = links.group_by(links.column_names, use_threads=False).aggregate([])
    return pa.concat_tables([unique_links, pages], promote_options="default")
