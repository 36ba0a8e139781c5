"""Parse link lines into adjacency rows, and derive edges and in-degrees.

An *adjacency* DataFrame has ``page_id`` and the array ``links``. Unlike an edge table, it preserves
pages that have a line but no links. A page may have any number of rows.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    raise_error,
    struct,
    when,
)

from linklore.functions import links as syntax
from linklore.functions.arrays import array_tail
from linklore.operators.joins import Members, collect_if_small, keep_members
from linklore.operators.statistics import count_by

IdType = Literal["long", "string"]


def parse_adjacency(
    lines: DataFrame, id_type: IdType = "long", strict: bool = False
) -> DataFrame:
    """Replace ``line`` with the parsed ``page_id`` and ``links``, skipping null and tokenless lines.

    With numeric ids, ``007`` and ``7`` are the same page, and a line with an invalid id is skipped,
    or fails the job if ``strict``. String ids are kept verbatim, so no line is malformed.
    """
    line = col("line")
    if id_type == "string":
        is_valid = syntax.has_tokens(line)
        ids = syntax.link_tokens(line)
    elif id_type == "long":
        is_valid = syntax.is_well_formed(line)
        ids = syntax.link_ids(line)
    else:
        raise ValueError(f"id_type must be 'long' or 'string', not {id_type!r}.")
    if strict:
        parse_error = raise_error(concat(lit("Malformed link line: "), line))
        is_valid = when(is_valid, True).when(syntax.has_tokens(line), parse_error)
    # Use a generator instead of a projection so that downstream filters do not each re-parse the line.
    return _split_ids(lines, explode(when(is_valid, array(ids)))).drop("line")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` to every link line, and parse ``page_id`` and ``links`` for valid lines."""
    classified = lines.withColumn("status", syntax.line_status(col("line")))
    ids = when(col("status") == syntax.OK, syntax.link_ids(col("line")))
    return _split_ids(classified, ids)


def link_edges(adjacency: DataFrame, position: str | None = None) -> DataFrame:
    """Return one ``(src, dst)`` row per link, optionally with its 1-based ``position`` in the line.

    Duplicate links, self-links and any extra adjacency columns are preserved.
    """
    extra_cols = [
        name for name in adjacency.columns if name not in ("page_id", "links")
    ]
    exploded = adjacency.select("*", posexplode("links").alias("_index", "dst"))
    if position:
        extra_cols.append((col("_index") + 1).cast("long").alias(position))
    return exploded.select(*extra_cols, col("page_id").alias("src"), "dst")


def distinct_links(adjacency: DataFrame) -> DataFrame:
    """Return the distinct ``(src, dst)`` edges, excluding self-links."""
    return link_edges(adjacency).select("src", "dst").filter("src != dst").distinct()


def neighbour_pairs(adjacency: DataFrame) -> DataFrame:
    """Return the distinct undirected edges with ``src < dst``, excluding self-links."""
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return link_edges(adjacency).filter("src != dst").select(*endpoints).distinct()


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst`` on every edge."""
    return edges.withColumns({"src": col("dst"), "dst": col("src")})


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit every edge followed by its reverse, in a single pass."""
    extra_cols = [name for name in edges.columns if name not in ("src", "dst")]
    reversed_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    return edges.select(inline(array(struct("src", "dst"), reversed_edge)), *extra_cols)


def link_weights(adjacency: DataFrame) -> DataFrame:
    """Return ``(page_id, weight)`` with weight 0 for each row's source and 1 for each of its targets.

    The zero weights keep pages without in-links in aggregations, avoiding a second scan and a join.
    Extra adjacency columns are preserved.
    """
    extra_cols = [
        name for name in adjacency.columns if name not in ("page_id", "links")
    ]
    ids = concat(array("page_id"), coalesce("links", array()))
    exploded = adjacency.select(*extra_cols, posexplode(ids).alias("_index", "page_id"))
    return exploded.select(
        *extra_cols, "page_id", (col("_index") > 0).cast("long").alias("weight")
    )


def all_pages(adjacency: DataFrame) -> DataFrame:
    """Return the distinct ``page_id`` values of all sources and targets."""
    return link_weights(adjacency).select("page_id").distinct()


def page_mentions(adjacency: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Compute each page's ``in_degree`` and ``n_lines``, the number of rows where it is the source."""
    return (
        link_weights(adjacency)
        .groupBy("page_id", *extra_group_cols)
        .agg(
            F.sum("weight").alias("in_degree"),
            F.sum(1 - col("weight")).alias("n_lines"),
        )
    )


def in_degree(adjacency: DataFrame) -> DataFrame:
    """Compute every page's ``in_degree``, including zeros. Duplicate links and self-links are counted."""
    return page_mentions(adjacency).select("page_id", "in_degree")


def member_in_degree(adjacency: DataFrame, league: Members) -> DataFrame:
    """Compute ``in_degree`` for ``league`` members that have in-links, counting links from any source."""
    targets = link_edges(adjacency).select(col("dst").alias("page_id"))
    league = collect_if_small(league)
    if adjacency.isStreaming and isinstance(league, DataFrame):
        # Spark has no skew handling for streaming joins, so aggregate to one row per page first.
        return keep_members(
            count_by(targets, "page_id", out="in_degree"), "page_id", league
        )
    return count_by(
        keep_members(targets, "page_id", league), "page_id", out="in_degree"
    )


def with_in_degree(pages: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Add ``in_degree``, defaulting to 0, to a table with one row per ``page_id``."""
    return pages.join(in_degree(adjacency), "page_id", "left").fillna(0, ["in_degree"])


def _split_ids(lines: DataFrame, ids: Column) -> DataFrame:
    columns = {"page_id": get("_ids", 0), "links": array_tail("_ids")}
    return lines.withColumn("_ids", ids).withColumns(columns).drop("_ids")
