"""Build the next text dump by applying the change feeds to the previous dump."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    least,
    lit,
    rtrim,
    sort_array,
    translate,
)

from linklore.changes import feeds
from linklore.functions.text import join_with_spaces
from linklore.operators.links import link_edges
from linklore.operators.sequences import with_window_columns
from linklore.operators.statistics import count_by
from linklore.plans.materialize import materialize
from linklore.plans.parallelism import repartition_for_aggregation
from linklore.sources.crawl import Crawl
from linklore.sources.dump import export_dump
from linklore.sources.folders import SaveMode, publishing
from linklore.sources.text import write_keys

TARGETS_PER_LINE = 100
MAX_PAGE_ID = 10**18 - 1


def publish_next_dump(crawl: Crawl, path: str, mode: SaveMode = "error") -> DataFrame:
    """Publish the updated titles and links, with the side files, as a text dump that the jobs can read.

    Deleted pages and their links are excluded. The dump is published atomically. Returns each written
    ``line`` with its ``folder``, ``page_id`` and ``block_no``.
    """
    valid_changes = crawl.table("title_changes").filter(feeds.is_valid_title_change())
    latest_changes = materialize(
        feeds.get_latest_changes(valid_changes, ["page_id"])
    ).df
    titles = materialize(
        _format_title_lines(crawl.table("title_lines"), latest_changes)
    ).df
    deleted_pages = latest_changes.filter(feeds.is_deletion()).select("page_id")
    links = materialize(
        _format_link_lines(
            materialize(crawl.adjacency()).df,
            crawl.table("link_changes"),
            deleted_pages,
        )
    ).df
    with publishing(crawl.spark, path, mode) as staging_path:
        dump = export_dump(
            crawl, "stopwords", "delimiters", "league", folder=staging_path
        )
        write_keys(titles, "line", dump.titles)
        write_keys(links, "line", dump.links)
    return titles.selectExpr("'titles' AS folder", "*").union(
        links.selectExpr("'links'", "*")
    )


def _format_title_lines(titles: DataFrame, latest_changes: DataFrame) -> DataFrame:
    unchanged_titles = titles.join(latest_changes, "page_id", "left_anti").select(
        "page_id", "line"
    )
    current_titles = unchanged_titles.union(
        latest_changes.filter(~feeds.is_deletion()).select("page_id", "title")
    )
    sanitized_line = translate(coalesce("line", lit("")), "\r\n", "  ")
    return current_titles.select(
        "page_id", lit(0).cast("long").alias("block_no"), sanitized_line.alias("line")
    )


def _format_link_lines(
    adjacency: DataFrame, changes: DataFrame, deleted_pages: DataFrame
) -> DataFrame:
    valid_changes = changes.filter(feeds.is_valid_link_change()).select(
        "src", "dst", "link_count", *feeds.CHANGE_ORDER_COLUMNS
    )
    # Dump rows have a null timestamp, so any change takes precedence over them.
    dump_edges = count_by(
        repartition_for_aggregation(link_edges(adjacency), "src", "dst"),
        "src",
        "dst",
        out="link_count",
    )
    edge_versions = dump_edges.unionByName(valid_changes, True)
    ids_in_range = (least("src", "dst") >= 0) & (greatest("src", "dst") <= MAX_PAGE_ID)
    current_edges = (
        feeds.get_latest_changes(
            repartition_for_aggregation(
                edge_versions.filter(ids_in_range), "src", "dst"
            ),
            ["src", "dst"],
        )
        .filter("link_count > 0")
        .join(deleted_pages.toDF("dst"), "dst", "left_anti")
        .selectExpr("src AS page_id", "dst", "link_count")
    )
    source_pages = adjacency.selectExpr("page_id", "0L AS block_no").distinct()
    block_targets = (
        _split_links_into_blocks(current_edges)
        .unionByName(source_pages, True)
        .join(deleted_pages, "page_id", "left_anti")
    )
    targets = flatten(sort_array(collect_list("targets")))
    line = rtrim(
        concat(col("page_id").cast("string"), lit(": "), join_with_spaces(targets))
    )
    return (
        repartition_for_aggregation(block_targets, "page_id", "block_no")
        .groupBy("page_id", "block_no")
        .agg(line.alias("line"))
    )


def _split_links_into_blocks(links: DataFrame) -> DataFrame:
    """Split each source's links into blocks of at most ``TARGETS_PER_LINE`` targets.

    Returns one row per edge and block, where ``targets`` repeats ``dst`` for each occurrence in that block.
    """
    with_offsets = with_window_columns(
        links, ["dst"], by=["page_id"], running_sums={"stop": col("link_count")}
    )
    size = TARGETS_PER_LINE
    block_expr = f"explode(sequence((stop - link_count) div {size}, (stop - 1) div {size})) AS block_no"
    count_expr = f"least(stop, (block_no + 1) * {size}) - greatest(stop - link_count, block_no * {size})"
    return with_offsets.selectExpr("*", block_expr).selectExpr(
        "page_id", "block_no", f"array_repeat(dst, int({count_expr})) AS targets"
    )
