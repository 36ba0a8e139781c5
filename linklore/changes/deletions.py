"""Point-in-time impact of page deletions on the link graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from linklore.changes import feeds
from linklore.operators.links import link_edges
from linklore.operators.sequences import with_window_columns
from linklore.operators.statistics import count_by
from linklore.plans.materialize import materialize


def deletion_impact(
    adjacency: DataFrame, link_changes: DataFrame, title_changes: DataFrame
) -> DataFrame:
    """Count the broken links, referrers and orphaned pages for each page deletion.

    ``n_broken`` counts links to the deleted page, ``n_referrers`` their source pages, and ``n_orphaned``
    the pages that only the deleted page linked to. Self-links are ignored.

    Each metric is a running total over a per-page timeline, which avoids rebuilding the graph for every
    deletion. When a page has exactly one referrer, the running sum of referrer ids is that referrer's id.
    """
    deletions = title_changes.filter(
        feeds.is_valid_title_change() & feeds.is_deletion()
    )
    deletions = deletions.selectExpr(
        "change_id", "page_id", "changed_at AS time"
    ).distinct()

    link_intervals = _build_link_intervals(adjacency, link_changes).withColumnRenamed(
        "dst", "page_id"
    )
    link_deltas = _intervals_to_deltas(
        link_intervals,
        n_broken=col("link_count"),
        n_referrers=lit(1),
        ids=col("src").cast("decimal(19,0)"),
    )
    inbound_deltas = materialize(_sum_deltas_by_timestamp(link_deltas)).df
    single_referrer = _compute_running_totals(inbound_deltas, until=col("time")).filter(
        "n_referrers = 1"
    )
    orphan_deltas = _intervals_to_deltas(
        single_referrer.withColumn("page_id", col("ids").try_cast("long")),
        n_orphaned=lit(1),
    )

    timeline = inbound_deltas.drop("ids").unionByName(
        orphan_deltas, allowMissingColumns=True
    )
    deleted_page_deltas = timeline.join(
        deletions.select("page_id").distinct(), "page_id", "left_semi"
    )
    events = deleted_page_deltas.unionByName(
        deletions.drop("change_id"), allowMissingColumns=True
    ).fillna(0)
    return deletions.join(
        _compute_running_totals(_sum_deltas_by_timestamp(events)), ["page_id", "time"]
    ).selectExpr(
        "change_id",
        "page_id",
        "time AS deleted_at",
        "n_broken",
        "n_referrers",
        "n_orphaned",
    )


def _build_link_intervals(adjacency: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the validity intervals ``[time, until)`` in which each edge has a positive ``link_count``.

    ``time`` is null for rows from the dump, and ``until`` is the time of the edge's next change.
    """
    dump_edges = count_by(link_edges(adjacency), "src", "dst", out="link_count")
    valid_changes = changes.filter(feeds.is_valid_link_change()).select(
        "src", "dst", "link_count", *feeds.CHANGE_ORDER_COLUMNS
    )
    edge_versions = dump_edges.unionByName(
        valid_changes.distinct(), allowMissingColumns=True
    ).filter("src != dst")
    intervals = with_window_columns(
        edge_versions,
        feeds.CHANGE_ORDER_COLUMNS,
        by=["src", "dst"],
        next_values={"until": col("changed_at")},
    )
    return intervals.filter("link_count > 0").withColumnRenamed("changed_at", "time")


def _intervals_to_deltas(intervals: DataFrame, **metrics: Column) -> DataFrame:
    """Emit ``metrics`` as a positive delta at each interval's start and a negative delta at its end, if any."""
    boundaries = intervals.selectExpr(
        "*",
        "inline(array(struct(time AS at, 1 AS sign), struct(until AS at, -1 AS sign)))",
    )
    delta_columns = (
        (metric * col("sign")).alias(name) for name, metric in metrics.items()
    )
    return boundaries.filter("sign = 1 OR at IS NOT NULL").select(
        "page_id", col("at").alias("time"), *delta_columns
    )


def _sum_deltas_by_timestamp(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("page_id", "time").agg(
        *(F.sum(name).alias(name) for name in deltas.columns[2:])
    )


def _compute_running_totals(deltas: DataFrame, **next_values: Column) -> DataFrame:
    """Replace each delta column with its per-page running total, including the current row."""
    metric_names = deltas.columns[2:]
    running_sums = {f"total_{name}": col(name) for name in metric_names}
    totals = with_window_columns(
        deltas,
        ["time"],
        by=["page_id"],
        running_sums=running_sums,
        next_values=next_values,
    )
    return totals.drop(*metric_names).withColumnsRenamed(
        dict(zip(running_sums, metric_names, strict=True))
    )
