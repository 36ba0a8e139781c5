"""Impact of link changes on page popularity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from linklore.changes.feeds import is_valid_link_change, get_latest_changes
from linklore.functions.times import utc_date
from linklore.operators.joins import Members, collect_if_small, keep_members, lookup
from linklore.operators.links import link_edges, link_weights
from linklore.operators.ranking import competition_rank, score_ranks
from linklore.operators.sequences import with_window_columns
from linklore.operators.statistics import count_by
from linklore.plans.materialize import materialize
from linklore.plans.parallelism import repartition_for_aggregation


def compute_in_degree_changes(adjacency: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute each page's ``old_in_degree`` in the dump and ``new_in_degree`` after the changes.

    ``has_line`` indicates whether the page is the source of a line in the dump.
    """
    latest_changes = get_latest_changes(
        changes.filter(is_valid_link_change()), ["src", "dst"]
    )
    changed_edges = latest_changes.select(
        "src", col("dst").alias("page_id"), "link_count"
    )
    dump_weights = link_weights(
        adjacency.select("page_id", "links", col("page_id").alias("src"))
    )
    edge_counts = (
        repartition_for_aggregation(
            dump_weights.unionByName(changed_edges, allowMissingColumns=True),
            "src",
            "page_id",
        )
        .groupBy("src", "page_id")
        .agg(
            count_if(col("weight") > 0).alias("in_dump"),
            count_if(col("weight") == 0).alias("n_lines"),
            F.max("link_count").alias("edited"),
        )
    )
    return edge_counts.groupBy("page_id").agg(
        F.sum("in_dump").alias("old_in_degree"),
        F.sum(coalesce("edited", "in_dump")).alias("new_in_degree"),
        (F.sum("n_lines") > 0).alias("has_line"),
    )


def popularity_movers(adjacency: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the pages whose in-degree changed, with their old and new ranks.

    Ranks are computed over all pages with in-links, changed or not, and are null for pages with none.
    """
    degrees = materialize(
        compute_in_degree_changes(adjacency, changes).drop("has_line")
    ).df
    movers = degrees.filter("old_in_degree != new_in_degree")
    for degree_column, rank_column in (
        ("old_in_degree", "old_rank"),
        ("new_in_degree", "new_rank"),
    ):
        ranks = score_ranks(
            degrees.filter(col(degree_column) > 0), degree_column, rank_column
        )
        movers = lookup(movers, ranks.drop("n_tied"), degree_column, "left")
    return movers.select(*degrees.columns, "old_rank", "new_rank")


def orphan_changes(adjacency: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the dump's source pages that lost their last in-link (``orphaned``) or gained their first (``adopted``)."""
    was_orphan = col("old_in_degree") == 0
    is_orphan = col("new_in_degree") == 0
    status = when(is_orphan, "orphaned").otherwise("adopted").alias("status")
    return (
        compute_in_degree_changes(adjacency, changes)
        .filter(col("has_line") & (was_orphan != is_orphan))
        .select("page_id", status, "old_in_degree", "new_in_degree")
    )


def daily_league_ranks(
    adjacency: DataFrame, changes: DataFrame, league: Members
) -> DataFrame:
    """Rank the league's pages at the end of each UTC ``day`` on which any link changed.

    Each change is converted to a delta on its target's in-degree. A running total of the deltas gives
    the daily in-degree without rebuilding the graph for each day.
    """
    members = collect_if_small(league)
    valid_changes = changes.filter(is_valid_link_change()).withColumn(
        "day", utc_date("changed_at")
    )
    days = with_window_columns(
        valid_changes.select("day").distinct(), ["day"], running_sums={"day_no": lit(1)}
    )
    days = materialize(days)

    # Treat the dump as day 0. Each window partition below has at most one row per day.
    dump_edges = keep_members(link_edges(adjacency), "dst", members).withColumn(
        "day_no", lit(0)
    )
    latest_per_day = get_latest_changes(
        keep_members(valid_changes, "dst", members), ["src", "dst", "day"]
    )
    edge_versions = count_by(dump_edges, "src", "dst", "day_no", out="link_count")
    edge_versions = edge_versions.union(
        lookup(latest_per_day, days, "day").select(*edge_versions.columns)
    )

    previous_count = lag("link_count", default=0).over(
        Window.partitionBy("src", "dst").orderBy("day_no")
    )
    deltas = (
        edge_versions.withColumn("step", col("link_count") - previous_count)
        .groupBy(col("dst").alias("page_id"), "day_no")
        .agg(F.sum("step").alias("step"))
    )
    page_window = Window.partitionBy("page_id").orderBy("day_no")
    last_valid_day = lead("day_no", default=days.rows + 1).over(page_window) - 1
    daily_degrees = deltas.select(
        "page_id",
        F.sum("step").over(page_window).alias("in_degree"),
        sequence("day_no", last_valid_day).alias("day_nos"),
    ).select("page_id", "in_degree", explode("day_nos").alias("day_no"))

    degrees_by_date = lookup(
        daily_degrees.filter("in_degree > 0"), days, "day_no"
    ).select("day", "page_id", "in_degree")
    return competition_rank(degrees_by_date, "in_degree", "league_rank", by=["day"])
