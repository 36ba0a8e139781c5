"""Per-page degree metrics, and detection of dead-end and wanted (missing) pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    posexplode,
    size,
    when,
)

from linklore.operators.links import link_weights
from linklore.operators.sequences import with_window_columns
from linklore.operators.statistics import count_by
from linklore.plans.parallelism import repartition_for_aggregation


def page_degrees(adjacency: DataFrame) -> DataFrame:
    """Return each page's in- and out-degree, distinct referrer and target counts, and ``has_line``."""
    # A line without targets produces one row with a null dst.
    edges = adjacency.select(
        col("page_id").alias("src"), explode_outer("links").alias("dst")
    )
    edge_counts = (
        repartition_for_aggregation(edges, "src", "dst")
        .groupBy("src", "dst")
        .agg(count("dst").alias("n"))
    )
    endpoints = edge_counts.select(
        "n", posexplode(array("src", "dst")).alias("end", "page_id")
    )
    n_links, is_source = col("n"), col("end") == 0
    return (
        endpoints.filter("page_id IS NOT NULL")
        .groupBy("page_id")
        .agg(
            F.sum(when(is_source, 0).otherwise(n_links)).alias("in_degree"),
            F.sum(when(is_source, n_links).otherwise(0)).alias("out_degree"),
            count_if(~is_source).alias("n_referrers"),
            count_if(is_source & (n_links > 0)).alias("n_targets"),
            bool_or(is_source).alias("has_line"),
        )
    )


def compute_degrees(adjacency: DataFrame) -> DataFrame:
    """Compute ``(page_id, in_degree, out_degree)`` for every page with a single shuffle."""
    return (
        link_weights(adjacency.withColumn("n_links", array_size("links")))
        .groupBy("page_id")
        .agg(
            F.sum("weight").alias("in_degree"),
            F.sum(_own("n_links")).alias("out_degree"),
        )
        .fillna(0, ["out_degree"])
    )


def degree_distribution(adjacency: DataFrame) -> DataFrame:
    """For each direction and degree, count the pages with exactly and with at least that degree."""
    degrees = compute_degrees(adjacency).toDF("page_id", "in", "out")
    unpivoted = degrees.unpivot([], ["in", "out"], "direction", "degree")
    return with_window_columns(
        count_by(unpivoted, "direction", "degree", out="n_pages"),
        ["degree"],
        by=["direction"],
        descending=True,
        running_sums={"n_at_least": col("n_pages")},
    )


def dead_end_pages(adjacency: DataFrame) -> DataFrame:
    """Return the pages with no outbound links to other pages.

    ``kind`` gives the reason: ``no_line`` (never a source in the dump), ``self_only`` (only
    self-links) or ``no_links`` (a source with no targets).
    """
    flagged_adjacency = adjacency.withColumns(
        {
            "has_links": size("links") > 0,
            "leads_on": size(array_remove("links", col("page_id"))) > 0,
        }
    )
    kind = (
        when(F.min("weight") > 0, "no_line")
        .when(bool_or(_own("has_links")), "self_only")
        .otherwise("no_links")
    )
    return (
        link_weights(flagged_adjacency)
        .groupBy("page_id")
        .agg(
            kind.alias("kind"),
            F.sum("weight").alias("in_degree"),
            count_if(_own("leads_on")).alias("n_exits"),
        )
        .filter("n_exits = 0")
        .drop("n_exits")
    )


def wanted_pages(adjacency: DataFrame, titles: DataFrame) -> DataFrame:
    """Return link targets missing from ``titles``, with their in-degree and distinct referrer count."""
    mentions = link_weights(adjacency.withColumn("source", col("page_id")))
    is_link = col("weight") > 0
    return (
        mentions.groupBy("page_id")
        .agg(
            F.sum("weight").alias("in_degree"),
            count_distinct(when(is_link, col("source"))).alias("n_referrers"),
            bool_or(~is_link).alias("has_line"),
        )
        .filter("in_degree > 0")
        .join(titles, "page_id", "left_anti")
    )


def _own(col_name: str) -> Column:
    """Return ``col_name`` on the source rows of ``link_weights`` output, and null on target rows."""
    return when(col("weight") == 0, col(col_name))
