"""Neighbour analyses: backlinks, mutual links, top referrers and link flows between topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, greatest, least, size

from linklore.functions.text import join_with_spaces
from linklore.operators.joins import lookup
from linklore.operators.links import link_edges
from linklore.operators.ranking import top_n_per_group
from linklore.operators.sequences import sorted_blocks
from linklore.operators.statistics import count_by
from linklore.plans.materialize import materialize


def backlink_index(adjacency: DataFrame, block_size: int = 100) -> DataFrame:
    """Build an inverted index of ``target: source source ...`` lines, up to ``block_size`` sources each.

    Links are deduplicated, and each target's sources are sorted ascending across its blocks.
    """
    links = link_edges(adjacency).select(col("dst").alias("page_id"), "src").distinct()
    return sorted_blocks(links, "page_id", "src", block_size).select(
        "page_id",
        "block_no",
        size("items").cast("long").alias("n_sources"),
        concat_ws(": ", col("page_id").cast("string"), join_with_spaces("items")).alias(
            "line"
        ),
    )


def mutual_links(adjacency: DataFrame) -> DataFrame:
    """Return the pairs ``page_a < page_b`` that link to each other, with link counts per direction."""
    src, dst = col("src"), col("dst")
    return (
        link_edges(adjacency)
        .groupBy(least(src, dst).alias("page_a"), greatest(src, dst).alias("page_b"))
        .agg(
            count_if(src < dst).alias("n_forward"), count_if(src > dst).alias("n_back")
        )
        .filter("n_forward > 0 AND n_back > 0")
    )


def top_referrers(adjacency: DataFrame, n: int = 3) -> DataFrame:
    """Return each page's top ``n`` referrers by descending referrer in-degree, excluding the page itself."""
    edge_counts = materialize(count_by(link_edges(adjacency), "src", "dst")).df
    in_degrees = edge_counts.groupBy(col("dst").alias("referrer_id")).agg(
        F.sum("cnt").alias("referrer_in_degree")
    )
    referrals = edge_counts.filter("src != dst").select(
        col("dst").alias("page_id"), col("src").alias("referrer_id")
    )
    scored_referrals = lookup(referrals, in_degrees, "referrer_id", "left").fillna(
        0, ["referrer_in_degree"]
    )
    return top_n_per_group(
        scored_referrals, "page_id", "referrer_in_degree", "referrer_id", n
    )


def topic_link_flows(adjacency: DataFrame, topics: DataFrame) -> DataFrame:
    """Count links per source and target topic, with their ``share`` of the source topic's links."""
    page_topics = materialize(topics.filter("topic IS NOT NULL"))
    # Join source topics first, so that rows of pages without a topic are never exploded.
    labelled_adjacency = lookup(adjacency, page_topics, "page_id")
    target_counts = count_by(link_edges(labelled_adjacency), "topic", "dst").toDF(
        "src_topic", "page_id", "n_links"
    )
    # Each target now has at most one row per topic, so the join has no hot keys.
    by_topic_pair = target_counts.join(page_topics.df, "page_id").groupBy(
        "src_topic", col("topic").alias("dst_topic")
    )
    flows = by_topic_pair.agg(F.sum("n_links").alias("n_links"))
    src_topic_total = F.sum("n_links").over(Window.partitionBy("src_topic"))
    return flows.withColumn("share", col("n_links") / src_topic_total)
