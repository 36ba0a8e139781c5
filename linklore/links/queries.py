"""Link analysis queries over the crawl tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linklore.jobs.results import IN_DEGREES
from linklore.links import (
    degrees,
    loading,
    neighbours,
    popularity,
    progress,
    similarity,
)
from linklore.operators import links
from linklore.plans.materialize import materialize
from linklore.plans.scratch import scratch_path
from linklore.sources.crawl import Crawl
from linklore.sources.folders import write_table
from linklore.sources.text import write_keys


def load_link_dump(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Load the raw link lines into an adjacency table and report the load status of each line."""
    lines = Crawl(spark, data_dir).link_lines()
    return loading.load_link_dump(
        lines, store_path or scratch_path(spark, "loaded-dump")
    ).ledger()


def link_edges(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Write the link dump as an edge table with one row per link."""
    adjacency = links.parse_adjacency(
        Crawl(spark, data_dir).link_lines().select("line_id", "line")
    )
    edges = links.link_edges(adjacency, position="pos")
    return write_table(edges, store_path or scratch_path(spark, "edges"))


def link_dump_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and data quality issues of each file in the link dump."""
    return loading.link_dump_audit(Crawl(spark, data_dir).table("link_lines"))


def crawl_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of discovered, fetched and pending pages."""
    return progress.crawl_progress(Crawl(spark, data_dir).link_lines())


def page_degrees(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Compute each page's in-degree and out-degree, and write the in-degrees as text."""
    counts = materialize(degrees.page_degrees(Crawl(spark, data_dir).adjacency())).df
    IN_DEGREES.write(counts, store_path or scratch_path(spark, "in-degrees"))
    return counts


def in_degree_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five integer summary statistics over the in-degrees of all pages."""
    return popularity.in_degree_statistics(Crawl(spark, data_dir).adjacency())


def global_popularity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every linked-to page by in-degree."""
    return popularity.global_popularity_rank(Crawl(spark, data_dir).adjacency())


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree and out-degree distributions."""
    return degrees.degree_distribution(Crawl(spark, data_dir).adjacency())


def dead_end_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages that have no outgoing links to other pages."""
    return degrees.dead_end_pages(Crawl(spark, data_dir).adjacency())


def wanted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the link targets that have no title record."""
    crawl = Crawl(spark, data_dir)
    return degrees.wanted_pages(crawl.adjacency(), crawl.table("title_lines"))


def backlink_index(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Build the backlink index and write it as text that the link jobs can read."""
    index = materialize(
        neighbours.backlink_index(Crawl(spark, data_dir).adjacency())
    ).df
    write_keys(index, "line", store_path or scratch_path(spark, "backlinks"))
    return index


def mutual_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of pages that link to each other."""
    return neighbours.mutual_links(Crawl(spark, data_dir).adjacency())


def top_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most popular referrers of each page."""
    return neighbours.top_referrers(Crawl(spark, data_dir).adjacency())


def topic_link_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize link flows within and between page topics."""
    crawl = Crawl(spark, data_dir)
    return neighbours.topic_link_flows(crawl.adjacency(), crawl.table("page_topics"))


def similar_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of pages that link to nearly the same targets."""
    return similarity.find_similar_pages(Crawl(spark, data_dir).adjacency())
