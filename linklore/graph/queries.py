"""Entry points that run the iterative graph analyses on a crawl's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linklore.graph import (
    components,
    forwarding,
    importance,
    peeling,
    triangles,
)
from linklore.sources.crawl import Crawl


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank score of every page."""
    return importance.page_rank(Crawl(spark, data_dir).adjacency())


def league_page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalized PageRank with the league's members as the restart set."""
    crawl = Crawl(spark, data_dir)
    return importance.page_rank(crawl.adjacency(), crawl.league())


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the HITS hub and authority scores of every page."""
    return importance.hubs_and_authorities(Crawl(spark, data_dir).adjacency())


def link_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the link graph."""
    return components.link_islands(Crawl(spark, data_dir).adjacency())


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components and classify each page relative to the largest one."""
    return components.strong_components(Crawl(spark, data_dir).adjacency())


def orphan_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively remove orphan pages and report the round in which each is removed."""
    return peeling.orphan_cascade(Crawl(spark, data_dir).adjacency())


def link_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the graph's 8-core, in which every page has at least eight neighbours."""
    return peeling.link_core(Crawl(spark, data_dir).adjacency())


def resolve_forwarding_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve forwarding chains to their final targets and detect cycles."""
    return forwarding.resolve_forwarding_pages(Crawl(spark, data_dir).adjacency())


def resolved_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's in-degree, counting links to forwarding pages towards their final targets."""
    return forwarding.resolved_in_degree(Crawl(spark, data_dir).adjacency())


def page_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's triangle count and local clustering coefficient."""
    return triangles.page_triangles(Crawl(spark, data_dir).adjacency())
