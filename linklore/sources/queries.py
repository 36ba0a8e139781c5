"""Queries that run the text readers and writers on text exports of the crawl tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linklore.functions.text import join_with_spaces
from linklore.operators.links import all_pages, in_degree
from linklore.plans.scratch import scratch_path
from linklore.sources import text
from linklore.sources.crawl import Crawl
from linklore.sources.dump import export_dump


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the title files line by line."""
    return text.read_lines(spark, export_dump(Crawl(spark, data_dir), "titles").titles)


def read_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct titles from the title files."""
    return text.read_list(spark, export_dump(Crawl(spark, data_dir), "titles").titles)


def read_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved count files as key-value pairs, without validating them."""
    return text.read_key_values(
        spark, export_dump(Crawl(spark, data_dir), "counts").counts
    )


def read_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the well-formed lines of the link files, with their targets in canonical form."""
    dump = export_dump(Crawl(spark, data_dir), "links")
    return text.read_adjacency(spark, dump.links, strict=False).withColumn(
        "links", join_with_spaces("links")
    )


def write_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every page's in-degree as text and return the written lines."""
    path = scratch_path(spark, "in-degrees")
    text.write_key_values(
        in_degree(Crawl(spark, data_dir).adjacency()), "page_id", "in_degree", path
    )
    return text.read_lines(spark, path)


def write_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every page ID as text and return the written lines."""
    path = scratch_path(spark, "page-ids")
    text.write_keys(all_pages(Crawl(spark, data_dir).adjacency()), "page_id", path)
    return text.read_lines(spark, path)
