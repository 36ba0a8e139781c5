"""Change feed jobs and analyses over the crawl tables.

Queries that persist a table write it to ``store_path``, or to scratch space if no path is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linklore.changes import deletions, next_dump, popularity, titles
from linklore.changes.tables import EdgeTable, TitleTable
from linklore.plans.scratch import scratch_path
from linklore.sources.crawl import Crawl
from linklore.sources.folders import write_table


def merge_link_changes(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Merge the link change feed into a stored edge table initialized from the dump."""
    crawl = Crawl(spark, data_dir)
    table = EdgeTable(spark, store_path or scratch_path(spark, "edges"))
    table.merge(crawl.adjacency(), crawl.table("link_changes"))
    return table.current()


def upsert_titles(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Apply creates, renames and deletes to a stored title table."""
    crawl = Crawl(spark, data_dir)
    table = TitleTable(spark, store_path or scratch_path(spark, "titles"))
    table.merge(crawl.table("title_lines"), crawl.table("title_changes"))
    return table.current()


def title_history(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Store each page's title history, with a validity interval for each version."""
    crawl = Crawl(spark, data_dir)
    history = titles.title_history(
        crawl.table("title_lines"), crawl.table("title_changes")
    )
    return write_table(history, store_path or scratch_path(spark, "title-history"))


def refresh_word_counts(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Incrementally update stored word counts from the title changes."""
    crawl = Crawl(spark, data_dir)
    path = store_path or scratch_path(spark, "word-counts")
    changes = crawl.table("title_changes")
    return titles.refresh_word_counts(crawl.titles(), changes, crawl.word_rules(), path)


def popularity_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages that gained or lost in-links, with their old and new ranks."""
    crawl = Crawl(spark, data_dir)
    return popularity.popularity_movers(crawl.adjacency(), crawl.table("link_changes"))


def orphan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages that became orphans and the orphans that gained an in-link."""
    crawl = Crawl(spark, data_dir)
    return popularity.orphan_changes(crawl.adjacency(), crawl.table("link_changes"))


def daily_league_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the link changes to compute the league's ranking at the end of each day."""
    crawl = Crawl(spark, data_dir)
    changes = crawl.table("link_changes")
    return popularity.daily_league_ranks(crawl.adjacency(), changes, crawl.league())


def deletion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links broken and the pages orphaned by each page deletion."""
    crawl = Crawl(spark, data_dir)
    link_changes = crawl.table("link_changes")
    title_changes = crawl.table("title_changes")
    return deletions.deletion_impact(crawl.adjacency(), link_changes, title_changes)


def publish_next_dump(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Apply both change feeds to the dump and publish the next text dump."""
    return next_dump.publish_next_dump(
        Crawl(spark, data_dir), store_path or scratch_path(spark, "next-dump")
    )
