"""Queries that replay crawl tables through the streaming jobs in micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linklore.operators.ranking import DEFAULT_TOP_N
from linklore.plans.scratch import scratch_path
from linklore.sources.crawl import Crawl
from linklore.streaming.change_log import ChangeLog
from linklore.streaming.dumps import (
    LiveLeague,
    LiveOrphans,
    LiveTopPages,
    LiveWordCounts,
)
from linklore.streaming.edits import EditBursts, LinkReverts, TrendingPages
from linklore.streaming.inbox import replay


def stream_title_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the word counts as title files arrive."""
    crawl = Crawl(spark, data_dir)
    job = LiveWordCounts(spark, scratch_path(spark, "word-counts"), crawl.word_rules())
    return replay(crawl.titles(), "crawled_at", job)


def stream_top_popular_links(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Update the top pages by in-degree as link files arrive."""
    job = LiveTopPages(spark, scratch_path(spark, "top-pages"), n)
    return replay(Crawl(spark, data_dir).link_lines(), "crawled_at", job)


def stream_orphan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the list of orphan pages as link files arrive."""
    job = LiveOrphans(spark, scratch_path(spark, "orphans"))
    return replay(Crawl(spark, data_dir).link_lines(), "crawled_at", job)


def stream_popularity_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the league ranking as link files arrive."""
    crawl = Crawl(spark, data_dir)
    job = LiveLeague(spark, scratch_path(spark, "league"), crawl.league("string"))
    return replay(crawl.link_lines(), "crawled_at", job)


def stream_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the link edit feed exactly once, flagging invalid and late edits."""
    job = ChangeLog(spark, scratch_path(spark, "change-log"))
    return replay(Crawl(spark, data_dir).table("link_changes"), "received_at", job)


def stream_trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the target pages with the most links set in each 24-hour sliding window."""
    job = TrendingPages(spark, scratch_path(spark, "trending"))
    return replay(Crawl(spark, data_dir).table("link_changes"), "received_at", job)


def stream_edit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each source page's link edits into bursts of activity."""
    job = EditBursts(spark, scratch_path(spark, "bursts"))
    return replay(Crawl(spark, data_dir).table("link_changes"), "received_at", job)


def stream_link_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect links that are removed within an hour of being set."""
    job = LinkReverts(spark, scratch_path(spark, "reverts"))
    return replay(Crawl(spark, data_dir).table("link_changes"), "received_at", job)
