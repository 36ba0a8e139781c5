"""Queries that run the league analyses on a crawl's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linklore.leagues import profiles, ranks
from linklore.sources.crawl import Crawl


def all_league_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the members of every league by in-degree."""
    crawl = Crawl(spark, data_dir)
    return ranks.all_league_ranks(crawl.adjacency(), crawl.table("league_members"))


def league_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each league's size, inbound links, internal links and most popular page."""
    crawl = Crawl(spark, data_dir)
    return profiles.league_scorecard(crawl.adjacency(), crawl.table("league_members"))


def league_cocitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pages most often co-cited with each league member."""
    crawl = Crawl(spark, data_dir)
    return profiles.league_cocitation(crawl.adjacency(), crawl.league())


def league_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent words in the titles of each league's members."""
    crawl = Crawl(spark, data_dir)
    titles = crawl.table("title_lines")
    members = crawl.table("league_members")
    return profiles.league_top_words(titles, crawl.word_rules(), members)
