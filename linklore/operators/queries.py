"""Standalone queries that apply each operator to the most relevant crawl table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linklore.links.degrees import compute_degrees
from linklore.operators import joins, links, ranking, reports, statistics, words
from linklore.sources.crawl import Crawl
from linklore.titles.counts import title_count


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every title into raw tokens."""
    crawl = Crawl(spark, data_dir)
    titles = crawl.titles().select("page_id", "line")
    return words.tokenize(titles, "line", crawl.word_rules().delimiters)


def normalize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and lower-case every title token."""
    return words.normalize_words(tokenize(spark, data_dir))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title words with stop words removed."""
    stop_words = Crawl(spark, data_dir).table("stop_words").select("word")
    return words.remove_stopwords(
        normalize_words(spark, data_dir).drop("token"), "word", stop_words
    )


def link_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every occurrence of a page in the link dump, weighted 0 as a source and 1 as a target."""
    return links.link_weights(Crawl(spark, data_dir).adjacency())


def in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the in-links of every page, including pages with none."""
    return links.in_degree(Crawl(spark, data_dir).adjacency())


def member_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the in-links of each league member that has at least one."""
    crawl = Crawl(spark, data_dir)
    return links.member_in_degree(crawl.adjacency(), crawl.league())


def keep_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the links whose target is a member of any league."""
    crawl = Crawl(spark, data_dir)
    members = crawl.table("league_members").select("page_id")
    return joins.keep_members(links.link_edges(crawl.adjacency()), "dst", members)


def unreferenced(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of any league that have no in-links."""
    crawl = Crawl(spark, data_dir)
    edges = links.link_edges(crawl.adjacency())
    return joins.find_unreferenced_keys(
        crawl.table("league_members"), "page_id", edges, "dst"
    )


def count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines per source page in the link dump."""
    return statistics.count_by(Crawl(spark, data_dir).adjacency(), "page_id")


def summarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, sum, minimum and maximum of all title word counts."""
    return statistics.summarize(_word_counts(Crawl(spark, data_dir)), "cnt")


def integer_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the integer variance of all title word counts."""
    return statistics.integer_variance(_word_counts(Crawl(spark, data_dir)), "cnt")


def stats_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five summary statistics of page out-degrees as labelled rows."""
    degrees = _out_degrees(Crawl(spark, data_dir))
    return statistics.stats_to_rows(
        statistics.integer_statistics(degrees, "out_degree")
    )


def top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten pages with the most out-links."""
    return ranking.top_n(_out_degrees(Crawl(spark, data_dir)), "out_degree", "page_id")


def competition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every title word by the number of less frequent words."""
    return ranking.competition_rank(_word_counts(Crawl(spark, data_dir)), "cnt")


def ordered_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 100 in-degrees as ordered lines."""
    return reports.ordered_report(
        in_degree(spark, data_dir), "page_id", "in_degree", "value_desc"
    )


def report_checksum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a checksum of the in-degree report, for comparing two crawls."""
    return reports.report_checksum(
        in_degree(spark, data_dir), "page_id", "in_degree", "value_desc"
    )


def _word_counts(crawl: Crawl) -> DataFrame:
    return title_count(crawl.titles(), crawl.word_rules())


def _out_degrees(crawl: Crawl) -> DataFrame:
    return compute_degrees(crawl.adjacency()).select("page_id", "out_degree")
