"""Queries that run the text jobs on a crawl stored as tables.

Each query exports the tables it needs as a text dump, runs the job on it, and returns the job's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linklore.jobs import comparison, links, results, saved_counts, suite, titles
from linklore.operators.ranking import DEFAULT_TOP_N, add_row_numbers
from linklore.operators.statistics import as_bigint
from linklore.plans.scratch import scratch_path
from linklore.sources.crawl import Crawl
from linklore.sources.dump import export_dump

TITLE_PARTS = ("titles", "stopwords", "delimiters")


def title_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the page titles."""
    dump = export_dump(Crawl(spark, data_dir), *TITLE_PARTS)
    output_path = scratch_path(spark, "word-counts")
    titles.run_title_count(
        spark, dump.titles, output_path, dump.stopwords, dump.delimiters
    )
    return results.WORD_COUNTS.read(spark, output_path)


def top_titles(spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the N most frequent title words."""
    dump = export_dump(Crawl(spark, data_dir), *TITLE_PARTS)
    output_path = scratch_path(spark, "top-words")
    titles.run_top_titles(
        spark, dump.titles, output_path, dump.stopwords, dump.delimiters, n
    )
    return add_row_numbers(
        results.TOP_WORDS.read(spark, output_path), results.TOP_WORDS.order
    )


def top_title_statistics(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return five integer summary statistics of the N highest word counts."""
    dump = export_dump(Crawl(spark, data_dir), *TITLE_PARTS)
    output_path = scratch_path(spark, "top-word-statistics")
    titles.run_top_title_statistics(
        spark, dump.titles, output_path, dump.stopwords, dump.delimiters, n
    )
    return results.TOP_WORD_STATISTICS.read(spark, output_path).withColumn(
        "value", as_bigint(col("value"))
    )


def orphan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages with no inbound links."""
    dump = export_dump(Crawl(spark, data_dir), "links")
    output_path = scratch_path(spark, "orphans")
    links.run_orphan_pages(spark, dump.links, output_path)
    return results.ORPHANS.read(spark, output_path)


def top_popular_links(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top N pages by in-degree."""
    dump = export_dump(Crawl(spark, data_dir), "links")
    output_path = scratch_path(spark, "top-pages")
    links.run_top_popular_links(spark, dump.links, output_path, n)
    return add_row_numbers(
        results.TOP_PAGES.read(spark, output_path), results.TOP_PAGES.order
    )


def popularity_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the league's members by in-degree."""
    dump = export_dump(Crawl(spark, data_dir), "links", "league")
    output_path = scratch_path(spark, "league-ranks")
    links.run_popularity_league(spark, dump.links, output_path, dump.league)
    return results.LEAGUE_RANKS.read(spark, output_path)


def run_all_jobs(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Run the six title and link jobs and return each job's report and checksum."""
    dump = export_dump(Crawl(spark, data_dir), *TITLE_PARTS, "links", "league")
    output_path = scratch_path(spark, "all-jobs")
    suite.run_all_jobs(spark, dump.folder, output_path, n)
    return suite.read_reports(spark, output_path)


def merge_saved_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the saved word-count files and sum the counts per word."""
    dump = export_dump(Crawl(spark, data_dir), "counts")
    output_path = scratch_path(spark, "merged-counts")
    return saved_counts.run_merge_saved_counts(spark, dump.counts, output_path)


def top_saved_counts(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top N words of each saved count file without recomputing the counts."""
    dump = export_dump(Crawl(spark, data_dir), "counts")
    return saved_counts.run_top_saved_counts(
        spark, dump.counts, scratch_path(spark, "top-counts"), n
    )


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result lines that differ between two saved runs of the six jobs."""
    return comparison.compare_runs(
        spark, *comparison.export_runs(Crawl(spark, data_dir).table("run_lines"))
    )
