"""Query entry points that run the title analyses on a crawl's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linklore.operators.ranking import DEFAULT_TOP_N
from linklore.plans.scratch import scratch_path
from linklore.sources.crawl import Crawl
from linklore.sources.folders import write_table
from linklore.titles import (
    counts,
    phrases,
    popularity,
    saved_counts,
    search,
    spelling,
    tokens,
    vocabulary,
)


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw title token with its normalized form and a stop word flag."""
    crawl = Crawl(spark, data_dir)
    return tokens.title_tokens(crawl.titles(), crawl.word_rules())


def stop_word_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens removed by each entry of the stop word list."""
    crawl = Crawl(spark, data_dir)
    delimiters = crawl.word_rules().delimiters
    return tokens.stop_word_audit(crawl.titles(), delimiters, crawl.table("stop_words"))


def top_statistics_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the statistics of the 5, 10, 15, 20 and 25 highest word counts."""
    return counts.top_statistics_sweep(_word_counts(Crawl(spark, data_dir)))


def top_document_words(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Find the N most frequent words in the page texts for each language."""
    return counts.top_document_words(
        Crawl(spark, data_dir).text_table("documents"), n=n
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the vocabulary by frequency, with the cumulative share of occurrences at each rank."""
    return vocabulary.vocabulary_coverage(_word_counts(Crawl(spark, data_dir)))


def word_zipf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to the rank-frequency distribution of title words."""
    return vocabulary.word_zipf_fit(_word_counts(Crawl(spark, data_dir)))


def word_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the title word counts with saved counts from other corpora."""
    crawl = Crawl(spark, data_dir)
    return saved_counts.word_count_drift(
        _word_counts(crawl), crawl.text_table("count_lines")
    )


def title_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count title bigrams and score them by lift."""
    crawl = Crawl(spark, data_dir)
    return phrases.title_collocations(crawl.titles(), crawl.word_rules())


def frequent_word_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or three title words."""
    crawl = Crawl(spark, data_dir)
    return phrases.frequent_word_sets(crawl.titles(), crawl.word_rules())


def title_word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each word in each title."""
    crawl = Crawl(spark, data_dir)
    return search.title_word_weights(crawl.titles(), crawl.word_rules())


def title_word_index(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write an inverted index from title words to pages."""
    crawl = Crawl(spark, data_dir)
    index = search.title_word_index(crawl.titles(), crawl.word_rules())
    return write_table(index, output_path or scratch_path(spark, "word-index"))


def title_autocomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an autocomplete table of the top pages by in-degree for each title prefix."""
    crawl = Crawl(spark, data_dir)
    return search.title_autocomplete(crawl.titles(), crawl.adjacency())


def title_search(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """For each new or renamed title, find the top pages by in-degree whose titles contain all its words."""
    crawl = Crawl(spark, data_dir)
    changes = crawl.table("title_changes").filter("change_kind IN ('create', 'rename')")
    queries = changes.selectExpr("change_id AS search_id", "title AS line")
    results = search.title_search(
        queries, crawl.titles(), crawl.word_rules(), crawl.adjacency(), n
    )
    return results.withColumnRenamed("search_id", "change_id")


def title_misspellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title words at edit distance 1 from a much more frequent word."""
    return spelling.title_misspellings(_word_counts(Crawl(spark, data_dir)))


def unlinked_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the titled pages with no inbound links."""
    crawl = Crawl(spark, data_dir)
    return popularity.unlinked_titles(crawl.table("title_lines"), crawl.adjacency())


def top_pages_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten pages by in-degree for each topic, with their titles."""
    crawl = Crawl(spark, data_dir)
    titles = crawl.table("title_lines")
    topics = crawl.table("page_topics")
    return popularity.top_pages_by_topic(titles, crawl.adjacency(), topics)


def link_weighted_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the inbound link counts of pages by title word."""
    crawl = Crawl(spark, data_dir)
    return popularity.link_weighted_words(
        crawl.titles(), crawl.word_rules(), crawl.adjacency()
    )


def namesake_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pages that share a base title and pick the page with the highest in-degree in each group."""
    crawl = Crawl(spark, data_dir)
    return popularity.namesake_pages(crawl.titles(), crawl.adjacency())


def orphan_link_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each orphan page, suggest a page with a related title that could link to it."""
    crawl = Crawl(spark, data_dir)
    return popularity.orphan_link_suggestions(
        crawl.titles(), crawl.word_rules(), crawl.adjacency()
    )


def _word_counts(crawl: Crawl) -> DataFrame:
    return counts.title_count(crawl.titles(), crawl.word_rules())
