"""Approximate queries over the crawl tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linklore.plans.scratch import scratch_path
from linklore.sketches import words
from linklore.sources.crawl import Crawl
from linklore.sources.folders import write_table


def approx_vocabulary_size(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Estimate the distinct word count per title file and overall, using persisted sketches."""
    crawl = Crawl(spark, data_dir)
    sketches_df = words.vocabulary_summaries(crawl.titles(), crawl.word_rules())
    stored_df = write_table(
        sketches_df, store_path or scratch_path(spark, "vocabulary-summaries")
    )
    return words.approx_vocabulary_size(stored_df)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent title words in bounded memory."""
    crawl = Crawl(spark, data_dir)
    return words.approx_frequent_words(crawl.titles(), crawl.word_rules())
