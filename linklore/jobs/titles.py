"""Jobs that process a folder of titles. By default they fail if the output already exists."""

from __future__ import annotations

from pyspark.sql import SparkSession

from linklore.jobs.results import TOP_WORD_STATISTICS, TOP_WORDS, WORD_COUNTS
from linklore.operators.ranking import DEFAULT_TOP_N
from linklore.sources.folders import SaveMode
from linklore.sources.text import read_lines, read_word_rules
from linklore.titles.counts import title_count, top_title_statistics, top_titles


def run_title_count(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    stopwords_path: str,
    delimiters_path: str,
    mode: SaveMode = "error",
) -> None:
    """Write every title word with its count, sorted by word in byte order within each file."""
    rules = read_word_rules(spark, stopwords_path, delimiters_path)
    WORD_COUNTS.write(
        title_count(read_lines(spark, input_path), rules), output_path, mode
    )


def run_top_titles(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    stopwords_path: str,
    delimiters_path: str,
    n: int = DEFAULT_TOP_N,
    mode: SaveMode = "error",
) -> None:
    """Write the N most frequent title words to a single file, in ascending order of count."""
    rules = read_word_rules(spark, stopwords_path, delimiters_path)
    TOP_WORDS.write(
        top_titles(read_lines(spark, input_path), rules, n), output_path, mode
    )


def run_top_title_statistics(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    stopwords_path: str,
    delimiters_path: str,
    n: int = DEFAULT_TOP_N,
    mode: SaveMode = "error",
) -> None:
    """Write the Mean, Sum, Min, Max and Var of the N highest word counts to a single file."""
    rules = read_word_rules(spark, stopwords_path, delimiters_path)
    statistics = top_title_statistics(read_lines(spark, input_path), rules, n)
    TOP_WORD_STATISTICS.write(statistics, output_path, mode)
