"""Vocabulary size and frequent word estimates that avoid materializing the full vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

from linklore.operators.words import WordRules
from linklore.plans.hot_keys import frequent_items

# 2^14 one-byte HyperLogLog registers: 16 KB per sketch and a standard error of 0.8%.
VOCABULARY_PRECISION = 14


def vocabulary_summaries(titles_df: DataFrame, rules: WordRules) -> DataFrame:
    """Return ``n_occurrences`` and a HyperLogLog ``sketch`` for each ``file_name`` that has words."""
    # Hash words first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("word"), VOCABULARY_PRECISION)
    words_df = rules.words(titles_df.select("file_name", "line"))
    return words_df.groupBy("file_name").agg(
        count("*").alias("n_occurrences"), sketch.alias("sketch")
    )


def approx_vocabulary_size(sketches_df: DataFrame) -> DataFrame:
    """Estimate the distinct word count per file (``scope`` is ``file``) and overall (``all``).

    Only the sketches are read, so sketches from earlier or other crawls can be unioned into the input.
    """
    totals_df = sketches_df.rollup("file_name").agg(
        when(grouping("file_name") == 1, "all").otherwise("file").alias("scope"),
        F.sum("n_occurrences").alias("n_occurrences"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_words"),
    )
    return totals_df.fillna("").select(
        "scope", "file_name", "n_occurrences", "approx_words"
    )


def approx_frequent_words(
    titles_df: DataFrame, rules: WordRules, one_in: int = 1000
) -> DataFrame:
    """Return ``(word, approx_cnt)`` for every word with at least ``1 / one_in`` of all occurrences.

    The count error is under a quarter of that threshold, and no word below half of it is returned.
    Memory use and shuffle size depend only on ``one_in``, not on the vocabulary size.
    """
    words_df = rules.words(titles_df.select("line"))
    return frequent_items(words_df, col("word"), one_in).toDF("word", "approx_cnt")
