"""Word co-occurrence in titles: collocations and frequent itemsets."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    inline,
    lit,
    posexplode,
    sort_array,
    when,
)

from linklore.functions.arrays import array_tail
from linklore.operators.joins import lookup
from linklore.operators.statistics import count_by
from linklore.operators.words import WordRules
from linklore.plans.materialize import materialize


def title_collocations(
    titles: DataFrame, rules: WordRules, min_count: int = 5
) -> DataFrame:
    """Return the bigrams that occur at least ``min_count`` times.

    ``lift`` is the ratio of a bigram's observed frequency to that expected if its words were independent.
    """
    # A title's last word is paired with null, so the same table also gives the unigram counts.
    shifted = rules.word_lists(titles).select(
        col("words").alias("first_word"), array_tail("words").alias("second_word")
    )
    bigrams = shifted.select(inline(arrays_zip("first_word", "second_word")))
    is_pair = col("second_word").isNotNull()
    bigram_counts = materialize(
        count_by(bigrams, "first_word", "second_word"),
        n_words=F.sum("cnt"),
        n_pairs=F.sum(when(is_pair, col("cnt"))),
    )
    word_shares = materialize(
        bigram_counts.df.groupBy(col("first_word").alias("word"))
        .agg(F.sum("cnt").alias("total"))
        .filter(col("total") >= min_count)
        .select(
            "word",
            (col("total") / lit(bigram_counts.metrics["n_words"])).alias("share"),
        )
    )
    pairs = bigram_counts.df.filter(is_pair & (col("cnt") >= min_count))
    pairs = pairs.withColumn("lift", col("cnt") / lit(bigram_counts.metrics["n_pairs"]))
    for word_col in ("first_word", "second_word"):
        pairs = lookup(
            pairs.withColumn("word", col(word_col)), word_shares, "word"
        ).select(
            "first_word",
            "second_word",
            "cnt",
            (col("lift") / col("share")).alias("lift"),
        )
    return pairs


def frequent_word_sets(
    titles: DataFrame,
    rules: WordRules,
    min_titles: int = 3,
    min_share: Fraction = Fraction(1, 2000),
) -> DataFrame:
    """Return sets of two or three words found in at least ``min_titles`` and ``min_share`` of the titles.

    The search is level-wise (Apriori): pairs are formed from frequent words only, and triples from
    frequent pairs only. At most ``mean title length / min_share`` words can be frequent, so the
    work per title does not grow with the corpus.
    """
    word_sets = materialize(
        rules.word_lists(titles).withColumn("words", array_distinct("words"))
    )
    min_support = max(min_titles, math.ceil(word_sets.rows * min_share))

    def find_frequent(candidates: DataFrame, *word_cols: str) -> DataFrame:
        totals = candidates.groupBy(*word_cols).agg(F.sum("n_titles").alias("n_titles"))
        return totals.filter(col("n_titles") >= min_support)

    items = word_sets.df.select(
        "page_id", explode("words").alias("word"), lit(1).alias("n_titles")
    )
    baskets = _baskets(
        lookup(
            items,
            find_frequent(items, "word"),
            "word",
            "left_semi",
            row_count="n_titles",
        )
    )
    candidate_pairs = _explode_word_pairs(materialize(baskets).df, "a", "b")
    pairs = materialize(find_frequent(candidate_pairs, "a", "b"))
    prefix_groups = (
        lookup(candidate_pairs, pairs, ["a", "b"], "left_semi", row_count="n_titles")
        .groupBy("basket_id", "n_titles", "a")
        .agg(sort_array(collect_list("b")).alias("words"))
    )
    triples = find_frequent(_explode_word_pairs(prefix_groups, "b", "c"), "a", "b", "c")
    return _format_itemsets(pairs.df, "a", "b").unionByName(
        _format_itemsets(triples, "a", "b", "c")
    )


def _baskets(items: DataFrame) -> DataFrame:
    """Return each distinct sorted set of two or more ``words`` and the count of titles with that exact set."""
    return (
        items.groupBy("page_id")
        .agg(sort_array(collect_list("word")).alias("words"))
        .filter(F.size("words") >= 2)
        .groupBy("words")
        .agg(F.min("page_id").alias("basket_id"), count("*").alias("n_titles"))
    )


def _explode_word_pairs(df: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Explode the sorted ``words`` array into one row per two-word combination."""
    following_words = F.slice("words", col("index") + 2, F.size("words"))
    exploded = df.select("*", posexplode("words").alias("index", first_col))
    return exploded.withColumn(second_col, explode(following_words)).drop(
        "words", "index"
    )


def _format_itemsets(df: DataFrame, *word_cols: str) -> DataFrame:
    size = lit(len(word_cols)).cast("long")
    return df.select(
        concat_ws("\n", *word_cols).alias("words"), size.alias("set_size"), "n_titles"
    )
