"""Unsupervised clustering of titles into themes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    broadcast,
    explode,
)

from linklore.functions.arrays import collect_by_pos
from linklore.models.mixture import TitleBlocks
from linklore.operators.ranking import top_n, top_n_per_group
from linklore.operators.statistics import count_by
from linklore.operators.words import WordRules
from linklore.plans.materialize import materialize


def title_clusters(
    titles: DataFrame,
    rules: WordRules,
    n_themes: int = 16,
    iterations: int = 6,
    n_words: int = 8,
) -> DataFrame:
    """Return ``(page_id, theme_id, confidence, theme_words)`` for every title.

    Each theme is a distribution over words, fitted by expectation-maximization as a mixture of
    unigrams (Nigam et al., 2000) and seeded with one of the most frequent words. ``confidence`` is the
    probability of the page's most likely theme, and ``theme_words`` lists that theme's most representative
    words, separated by spaces. All three are null for a title without words.
    """
    word_lists = rules.word_lists(titles).withColumn("words", array_distinct("words"))
    pages = materialize(word_lists, n_held=F.sum(array_size("words")))
    seeds = _seed_words(pages.df, n_themes)
    with TitleBlocks(pages, pages.metrics["n_held"] or 0, n_themes) as blocks:
        vocabulary = blocks.fit(seeds, iterations)
        assignments = materialize(blocks.likeliest_themes(vocabulary)).df
        theme_words = _top_words_per_theme(
            blocks.leading_words(vocabulary, n_words), n_words
        )
    # Safe to broadcast: there is only one small row per theme.
    joined = assignments.join(broadcast(theme_words), "theme_id", "left")
    return joined.select("page_id", "theme_id", "confidence", "theme_words")


def _seed_words(pages: DataFrame, n_themes: int) -> list[str]:
    """Return up to ``n_themes`` of the most frequent words, in descending order of frequency."""
    words = pages.select(explode("words").alias("word"))
    return [
        row.word
        for row in reversed(
            top_n(count_by(words, "word"), "cnt", "word", n_themes).collect()
        )
    ]


def _top_words_per_theme(word_scores: DataFrame, n_words: int) -> DataFrame:
    """Concatenate each theme's top ``n_words`` words in descending ``score`` order."""
    top_words = top_n_per_group(word_scores, "theme_id", "score", "word", n_words)
    return top_words.groupBy("theme_id").agg(
        array_join(collect_by_pos("word"), " ").alias("theme_words")
    )
