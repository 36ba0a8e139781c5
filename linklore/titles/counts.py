"""Word counts, top-N words and summary statistics of their counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from linklore.operators.ranking import (
    DEFAULT_TOP_N,
    add_row_numbers,
    numbered_top_n,
    top_n,
    top_n_per_group,
)
from linklore.operators.statistics import (
    STATISTICS,
    count_by,
    exact_statistics,
    integer_statistics,
    stats_to_rows,
)
from linklore.operators.words import WordRules

DEFAULT_TOP_N_SIZES = (5, 10, 15, 20, 25)

# Default tokenization rules for free text that has no delimiter or stop-word files.
PROSE_RULES = WordRules(
    delimiters=" \t\n,;.?!-:@[](){}_*/",
    stopwords=(
        "the",
        "of",
        "and",
        "to",
        "in",
        "a",
        "is",
        "that",
        "on",
        "it",
        "de",
        "la",
        "der",
    ),
)


def title_count(
    titles: DataFrame, rules: WordRules, text_col: str = "line"
) -> DataFrame:
    """Return ``(word, cnt)`` for every word, counting repeats within a title."""
    return count_by(rules.words(titles.select(text_col), text_col), "word")


def top_word_counts(counts: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top ``n`` counts as ``(pos, word, cnt)``, ascending. Ties favor the word that sorts last."""
    return numbered_top_n(counts, "cnt", "word", n)


def top_word_statistics(counts: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return ``(stat, value)`` for the five integer statistics of the top ``n`` counts, typed as decimals."""
    return stats_to_rows(exact_statistics(top_n(counts, "cnt", "word", n), "cnt"))


def top_titles(
    titles: DataFrame, rules: WordRules, n: int = DEFAULT_TOP_N, text_col: str = "line"
) -> DataFrame:
    """Return ``(pos, word, cnt)`` for the ``n`` most frequent words, in ascending order of count."""
    return top_word_counts(title_count(titles, rules, text_col), n)


def top_title_statistics(
    titles: DataFrame, rules: WordRules, n: int = DEFAULT_TOP_N, text_col: str = "line"
) -> DataFrame:
    """Return ``(stat, value)`` for the Mean, Sum, Min, Max and Var of the top ``n`` word counts."""
    return top_word_statistics(title_count(titles, rules, text_col), n)


def top_statistics_sweep(
    counts: DataFrame, sizes: Sequence[int] = DEFAULT_TOP_N_SIZES
) -> DataFrame:
    """Compute statistics of the top N counts for each N in ``sizes``, using a single top-N selection."""
    ranked_counts = add_row_numbers(
        top_n(counts, "cnt", "word", max(sizes)), ["cnt"], ascending=False
    )
    exploded_sizes = explode(lit(sorted(set(sizes))).cast("array<bigint>"))
    top_counts = ranked_counts.withColumn("top_n", exploded_sizes).filter(
        "pos <= top_n"
    )
    return integer_statistics(top_counts, "cnt", by=["top_n"]).select(
        "top_n",
        col("n").alias("n_words"),
        *(col(label).alias(f"cnt_{label.lower()}") for label in STATISTICS),
    )


def top_document_words(
    documents: DataFrame, rules: WordRules = PROSE_RULES, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return ``(lang, pos, word, cnt)`` for the top ``n`` words per language, in ascending order of count."""
    texts = documents.filter("lang IS NOT NULL").select("lang", "text")
    counts = count_by(rules.words(texts, "text"), "lang", "word")
    return top_n_per_group(counts, "lang", "cnt", "word", n, best_first=False)
