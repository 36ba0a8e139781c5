"""Tokenizer diagnostics for tuning the delimiters and the stop word list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from linklore.operators.joins import flag_members, keep_members
from linklore.operators.statistics import count_by
from linklore.operators.words import WordRules, normalize_words, tokenize


def title_tokens(titles: DataFrame, rules: WordRules) -> DataFrame:
    """Return ``(page_id, pos, token, word, is_stop)`` for each raw token; ``word`` is its normalized form."""
    tokens = tokenize(
        titles.select("page_id", "line"), "line", rules.delimiters, position="pos"
    )
    return flag_members(normalize_words(tokens), "word", rules.stopwords, "is_stop")


def stop_word_audit(
    titles: DataFrame, delimiters: str, stop_words: DataFrame
) -> DataFrame:
    """Count how often each ``entry`` of ``stop_words.word`` is listed and how many tokens it removes.

    An entry whose ``n_removed`` is 0 has no effect, typically because it is capitalised or padded.
    """
    words = WordRules(delimiters).words(titles.select("page_id", "line"))
    removed_counts = (
        keep_members(words, "word", stop_words.select("word"))
        .groupBy("word")
        .agg(count("*").alias("n_removed"), count_distinct("page_id").alias("n_titles"))
    )
    entries = count_by(stop_words, "word", out="n_listed")
    return (
        entries.join(removed_counts, "word", "left")
        .fillna(0)
        .withColumnRenamed("word", "entry")
    )
