"""Text tokenization, normalization and stop word removal."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    explode,
    posexplode,
    split,
    transform,
)

from linklore.functions.arrays import collect_by_pos
from linklore.functions.text import normalized, tokens
from linklore.operators.joins import Members, drop_members, collect_if_small

LINE_ENDS = "\r\n"


def tokenize(
    df: DataFrame, col: str, delimiters: str, position: str | None = None
) -> DataFrame:
    """Replace ``col`` with one row per ``token``, optionally adding a 1-based ``position`` column.

    Consecutive delimiters are treated as one. Null or empty text produces no rows.
    """
    other_cols = [name for name in df.columns if name != col]
    if position is None:
        return df.select(*other_cols, explode(tokens(col, delimiters)).alias("token"))
    tokens_df = df.select(
        *other_cols, posexplode(tokens(col, delimiters)).alias(position, "token")
    )
    return tokens_df.withColumn(position, (F.col(position) + 1).cast("long"))


def normalize_words(df: DataFrame, col: str = "token") -> DataFrame:
    """Add ``word`` by trimming and lowercasing ``col``. Blank tokens become the empty string."""
    return df.withColumn("word", normalized(col))


def remove_stopwords(df: DataFrame, col: str, stopwords: Members) -> DataFrame:
    """Drop the rows whose ``col`` equals a stop word.

    Stop words are matched verbatim, so a capitalized or padded one never matches a normalized word.
    """
    return drop_members(df, col, stopwords)


@dataclass(frozen=True)
class WordRules:
    """Tokenization rules: the delimiter characters and the stop words to exclude."""

    delimiters: str
    stopwords: Members = ()

    @classmethod
    def from_lists(cls, delimiters_df: DataFrame, stopwords_df: DataFrame) -> WordRules:
        """Build rules from two single-column lookup tables. Line endings are always delimiters."""
        lines = collect_if_small(delimiters_df)
        if isinstance(lines, DataFrame):
            # Safe to collect at any table size: Unicode bounds the number of distinct characters.
            characters_df = lines.select(explode(split(lines[0], ""))).distinct()
            lines = [row[0] for row in characters_df.collect()]
        return cls("".join(lines) + LINE_ENDS, collect_if_small(stopwords_df))

    def words(
        self, df: DataFrame, col: str = "line", position: str | None = None
    ) -> DataFrame:
        """Replace ``col`` with one row per normalized ``word`` occurrence, excluding stop words."""
        words_df = normalize_words(tokenize(df, col, self.delimiters, position)).drop(
            "token"
        )
        return remove_stopwords(words_df, "word", self.stopwords)

    def word_lists(self, titles_df: DataFrame) -> DataFrame:
        """Return ``(page_id, words)`` with each title's words in order, or an empty array if none."""
        stopwords = collect_if_small(self.stopwords)
        if isinstance(stopwords, list):
            all_words = transform(tokens("line", self.delimiters), normalized)
            filtered_words = F.filter(all_words, lambda word: ~word.isin(stopwords))
        else:
            words_df = self.words(titles_df.select("page_id", "line"), position="pos")
            word_lists_df = words_df.groupBy("page_id").agg(
                collect_by_pos("word").alias("words")
            )
            titles_df = titles_df.join(word_lists_df, "page_id", "left")
            filtered_words = F.col("words")
        return titles_df.select(
            "page_id", coalesce(filtered_words, array()).alias("words")
        )

    def distinct_words(self, titles_df: DataFrame) -> DataFrame:
        """Return ``(page_id, word)``, deduplicating each title's word array to avoid a shuffle."""
        distinct_word = explode(array_distinct("words")).alias("word")
        return self.word_lists(titles_df).select("page_id", distinct_word)
