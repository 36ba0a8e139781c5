"""Analyses that combine titles with the in-degree of their pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lower, regexp_replace, struct

from linklore.functions.text import trim_padding
from linklore.operators.joins import lookup
from linklore.operators.links import in_degree, page_mentions, with_in_degree
from linklore.operators.ranking import DEFAULT_TOP_N, top_n_per_group
from linklore.operators.words import WordRules
from linklore.plans.materialize import materialize

# A trailing disambiguation qualifier, such as "_(film)" in "Red_River_(film)".
QUALIFIER = r"_\([^()]*\)\z"


def unlinked_titles(titles: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Return titled pages with no inbound links. ``has_line`` is false for those missing from the dump."""
    return (
        titles.join(page_mentions(adjacency), "page_id", "left")
        .filter("in_degree IS NULL OR in_degree = 0")
        .select(
            "page_id",
            col("line").alias("title"),
            col("n_lines").isNotNull().alias("has_line"),
        )
    )


def top_pages_by_topic(
    titles: DataFrame, adjacency: DataFrame, topics: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Rank the top ``n`` pages per topic by descending in-degree, with their titles where available."""
    topic_pages = with_in_degree(topics.filter("topic IS NOT NULL"), adjacency)
    ranked = materialize(
        top_n_per_group(topic_pages, "topic", "in_degree", "page_id", n)
    )
    # Semi-join first to keep the full title table out of the outer join.
    top_titles = lookup(
        titles.select("page_id", col("line").alias("title")),
        ranked,
        "page_id",
        "left_semi",
    )
    return ranked.df.join(top_titles, "page_id", "left").select(
        "topic", "pos", "page_id", "title", "in_degree"
    )


def link_weighted_words(
    titles: DataFrame, rules: WordRules, adjacency: DataFrame
) -> DataFrame:
    """Return the page count, total inbound links and unlinked page count for each title word."""
    return (
        with_in_degree(rules.distinct_words(titles), adjacency)
        .groupBy("word")
        .agg(
            count("*").alias("n_pages"),
            F.sum("in_degree").alias("n_in_links"),
            count_if(col("in_degree") == 0).alias("n_unlinked"),
        )
    )


def namesake_pages(titles: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Return pages that share a title, ignoring case and any trailing qualifier in parentheses.

    ``primary_id`` is the group's page with the highest in-degree, the one a reader most likely wants.
    """
    base_title = lower(regexp_replace(trim_padding("line"), QUALIFIER, "")).alias(
        "base_title"
    )
    pages = materialize(
        with_in_degree(titles.select("page_id", base_title), adjacency)
    ).df
    pages = pages.filter("base_title != ''")
    groups = (
        pages.groupBy("base_title")
        .agg(count("*").alias("n_namesakes"), _most_linked_page().alias("primary_id"))
        .filter("n_namesakes > 1")
    )
    return lookup(pages, groups, "base_title", row_count="n_namesakes").select(
        "page_id", "base_title", "in_degree", "n_namesakes", "primary_id"
    )


def orphan_link_suggestions(
    titles: DataFrame, rules: WordRules, adjacency: DataFrame
) -> DataFrame:
    """Suggest a link source for each orphan page: a non-orphan page that shares a title word.

    ``word`` is the shared word found in the fewest non-orphan pages; ``host_id`` is the most linked of them.
    """
    page_words = materialize(
        rules.distinct_words(titles).join(in_degree(adjacency), "page_id")
    ).df
    link_sources = (
        page_words.filter("in_degree > 0")
        .groupBy("word")
        .agg(count("*").alias("n_hosts"), _most_linked_page().alias("host_id"))
    )
    rarest_match = F.max(struct((-col("n_hosts")).alias("rarity"), "word", "host_id"))
    return (
        lookup(
            page_words.filter("in_degree = 0").select("page_id", "word"),
            link_sources,
            "word",
        )
        .groupBy("page_id")
        .agg(rarest_match.alias("choice"))
        .select("page_id", "choice.word", "choice.host_id")
    )


def _most_linked_page() -> Column:
    return F.max(struct("in_degree", "page_id"))["page_id"]
