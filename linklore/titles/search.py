"""Title search and its supporting tables: TF-IDF weights, an inverted index and autocomplete suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_remove,
    array_sort,
    col,
    collect_set,
    count,
    count_if,
    explode,
    left,
    length,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    substring,
)

from linklore.functions.text import normalized, join_with_spaces
from linklore.operators.joins import lookup
from linklore.operators.links import with_in_degree
from linklore.operators.ranking import top_n_per_group
from linklore.operators.sequences import sorted_blocks
from linklore.operators.statistics import count_by
from linklore.operators.words import WordRules
from linklore.plans.materialize import (
    Materialized,
    materialize,
    materialize_by_condition,
    read_union,
)

# Above this many distinct words, a title's word array is joined back instead of copied to every word pair.
MAX_CARRIED_WORDS = 16


def title_word_weights(titles: DataFrame, rules: WordRules) -> DataFrame:
    """Compute the TF-IDF ``weight`` of each word in each title: ``cnt * ln(D / n_titles)``.

    ``D`` is the number of titles with at least one word, and ``n_titles`` is the word's document frequency.
    """
    tokens = rules.word_lists(titles).select(
        "page_id", posexplode_outer("words").alias("i", "word")
    )
    term_freqs = materialize(
        tokens.filter("word IS NOT NULL")
        .groupBy("page_id", "word")
        .agg(count("*").alias("cnt"), (F.min("i") == 0).alias("opens_title")),
        titles_with_words=count_if("opens_title"),
    )
    doc_freqs = count_by(term_freqs.df, "word", out="n_titles")
    idf = log(term_freqs.metrics["titles_with_words"] / col("n_titles"))
    return lookup(term_freqs.df, doc_freqs, "word", row_count="n_titles").select(
        "page_id", "word", "cnt", "n_titles", (col("cnt") * idf).alias("weight")
    )


def title_word_index(
    titles: DataFrame, rules: WordRules, block_size: int = 100
) -> DataFrame:
    """Build an inverted index from each word to its ascending page ids, in blocks of ``block_size``."""
    return sorted_blocks(
        rules.distinct_words(titles), "word", "page_id", block_size
    ).select(
        "word",
        "block_no",
        size("items").cast("long").alias("n_pages"),
        join_with_spaces("items").alias("page_ids"),
    )


def title_autocomplete(
    titles: DataFrame, adjacency: DataFrame, max_prefix_length: int = 5, n: int = 5
) -> DataFrame:
    """Return the top ``n`` pages by in-degree per title prefix of 1 to ``max_prefix_length`` characters."""

    def select_top_pages(df: DataFrame) -> DataFrame:
        return top_n_per_group(df, "prefix", "in_degree", "page_id", n)

    longest_prefix = substring(normalized("line"), 1, max_prefix_length).alias("prefix")
    pages = titles.select("page_id", col("line").alias("title"), longest_prefix).filter(
        "prefix != ''"
    )
    # Prune early: a page outside the top n for its longest prefix cannot be in the top n for a shorter one.
    candidates = select_top_pages(with_in_degree(pages, adjacency)).drop("pos")
    exploded = candidates.withColumn(
        "typed", explode(sequence(lit(1), length("prefix")))
    )
    return select_top_pages(
        exploded.withColumn("prefix", left("prefix", "typed")).drop("typed")
    )


def title_search(
    queries: DataFrame,
    titles: DataFrame,
    rules: WordRules,
    adjacency: DataFrame,
    n: int,
) -> DataFrame:
    """Return the top ``n`` matches by in-degree, and ``n_matches``, for each ``(search_id, line)`` query.

    A title matches if it contains every query word. Queries with the same words are evaluated once. The join
    key is a query's two rarest words, so a common word causes no fan-out unless there are no rarer ones.
    The remaining words are checked at the join, so only true matches are materialized. Titles and queries
    are materialized separately by word count, so each step reads only the rows it needs.
    """
    distinct_words = array_sort(array_distinct("words"))
    tokenized = rules.word_lists(
        queries.select("search_id", "line").toDF("page_id", "line").distinct()
    )
    query_word_sets = materialize(
        tokenized.select("page_id", distinct_words).toDF("search_id", "wanted")
    )
    n_words = size("words")
    titles_without_pairs, short, long = materialize_by_condition(
        with_in_degree(
            rules.word_lists(titles).withColumn("words", distinct_words), adjacency
        ),
        n_words < 2,
        n_words <= MAX_CARRIED_WORDS,
    )
    pages = read_union([titles_without_pairs, short, long])
    postings = pages.select("page_id", "in_degree", explode("words").alias("first"))

    query_words = query_word_sets.df.select("wanted", explode("wanted").alias("first"))
    words_by_frequency = sort_array(collect_set(struct("cnt", "first")))["first"].alias(
        "rarest"
    )
    one_word, phrases = materialize_by_condition(
        lookup(query_words, count_by(postings, "first"), "first")
        .groupBy("wanted")
        .agg(words_by_frequency, F.min("cnt").alias("n_matches"))
        .filter("size(rarest) = size(wanted)")
        .select(monotonically_increasing_id().alias("key"), "rarest", "n_matches"),
        size("rarest") == 1,
    )
    results = _search_single_words(postings, one_word, n).unionByName(
        _search_phrases(short, long, phrases, n)
    )
    return lookup(query_word_sets, results, "wanted").select(
        "search_id", "pos", "page_id", "in_degree", "n_matches"
    )


def _search_single_words(
    postings: DataFrame, queries: Materialized, n: int
) -> DataFrame:
    """Return the top ``n`` matches for each single-word query."""

    def select_top_pages(df: DataFrame) -> DataFrame:
        return top_n_per_group(df, "first", "in_degree", "page_id", n)

    query_words = queries.projected("rarest[0] AS first", "n_matches")
    # Filter to the query words before ranking, unless the join would shuffle all postings.
    if query_words.fits_broadcast:
        matches = select_top_pages(lookup(postings, query_words, "first"))
    else:
        matches = select_top_pages(postings).join(query_words.df, "first")
    return matches.withColumn("wanted", array("first")).drop("first")


def _search_phrases(
    short: Materialized, long: Materialized, queries: Materialized, n: int
) -> DataFrame:
    """Return the top ``n`` matches for each multi-word query."""
    split_queries = queries.projected(
        "key",
        "rarest[0] AS first",
        "rarest[1] AS second",
        "slice(rarest, 3, size(rarest)) AS rest",
    )
    matches = _match_short_titles(short.df, split_queries)
    if long.rows:
        matches = matches.union(_match_long_titles(long, split_queries))
    matches = materialize(matches).df
    return (
        top_n_per_group(matches, "key", "in_degree", "page_id", n)
        .join(count_by(matches, "key", out="n_matches"), "key")
        .join(queries.df.select("key", sort_array("rarest").alias("wanted")), "key")
        .drop("key")
    )


def _match_short_titles(pages: DataFrame, queries: Materialized) -> DataFrame:
    """Join queries on each pair of a title's sorted ``words``, then check the remaining query words."""
    pairs = (
        pages.select("*", posexplode("words").alias("place", "high"))
        .withColumn("low", explode(F.slice("words", 1, col("place"))))
        .withColumn(
            "others", array_remove(array_remove("words", col("low")), col("high"))
        )
    )
    query_pairs = queries.projected(
        "key", "rest", "least(first, second) low", "greatest(first, second) high"
    )
    candidates = lookup(pairs, query_pairs, ["low", "high"])
    # Checking the third rarest word first rejects most titles far more cheaply than the full comparison.
    contains_rest = (
        "array_contains(others, get(rest, 0)) AND size(array_except(rest, others)) = 0"
    )
    return candidates.filter(f"size(rest) = 0 OR ({contains_rest})").select(
        "key", "page_id", "in_degree"
    )


def _match_long_titles(pages: Materialized, queries: Materialized) -> DataFrame:
    """Match long titles, generating only the word pairs that start with some query's rarest word."""
    postings = pages.df.select("page_id", "words", explode("words").alias("first"))
    pruned_postings = lookup(
        postings, queries.df.select("first").distinct(), "first", summary_of=queries
    )
    pairs = pruned_postings.select("page_id", "first", explode("words").alias("second"))
    candidates = lookup(pairs, queries, ["first", "second"]).select(
        "page_id", "key", "rest"
    )
    matches = lookup(candidates, pages, "page_id").filter(
        size(array_except("rest", "words")) == 0
    )
    return matches.select("key", "page_id", "in_degree")
