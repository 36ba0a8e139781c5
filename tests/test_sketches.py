"""Tests that sketch estimates stay within their documented error bounds."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import col, format_string

from linklore.operators.words import WordRules
from linklore.sketches import words
from linklore.sources.crawl import Crawl
from tests.helpers import collect_by_key, rows, run_sql, runs


@runs("approx_vocabulary_size")
def test_vocabulary_size(query, spark):
    file_by_page = collect_by_key(
        Crawl(spark, query.data_dir).table("title_lines").select("page_id", "file_name")
    )
    occurrences = defaultdict(list)
    for page, word in rows(run_sql("remove_stopwords", query.data_dir)):
        occurrences["file", file_by_page[page]].append(word)
        occurrences["all", ""].append(word)
    estimates = rows(query.result)
    assert [row[:2] for row in estimates] == sorted(occurrences)
    for scope, name, n_occurrences, estimate in estimates:
        assert n_occurrences == len(occurrences[scope, name])
        assert estimate == pytest.approx(
            len(set(occurrences[scope, name])), rel=0.05, abs=2
        )


def test_vocabulary_sketch_size_is_bounded(spark):
    titles = spark.range(300_000).selectExpr("'f' AS file_name", "string(id) AS line")
    summaries = words.vocabulary_summaries(titles, WordRules(" "))
    assert len(summaries.first().sketch) < 2**words.VOCABULARY_PRECISION + 100
    assert words.approx_vocabulary_size(
        summaries
    ).first().approx_words == pytest.approx(3e5, rel=0.05)


def assert_frequent(estimates, counts, total):
    assert {
        word for word, count in counts.items() if count * 1000 >= total
    } <= estimates.keys()
    for word, estimate in estimates.items():
        assert counts[word] >= total / 2000
        assert abs(estimate - counts[word]) <= total / 2000


@runs("approx_frequent_words")
def test_frequent_words(query):
    counts = collect_by_key(run_sql("title_count", query.data_dir))
    estimates = collect_by_key(query.result)
    assert_frequent(estimates, counts, sum(counts.values()))


def test_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    # Each of 500 words is exactly on the threshold, among 200,000 words that occur once.
    line = format_string("rare%d common%d", "id", col("id") % 500)
    titles = spark.range(200_000).select(line.alias("line"))
    counts = {f"common{i}": 400 for i in range(500)}
    assert_frequent(
        collect_by_key(words.approx_frequent_words(titles, WordRules(" "))),
        counts,
        400_000,
    )
