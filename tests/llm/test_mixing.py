"""Test weighted token budgets, and that each leaf samples the shortest epoch prefix that meets its budget."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, split

from linklore.llm.mixing import MixtureLevel, compute_leaf_budgets, mix_sources
from tests.helpers import make_df
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

COLUMNS = "doc_id bigint, text string, lang string, source string"


def compute_budgets(spark, available_tokens, levels, total_tokens, max_epochs=1):
    leaves_df = make_df(
        spark, "name string, supply bigint", available_tokens.items()
    ).withColumn("path", split("name", "/"))
    return {
        row.name: row.budget
        for row in compute_leaf_budgets(
            leaves_df, levels, total_tokens, max_epochs
        ).collect()
    }


def test_shortfall_is_redistributed_to_siblings_before_ancestors(spark):
    levels = [
        MixtureLevel("domain", {"web": 3, "spam": 0}),
        MixtureLevel("lang", {"en": 2, "web/en": 1}),
        MixtureLevel("source"),
    ]
    available_tokens = {
        "web/en/a": 1000,
        "web/en/b": 10,
        "web/de/a": 1000,
        "books/en/c": 20,
        "books/de/c": 50,
        "spam/en/d": 99,
    }
    # With 400 tokens, web gets 300 and books gets 100. Each domain covers the shortfall of its own leaves.
    assert list(
        map(
            compute_budgets(spark, available_tokens, levels, 400, 2).get,
            available_tokens,
        )
    ) == [130, 20, 150, 40, 60, 0]
    # With 800 tokens, the whole books domain falls 60 short, so that budget is reallocated to web.
    assert list(
        map(
            compute_budgets(spark, available_tokens, levels, 800, 2).get,
            available_tokens,
        )
    ) == [310, 20, 330, 40, 100, 0]


def test_integer_budgets_sum_to_total_or_use_all_available_tokens(spark):
    available_tokens = {name: 10**12 for name in "abcdefg"}
    budgets = compute_budgets(
        spark, available_tokens, [MixtureLevel("source")], 10**12
    ).values()
    assert sum(budgets) == 10**12 and max(budgets) - min(budgets) == 1
    assert (
        compute_budgets(
            spark, available_tokens, [MixtureLevel("source", {"a": 50})], 10**14
        )
        == available_tokens
    )


@pytest.mark.background(as_if_huge=True)
def test_samples_shortest_epoch_prefix_per_leaf(spark):
    rng = random.Random(1)
    sources = ["big"] * 6000 + ["small"] * 1100 + [None] * 40
    records = [
        (doc_id, "w " * rng.randint(1, 20), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    docs = make_df(spark, COLUMNS, records)
    levels = [MixtureLevel("source")]
    all_rows = mix_sources(docs, levels, total_share=3, max_epochs=3, seed=7).collect()
    null_source_tokens = sum(row.n_tokens for row in all_rows if row.source is None)
    remaining_budget = {"big": 20_000, "small": 20_000, None: null_source_tokens}
    expected = []
    for row in sorted(all_rows, key=lambda row: (row.epoch, row.draw)):
        if remaining_budget[row.source] > 0:
            remaining_budget[row.source] -= row.n_tokens
            expected.append((row.doc_id, row.epoch))
    mixed_rows = mix_sources(
        docs.repartition(3),
        levels,
        total_tokens=40_000 + null_source_tokens,
        max_epochs=3,
        seed=7,
    ).collect()
    assert len(all_rows) == 3 * len(records)
    assert sorted((row.doc_id, row.epoch) for row in mixed_rows) == sorted(expected)
    epochs_by_source = defaultdict(set)
    for row in mixed_rows:
        epochs_by_source[row.source].add(row.epoch)
    assert epochs_by_source == {"big": {0}, "small": {0, 1}, None: {0, 1, 2}}


@pytest.mark.background
def test_handles_edge_case_rows(spark):
    blank_records = [
        (1, None, "en", "a"),
        (2, " ", "en", "a"),
        (3, "", "xx", "only empty"),
    ]
    valid_records = [
        (None, "x y", None, None),
        (4, "z", "en", "a"),
        (4, "z", "en", "a"),
        (5, "w " * 500_000, "de", None),
    ]
    docs = with_conflicting_columns(
        make_df(spark, COLUMNS, blank_records + valid_records)
    ).withColumn("EPOCH", lit("old"))
    mixed_rows = mix_sources(
        docs, [MixtureLevel("lang"), MixtureLevel("source")]
    ).collect()
    assert Counter(tuple(row[:4]) for row in mixed_rows) == Counter(valid_records)
    assert {row.epoch for row in mixed_rows} == {0} and "EPOCH" not in mixed_rows[0]
    assert_conflicting_columns_preserved(mixed_rows)


@pytest.mark.background
def test_handles_empty_input(spark):
    assert (
        mix_sources(
            make_df(spark, COLUMNS, []), [MixtureLevel("source")], total_tokens=10
        ).count()
        == 0
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixtureLevel("source", {"a": -1})
