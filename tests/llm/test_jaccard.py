"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linklore.llm import arrays, jaccard, queries
from linklore.llm.jaccard import drop_near_duplicates, jaccard_components
from linklore.llm.set_relations import SetRecord, find_similar_sets
from linklore.llm.shingles import isolated_documents
from tests import brute_force
from tests.helpers import assert_same_table
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_multiset,
    documents,
    run_sql,
    words,
)


def brute_force_clusters(records, n_words, threshold):
    def extract_shingles(text):
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        return {
            tuple(tokens[i : i + n_words])
            for i in range(max(len(tokens) - n_words + 1, bool(tokens)))
        }

    shingle_sets = [extract_shingles(text) for _, text in records]
    adjacency = {
        i: [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and len(a & b) >= threshold * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    }

    def get_component_id(i):
        return min(
            (
                records[j][0]
                for j in brute_force.distances(adjacency, i)
                if records[j][0] is not None
            ),
            default=None,
        )

    return Counter(
        (records[i][0], len(shingle_sets[i]), get_component_id(i), len(adjacency[i]))
        for i in adjacency
    )


def edited(rng, original_words, n_edits, vocab_size):
    edited_words = list(original_words)
    for _ in range(n_edits):
        position = rng.randrange(len(edited_words))
        edited_words[position : position + rng.randint(0, 1)] = words(
            rng, rng.randint(0, 1), vocab_size
        )
    return edited_words


@pytest.mark.usefixtures("as_if_huge")
def test_components_match_brute_force_across_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 5_000)
    rng = random.Random(1)
    cluster_base = words(rng, 150)
    chain = words(rng, 300)
    template = words(rng, 40)
    footer = words(rng, 12)
    word_lists = [edited(rng, cluster_base, rng.randint(0, 4), 5) for _ in range(120)]
    word_lists += [chain[start : start + 100] for start in range(0, 200, 6)]
    word_lists += [
        template + words(rng, n_extra)
        for n_extra in (0, 1, 1, 1, 5, 5, 5, 7, 7, 20, 20)
    ]
    word_lists += [words(rng, rng.randint(0, 60)) + footer for _ in range(60)]
    # 17 of 20 shingles is exactly the threshold; 16 of 19 is just below it.
    for size in (23, 22):
        base = words(rng, size)
        word_lists += [base, base[:-3]]
    long_text = words(rng, 60_000)
    word_lists += [long_text, edited(rng, long_text, 500, 1000)]
    records = list(
        zip(
            rng.sample(range(-500, 500), len(word_lists)),
            map(" ".join, word_lists),
            strict=True,
        )
    )
    records += enumerate(
        [
            None,
            None,
            "",
            " \t",
            "One two",
            "one\vTWO ",
            "one two two",
            "É",
            "é",
            "a\xa0b",
            "a b",
        ],
        600,
    )
    records += [
        (None, records[0][1]),
        (None, "no id"),
        (None, "no id"),
        records[-1],
        (610, "same id"),
        (600, None),
    ]
    result = jaccard_components(
        documents(spark, records), shingle_words=4, threshold=0.85, block_sets=16
    )
    assert collect_multiset(result) == brute_force_clusters(
        records, 4, Fraction(85, 100)
    )


def replace_words(original_words, *positions):
    """Return the text with the words at ``positions`` replaced by a token unique to this variant."""
    return " ".join(
        f"x{positions[0]}-{positions[-1]}" if i in positions else word
        for i, word in enumerate(original_words)
    )


@pytest.fixture
def copies(monkeypatch):
    """Record replication factors: the number of tiles each set is sent to in each of its cells."""
    replication_factors = []
    original_tile_forests = jaccard._tile_forests

    def spy_tile_forests(sets_df, routes, threshold):
        replication_factors.extend(
            row.n_met for row in routes.selectExpr("inline(routes)").collect()
        )
        return original_tile_forests(sets_df, routes, threshold)

    monkeypatch.setattr(jaccard, "_tile_forests", spy_tile_forests)
    return replication_factors


def test_tiles_compare_close_variants_only_with_distant_variants(spark, copies):
    # With 90 shingles each, two single-edit variants have a similarity of at least 80/100: exactly the threshold.
    original_words = words(random.Random(3), 94)
    texts = [replace_words(original_words, position) for position in range(94)] * 2
    texts += [
        replace_words(original_words, *positions)
        for positions in [(0, 40), (10, 50), (20, 21), (5, 35, 65, 85)]
    ]
    records = list(enumerate(texts))
    result = jaccard_components(documents(spark, records), block_sets=8)
    assert collect_multiset(result) == brute_force_clusters(records, 5, Fraction(4, 5))
    assert max(copies) > 10 and sum(copies) < 2 * len(copies)


def test_templated_pages_are_compared_only_with_their_template(spark, copies):
    rng = random.Random(4)
    template = words(rng, 100)
    pages = [
        " ".join([replace_words(template, position), *words(rng, 10)])
        for position in range(100)
    ]
    records = list(enumerate([*pages, " ".join(template)]))
    result = collect_multiset(
        jaccard_components(documents(spark, records), block_sets=8)
    )
    assert (
        result == brute_force_clusters(records, 5, Fraction(4, 5))
        and (100, 96, 0, 100) in result
    )
    assert max(copies) > 10 and sum(copies) < 2 * len(copies)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.frozensets(st.integers(0, 24), max_size=6), min_size=2, max_size=25),
    st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(17, 20), Fraction(1)]),
)
def test_pruned_search_finds_each_similar_pair_in_exactly_one_cell(
    differences, threshold
):
    token_sets = sorted(
        (sorted(set(range(8, 25)) ^ difference) for difference in differences), key=len
    )
    set_records = []
    for tokens in map(np.array, token_sets):
        prefix = tokens[: len(tokens) + 1 + (-threshold * len(tokens)) // 1]
        set_records.append(SetRecord(len(tokens), tokens, prefix % 3, 0))
    actual_pairs = [
        (match_index, index)
        for cell in range(3)
        for index, match_indices in find_similar_sets(
            set_records, cell, threshold, across_blocks=False
        )
        for match_index in match_indices.tolist()
    ]
    all_pairs = combinations(enumerate(map(set, token_sets)), 2)
    assert sorted(actual_pairs) == [
        (i, j) for (i, a), (j, b) in all_pairs if len(a & b) >= threshold * len(a | b)
    ]


@pytest.mark.background
def test_deduplication_keeps_one_row_per_cluster(spark):
    text = " ".join(words(random.Random(2), 100))
    records = [
        (5, text),
        (3, f"{text} more"),
        (None, text),
        (5, "other"),
        (7, None),
        (7, None),
        (8, ""),
        (None, "x"),
    ]
    result = drop_near_duplicates(documents(spark, [*records, records[1]])).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(
        [records[1], records[3], *records[5:]]
    )
    assert_conflicting_columns_preserved(result)


@pytest.mark.background
@pytest.mark.parametrize("n_tasks", [1, 6])
def test_deduplicates_document_whose_only_duplicate_has_null_id(spark, n_tasks):
    rng = random.Random(5)
    duplicated_text, base_text, null_id_text, unique_text = (
        " ".join(words(rng, 100)) for _ in range(4)
    )
    expected = [
        (None, null_id_text),
        (5, duplicated_text),
        (6, base_text),
        (7, unique_text),
    ]
    records = [(None, duplicated_text), *expected, (None, f"{base_text} more")]
    docs = documents(spark, records).repartitionByRange(n_tasks, "doc_id", "text")
    assert collect_multiset(
        isolated_documents(docs.select("doc_id", "text"), 5, Fraction(4, 5))
    ) == {(7, 96): 1}
    assert collect_multiset(jaccard_components(docs)) == brute_force_clusters(
        records, 5, Fraction(4, 5)
    )
    assert collect_multiset(drop_near_duplicates(docs), "doc_id", "text") == Counter(
        expected
    )


@pytest.mark.background
def test_handles_empty_input(spark):
    assert jaccard_components(documents(spark, [])).count() == 0


@pytest.mark.background
def test_sample_matches_sql_reference(spark, sample_dir):
    expected = run_sql(queries.NEAR_DUPLICATES_SQL, sample_dir)
    assert_same_table(queries.near_duplicates(spark, sample_dir), expected)
