"""Histogram-based top-k selection matches a full sort of the scores."""

import math
import random
from collections import Counter

import pytest

from linklore.llm import queries
from linklore.llm.top_k import quantize, top_k_inner_products
from tests.helpers import assert_same_table
from tests.llm.corpora import collect_multiset, run_sql, with_conflicting_columns


def search(spark, query_rows, candidates, k, **options):
    tables = (
        with_conflicting_columns(
            spark.createDataFrame(rows, "vec_id long, vector array<long>")
        )
        for rows in (query_rows, candidates)
    )
    return collect_multiset(top_k_inner_products(*tables, k, **options))


def brute_force_top_k(query_rows, candidates, k):
    def filter_valid(rows):
        return [
            (key, tuple(vector))
            for key, vector in rows
            if None not in (key, vector) and None not in vector
        ]

    def score(left, right):
        return max(
            -(2**63),
            min(2**63 - 1, sum(a * b for a, b in zip(left, right, strict=False))),
        )

    result = Counter()
    for query_id, query in set(filter_valid(query_rows)):
        ranked = sorted(
            (-score(query, vector), key)
            for key, vector in filter_valid(candidates)
            if key != query_id
        )
        result.update(
            (query_id, rank, key, -neg_score)
            for rank, (neg_score, key) in enumerate(ranked[:k], 1)
        )
    return result


@pytest.mark.background(as_if_huge=True)
def test_matches_brute_force_with_many_tiles_ties_and_edge_cases(spark):
    rng = random.Random(1)
    candidates = [
        (key, [rng.randint(-900, 900) for _ in range(6)]) for key in range(300)
    ]
    candidates += [(key, [700] * 6) for key in range(-150, 0)]
    candidates += [
        (400, [0] * 6),
        (401, []),
        (402, [999, 999]),
        (403, None),
        (404, [1, None]),
        (None, [999] * 6),
    ]
    candidates += [(405, [950] * 6), (405, [950] * 6), (405, [-950] * 8)]
    query_rows = candidates[::11] + candidates[-9:]
    assert search(
        spark, query_rows, candidates, 10, block_rows=40
    ) == brute_force_top_k(query_rows, candidates, 10)


@pytest.mark.background
def test_handles_score_overflow_and_fewer_than_k_candidates(spark):
    vectors = [
        (1, [2**31, 1]),
        (2, [2**31, 2]),
        (3, [2**31, 3]),
        (4, [-(2**62), 0]),
        (5, [2**62, 0]),
    ]
    assert search(spark, vectors, vectors, 10) == brute_force_top_k(
        vectors, vectors, 10
    )


@pytest.mark.background
def test_returns_no_rows_without_eligible_candidates(spark):
    assert not search(spark, [], [], 10)
    assert not search(spark, [(1, [1])], [(1, [1])], 10)


def test_quantize_scales_values_and_drops_invalid_vectors(spark):
    vectors = [
        [0.5, -0.0001, 1e30],
        [],
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf],
    ]
    result = quantize(
        spark.createDataFrame(enumerate(vectors), "vec_id long, embedding array<float>")
    )
    assert [tuple(row) for row in result.collect()] == [
        (0, [512, -1, 2**63 - 1]),
        (1, []),
    ]


@pytest.mark.background
def test_nearest_embeddings_match_sql_on_sample(spark, sample_dir):
    expected = run_sql(queries.NEAREST_EMBEDDINGS_SQL, sample_dir)
    assert_same_table(queries.nearest_embeddings(spark, sample_dir), expected)
