"""Block-wise title clustering matches a direct NumPy reference implementation."""

import random
from collections import Counter

import numpy as np
import pytest

from linklore.models.themes import title_clusters
from linklore.operators.words import WordRules
from linklore.plans.settings import SLICE_BYTES, overriding
from tests.helpers import collect_by_key, make_df, rows

RNG = random.Random(5)
TITLES = [
    sorted({f"w{int(60 * RNG.random() ** 3)}" for _ in range(1 + page % 5)})
    for page in range(90)
]


def fit_themes(spark, lines, **options):
    return title_clusters(
        make_df(spark, "page_id bigint, line string", lines), WordRules(" "), **options
    )


def assert_matches_reference(spark):
    counts = Counter(word for title in TITLES for word in title)
    vocab = sorted(counts, key=lambda word: (counts[word], word), reverse=True)
    doc_term = np.array([[word in title for word in vocab] for title in TITLES], float)
    responsibilities = doc_term[:, :3]
    for _ in range(3):
        weights = doc_term.T @ responsibilities
        likelihoods = np.exp(
            doc_term @ np.log((weights + 0.3) / (weights + 0.3).sum(axis=0))
        )
        responsibilities = likelihoods / likelihoods.sum(axis=1, keepdims=True)
    top_words = [
        " ".join(vocab[i] for i in np.argsort(-row)[:2])
        for row in weights.T**2 / doc_term.sum(axis=0)
    ]
    result = fit_themes(
        spark, enumerate(map(" ".join, TITLES)), n_themes=3, iterations=2, n_words=2
    )
    assert collect_by_key(result) == {
        page: (
            row.argmax(),
            pytest.approx(row.max(), rel=1e-9),
            top_words[row.argmax()],
        )
        for page, row in enumerate(responsibilities)
    }


def test_fitting_does_not_materialize_word_rows_per_iteration(spark, stored_tables):
    assert_matches_reference(spark)
    assert [table.rows for table in stored_tables if table.rows > 2] == [
        len(TITLES)
    ] * 2


def test_small_blocks_and_chunks_do_not_change_themes(spark, monkeypatch):
    monkeypatch.setattr("linklore.models.mixture.CELLS_PER_BLOCK", 150)
    monkeypatch.setattr("linklore.models.mixture.CELLS_PER_CHUNK", 10)
    with overriding(spark, {SLICE_BYTES: "1"}):
        assert_matches_reference(spark)


@pytest.mark.background
def test_themes_are_assigned_per_page_and_null_for_null_ids(spark):
    lines = [(1, "river"), (1, "river bank"), (1, None), (2, ""), (None, "song")]
    result = rows(fit_themes(spark, lines, n_themes=1, iterations=1))
    assert result == [
        (None, None, None, None),
        *[(1, 0, 1.0, "river bank")] * 3,
        (2, None, None, None),
    ]


@pytest.mark.background
def test_empty_vocabulary_produces_no_themes(spark):
    assert rows(fit_themes(spark, [], iterations=1)) == []
    assert rows(fit_themes(spark, [(1, None)], iterations=1)) == [(1, None, None, None)]
