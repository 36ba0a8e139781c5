"""Nearest-neighbour search is exact and k-NN voting detects held-out toxic texts. The insults are made-up words."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from linklore.llm import arrays, queries
from linklore.llm.block_max import build_index, search_top_k
from linklore.llm.toxicity import fit_toxicity, score_toxicity, compute_tfidf_vectors
from tests.helpers import collect_by_key, make_df
from tests.llm.corpora import assert_conflicting_columns_preserved, documents, prose

LABELS = "doc_id bigint, label int"
INSULTS = ["zorkwit", "Blaggot", "snivx!", "grumpf", "wazzle", "quorb,"]


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)

    def make_text(is_toxic):
        return " ".join(
            [
                prose(rng, rng.randint(30, 300)),
                *rng.choices(INSULTS, k=rng.randint(2, 5) * is_toxic),
            ]
        )

    return [(make_text(i % 6 == 0), int(i % 6 == 0)) for i in range(600)]


def fit(spark, examples, **options):
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples[:480])]
    ignored_labels = [(None, 1), (500, None), (501, 0), (501, 1), (9999, 1), labels[0]]
    docs = documents(
        spark,
        [*enumerate(text for text, _ in examples), (None, None), (0, examples[0][0])],
    )
    return fit_toxicity(
        docs, make_df(spark, LABELS, labels + ignored_labels), **options
    )


@pytest.fixture(scope="module")
def model(spark, examples):
    return fit(spark, examples)


@pytest.mark.parametrize("k", [1, 7, 5000])
def test_index_search_matches_brute_force(k):
    rng = np.random.default_rng(1)
    # Use few distinct weights so that many inner products tie.
    matrix = rng.integers(1, 4, (3000, 30)) * (rng.random((3000, 30)) < 0.1) / 8
    matrix = matrix[np.argsort(matrix.argmax(axis=1))]
    index = build_index(*np.nonzero(matrix), matrix[matrix > 0], 30)
    for query in matrix[::60]:
        products = matrix @ query
        expected = np.argsort(-products, kind="stable")[
            : min(k, np.count_nonzero(products))
        ]
        actual, scores = search_top_k(index, np.flatnonzero(query), query[query > 0], k)
        assert actual.tolist() == expected.tolist() and scores == pytest.approx(
            products[expected]
        )


def test_held_out_texts_get_exact_neighbours_and_correct_predictions(
    spark, model, examples
):
    lengths, terms, weights = compute_tfidf_vectors(
        pa.array([text for text, _ in examples]), model.terms, model.idf
    )
    vectors = np.zeros((len(examples), len(model.terms) + 1))
    vectors[arrays.lengths_to_parent_indices(lengths), terms] = weights
    result = score_toxicity(
        documents(spark, list(enumerate(text for text, _ in examples))[480:]), model
    ).collect()
    assert sorted(model.example_ids) == list(range(480))
    for row in result:
        similarities = vectors[:480] @ vectors[row.doc_id]
        top_similarities = sorted(similarities[similarities > 0], reverse=True)[
            : model.k
        ]
        assert [neighbour.similarity for neighbour in row.evidence] == pytest.approx(
            top_similarities
        )
        assert [
            similarities[neighbour.example_id] for neighbour in row.evidence
        ] == pytest.approx(top_similarities)
        assert all(
            neighbour.label == examples[neighbour.example_id][1]
            for neighbour in row.evidence
        )
        assert row.score == pytest.approx(examples[row.doc_id][1], abs=0.1)


def test_handles_null_empty_duplicate_and_long_rows(spark, model):
    long_toxic_text = f"{prose(random.Random(2), 300_000)} ZORKWIT grumpf"
    values = [
        (1, None),
        (2, ""),
        (None, "grumpf wazzle"),
        (3, "grumpf wazzle"),
        (3, "grumpf wazzle"),
        (4, long_toxic_text),
    ]
    result = score_toxicity(documents(spark, values), model).collect()
    assert [row.score > 0.5 for row in result] == [False, False, True, True, True, True]
    assert (
        result[0].evidence == []
        and result[2].evidence == result[3].evidence == result[4].evidence
    )
    assert_conflicting_columns_preserved(result)


def test_model_respects_size_limits(spark, examples):
    bounded_model = fit(spark, examples, max_examples=300, max_terms=5, max_postings=40)
    assert (
        len(bounded_model.example_ids) <= 300
        and len(bounded_model.terms) == 5
        and 0 < len(bounded_model.index.weights) <= 40
    )


def test_model_retains_all_toxic_terms(spark):
    # Made-up insults: 2,100 common ones, and one that is rarer than all of them.
    common_terms = [f"z{i}" for i in range(2_100)]
    rng = random.Random(3)
    toxic_texts = [
        " ".join(rng.sample(common_terms, len(common_terms))) for _ in range(30)
    ]
    toxic_texts += [f"{prose(rng, 30)} grumpf" for _ in range(15)]
    large_vocab_model = fit(
        spark,
        [(text, 1) for text in toxic_texts] + [(prose(rng, 30), 0) for _ in range(300)],
    )
    assert len(large_vocab_model.terms) > len(common_terms)
    assert (
        score_toxicity(documents(spark, [(1, "grumpf")]), large_vocab_model)
        .first()
        .score
        > 0.5
    )


def test_near_duplicate_training_examples_do_not_mask_other_toxic_texts(
    spark, model, examples
):
    # Near-duplicates of one synthetic toxic text, each with a different word replaced.
    original = [*prose(random.Random(4), 3_000).split(), *INSULTS[:2]]
    near_duplicates = [
        " ".join([*original[:i], "edit", *original[i + 1 :]])
        for i in range(0, 2_400, 8)
    ]
    training = list(
        enumerate([*examples[:480], *((text, 1) for text in near_duplicates)])
    )
    skewed_model = fit_toxicity(
        documents(spark, [(doc_id, text) for doc_id, (text, _) in training]),
        make_df(spark, LABELS, [(doc_id, label) for doc_id, (_, label) in training]),
    )
    texts, labels = zip(*examples[480:], strict=True)
    result = score_toxicity(documents(spark, enumerate(texts)), skewed_model).collect()
    assert {row.doc_id: int(row.score > 0.5) for row in result} == dict(
        enumerate(labels)
    )
    assert len(skewed_model.terms) < 2 * len(model.terms) and len(
        skewed_model.example_ids
    ) == len(training)


def test_index_size_is_linear_in_postings():
    ids = np.arange(5_000)
    index = build_index(ids, ids, np.ones(len(ids)), len(ids))
    assert sum(part.nbytes for part in index) < 50 * len(ids)


def test_empty_training_set_predicts_non_toxic(spark):
    empty_model = fit_toxicity(documents(spark, []), make_df(spark, LABELS, []))
    assert score_toxicity(
        documents(spark, [(1, "grumpf")]), empty_model
    ).first().score == pytest.approx(1 / 3)
    assert score_toxicity(documents(spark, []), empty_model).count() == 0


def test_held_out_accuracy_on_sample(spark, larger_sample_dir):
    labels = collect_by_key(
        queries.read_table(spark, larger_sample_dir, "labels").select("doc_id", "toxic")
    )
    result = queries.toxicity_scores(spark, larger_sample_dir).collect()
    held_out_ids = {
        row.doc_id for row in result if zlib.crc32(str(row.doc_id).encode()) % 5 == 0
    }
    assert held_out_ids == {row.doc_id for row in result if row.held_out}
    assert held_out_ids.isdisjoint(
        neighbour.example_id for row in result for neighbour in row.evidence
    )
    predictions = [
        (row.predicted, labels[row.doc_id])
        for row in result
        if row.held_out and row.doc_id in labels
    ]
    assert sum(predicted != label for predicted, label in predictions) < 0.7 * sum(
        label for _, label in predictions
    )
