"""Test that the discriminant model matches the reference formula and classifies held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from linklore.llm import quality, queries
from linklore.llm.quality import fit_quality, score_quality, extract_text_features
from tests.helpers import collect_by_key, make_df
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    junk,
    prose,
)

LABELS = "doc_id bigint, label int"


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    return [
        ((prose if i % 4 else junk)(rng, rng.randint(30, 400)), int(i % 4 > 0))
        for i in range(400)
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples[:300])]
    ignored_labels = [
        (None, 1),
        (350, None),
        (351, 0),
        (351, 1),
        (352, 7),
        (9999, 0),
        labels[0],
    ]
    docs = documents(spark, enumerate(text for text, _ in examples))
    return fit_quality(
        docs,
        make_df(spark, LABELS, labels + ignored_labels),
        pooling=0.5,
        shrinkage=0.1,
    )


def test_log_density_matches_reference_formula(model, examples):
    features = extract_text_features(pa.array([text for text, _ in examples[:300]]))
    features_by_class = [
        features[[label == class_id for _, label in examples[:300]]]
        for class_id in (0, 1)
    ]
    class_covs = [
        np.cov(class_features.T, bias=True) for class_features in features_by_class
    ]
    pooled_cov = 0.25 * class_covs[0] + 0.75 * class_covs[1]
    for class_features, class_cov, class_model in zip(
        features_by_class, class_covs, model.classes, strict=True
    ):
        blended_cov = (class_cov + pooled_cov) / 2
        ridge = quality.RIDGE * (np.diag(pooled_cov) + quality.RIDGE)
        shrunk_cov = 0.9 * blended_cov + np.diag(0.1 * np.diag(blended_cov) + ridge)
        centred = features - class_features.mean(axis=0)
        squared_distances = (centred @ np.linalg.inv(shrunk_cov) * centred).sum(axis=1)
        assert class_model.log_density(features) == pytest.approx(
            -(squared_distances + np.linalg.slogdet(shrunk_cov)[1]) / 2, rel=1e-5
        )


def test_fit_evaluates_feature_udf_once(spark, capsys):
    docs = documents(spark, [(1, "a b")])
    quality._compute_class_moments(
        docs.select("label", quality._build_features_column().alias("point"))
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_classifies_held_out_documents(spark, model, examples):
    docs = documents(spark, [(label, text) for text, label in examples[300:]])
    assert all(
        (row.score >= 0.7) == row.doc_id for row in score_quality(docs, model).collect()
    )


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(2)
    text = prose(rng, 200)
    text_with_spam = f"{text} {'BUY!! NOW!! ' * 300_000}"
    records = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, text),
        (4, text),
        (4, text),
        (5, "x"),
        (6, text_with_spam),
    ]
    result = score_quality(
        documents(spark, records).withColumn("score", lit("old")), model
    ).collect()
    scores = [row.score for row in result]
    assert scores[:3] == [0, 0, 0] and scores[3] == scores[4] == scores[5] > 0.7
    assert 0 <= scores[6] <= 1 and scores[7] < 0.1
    assert_conflicting_columns_preserved(result)


def test_falls_back_to_prior_when_a_class_is_missing(spark):
    docs = documents(spark, [(1, "a b"), (2, "c")])
    empty_df = documents(spark, [])
    single_class_model = fit_quality(docs, make_df(spark, LABELS, [(1, 1), (2, 1)]))
    assert [
        row.score for row in score_quality(docs, single_class_model).collect()
    ] == pytest.approx([0.75, 0.75])
    assert (
        score_quality(
            empty_df, fit_quality(empty_df, make_df(spark, LABELS, []))
        ).count()
        == 0
    )


def test_held_out_accuracy_on_sample(spark, larger_sample_dir):
    true_labels = collect_by_key(
        queries.read_table(spark, larger_sample_dir, "labels").select(
            "doc_id", "quality"
        )
    )
    result = queries.quality_scores(spark, larger_sample_dir).collect()
    assert (
        np.mean(
            [
                row.predicted == true_labels[row.doc_id]
                for row in result
                if row.held_out and row.doc_id in true_labels
            ]
        )
        > 0.95
    )
