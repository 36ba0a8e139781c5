"""Test each pipeline stage on targeted synthetic documents and edge-case rows."""

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.helpers import make_df
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    junk,
    prose,
    with_conflicting_columns,
)

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
OPERATOR_COLUMNS = (
    "score",
    "removed",
    "n_removed_chars",
    "path",
    "epoch",
    "n_tokens",
    "draw",
)


def write_corpus(spark, corpus_dir, records, labels):
    docs = with_conflicting_columns(make_df(spark, COLUMNS, records))
    docs.withColumns({name: lit(name) for name in OPERATOR_COLUMNS}).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    make_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )


@pytest.mark.background
def test_each_stage_produces_expected_output(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rng = random.Random(1)
    texts = {
        doc_id: (prose if doc_id % 4 else junk)(rng, rng.randint(100, 900))
        for doc_id in range(200)
    }
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in texts]
    clean_ids = {doc_id for doc_id, label in labels if label} | {302, 303, 306, None}
    shared_passage = prose(rng, 100)
    texts |= {
        300: texts[1],
        301: f"{texts[2]} The end.",
        304: None,
        305: "",
        None: prose(rng, 200),
    }
    texts |= {
        doc_id: f"{prose(rng, 150)} {shared_passage} {prose(rng, 150)}"
        for doc_id in (302, 303)
    }
    texts[306] = prose(rng, 3000)
    records = [
        (
            doc_id,
            text,
            rng.choice(["en", "de", None]),
            rng.choice(["src0", "src1", None]),
            None,
        )
        for doc_id, text in texts.items()
    ]
    write_corpus(spark, corpus_dir, [*records, records[3]], labels)

    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    rows_by_stage = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(corpus_dir)).write.parquet(f"{corpus_dir}/{name}")
        docs = spark.read.parquet(f"{corpus_dir}/{name}")
        rows_by_stage[name] = docs.collect()

    assert {row.doc_id for row in rows_by_stage["quality"]} == clean_ids | {300, 301}
    assert sorted(
        (row.doc_id for row in rows_by_stage["near_duplicates"]), key=str
    ) == sorted(clean_ids, key=str)
    [shortened_row] = [
        row for row in rows_by_stage["substring_dedup"] if row.text != texts[row.doc_id]
    ]
    assert (
        shortened_row.doc_id == 303
        and shared_passage[100:200] not in shortened_row.text
    )
    assert shortened_row.n_chars == len(shortened_row.text) and len(
        rows_by_stage["substring_dedup"]
    ) == len(clean_ids)
    tokens_before, tokens_after = (
        sum(len(row.text.split()) for row in rows_by_stage[name])
        for name in ("substring_dedup", "mixing")
    )
    assert tokens_after / tokens_before == pytest.approx(
        corpus_pipeline.MIXTURE_TOKEN_FRACTION, abs=0.03
    )
    assert {row.doc_id for row in rows_by_stage["packing"]} == {
        row.doc_id for row in rows_by_stage["mixing"]
    }
    assert_conflicting_columns_preserved(rows_by_stage["mixing"])
    assert all(
        row[name] == name
        for row in rows_by_stage["mixing"]
        for name in OPERATOR_COLUMNS
    )


@pytest.mark.background
def test_handles_empty_corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    write_corpus(spark, corpus_dir, [], [])
    assert corpus_pipeline.run(spark, str(corpus_dir)).count() == 0
