"""Test that fingerprints stay similar after edits and distinguish unrelated texts."""

import random

from pyspark.sql.functions import col

from linklore.llm import fingerprints
from linklore.llm.fingerprints import compare_versions, fingerprint_bytes, likeness
from tests.helpers import make_df
from tests.llm.corpora import collect_multiset, documents, prose


def test_similarity_decreases_with_edit_size(spark):
    rng = random.Random(1)
    cases = []
    for n_words in (40, 300, 1000, 1900, 200_000):
        text = prose(rng, n_words)
        unrelated_text = prose(rng, n_words)
        midpoint = len(text) // 2
        cases += [
            (text, text, 1, 1),
            (text, f"Hello {text}", 0.85, 1),
            (text, text[:midpoint] + unrelated_text[midpoint:], 0.3, 0.7),
            (text, text + unrelated_text[:midpoint], 0.45, 0.85),
            (text, unrelated_text, 0, 0.25),
        ]
    cases += [
        ("ab" * 5000, "cd" * 5000, 0, 0.25),
        ("ab" * 5000, "ab" * 4500 + "c" * 1000, 0.7, 0.99),
    ]
    old_df, new_df = (
        documents(spark, enumerate(case[side] for case in cases)) for side in (0, 1)
    )
    for row in compare_versions(old_df, new_df).collect():
        assert cases[row.doc_id][2] <= row.likeness <= cases[row.doc_id][3]


def test_only_compatible_block_sizes_are_compared(spark):
    cases = [
        ("8:ABCD:XY", "8:ABED:ZZ", 0.75),
        ("8:ABCD:XY", "16:XZ:Q", 0.5),
        ("16:XZ:Q", "8:ABCD:XY", 0.5),
        ("8:ABCD:XY", "32:ABCD:XY", 0.0),
        ("1::", "1::", 1.0),
        ("1::", "1:A:A", 0.0),
        (None, "1::", None),
    ]
    pairs_df = make_df(spark, "a string, b string", [case[:2] for case in cases])
    assert set(
        collect_multiset(pairs_df.withColumn("likeness", likeness(col("a"), col("b"))))
    ) == set(cases)


def test_fingerprints_are_short_and_independent_of_scan_size(monkeypatch):
    rng = random.Random(2)
    texts = [
        b"",
        b"a",
        bytes(100_000),
        b"ab" * 77_777,
        rng.randbytes(96 * 1024),
        rng.randbytes(96 * 1024 + 1),
    ]
    expected = list(map(fingerprint_bytes, texts))
    monkeypatch.setattr(fingerprints, "SCAN_BYTES", 1000)
    assert list(map(fingerprint_bytes, texts)) == expected
    assert max(map(len, expected)) < 600


def test_handles_null_duplicate_and_unmatched_rows(spark):
    old_df = documents(
        spark, [(1, None), (2, "語😀"), (2, "語😀"), (3, "gone"), (None, "x")]
    )
    new_df = documents(spark, [(1, ""), (2, "語😀"), (4, "new")])
    expected = [(1, 1.0), (2, 1.0), (3, None), (4, None), (None, None)]
    assert collect_multiset(
        compare_versions(old_df, new_df), "doc_id", "likeness"
    ) == dict.fromkeys(expected, 1)
    assert compare_versions(documents(spark, []), documents(spark, [])).count() == 0
