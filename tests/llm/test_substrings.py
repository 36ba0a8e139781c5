"""Substring deduplication removes repeated lines and passages, keeping first occurrences and all other text."""

import random

import pytest
from pyspark.sql.functions import col

from linklore.llm import arrays, substrings
from linklore.llm.substrings import deduplicate_substrings
from tests.helpers import make_df
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_multiset,
    documents,
    words,
)


def remove_spans(text, spans):
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


def test_line_deduplication_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 200)
    rng = random.Random(1)
    line_pool = [" ".join(words(rng, rng.randint(1, 6))) for _ in range(300)]
    texts = [
        "\n".join(["Sign in", *rng.choices(line_pool, k=rng.randint(0, 5))])
        for _ in range(150)
    ]
    seen, expected = set(), {}
    for doc_id, text in enumerate(texts):
        new_lines = [
            line for line in dict.fromkeys(text.split("\n")) if line not in seen
        ]
        seen.update(new_lines)
        expected[doc_id] = "\n".join(new_lines)
    shuffled = rng.sample(list(enumerate(texts)), len(texts))
    result = deduplicate_substrings(
        documents(spark, shuffled), min_words=1, passage_words=None
    ).collect()
    assert {row.doc_id: row.text for row in result} == expected
    assert all(
        remove_spans(texts[row.doc_id], row.removed) == row.text for row in result
    )
    assert all(
        len(texts[row.doc_id]) - len(row.text) == row.n_removed_chars for row in result
    )


def test_removes_only_duplicate_passages_within_lines(spark):
    rng = random.Random(2)
    passages = [
        [f"é{i}x{position}" for position in range(size)]
        for i, size in enumerate([50, 51, 77, 400] * 5)
    ]
    copies = [passage for passage in passages for _ in range(3)]
    texts = [
        " ".join([*words(rng, rng.randint(0, 90)), *passage, *words(rng, 30)])
        for passage in copies
    ]
    phrase = words(rng, 39)
    clean = [
        "\n".join(map(" ".join, [words(rng, 60), phrase, words(rng, 60)]))
        for _ in range(5)
    ]
    result = {
        row.doc_id: row
        for row in deduplicate_substrings(
            documents(spark, enumerate(texts + clean))
        ).collect()
    }
    for i, (text, passage) in enumerate(zip(texts, copies, strict=True)):
        remaining = result[i].text.split()
        assert remove_spans(text, result[i].removed) == result[i].text
        assert [word for word in remaining if word[0] == "w"] == [
            word for word in text.split() if word[0] == "w"
        ]
        if i % 3:
            assert set(remaining).isdisjoint(passage[7:-7])
        else:
            assert result[i].text == text
    assert [result[len(texts) + i].text for i in range(5)] == clean


@pytest.mark.parametrize("slice_bytes", [500, 1 << 20])
def test_removes_duplicate_passages_at_exact_boundaries(
    spark, monkeypatch, slice_bytes
):
    monkeypatch.setattr(arrays, "SLICE_BYTES", slice_bytes)
    rng = random.Random(4)
    texts, expected = [], []
    for i, size in enumerate([50, 51, 77, 200] * 4):
        passage = [f"p{i}x{position}" for position in range(size + 6)]
        # The first occurrence omits both ends, so the ends of the third duplicate only the second.
        for inserted, remaining in [
            (passage[3:-3],) * 2,
            (passage, passage[:3] + passage[-3:]),
            (passage, []),
        ]:
            prefix = words(rng, rng.randint(0, 20))
            suffix = words(rng, rng.randint(0, 20))
            texts.append(" ".join(prefix + inserted + suffix))
            expected.append(" ".join(prefix + remaining + suffix))
    result = deduplicate_substrings(
        documents(spark, enumerate(texts)).coalesce(1)
    ).collect()
    assert {row.doc_id: row.text for row in result} == dict(enumerate(expected))


def test_salting_is_deterministic_when_retry_reorders_rows(spark, monkeypatch):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 100)
    values = [(0, i, i, f"Sign in\nline {i % 7}") for i in range(40)]

    def collect_salted_units(input_rows):
        input_df = make_df(
            spark, "rank bigint, doc_id bigint, version bigint, text string", input_rows
        )
        return collect_multiset(
            substrings._build_salted_units(input_df.coalesce(1), None)
        )

    assert collect_salted_units(values) == collect_salted_units(
        random.Random(3).sample(values, len(values))
    )


def test_normalization_and_custom_rank(spark):
    values = [(1, "ﬁne  Day\r\nmine"), (2, "first\n\tFINE day "), (3, "fine day!")]
    result = deduplicate_substrings(
        documents(spark, values), min_words=1, rank=-col("doc_id")
    )
    assert sorted(collect_multiset(result, "doc_id", "text")) == [
        (1, "mine"),
        *values[1:],
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_handles_null_empty_duplicate_and_long_rows(spark):
    long_text = " ".join(f"x{i}" for i in range(400_000))
    values = [
        (1, None),
        (2, ""),
        (3, " \n "),
        (4, "a b"),
        (4, "a b"),
        (None, "a b\nc"),
        (5, "a b\nd"),
        (5, "a b\nd"),
    ]
    result = deduplicate_substrings(
        documents(spark, [*values, (6, long_text), (7, long_text)]), min_words=1
    ).collect()
    expected = [*values[:5], (None, "c"), (5, "d"), (5, "d"), (6, long_text), (7, "")]
    assert sorted(((row.doc_id, row.text) for row in result), key=str) == sorted(
        expected, key=str
    )
    assert_conflicting_columns_preserved(result)


def test_handles_empty_input_and_null_text(spark):
    assert deduplicate_substrings(documents(spark, [])).count() == 0
    assert collect_multiset(
        deduplicate_substrings(documents(spark, [(1, None)])), "text", "n_removed_chars"
    ) == {(None, 0): 1}


def test_consecutive_duplicate_windows_are_stored_as_one_run(spark, stored_tables):
    passage = " ".join(f"word{i}" for i in range(600))
    docs = make_df(
        spark,
        "doc_id bigint, text string",
        [(1, f"a {passage} b"), (2, f"c {passage} d")],
    )
    assert deduplicate_substrings(docs).filter("doc_id = 2").first().text == "c d"
    [units] = [row.units for row in stored_tables[-1].df.collect()]
    assert [1, 601] in units
    assert len(units) < 150
