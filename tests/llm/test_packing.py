"""Test that sequences are packed efficiently and round-trip to the tokenizer's exact token IDs."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import chain, combinations, permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linklore.llm import arrays, queries, tokens
from linklore.llm.bin_search import best_fit_decreasing, improve_packing
from linklore.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpora import documents, prose

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's ΟΔΟΣ İ e\u0301 \u0301e",
    "a\xa0b\x1c\x00c\u2003語😀",
    "x<|endoftext|>y 1234",
    "z" * 5000,
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.get_tokenizer_path())


def expected_pieces(tokenizer, records, capacity):
    for doc_id, text in records:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            yield doc_id, chunk_index, start, len(
                token_ids[start : start + capacity]
            ), token_ids[start : start + capacity].tobytes()


def gapless_sequences(chunks, capacity):
    sequences = defaultdict(list)
    for row in sorted(chunks, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_encoder_matches_reference_tokenizer(monkeypatch, name, word_by_word):
    monkeypatch.setattr(tokens, "MEMO_SLOTS", 64)
    monkeypatch.setattr(tokens, "MEMO_IDS", 1000)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = tokens.Encoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(1)
    assert encoder.word_by_word == word_by_word
    for texts in [
        EDGE_CASE_TEXTS,
        [None],
        *([prose(rng, 40) for _ in range(3)] for _ in range(20)),
        EDGE_CASE_TEXTS,
    ]:
        expected = [
            reference.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        token_ids, lengths = encoder.encode(pa.array(texts, pa.string()))
        assert (token_ids.tolist(), lengths.tolist()) == (
            list(chain(*expected)),
            list(map(len, expected)),
        )


def test_local_search_uses_fewer_bins_than_best_fit():
    lengths = [5, 4, 4, 3, 2, 2]
    assert len(best_fit_decreasing(lengths, 10)) == 3
    assert [
        sum(items) for items in improve_packing(best_fit_decreasing(lengths, 10), 10)
    ] == [10, 10]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=25))
def test_local_search_stops_at_local_optimum(lengths):
    bins = improve_packing([[length] for length in lengths], 30)
    assert sorted(chain(*bins)) == sorted(lengths) and all(
        0 < sum(items) <= 30 for items in bins
    )
    for target_bin, source_bin in permutations(bins, 2):
        incoming_sizes, outgoing_sizes = (
            [sum(subset) for n in (0, 1, 2) for subset in combinations(items, n)]
            for items in (source_bin, target_bin)
        )
        loads = {
            sum(target_bin) + added - removed
            for added in incoming_sizes
            for removed in outgoing_sizes
        }
        assert not any(
            max(sum(target_bin), sum(source_bin)) < load <= 30 for load in loads
        )


def test_round_trip_across_many_groups_with_edge_case_rows(
    spark, tokenizer, monkeypatch
):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 500)
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        prose(rng, 30_000),
        *(prose(rng, rng.randint(10, 60)) for _ in range(400)),
    ]
    records = [*enumerate(texts), (None, "no id"), (20, texts[20]), (20, "same id")]
    packed_df = pack_documents(
        documents(spark, records),
        queries.get_tokenizer_path(),
        capacity=64,
        group_sequences=30,
    )
    chunks = packed_df.collect()
    assert Counter(tuple(row[:5]) for row in chunks) == Counter(
        expected_pieces(tokenizer, records, 64)
    )
    sequences = gapless_sequences(chunks, 64)
    assert len(sequences) <= 1.005 * len(
        best_fit_decreasing([row.length for row in chunks], 64)
    )
    assembled = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    assert assembled == {
        key: b"".join(row.token_ids for row in rows) for key, rows in sequences.items()
    }


def test_handles_empty_input(spark):
    assert (
        pack_documents(documents(spark, []), queries.get_tokenizer_path()).count() == 0
    )


def test_sample_packing_is_near_optimal(spark, sample_dir, tokenizer):
    records = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    chunks = queries.packed_sequences(spark, sample_dir).collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in expected_pieces(tokenizer, records, 2048)
    ]
    assert sorted(tuple(row[:5]) for row in chunks) == sorted(expected)
    assert (
        len(gapless_sequences(chunks, 2048))
        <= math.ceil(sum(row.length for row in chunks) / 2048) + 1
    )
