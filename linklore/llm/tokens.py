"""Executor-side encoding of text to token ids using the ``tokenizers`` library."""

from __future__ import annotations

import string
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from linklore.llm import arrays

EncodedBatch = tuple[np.ndarray, np.ndarray]

MEMO_SLOTS = 1 << 21
MEMO_IDS = 1 << 23
WORDS_PER_CALL = 200
# Latin-1 letters. A plain word consists of these, optionally followed by ASCII punctuation.
LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
# Synthetic words used to check that word-level encoding matches full-text encoding for a tokenizer.
PROBE_WORDS = (
    *("It's", "ΟΔΟΣ", "\u0301e", "3.14,", "'ll", "(naïve)", "語", "", "End..."),
    *(f"{letter}a{letter}" for letter in LETTERS),
    *(f"Word{char}" for char in string.punctuation),
)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Read a tokenizer file (a few megabytes) on the driver and broadcast it to the executors."""
    return spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )


def get_worker_encoder(shared: Broadcast) -> Encoder:
    """Return this worker's encoder, stored on the broadcast value so a job's tasks reuse its cache."""
    if "encoder" not in shared.value:
        shared.value["encoder"] = Encoder(shared.value["definition"])
    return shared.value["encoder"]


class Encoder:
    """Encodes texts without adding special tokens.

    Tokenizers that drop whitespace, ignore case, split off punctuation and mark word endings use a fast
    path: words are normalized and only cache misses are tokenized, which yields the same ids many times
    faster. The cache has a fixed size. All other tokenizers fall back to encoding the full text.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
        self._forget()
        probe = pa.array(
            [space + space.join(PROBE_WORDS) + space for space in string.whitespace]
        )
        self.word_by_word = np.array_equal(
            self._encode_by_words(probe)[0], self._encode_whole(probe)[0]
        )

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Return the concatenated token ids of all texts and the token count of each text."""
        return (
            self._encode_by_words(texts)
            if self.word_by_word
            else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> EncodedBatch:
        # Encode one text per call so the library does not spawn threads that compete with other Spark tasks.
        encoded = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.fill_null("").to_numpy(zero_copy_only=False)
        ]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(
            map(len, encoded), np.int64
        )

    def _encode_by_words(self, texts: pa.Array) -> EncodedBatch:
        words = arrays.split_words(texts)
        is_plain = pc.match_substring_regex(
            words.vocabulary, f"^[{LETTERS}]+[[:punct:]]*$"
        )
        stripped = pc.utf8_lower(pc.ascii_rtrim(words.vocabulary, string.punctuation))
        remainder = pc.if_else(
            is_plain, pc.utf8_ltrim(words.vocabulary, LETTERS), words.vocabulary
        )
        if self._used > MEMO_IDS:
            self._forget()
        spans = np.zeros((len(is_plain), 2, 2), np.int64)
        spans[is_plain.to_numpy(zero_copy_only=False), 0] = self._look_up(
            stripped.filter(is_plain), self._encode_bare
        )
        spans[:, 1] = self._look_up(remainder, self._encode_whole)
        ids = self._ids[arrays.concat_ranges(*spans.reshape(-1, 2).T)]
        lengths = spans[:, :, 1].sum(axis=1)
        ids_per_word = arrays.to_list_array(ids, lengths).take(words.codes)
        return ids_per_word.values.to_numpy(), np.diff(
            ids_per_word.offsets.to_numpy()[words.offsets]
        ).astype(np.int64)

    def _encode_bare(self, words: pa.Array) -> EncodedBatch:
        """Encode normalized words in batches, recovering word boundaries from end-of-word tokens."""
        batches = np.array_split(
            words.to_numpy(zero_copy_only=False), len(words) // WORDS_PER_CALL + 1
        )
        ids = self._encode_whole(pa.array(map(" ".join, batches), pa.string()))[0]
        lengths = np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)
        return (
            (ids, lengths) if len(lengths) == len(words) else self._encode_whole(words)
        )

    def _forget(self) -> None:
        self._hashes = np.zeros(MEMO_SLOTS, np.uint64)
        self._spans = np.zeros((MEMO_SLOTS, 2), np.int32)
        self._ids = np.empty(2 * MEMO_IDS, np.uint32)
        self._used = 0

    def _look_up(
        self, words: pa.Array, encode: Callable[[pa.Array], EncodedBatch]
    ) -> np.ndarray:
        """Return the ``(offset, length)`` of each word's ids in the cache, encoding and caching any misses."""
        dict_encoded = words.dictionary_encode()
        hashes = arrays.hash_strings(dict_encoded.dictionary)
        slots = (hashes % MEMO_SLOTS).view(np.int64)
        spans = self._spans[slots]
        misses = np.flatnonzero(self._hashes[slots] != hashes)
        ids, lengths = encode(dict_encoded.dictionary.take(misses))
        spans[misses] = np.column_stack(
            [self._used + arrays.lengths_to_offsets(lengths)[:-1], lengths]
        )
        if self._used + len(ids) > len(self._ids):
            self._ids = np.resize(self._ids, self._used + len(ids))
        self._ids[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        first_per_slot = misses[np.unique(slots[misses], return_index=True)[1]]
        self._hashes[slots[first_per_slot]] = hashes[first_per_slot]
        self._spans[slots[first_per_slot]] = spans[first_per_slot]
        return spans[dict_encoded.indices.to_numpy()]
