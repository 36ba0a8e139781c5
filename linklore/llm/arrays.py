"""Vectorised NumPy and Arrow helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays use about 30x the memory of the input text, so batches are sliced to this size.
SLICE_BYTES = 2 << 20
# Odd multipliers from the SplitMix64 generator.
HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text ``i`` consists of ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of each word's parent text."""
        return lengths_to_parent_indices(self.counts)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace. Dictionary encoding lets callers process each distinct word once."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    encoded = tokens.dictionary_encode()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    offsets = lengths_to_offsets(non_empty)[
        lengths_to_offsets(token_lists.value_lengths().to_numpy())
    ]
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[non_empty], offsets
    )


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Iterate over row slices of about ``SLICE_BYTES`` of text each, without splitting any text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(starts // SLICE_BYTES)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def iter_batch_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices of ``batches``, each with about ``SLICE_BYTES`` of ``text``."""
    yield from (
        batch[rows]
        for batch in batches
        if batch.num_rows
        for rows in iter_text_slices(batch["text"])
    )
    _release_unused_memory()


def map_slices(texts: pa.Array, func: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Apply ``func`` to size-bounded slices of ``texts`` and concatenate the results."""
    results = pa.concat_arrays([func(texts[rows]) for rows in iter_text_slices(texts)])
    _release_unused_memory()
    return results


def _release_unused_memory() -> None:
    """Release unused Arrow memory, which reused Python workers would otherwise withhold from the JVM."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_spans(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, variant: int = 0
) -> np.ndarray:
    """Return a 64-bit polynomial hash of each span ``hashes[start:end]``, in constant time per span."""
    base = HASH_MULTIPLIERS[variant]
    cumsums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(base, len(hashes)), out=cumsums[1:])
    return mix64(
        (cumsums[ends] - cumsums[starts])
        * _powers(pow(base, -1, 2**64), len(cumsums))[starts]
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(HASH_MULTIPLIERS[1])
    values = (values ^ (values >> 27)) * np.uint64(HASH_MULTIPLIERS[2])
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run ``lengths`` to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the ``lengths`` of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous one in any column."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return mask


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into Arrow lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each Arrow list. The input must not contain nulls."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(
        lists
    ).to_numpy().astype(np.int64)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))
