"""Exact Jaccard similarity join within one bounded tile, using set-relation skipping (Wang et al., 2017)."""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import accumulate
from operator import or_
from typing import NamedTuple

import numpy as np

from linklore.llm import arrays

# If a set's candidates hold at least this fraction of the tile's tokens, its overlaps with the whole
# tile are computed and cached for other sets to reuse.
ANCHOR_SHARE = 0.125


class SetRecord(NamedTuple):
    """A set of ``size`` tokens. ``tokens`` holds only those shared with other sets, in global order.

    The leading tokens form the prefix, and ``cells`` holds the cell of each prefix token. Records in the
    same ``clique`` do not need to be compared.
    """

    size: int
    tokens: np.ndarray
    cells: np.ndarray
    block: int
    clique: int | None = None


def find_similar_sets(
    records: Sequence[SetRecord], cell: int, threshold: Fraction, across_blocks: bool
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(record index, indices of similar earlier records)`` for each record with a match.

    ``records`` must be sorted by ascending size. A pair is emitted only if its first common token
    belongs to ``cell``, so it appears only once across all cells. Pairs within a clique are skipped.
    """
    prefix_index = _BlockIndex(records, threshold)
    overlap_counter = None
    sizes = np.array([record.size for record in records])
    block_masks = defaultdict(int)
    clique_masks = defaultdict(int)
    for idx, record in enumerate(records):
        if across_blocks:
            block_masks[record.block] |= 1 << idx
        if record.clique is not None:
            clique_masks[record.clique] |= 1 << idx
    for idx in reversed(range(1, len(records))):
        record = records[idx]
        eligible_mask = (
            ((1 << idx) - 1) & ~block_masks[record.block] & ~clique_masks[record.clique]
        )
        if eligible_mask and (
            candidate_mask := eligible_mask & prefix_index.candidates(record, cell)
        ):
            bits = np.frombuffer(
                candidate_mask.to_bytes(idx // 8 + 1, "little"), np.uint8
            )
            candidates = np.flatnonzero(np.unpackbits(bits, bitorder="little"))
            overlap_counter = overlap_counter or _OverlapCounter(records)
            min_overlaps = min_required_overlap(
                record.size + sizes[candidates], threshold
            )
            is_similar = overlap_counter.between(idx, candidates) >= min_overlaps
            if is_similar.any():
                yield idx, candidates[is_similar]


def min_required_overlap(
    total_size: int | np.ndarray, threshold: Fraction
) -> int | np.ndarray:
    """Return the minimum intersection size for two sets of this combined size to reach the threshold."""
    return -(
        -total_size
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )


class _BlockIndex:
    """Inverted index over prefixes. Each posting list has one block per set size, sorted by token position.

    All sets in a block need the same overlap with a probe. Once the token's position in one set leaves
    too few tokens to reach that overlap, the rest of the block is skipped.
    """

    def __init__(self, records: Sequence[SetRecord], threshold: Fraction) -> None:
        self._threshold = threshold
        postings = defaultdict(list)
        for idx, record in enumerate(records[:-1]):
            # Probes are at least as large as the indexed set, so a shorter prefix is sufficient.
            n_indexed = max(
                0,
                len(record.tokens)
                - min_required_overlap(2 * record.size, threshold)
                + 1,
            )
            for position, token in enumerate(
                record.tokens[:n_indexed].tolist(), _count_unique_tokens(record)
            ):
                postings[token, record.size].append((position, 1 << idx))
        self._sizes = {record.size for record in records}
        self._lists = defaultdict(list)
        for (token, size), block in postings.items():
            positions, bits = zip(*sorted(block), strict=True)
            self._lists[token].append((size, positions, [0, *accumulate(bits, or_)]))

    def candidates(self, probe: SetRecord, cell: int) -> int:
        """Return a bitmask of the records that pass the filters and first match on a token in ``cell``."""
        min_overlaps = {
            size: min_required_overlap(size + probe.size, self._threshold)
            for size in self._sizes
        }
        prefix = zip(
            probe.tokens[: len(probe.cells)].tolist(), probe.cells.tolist(), strict=True
        )
        seen_mask = candidate_mask = 0
        for position, (token, token_cell) in enumerate(
            prefix, _count_unique_tokens(probe)
        ):
            match_mask = 0
            for size, positions, masks in self._lists.get(token, ()):
                if size > probe.size or min_overlaps[size] > probe.size - position:
                    break
                match_mask |= masks[bisect_right(positions, size - min_overlaps[size])]
            if token_cell == cell:
                candidate_mask |= match_mask & ~seen_mask
            seen_mask |= match_mask
        return candidate_mask


def _count_unique_tokens(record: SetRecord) -> int:
    return record.size - len(record.tokens)


class _OverlapCounter:
    """Computes intersection sizes, reusing the cached results of a highly similar set when that is cheaper.

    For sets R and S and any T, ``|R ∩ T| = |S ∩ T| + |(R - S) ∩ T| - |(S - R) ∩ T|``.
    """

    def __init__(self, records: Sequence[SetRecord]) -> None:
        self._lengths = np.array([len(record.tokens) for record in records])
        self._starts = arrays.lengths_to_offsets(self._lengths)
        tokens = np.concatenate([record.tokens for record in records])
        order = np.argsort(tokens)
        is_list_start = arrays.run_start_mask(tokens[order])
        self._codes = np.empty(len(tokens), np.int64)
        self._codes[order] = np.cumsum(is_list_start) - 1
        self._holders = arrays.lengths_to_parent_indices(self._lengths)[order]
        self._list_starts = np.flatnonzero(is_list_start)
        self._list_lengths = np.diff(self._list_starts, append=len(tokens))
        self._marks = np.zeros(len(self._list_starts), bool)
        self._answers: dict[int, np.ndarray] = {}
        self._closest = np.full(len(records), -1)
        self._closeness = np.zeros(len(records), np.int64)

    def between(self, idx: int, candidates: np.ndarray) -> np.ndarray:
        """Count the tokens that record ``idx`` shares with each of the ``candidates``."""
        direct_cost = self._lengths[candidates].sum()
        if (anchor := self._closest[idx]) >= 0:
            added = self._difference(idx, anchor)
            removed = self._difference(anchor, idx)
            if (
                self._list_lengths[added].sum() + self._list_lengths[removed].sum()
                < direct_cost
            ):
                return (
                    self._answers[anchor] + self._held(added) - self._held(removed)
                )[candidates]
        if direct_cost < ANCHOR_SHARE * len(self._codes):
            return self._counted(idx, candidates)
        overlaps = self._answers[idx] = self._held(self._own(idx))
        self._closest[overlaps > self._closeness] = idx
        np.maximum(self._closeness, overlaps, out=self._closeness)
        return overlaps[candidates]

    def _own(self, idx: int) -> np.ndarray:
        return self._codes[self._starts[idx] : self._starts[idx + 1]]

    def _within(self, codes: np.ndarray, idx: int) -> np.ndarray:
        self._marks[self._own(idx)] = True
        is_present = self._marks[codes]
        self._marks[self._own(idx)] = False
        return is_present

    def _difference(self, idx: int, other_idx: int) -> np.ndarray:
        return self._own(idx)[~self._within(self._own(idx), other_idx)]

    def _held(self, codes: np.ndarray) -> np.ndarray:
        """Count how many of the given tokens each record contains."""
        postings = self._holders[
            arrays.concat_ranges(self._list_starts[codes], self._list_lengths[codes])
        ]
        return np.bincount(postings, minlength=len(self._lengths))

    def _counted(self, idx: int, candidates: np.ndarray) -> np.ndarray:
        lengths = self._lengths[candidates]
        is_present = self._within(
            self._codes[arrays.concat_ranges(self._starts[candidates], lengths)], idx
        )
        return np.add.reduceat(
            is_present, arrays.lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )
