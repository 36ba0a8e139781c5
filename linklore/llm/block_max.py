"""Exact nearest-neighbour search on sparse vectors with a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from linklore.llm import arrays

BLOCK_SIZE = 64
INITIAL_BLOCKS_PER_ROUND = 8
# Round scores so that ties do not depend on floating-point summation order.
DECIMALS = 12


class BlockMaxIndex(NamedTuple):
    """Postings sorted by term and example, partitioned into blocks of ``BLOCK_SIZE`` consecutive examples.

    A cell holds the postings of one term in one block. ``starts``, ``maxima`` and ``blocks`` cover only
    non-empty cells, so index size scales with the posting count. ``first_cells`` maps terms to cell offsets.
    """

    examples: np.ndarray
    weights: np.ndarray
    starts: np.ndarray
    maxima: np.ndarray
    blocks: np.ndarray
    first_cells: np.ndarray


def build_index(
    examples: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int
) -> BlockMaxIndex:
    """Build an index from postings with positive weights. Similar examples should have adjacent IDs."""
    order = np.lexsort((examples, terms))
    examples = examples[order]
    terms = terms[order]
    weights = weights[order]
    blocks = examples // BLOCK_SIZE
    cell_starts = np.flatnonzero(arrays.run_start_mask(terms, blocks))
    offsets = np.append(cell_starts, len(weights))
    maxima = np.maximum.reduceat(weights, cell_starts)
    first_cells = arrays.lengths_to_offsets(
        np.bincount(terms[cell_starts], minlength=n_terms)
    )
    return BlockMaxIndex(
        examples, weights, offsets, maxima, blocks[cell_starts], first_cells
    )


def search_top_k(
    index: BlockMaxIndex, terms: np.ndarray, weights: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs and scores of the ``k`` examples with the largest positive inner products.

    Blocks are scored in descending order of their upper bound, doubling the block count each round, until
    no remaining block can reach the current ``k``-th best score. Ties are broken by lowest example ID.
    """
    n_cells = index.first_cells[terms + 1] - index.first_cells[terms]
    cells = arrays.concat_ranges(index.first_cells[terms], n_cells)
    cell_blocks = index.blocks[cells]
    cell_weights = weights.repeat(n_cells)
    upper_bounds = np.bincount(cell_blocks, cell_weights * index.maxima[cells])
    pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
    top_ids = np.empty(0, np.int64)
    top_scores = np.empty(0)
    blocks_per_round = INITIAL_BLOCKS_PER_ROUND
    while len(pending):
        blocks = pending[:blocks_per_round]
        pending = pending[blocks_per_round:]
        block_positions = np.full(len(upper_bounds), -1)
        block_positions[blocks] = np.arange(len(blocks))
        active = np.flatnonzero(block_positions[cell_blocks] >= 0)
        starts = index.starts[cells[active]]
        lengths = index.starts[cells[active] + 1] - starts
        postings = arrays.concat_ranges(starts, lengths)
        posting_cells = active.repeat(lengths)
        slots = (
            block_positions[cell_blocks[posting_cells]] * BLOCK_SIZE
            + index.examples[postings] % BLOCK_SIZE
        )
        scores = np.bincount(
            slots, index.weights[postings] * cell_weights[posting_cells]
        ).round(DECIMALS)
        hits = np.flatnonzero(scores)
        top_ids = np.concatenate(
            [top_ids, blocks[hits // BLOCK_SIZE] * BLOCK_SIZE + hits % BLOCK_SIZE]
        )
        top_scores = np.concatenate([top_scores, scores[hits]])
        order = np.lexsort((top_ids, -top_scores))[:k]
        top_ids = top_ids[order]
        top_scores = top_scores[order]
        if len(top_ids) == k:
            pending = pending[upper_bounds[pending] + 10.0**-DECIMALS >= top_scores[-1]]
        blocks_per_round *= 2
    return top_ids, top_scores
