"""Fit a mixture of unigrams to titles cached in blocks, using expectation-maximization (EM).

A join would shuffle every theme's weight with each word occurrence. Instead, the vocabulary is
hash-partitioned into shards. In each iteration, a block sends one set of partial counts per distinct word
to that word's shard and receives the updated weights.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from linklore.graph.iteration import advance_state
from linklore.plans.materialize import FIELD_BYTES, Materialized, materialize
from linklore.plans.parcels import (
    MAX_STEPS_PER_STORED_STATE,
    PARCEL_SCHEMA,
    Blocks,
    block_of,
    number_of,
    only,
    opened,
    parcels,
    per_block,
)
from linklore.plans.settings import slice_bytes

WORD_SMOOTHING = 0.3
MIN_WORDS_PER_BLOCK = 50_000
# A cell is the value for one (theme, word occurrence) pair. Only one chunk of cells is in memory at a time.
CELLS_PER_BLOCK = 1 << 27
CELLS_PER_CHUNK = 1 << 23
TITLES, TALLIES, VOCABULARY, WEIGHTS = range(4)
VOCABULARY_SCHEMA = f"{PARCEL_SCHEMA}, n_tallies long"

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class TitleBlocks(Blocks):
    """``(page_id, words)`` rows with ``n_held`` words in total, partitioned for fitting ``n_themes`` themes.

    Rows with the same id are treated as one page. Rows with a null id are only used for initialization.
    """

    def __init__(self, pages: Materialized, n_held: int, n_themes: int) -> None:
        spark = pages.df.sparkSession
        size = max(n_held, pages.rows)
        parallelism = min(
            spark.sparkContext.defaultParallelism, size // MIN_WORDS_PER_BLOCK
        )
        n_blocks = max(2, parallelism, -(-size * n_themes // CELLS_PER_BLOCK))
        by_id = block_of("page_id", n_blocks)
        by_words = block_of("words", n_blocks)
        titles = pages.df.withColumn(
            "block", when(col("page_id").isNull(), by_words).otherwise(by_id)
        )
        super().__init__(
            per_block(titles, n_blocks, partial(_encode_block, n_blocks)), n_blocks
        )
        self._n_themes = n_themes
        self._id_type = pages.df.schema["page_id"].dataType.simpleString()

    def fit(self, seeds: Sequence[str], iterations: int) -> Materialized:
        """Initialize each theme from titles with its seed word, run EM and return the weighted vocabulary."""
        initial = self._pool(
            self.visit(partial(_initial_counts, seeds, self._n_themes))
        )
        state = materialize(initial, n_tallies=F.sum("n_tallies"))
        step_bytes = (
            2 * (state.metrics["n_tallies"] or 1) * self._n_themes * FIELD_BYTES
        )
        batch_steps = min(
            max(slice_bytes(initial.sparkSession) // step_bytes, 1),
            MAX_STEPS_PER_STORED_STATE,
        )
        for completed in range(0, iterations, batch_steps):
            vocabulary = state.df
            for _ in range(min(batch_steps, iterations - completed)):
                weights = vocabulary.mapInArrow(_answers, PARCEL_SCHEMA)
                vocabulary = self._pool(self.deliver(weights, _expected_counts))
            state = advance_state(state, vocabulary)
        return state

    def likeliest_themes(self, vocabulary: Materialized) -> DataFrame:
        """Return ``(page_id, theme_id, confidence)`` per row; pages without words get null predictions."""
        schema = f"page_id {self._id_type}, theme_id long, confidence double"
        return self.deliver(
            vocabulary.df.mapInArrow(_answers, PARCEL_SCHEMA), _predict_themes, schema
        )

    def leading_words(self, vocabulary: Materialized, n_words: int) -> DataFrame:
        """Return ``(theme_id, word, score)`` for at least each theme's top ``n_words`` words, including ties.

        A word scores high if it is both frequent in the theme and rare outside it.
        """
        return vocabulary.df.mapInArrow(
            lambda batches: _top_words_per_theme(n_words, batches),
            "theme_id long, word string, score double",
        )

    def _pool(self, tallies: DataFrame) -> DataFrame:
        return per_block(tallies, self.n_blocks, _merge_word_counts, VOCABULARY_SCHEMA)


def _encode_block(n_homes: int, rows: pa.Table) -> pa.Table:
    """Dictionary-encode a block's pages in id order and its words in shard order."""
    rows = rows.sort_by("page_id")
    ids = rows["page_id"].combine_chunks()
    words = pc.list_flatten(rows["words"]).combine_chunks().dictionary_encode()
    shards = (
        np.fromiter(
            map(zlib.crc32, words.dictionary.cast(pa.binary()).to_pylist()), np.int64
        )
        % n_homes
    )
    order = np.argsort(shards, kind="stable")
    titles = {
        "ids": ids,
        "pages": ids.drop_null().dictionary_encode().indices.to_numpy(),
        "sizes": pc.list_value_length(rows["words"]).to_numpy(),
        "codes": np.argsort(order).astype(np.int32)[words.indices.to_numpy()],
        "words": words.dictionary.take(order),
        "home_bounds": shards[order].searchsorted(np.arange(n_homes + 1)),
    }
    return parcels([(number_of(rows), 0, TITLES, titles)])


def _initial_counts(seeds: Sequence[str], n_themes: int, layout: pa.Table) -> pa.Table:
    titles = only(layout, TITLES)
    codes = titles["codes"]
    sizes = titles["sizes"]
    words = titles["words"]
    rows = np.repeat(np.arange(len(sizes)), sizes)
    sums = np.zeros((n_themes, len(words)))
    for theme, seed in enumerate(seeds):
        has_seed = (
            np.bincount(rows[codes == words.index(seed).as_py()], minlength=len(sizes))
            > 0
        )
        sums[theme] = np.bincount(codes[has_seed[rows]], minlength=len(words))
    return _build_word_counts(
        number_of(layout), titles, np.bincount(codes, minlength=len(words)), sums
    )


def _expected_counts(layout: pa.Table, weights: pa.Table) -> pa.Table:
    titles = only(layout, TITLES)
    log_probs = _log_probabilities(weights)
    counts = np.zeros(log_probs.shape[1], np.int64)
    sums = np.zeros(log_probs.shape)
    for _, page_indices, codes, responsibilities in _theme_responsibilities(
        titles, log_probs
    ):
        counts += np.bincount(codes, minlength=len(counts))
        for row, responsibility in zip(sums, responsibilities, strict=True):
            np.add.at(row, codes, responsibility[page_indices])
    return _build_word_counts(number_of(layout), titles, counts, sums)


def _build_word_counts(
    block: int, titles: dict, counts: np.ndarray, sums: np.ndarray
) -> pa.Table:
    """Build one message per shard with each word's title count and its expected count per theme."""
    shard_indices = (np.arange(*bounds) for bounds in pairwise(titles["home_bounds"]))
    return parcels(
        (
            shard,
            block,
            TALLIES,
            (
                titles["words"].take(indices),
                counts[indices],
                sums.take(indices, axis=1),
            ),
        )
        for shard, indices in enumerate(shard_indices)
    )


def _merge_word_counts(tallies: pa.Table) -> pa.Table:
    """Sum a shard's partial counts by word and record which words each block needs weights for."""
    blocks, payloads = zip(*opened(tallies, TALLIES), strict=True)
    word_lists, counts, sums = zip(*payloads, strict=True)
    words = pa.concat_arrays(word_lists).dictionary_encode()
    word_indices = np.split(
        words.indices.to_numpy(), np.cumsum([len(part) for part in word_lists])[:-1]
    )
    n_titles = np.bincount(words.indices.to_numpy(), np.concatenate(counts))
    weights = np.zeros((len(sums[0]), len(n_titles)))
    for indices, partial_sums in zip(word_indices, sums, strict=True):
        weights[:, indices] += partial_sums
    vocabulary = (
        words.dictionary,
        n_titles,
        weights,
        dict(zip(blocks, word_indices, strict=True)),
    )
    shard = number_of(tallies)
    return parcels([(shard, shard, VOCABULARY, vocabulary)]).append_column(
        "n_tallies", [[len(words)]]
    )


def _answers(vocabularies: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Send each block the smoothed weights of its words and each theme's total weight in the shard."""
    for batch in vocabularies:
        for shard, (_, n_titles, weights, indices_by_block) in opened(
            batch, VOCABULARY
        ):
            totals = weights.sum(
                axis=1, keepdims=True
            ) + WORD_SMOOTHING * np.count_nonzero(n_titles)
            yield from parcels(
                (
                    block,
                    shard,
                    WEIGHTS,
                    (weights.take(indices, axis=1) + WORD_SMOOTHING, totals),
                )
                for block, indices in indices_by_block.items()
            ).to_batches()


def _log_probabilities(weights: pa.Table) -> np.ndarray:
    """Return ``log P(word | theme)`` for each theme and each word in the block."""
    shard_weights, shard_totals = zip(
        *(payload for _, payload in opened(weights, WEIGHTS)), strict=True
    )
    probs = np.concatenate(shard_weights, axis=1)
    probs /= np.maximum(sum(shard_totals), WORD_SMOOTHING)
    return np.log(probs, out=probs)


def _theme_responsibilities(
    titles: dict, log_probs: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Compute posterior theme probabilities in chunks, skipping pages without words.

    Each chunk contains the page codes, the chunk-local page index and word code of each word occurrence,
    and the theme probabilities of each page.
    """
    page_codes = np.repeat(titles["pages"], titles["sizes"][: len(titles["pages"])])
    offsets = np.unique(
        page_codes.searchsorted(
            page_codes[:: max(CELLS_PER_CHUNK // len(log_probs), 1)]
        )
    )
    for start, end in pairwise([*offsets, len(page_codes)]):
        is_page_start = np.diff(page_codes[start:end], prepend=-1) > 0
        page_indices, codes = is_page_start.cumsum() - 1, titles["codes"][
            start:end
        ].astype(np.intp)
        scores = np.stack([np.bincount(page_indices, row[codes]) for row in log_probs])
        likelihoods = np.exp(scores - scores.max(axis=0))
        yield page_codes[start:end][
            is_page_start
        ], page_indices, codes, likelihoods / likelihoods.sum(axis=0)


def _predict_themes(layout: pa.Table, weights: pa.Table) -> pa.Table:
    titles = only(layout, TITLES)
    ids, pages = titles["ids"], titles["pages"]
    themes = np.full(len(ids), -1)
    confidences = np.zeros(len(ids))
    for chunk, _, _, responsibilities in _theme_responsibilities(
        titles, _log_probabilities(weights)
    ):
        themes[chunk], confidences[chunk] = responsibilities.argmax(
            axis=0
        ), responsibilities.max(axis=0)
    page_codes = pa.concat_arrays(
        [pa.array(pages), pa.nulls(ids.null_count, pa.int32())]
    )
    columns = (
        pa.array(values, mask=themes < 0).take(page_codes)
        for values in (themes, confidences)
    )
    return pa.table([ids, *columns], ["page_id", "theme_id", "confidence"])


def _top_words_per_theme(
    n_words: int, vocabularies: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in vocabularies:
        for _, (words, n_titles, weights, _) in opened(batch, VOCABULARY):
            observed = np.flatnonzero(n_titles)
            for theme, row in enumerate(weights):
                scores = row[observed] ** 2 / n_titles[observed]
                top_mask = scores >= np.sort(scores)[::-1][:n_words].min(initial=np.inf)
                columns = [
                    np.full(top_mask.sum(), theme),
                    words.take(observed[top_mask]),
                    scores[top_mask],
                ]
                yield pa.record_batch(columns, ["theme_id", "word", "score"])
