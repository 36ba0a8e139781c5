"""Substring deduplication within and across documents, keeping the first occurrence."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    get,
    lead,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from linklore.llm import arrays
from linklore.llm.rows import (
    doc_id,
    with_shuffle_join_hint,
    unwrap_rows,
    text_or_empty,
    wrap_rows,
)
from linklore.plans.materialize import materialize, materialize_step

# Windows are anchored at the minimum-hash n-gram of this many words, and start about one stride apart.
ANCHOR_WORDS = 3
STRIDES_PER_PASSAGE = 6
WORD_PATTERN = re.compile(r"[^ \t-\r]+")

RANKING_COLUMNS = ["rank", "doc_id", "version"]
UNIT_SCHEMA = (
    "digest long, check long, salt int, recurs boolean, "
    "rank long, doc_id long, version long, start int, end int"
)
REMOVED_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
REMOVAL_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("removed", pa.list_(REMOVED_SPAN_TYPE))]
)
REMOVAL_RESULT_SCHEMA = "text string, removed array<struct<start long, end long>>"


def deduplicate_substrings(
    docs: DataFrame,
    *,
    min_words: int = 40,
    passage_words: int | None = 50,
    rank: Column | None = None,
) -> DataFrame:
    """Remove duplicate lines and passages from ``text``, keeping the first occurrence of each.

    The units of comparison are lines, after NFKC normalisation and lowercasing and ignoring whitespace.
    Units are grouped by their 128-bit digest across the corpus. Occurrences are ordered by the integer
    ``rank`` if given, then by ``doc_id`` (nulls last for both), then by position in the text.

    A passage pasted into the middle of a line changes that line's digest, so content-defined word windows
    are also used as units. They detect every duplicate of at least ``passage_words`` words, and each match
    is extended to the first and last word of the duplicate. Pass ``None`` to disable them.

    Adjacent duplicate units form a run, which is removed if it has at least ``min_words`` words. The
    default preserves headings and common phrases; 1 removes every duplicate line.

    Every row is returned, with ``removed``, the ``(start, end)`` code point offsets in the original
    text, and ``n_removed_chars``. Null and empty texts are unchanged. Rows with the same id and text count
    as one document and get the same result; different texts with the same id are ordered by their hash.
    """
    if passage_words is not None and not ANCHOR_WORDS <= passage_words:
        raise ValueError(f"passage_words must be at least {ANCHOR_WORDS}.")
    if passage_words is not None and min_words > _window_words(passage_words):
        raise ValueError(
            f"min_words must be at most {_window_words(passage_words)} for such passages."
        )
    text_hash = xxhash64(text_or_empty())
    ranked = docs.select(
        (lit(0) if rank is None else rank).cast("long"),
        doc_id(),
        text_hash,
        text_or_empty(),
    ).toDF("rank", "doc_id", "version", "text")
    duplicates = materialize_step(
        docs.sparkSession,
        partial(_find_duplicate_units, ranked, passage_words, min_words),
    )

    def remove_duplicates(texts: pa.Array, units: pa.Array) -> pa.Array:
        pairs = zip(
            texts,
            (_find_long_runs(spans.values, min_words) for spans in units),
            strict=True,
        )
        return pa.array(
            [
                _remove_word_runs(text.as_py(), runs) if runs else None
                for text, runs in pairs
            ],
            REMOVAL_RESULT_TYPE,
        )

    doc_key = struct(doc_id().alias("doc_id"), text_hash.alias("version"))
    joined = wrap_rows(docs, key=doc_key).join(duplicates.df, "key", "left")
    affected_text = when(col("units").isNotNull(), col("row.text"))
    # Mark the UDF as nondeterministic so Spark does not evaluate it again for a downstream filter.
    result = joined.withColumn(
        "cut",
        arrow_udf(remove_duplicates, REMOVAL_RESULT_SCHEMA).asNondeterministic()(
            affected_text, "units"
        ),
    )
    removed = coalesce("cut.removed", array())
    n_removed = aggregate(
        removed, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    updated_row = col("row").withField("text", coalesce("cut.text", "row.text"))
    return unwrap_rows(
        result.withColumn("row", updated_row),
        removed=removed,
        n_removed_chars=n_removed,
    )


def _find_duplicate_units(
    ranked: DataFrame, passage_words: int | None, min_words: int
) -> DataFrame:
    """Return ``(key, units)`` with the word ranges of each document's units that have an earlier occurrence.

    A duplicate extends less than one stride beyond its outermost matched windows. A second pass finds the
    exact boundaries by comparing all windows that close to a match, in both the first and later occurrences.
    """
    doc_key = struct("doc_id", "version").alias("key")
    matches = _collect_matched_ranges(
        _build_salted_units(ranked, passage_words), doc_key
    )
    if passage_words:
        initial_matches = with_shuffle_join_hint(materialize(matches))
        windows = F.filter(
            "matched", lambda unit: unit[1] - unit[0] == _window_words(passage_words)
        )
        seeds = initial_matches.select(
            "key", transform(windows, lambda unit: unit[0]).alias("seeds")
        )
        seeded_docs = (
            ranked.select("*", doc_key)
            .join(seeds.filter(size("seeds") > 0), "key")
            .drop("key")
        )
        # Materialize this small subset to free the full-corpus shuffle files before the windows need the disk.
        seeded_docs = materialize(seeded_docs).df
        # Likewise, materializing the runs frees the shuffle files of the windows.
        runs = _find_duplicate_runs(
            _build_salted_units(seeded_docs, passage_words),
            doc_key,
            _window_words(passage_words),
        )
        matches = (
            initial_matches.select("key", "units")
            .unionByName(materialize(runs).df)
            .groupBy("key")
            .agg(flatten(collect_list("units")).alias("units"))
        )
    n_words = aggregate(
        "units", lit(0).cast("long"), lambda acc, unit: acc + unit[1] - unit[0]
    )
    return matches.filter(n_words >= min_words).select("key", "units")


def _collect_matched_ranges(units: DataFrame, doc_key: Column) -> DataFrame:
    """Collect each document's word ranges that also occur elsewhere (``matched``) or earlier (``units``)."""
    has_next = lead("start").over(_occurrence_window()).isNotNull()
    span = array("start", "end")
    return (
        units.withColumns({"later": _is_duplicate_occurrence(), "followed": has_next})
        .filter("later OR followed OR recurs")
        .groupBy(doc_key)
        .agg(
            collect_set(when(col("later"), span)).alias("units"),
            collect_set(span).alias("matched"),
        )
    )


def _find_duplicate_runs(
    windows: DataFrame, doc_key: Column, n_words: int
) -> DataFrame:
    """Return ``(key, units)`` with one word range per run of consecutive duplicate ``windows``.

    Every window has ``n_words`` words, so only the start offsets are shuffled.
    """
    duplicates = windows.withColumn("later", _is_duplicate_occurrence()).filter("later")
    starts_by_doc = duplicates.groupBy(doc_key).agg(
        sort_array(collect_set("start")).alias("starts")
    )
    first_starts = F.filter(
        "starts", lambda start, i: ~get("starts", i - 1).eqNullSafe(start - 1)
    )
    last_starts = F.filter(
        "starts", lambda start, i: ~get("starts", i + 1).eqNullSafe(start + 1)
    )
    runs = zip_with(
        first_starts, last_starts, lambda first, last: array(first, last + n_words)
    )
    return starts_by_doc.select("key", runs.alias("units"))


def _occurrence_window() -> WindowSpec:
    return Window.partitionBy("digest", "check", "salt").orderBy(
        *map(asc_nulls_last, RANKING_COLUMNS), "start"
    )


def _is_duplicate_occurrence() -> Column:
    return (F.rank().over(_occurrence_window()) > 1) | (col("salt") != 0)


def _build_salted_units(ranked: DataFrame, passage_words: int | None) -> DataFrame:
    """Extract the units of all documents, with salts that are deterministic across task retries.

    A salt depends on which documents share a slice. Shuffled input arrives in any order, so without the
    local sort a retry could send a unit to a task that has already finished, and the duplicate would be missed.
    """
    sorted_docs = ranked.sortWithinPartitions(*map(asc_nulls_last, RANKING_COLUMNS))
    return sorted_docs.mapInArrow(
        partial(_extract_units, passage_words=passage_words), UNIT_SCHEMA
    )


def _extract_units(
    batches: Iterable[pa.RecordBatch], passage_words: int | None
) -> Iterator[pa.RecordBatch]:
    """Hash the units in each slice of documents. The input must be sorted by ``RANKING_COLUMNS``.

    Only the first occurrence in a slice needs to be compared with other slices. The rest are known
    duplicates and get a ``salt`` to avoid skew, so even the most frequent line adds just one row per slice
    to its group. ``recurs`` flags that row as having duplicates in its slice. Documents with ``seeds``
    produce only the windows near those seeds.
    """
    for batch in arrays.iter_batch_slices(batches):
        seeds = batch["seeds"] if "seeds" in batch.column_names else None
        doc_indices, starts, ends, digests, checks = _digest_units(
            batch["text"], passage_words, seeds
        )
        ranks = _dense_ranks(batch.select(RANKING_COLUMNS))[doc_indices]
        sort_keys = (ranks << 32) | starts
        digest_order = np.argsort(digests)
        is_group_start = arrays.run_start_mask(
            digests[digest_order], checks[digest_order]
        )
        min_sort_keys = np.empty_like(sort_keys)
        group_minima = np.minimum.reduceat(
            sort_keys[digest_order], np.flatnonzero(is_group_start)
        )
        min_sort_keys[digest_order] = group_minima[np.cumsum(is_group_start) - 1]
        has_duplicates = np.empty(len(sort_keys), bool)
        has_duplicates[digest_order] = ~(is_group_start & np.roll(is_group_start, -1))
        ranking_keys = batch.select(RANKING_COLUMNS).take(doc_indices)
        salt_hashes = arrays.mix64(
            (ranking_keys["version"].to_numpy() ^ sort_keys).view(np.uint64)
        )
        yield pa.record_batch(
            {
                "digest": digests.view(np.int64),
                "check": checks.view(np.int64),
                "salt": np.where(
                    sort_keys == min_sort_keys, 0, (salt_hashes >> 44) + 1
                ).astype(np.int32),
                "recurs": has_duplicates,
                **dict(
                    zip(ranking_keys.column_names, ranking_keys.columns, strict=True)
                ),
                "start": starts.astype(np.int32),
                "end": ends.astype(np.int32),
            }
        )


def _dense_ranks(keys: pa.RecordBatch) -> np.ndarray:
    """Compute the dense rank of each row. The rows must already be sorted."""
    columns = []
    for column in keys.columns:
        columns += [
            column.is_null().to_numpy(zero_copy_only=False),
            column.fill_null(0).to_numpy(),
        ]
    return np.cumsum(arrays.run_start_mask(*columns))


def _digest_units(
    texts: pa.Array, passage_words: int | None, seeds: pa.Array | None
) -> tuple[np.ndarray, ...]:
    """Return each unit's document index, start and end word offsets in that document, and both digest halves."""
    lines = pc.split_pattern(pc.replace_substring(texts, "\r", "\n"), "\n")
    words = arrays.split_words(lines.flatten())
    hashes = arrays.hash_strings(
        pc.utf8_lower(pc.utf8_normalize(words.vocabulary, "NFKC"))
    )[words.codes]
    doc_offsets = words.offsets[
        arrays.lengths_to_offsets(lines.value_lengths().to_numpy())
    ]
    has_words = words.counts > 0
    starts, ends = words.offsets[:-1][has_words], words.offsets[1:][has_words]
    if seeds is not None:
        starts = _find_starts_near_seeds(seeds, doc_offsets, passage_words)
        ends = starts + _window_words(passage_words)
    elif passage_words:
        window_starts = _select_window_starts(hashes, doc_offsets, passage_words)
        starts = np.concatenate([starts, window_starts])
        ends = np.concatenate([ends, window_starts + _window_words(passage_words)])
    doc_indices = np.searchsorted(doc_offsets, starts, side="right") - 1
    digest_halves = [
        arrays.hash_spans(hashes, starts, ends, variant) for variant in (0, 1)
    ]
    return (
        doc_indices,
        starts - doc_offsets[doc_indices],
        ends - doc_offsets[doc_indices],
        *digest_halves,
    )


def _stride(passage_words: int) -> int:
    return max(1, (passage_words - ANCHOR_WORDS + 1) // STRIDES_PER_PASSAGE)


def _window_words(passage_words: int) -> int:
    return passage_words - _stride(passage_words) + 1


def _select_window_starts(
    hashes: np.ndarray, doc_offsets: np.ndarray, passage_words: int
) -> np.ndarray:
    """Select one window per passage, based only on that passage's words.

    Identical passages therefore select identical windows, and overlapping passages usually share one.
    This is mod-sampling (Groot Koerkamp and Pibiri, 2024).
    """
    passage_starts = arrays.concat_ranges(
        doc_offsets[:-1], np.maximum(np.diff(doc_offsets) - passage_words + 1, 0)
    )
    if not len(passage_starts):
        return passage_starts
    positions = np.arange(len(hashes) - ANCHOR_WORDS + 1)
    minimizers = (
        arrays.hash_spans(hashes, positions, positions + ANCHOR_WORDS) << 32
    ) | positions.view(np.uint64)
    n_covered = 1
    n_anchors = passage_words - ANCHOR_WORDS + 1
    while n_covered < n_anchors:
        step = min(n_covered, n_anchors - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered += step
    anchors = minimizers[passage_starts].astype(np.uint32).astype(np.int64)
    is_selected = np.zeros(len(hashes), bool)
    is_selected[
        passage_starts + (anchors - passage_starts) % _stride(passage_words)
    ] = True
    return np.flatnonzero(is_selected)


def _find_starts_near_seeds(
    seeds: pa.Array, doc_offsets: np.ndarray, passage_words: int
) -> np.ndarray:
    """Return all window starts that are less than one stride from one of their document's ``seeds``."""
    positions, counts = arrays.flatten_lists(seeds)
    doc_starts = doc_offsets[:-1].repeat(counts)
    doc_ends = doc_offsets[1:].repeat(counts)
    radius = _stride(passage_words) - 1
    min_starts = doc_starts + np.maximum(positions - radius, 0)
    max_starts = np.minimum(
        doc_starts + positions + radius, doc_ends - _window_words(passage_words)
    )
    is_selected = np.zeros(doc_offsets[-1], bool)
    is_selected[arrays.concat_ranges(min_starts, max_starts - min_starts + 1)] = True
    return np.flatnonzero(is_selected)


def _find_long_runs(units: pa.Array | None, min_words: int) -> list[tuple[int, int]]:
    """Merge adjacent or overlapping ``units`` and return the ranges with at least ``min_words`` words."""
    if not units:
        return []
    starts, ends = np.sort(units.flatten().to_numpy().reshape(-1, 2), axis=0).T
    gaps = starts[1:] > ends[:-1]
    runs = zip(
        starts[np.append(True, gaps)].tolist(),
        ends[np.append(gaps, True)].tolist(),
        strict=True,
    )
    return [(start, end) for start, end in runs if end - start >= min_words]


def _remove_word_runs(text: str, runs: list[tuple[int, int]]) -> dict:
    """Remove each word range in ``runs``, along with the whitespace on one side of it."""
    word_spans = [match.span() for match in WORD_PATTERN.finditer(text)]
    segments, removed, position = [], [], 0
    for start_word, end_word in runs:
        start = word_spans[start_word][0]
        end = word_spans[end_word - 1][1]
        prev_end = word_spans[start_word - 1][1] if start_word else 0
        next_start = (
            word_spans[end_word][0] if end_word < len(word_spans) else len(text)
        )
        if not start_word:
            start, end = prev_end, next_start
        elif end_word == len(word_spans) or text.count(
            "\n", end, next_start
        ) > text.count("\n", prev_end, start):
            start = prev_end
        else:
            end = next_start
        segments.append(text[position:start])
        removed.append((start, end))
        position = end
    return {"text": "".join(segments) + text[position:], "removed": removed}
