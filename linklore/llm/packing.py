"""Packing of tokenised documents into fixed-capacity training sequences."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from linklore.llm import arrays
from linklore.llm.bin_search import assign_bins
from linklore.llm.rows import doc_id, text_or_empty
from linklore.llm.tokens import broadcast_tokenizer, get_worker_encoder
from linklore.plans.materialize import Materialized, materialize

ID_BYTES = 4
PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "token_ids"]
PACKED_SCHEMA = (
    "doc_id long, piece int, start long, length long, token_ids binary, "
    "sequence_id long, offset long, underfull boolean"
)
# Keep repacking underfull sequences while a round saves more than this fraction of all sequences.
MIN_SAVING = 1e-4


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int = 2048,
    end_id: int = 0,
    group_sequences: int = 2048,
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and bin-pack the results into training sequences.

    Only documents longer than ``capacity`` are split, into pieces of that length plus any remainder.
    The result has one row per piece: ``doc_id``, the zero-based ``piece`` index, its ``start`` in the
    document, ``length``, ``token_ids`` as little-endian 32-bit integers, ``sequence_id`` and ``offset``.

    Pieces are first packed within their input partition, in groups of about ``group_sequences`` sequences,
    using best fit and a swap-based local search. Most sequences are then exactly full and never shuffled.
    Underfull sequences are shuffled into new groups and repacked until the savings become negligible.
    Which pieces share a sequence therefore depends on the input partitioning.

    A null or empty text yields only ``end_id``. Every row is packed, even if its id is null or duplicated.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1.")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    texts = docs.select(doc_id().alias("doc_id"), text_or_empty().alias("text"))

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            _tokenize_and_split(batch, tokenizer, capacity, end_id)
            for batch in arrays.iter_batch_slices(batches)
        )
        return _pack_stream(pieces, capacity, group_sequences * capacity)

    packed = _materialize_placements(texts.mapInArrow(pack_partition, PACKED_SCHEMA))
    min_sequences_saved = MIN_SAVING * packed.metrics["sequences"]
    completed_dfs = []
    while (packed.metrics["underfull"] - 1) * capacity >= (
        packed.metrics["loose_tokens"] or 0
    ):
        n_underfull = packed.metrics["underfull"]
        n_groups = math.ceil(n_underfull / group_sequences)
        group = pmod(xxhash64(lit(len(completed_dfs)), "sequence_id"), lit(n_groups))
        completed_dfs.append(packed.df.filter("NOT underfull"))
        regrouped = (
            packed.df.filter("underfull").withColumn("group", group).groupBy("group")
        )
        packed = _materialize_placements(
            regrouped.applyInArrow(
                lambda pieces: _repack(pieces, capacity), PACKED_SCHEMA
            )
        )
        if (
            n_groups == 1
            or n_underfull - packed.metrics["sequences"] <= min_sequences_saved
        ):
            break
    return reduce(DataFrame.unionByName, [*completed_dfs, packed.df]).drop("underfull")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``token_ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, piece_tokens: concat(acc, piece_tokens)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("length"))
        .select("sequence_id", "length", token_ids, "parts.doc_id", "parts.offset")
        .toDF("sequence_id", "length", "token_ids", "doc_ids", "offsets")
    )


def _materialize_placements(placements: DataFrame) -> Materialized:
    """Materialize complete task outputs, so a retry cannot mix two different packings of the same group."""
    is_sequence_start = col("offset") == 0
    return materialize(
        placements,
        sequences=count_if(is_sequence_start),
        underfull=count_if(is_sequence_start & col("underfull")),
        loose_tokens=F.sum(when(col("underfull"), col("length"))),
    )


def _tokenize_and_split(
    docs: pa.RecordBatch, shared: Broadcast, capacity: int, end_id: int
) -> pa.RecordBatch:
    ids, sizes = get_worker_encoder(shared).encode(docs["text"])
    ids = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4", copy=False)
    sizes = sizes + 1
    n_pieces = -(-sizes // capacity)
    doc_idx = arrays.lengths_to_parent_indices(n_pieces)
    piece_idx = arrays.concat_ranges(np.zeros_like(n_pieces), n_pieces)
    starts = piece_idx * capacity
    lengths = np.minimum(sizes[doc_idx] - starts, capacity)
    byte_offsets = (arrays.lengths_to_offsets(lengths) * ID_BYTES).astype(np.int32)
    token_ids = pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, *map(pa.py_buffer, (byte_offsets, ids))]
    )
    columns = [
        docs["doc_id"].take(doc_idx),
        piece_idx.astype(np.int32),
        starts,
        lengths,
        token_ids,
    ]
    return pa.record_batch(columns, PIECE_COLUMNS)


def _pack_stream(
    pieces: Iterable[pa.RecordBatch], capacity: int, token_budget: int
) -> Iterator[pa.RecordBatch]:
    next_id = TaskContext.get().partitionId() << 36
    for group in _group_by_token_budget(pieces, token_budget):
        bins, offsets = assign_bins(group["length"].to_numpy(), capacity)
        yield from _add_placement_columns(
            group, bins, next_id + bins, offsets, capacity
        ).to_batches()
        next_id += bins.max() + 1


def _group_by_token_budget(
    pieces: Iterable[pa.RecordBatch], token_budget: int
) -> Iterator[pa.Table]:
    buffer, n_tokens = [], 0
    for batch in pieces:
        buffer.append(batch)
        n_tokens += batch["length"].to_numpy().sum()
        if n_tokens >= token_budget:
            yield pa.Table.from_batches(buffer)
            buffer, n_tokens = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _repack(pieces: pa.Table, capacity: int) -> pa.Table:
    """Repack a group of whole sequences, reusing their ids, unless that would increase the sequence count."""
    pieces = pieces.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
    sequence_ids = np.unique(pieces["sequence_id"].to_numpy())
    bins, offsets = assign_bins(pieces["length"].to_numpy(), capacity)
    if bins.max() >= len(sequence_ids):
        return pieces.drop_columns("group")
    return _add_placement_columns(pieces, bins, sequence_ids[bins], offsets, capacity)


def _add_placement_columns(
    pieces: pa.Table,
    bins: np.ndarray,
    sequence_ids: np.ndarray,
    offsets: np.ndarray,
    capacity: int,
) -> pa.Table:
    underfull = np.bincount(bins, pieces["length"].to_numpy())[bins] < capacity
    columns = {name: pieces[name] for name in PIECE_COLUMNS}
    return pa.table(
        columns
        | {"sequence_id": sequence_ids, "offset": offsets, "underfull": underfull}
    )
