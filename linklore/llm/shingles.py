"""Word shingle sets, and a cheap exact prefilter for documents that cannot have a near-duplicate."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, octet_length

from linklore.llm import arrays
from linklore.plans.settings import shuffle_partitions

# Prefilter sampling rate, as a multiple of the fraction of a set's shingles that a match may be missing.
SAMPLE_FACTOR = 2.2
# Each bucket receives the shingles from this much text (a few million shingles).
TEXT_BYTES_PER_BUCKET = 24 << 20
# Documents are identified by 16-bit indices within a slice.
DOCS_PER_SLICE = 1 << 16

# A slice's header message lists its documents. Its other messages send shingles to a bucket, and the
# replies hold the document indices (``owners``) of the shingles found to be unique.
MESSAGE_SCHEMA = "slice binary, bucket int, digests binary, owners binary, doc_ids binary, sizes binary"
MESSAGE_ARROW_SCHEMA = pa.schema(
    (name, pa.int32() if type_name == "int" else pa.binary())
    for name, type_name in map(str.split, MESSAGE_SCHEMA.split(", "))
)


def build_shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle sets of all texts, each as sorted 64-bit hashes, and the set sizes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``n_words`` words
    produces one shingle, and a text with no words produces none.
    """
    words = arrays.split_words(texts)
    counts = np.where(words.counts > 0, np.maximum(words.counts - n_words + 1, 1), 0)
    starts = arrays.concat_ranges(words.offsets[:-1], counts)
    doc_indices = arrays.lengths_to_parent_indices(counts)
    word_hashes = arrays.hash_strings(pc.ascii_lower(words.vocabulary))[words.codes]
    hashes = arrays.hash_spans(
        word_hashes, starts, starts + np.minimum(words.counts, n_words)[doc_indices]
    )
    for doc_hashes in np.split(hashes, np.cumsum(counts)):
        doc_hashes.sort()
    is_first = arrays.run_start_mask(doc_indices, hashes)
    return hashes[is_first], np.bincount(doc_indices[is_first], minlength=len(texts))


def isolated_documents(
    texts: DataFrame, n_words: int, threshold: Fraction
) -> DataFrame:
    """Return ``(doc_id, size)`` for documents guaranteed to have no match at the Jaccard ``threshold``.

    A set has no match if more than ``1 - threshold`` of its shingles occur nowhere else. It is enough to
    sample one part of the hash range and compare 32 bits per shingle: a collision can only make a unique
    shingle look shared. Null and duplicate ids are never returned, but their shingles still count.
    """
    docs_with_id = texts.filter(col("doc_id").isNotNull())
    sample_fraction = min(1.0, SAMPLE_FACTOR * float(1 - threshold) + 0.01)
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = shuffle_partitions(texts.sparkSession)
    n_buckets = max(
        n_partitions, math.ceil(sample_fraction * text_bytes / TEXT_BYTES_PER_BUCKET)
    )
    build_messages = partial(
        _build_messages, n_words=n_words, share=sample_fraction, n_buckets=n_buckets
    )
    replies = (
        texts.mapInArrow(build_messages, MESSAGE_SCHEMA)
        .repartition(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_find_unique_digest_owners, MESSAGE_SCHEMA)
    )
    isolated_docs = (
        replies.groupBy("slice")
        .applyInArrow(_count_unique_shingles, "doc_id long, size long, n_unique long")
        .filter(
            f"size = 0 OR (size - n_unique) * {threshold.denominator} < size * {threshold.numerator}"
        )
    )
    return (
        isolated_docs.unionByName(
            docs_with_id.select("doc_id"), allowMissingColumns=True
        )
        .groupBy("doc_id")
        .agg(
            F.max("size").alias("size"), count_if(col("size").isNull()).alias("n_rows")
        )
        .filter("n_rows = 1 AND size IS NOT NULL")
        .drop("n_rows")
    )


def _build_messages(
    batches: Iterable[pa.RecordBatch], n_words: int, share: float, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.iter_batch_slices(batches):
        for start in range(0, batch.num_rows, DOCS_PER_SLICE):
            messages = _build_slice_messages(
                batch.slice(start, DOCS_PER_SLICE), n_words, share, n_buckets
            )
            yield pa.RecordBatch.from_pylist(list(messages), MESSAGE_ARROW_SCHEMA)


def _build_slice_messages(
    docs: pa.RecordBatch, n_words: int, share: float, n_buckets: int
) -> Iterator[dict]:
    """Yield the slice header, then one message per bucket with the ``digests`` of its sampled shingles.

    A shingle repeated within the slice is sent once, at the end and without a document index, so common
    shingles do not skew the buckets. Rows with a null id get no index either and are left out of the
    header. The slice id is a content hash: if a retry splits the input differently, replies are dropped
    rather than misattributed, and the affected documents simply pass through the prefilter.
    """
    hashes, sizes = build_shingle_sets(docs["text"], n_words)
    has_id = docs["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    header_indices = np.where(has_id, np.cumsum(has_id) - 1, DOCS_PER_SLICE)
    header = {
        "doc_ids": docs["doc_id"].drop_null().to_numpy().tobytes(),
        "sizes": sizes[has_id].tobytes(),
    }
    content = header["doc_ids"], header_indices, sizes, hashes
    slice_id = xxhash.xxh3_128_digest(b"".join(map(xxhash.xxh3_128_digest, content)))
    yield {"slice": slice_id, "bucket": int.from_bytes(slice_id) % n_buckets, **header}

    sampled = np.flatnonzero(hashes >> 32 < int(share * 2**32))
    sampled = sampled[np.argsort(hashes[sampled])]
    is_first = arrays.run_start_mask(hashes[sampled])
    is_unique = (is_first & np.roll(is_first, -1))[is_first]
    sampled = sampled[is_first]
    doc_indices = np.where(
        is_unique, header_indices.repeat(sizes)[sampled], DOCS_PER_SLICE
    )
    has_doc_index = doc_indices < DOCS_PER_SLICE
    buckets = ((hashes[sampled] >> 32) % n_buckets).view(np.int64)
    order = np.argsort((buckets << 32) | doc_indices)
    for group in np.split(order, np.flatnonzero(arrays.run_start_mask(buckets[order])))[
        1:
    ]:
        yield {
            "slice": slice_id,
            "bucket": buckets[group[0]],
            "digests": hashes[sampled[group]].astype(np.uint32).tobytes(),
            "owners": doc_indices[group[has_doc_index[group]]]
            .astype(np.uint16)
            .tobytes(),
        }


def _unpack_binary_column(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat array of values and the number of values per row."""
    filled = column.fill_null(b"")
    values = np.frombuffer(b"".join(filled.to_pylist()), dtype)
    return values, pc.binary_length(filled).to_numpy() // values.itemsize


def _find_unique_digest_owners(messages: pa.Table) -> pa.Table:
    """Reduce each message to the document indices of its digests that are unique within the bucket."""
    digests, n_digests = _unpack_binary_column(messages["digests"], np.uint32)
    doc_indices, n_indices = _unpack_binary_column(messages["owners"], np.uint16)
    order = np.argsort(digests)
    is_first = arrays.run_start_mask(digests[order])
    is_unique = np.empty(len(digests), bool)
    is_unique[order] = is_first & np.roll(is_first, -1)
    keep_mask = is_unique[
        arrays.concat_ranges(arrays.lengths_to_offsets(n_digests)[:-1], n_indices)
    ]
    groups = np.split(
        doc_indices[keep_mask],
        arrays.lengths_to_offsets(keep_mask)[np.cumsum(n_indices)[:-1]],
    )
    updates = {
        "digests": pa.nulls(len(groups), pa.binary()),
        "owners": [group.tobytes() for group in groups],
    }
    return pa.table(
        {name: updates.get(name, messages[name]) for name in MESSAGE_ARROW_SCHEMA.names}
    )


def _count_unique_shingles(replies: pa.Table) -> pa.Table:
    """Count the shingles confirmed to be unique for each document in a slice."""
    doc_ids, sizes = (
        _unpack_binary_column(replies[name], np.int64)[0]
        for name in ("doc_ids", "sizes")
    )
    n_unique = np.bincount(
        _unpack_binary_column(replies["owners"], np.uint16)[0], minlength=len(doc_ids)
    )[: len(doc_ids)]
    return pa.table({"doc_id": doc_ids, "size": sizes, "n_unique": n_unique})
