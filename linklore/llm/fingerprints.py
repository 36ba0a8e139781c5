"""Fuzzy text fingerprints using context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash over the last few bytes determines chunk boundaries, so an edit changes only the chunks
that it touches. Each chunk contributes one character to a signature. The fingerprint format is
``block size:signature:signature at twice the block size``.
"""

from __future__ import annotations

import string
from bisect import bisect_left

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    length,
    levenshtein,
    lit,
    split_part,
    when,
)

from linklore.llm import arrays
from linklore.llm.rows import doc_id

ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
WINDOW_BYTES = 8
# The block size is the smallest power of 2 that splits a text into at most about this many chunks.
CHUNKS = 96
# Chunk sizes are clamped to within this factor of the block size, so repetitive texts get signatures too.
CHUNK_SPREAD = 4
SCAN_BYTES = 1 << 16


def fingerprint(text: Column) -> Column:
    """Compute a fingerprint that depends only on the full text. Null is treated as an empty string."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.fill_null("").cast(pa.large_binary())
        return pa.array(
            [fingerprint_bytes(data.as_py()) for data in encoded], pa.string()
        )

    return arrow_udf(compute_fingerprints, "string")(text)


def likeness(left: Column, right: Column) -> Column:
    """Return the similarity of two fingerprints (1 - normalized edit distance), or null if either is null.

    Signatures are compared at the smallest common block size. Fingerprints whose block sizes
    differ by more than a factor of 2 have none in common, and their similarity is 0.
    """
    (left_size, left_fine, left_coarse), (right_size, right_fine, right_coarse) = (
        _parts(left),
        _parts(right),
    )
    return (
        when(left_size == right_size, _edit_similarity(left_fine, right_fine))
        .when(left_size == 2 * right_size, _edit_similarity(left_fine, right_coarse))
        .when(2 * left_size == right_size, _edit_similarity(left_coarse, right_fine))
        .when(left_size != right_size, 0.0)
    )


def compare_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``(doc_id, old_fingerprint, new_fingerprint, likeness)`` for two crawls of the same documents.

    Only fingerprints are shuffled. A document that is missing from one side, or has a null ID, gets a null
    fingerprint on the unmatched side and a null ``likeness``. Each side is deduplicated before the join.
    """

    def hash_docs(docs: DataFrame, output_col: str) -> DataFrame:
        return docs.select(
            doc_id().alias("doc_id"), fingerprint(col("text")).alias(output_col)
        ).distinct()

    joined = hash_docs(old, "old_fingerprint").join(
        hash_docs(new, "new_fingerprint"), "doc_id", "full"
    )
    return joined.withColumn(
        "likeness", likeness(col("old_fingerprint"), col("new_fingerprint"))
    )


def _parts(fingerprint_col: Column) -> tuple[Column, Column, Column]:
    size, fine, coarse = (
        split_part(fingerprint_col, lit(":"), lit(part)) for part in (1, 2, 3)
    )
    return size.cast("long"), fine, coarse


def _edit_similarity(left: Column, right: Column) -> Column:
    return 1 - levenshtein(left, right) / greatest(length(left), length(right), lit(1))


def fingerprint_bytes(data: bytes) -> str:
    """Compute the fingerprint of a single UTF-8 encoded text."""
    block_size = 1 << (max(len(data) - 1, 0) // CHUNKS).bit_length()
    boundaries, rolling_hashes = _find_chunk_boundaries(data, block_size)
    fine = _build_signature(data, boundaries.tolist(), block_size)
    coarse = _build_signature(
        data, boundaries[rolling_hashes < 2**31 // block_size].tolist(), 2 * block_size
    )
    return f"{block_size}:{fine}:{coarse}"


def _find_chunk_boundaries(
    data: bytes, block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return offsets and values of the 32-bit rolling hashes in the lowest ``1 / block_size`` of the range."""
    padded = bytes(WINDOW_BYTES) + data
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    boundaries, boundary_hashes = [], []
    for start in range(0, len(windows), SCAN_BYTES):
        rolling_hashes = arrays.mix64(windows[start : start + SCAN_BYTES].copy()) >> 32
        hits = np.flatnonzero(rolling_hashes < 2**32 // block_size)
        boundaries.append(hits + start)
        boundary_hashes.append(rolling_hashes[hits])
    return np.concatenate(boundaries), np.concatenate(boundary_hashes)


def _build_signature(data: bytes, boundaries: list[int], block_size: int) -> str:
    min_chunk_size = max(1, block_size // CHUNK_SPREAD)
    max_chunk_size = block_size * CHUNK_SPREAD
    boundaries.append(len(data) + min_chunk_size)
    characters, start = [], 0
    while start < len(data):
        end = min(
            boundaries[bisect_left(boundaries, start + min_chunk_size)],
            start + max_chunk_size,
        )
        characters.append(
            ALPHABET[xxhash.xxh3_64_intdigest(data[start:end]) % len(ALPHABET)]
        )
        start = end
    return "".join(characters)
