"""Exact top-k inner product search that finds each k-th score by iteratively refining global histograms."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    transform,
    xxhash64,
)

from linklore.graph.iteration import advance_state
from linklore.llm import arrays
from linklore.plans.materialize import materialize, scratch_scope

BITS_PER_ROUND = 12
SCORES_PER_CHUNK = 1 << 19
MIN_ROWS_PER_SHARD = 1_024
INT64 = np.iinfo(np.int64)


def quantize(
    vectors: DataFrame, column: str = "embedding", scale: int = 1024
) -> DataFrame:
    """Return ``(vec_id, vector)`` with each component ``x`` of ``column`` quantized to ``floor(scale * x)``.

    Rows are dropped if the vector is null or has a null or non-finite component. Components are
    clamped to the 64-bit integer range.
    """
    components = col(column).cast("array<double>")
    is_finite = forall(components, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    quantized = transform(components, lambda x: floor(x * scale))
    return vectors.filter(is_finite).select("vec_id", quantized.alias("vector"))


def top_k_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 10, *, block_rows: int = 16_384
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for up to ``k`` highest-scoring candidates per query.

    Both inputs need a ``vec_id`` and an integer ``vector``, as returned by ``quantize``. Scoring runs in
    tiles of about ``block_rows`` queries by ``block_rows`` candidates. Each iteration scores all tiles,
    merges their histograms and narrows each query's score range to the bin containing its ``k``-th score.
    A final pass selects the scores above that threshold and breaks ties at the threshold by smallest id.

    Candidates with the query's own id are excluded, as are rows with a null id, vector or component.
    Duplicate candidates are ranked individually. Queries are deduplicated, but different vectors sharing
    an id are treated as separate queries. Shorter vectors are zero-padded. Scores are exact, but clamped
    to the 64-bit integer range.
    """
    spark = candidates.sparkSession
    with scratch_scope(spark) as scope:
        pool = materialize(_filter_valid_vectors(candidates), norm=F.max(_l2_norm()))
        query_set = _filter_valid_vectors(queries).distinct().toDF("query_id", "vector")
        query_set = materialize(
            query_set.withColumn("version", xxhash64("vector")), norm=F.max(_l2_norm())
        )
        parallelism = min(
            spark.sparkContext.defaultParallelism, pool.rows // MIN_ROWS_PER_SHARD
        )
        n_shards = max(1, parallelism, math.ceil(pool.rows / block_rows))
        map_tiles = partial(
            _map_tiles,
            pool.df,
            n_shards,
            max(1, math.ceil(query_set.rows / block_rows)),
        )

        # By the Cauchy-Schwarz inequality, all scores lie within 2 ** bits of the initial lower bound.
        score_bound = (pool.metrics["norm"] or 0) * (query_set.metrics["norm"] or 0)
        bits = min(64, int(score_bound * 1.001 + 1).bit_length() + 1)
        initial_columns = {
            "floor": lit(-(1 << (bits - 1))).cast("long"),
            "wanted": lit(k).cast("long"),
        }
        state = materialize(
            query_set.df.withColumns(initial_columns).filter("wanted > 0")
        )
        while bits:
            bin_bits = max(0, bits - BITS_PER_ROUND)
            bin_scores = partial(_build_score_histograms, bits=bits, bin_bits=bin_bits)
            state = advance_state(
                state,
                _narrow_score_bounds(
                    state.df, map_tiles(state.df, bin_scores, "floor long, n long")
                ),
            )
            bits = bin_bits

        top_candidates = map_tiles(
            state.df, _select_top_k_candidates, "vec_id long, score long"
        )
        rank_window = Window.partitionBy("query_id", "version").orderBy(
            desc("score"), "vec_id"
        )
        ranked = top_candidates.withColumn(
            "rank", row_number().over(rank_window)
        ).filter(col("rank") <= k)
        return scope.keep(
            materialize(ranked.select("query_id", "rank", "vec_id", "score"))
        ).df


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return typed.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _l2_norm() -> Column:
    components = col("vector").cast("array<double>")
    return sqrt(aggregate(components, lit(0.0), lambda acc, x: acc + x * x))


def _map_tiles(
    pool: DataFrame,
    n_shards: int,
    n_blocks: int,
    queries: DataFrame,
    work: Callable[[pa.Table, np.ndarray, np.ndarray], tuple[np.ndarray, ...]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to the scores of every (query block, candidate shard) pair.

    ``work`` receives a chunk of queries, the shard's ids in ascending order and the score matrix. It returns
    the query index of each output row, followed by the columns of ``schema``, which must all be ``long``.
    """
    schema = f"query_id long, version long, {schema}"
    column_names = [field.split()[0] for field in schema.split(",")]

    def process_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        parts = [[np.empty(0, np.int64)] * len(column_names)]
        shard = shard.sort_by("vec_id")
        for chunk, scores in _iter_score_chunks(block, shard):
            rows, *columns = work(chunk, shard["vec_id"].to_numpy(), scores)
            parts.append(
                [
                    chunk["query_id"].to_numpy()[rows],
                    chunk["version"].to_numpy()[rows],
                    *columns,
                ]
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*parts, strict=True)],
            column_names,
        )

    def hash_bucket(n_buckets: int, *keys: str) -> Column:
        return pmod(F.hash(*keys), lit(n_buckets))

    def explode_buckets(n_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(n_buckets - 1)))

    block_id = hash_bucket(n_blocks, "query_id", "version")
    blocks = queries.withColumns(
        {"block": block_id, "shard": explode_buckets(n_shards)}
    ).groupBy("block", "shard")
    # Salting with the file row index spreads duplicate rows across shards and is deterministic on retry.
    shard_id = hash_bucket(n_shards, "vec_id", "_metadata.row_index")
    shards = (
        pool.withColumn("shard", shard_id)
        .withColumn("block", explode_buckets(n_blocks))
        .groupBy("block", "shard")
    )
    return blocks.cogroup(shards).applyInArrow(process_tile, schema)


def _iter_score_chunks(
    block: pa.Table, shard: pa.Table
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield chunks of the block's queries, each with its exact scores against the entire shard."""
    if not block.num_rows or not shard.num_rows:
        return
    queries, pool = _to_matrix(block["vector"]), _to_matrix(shard["vector"])
    n_dims = min(queries.shape[1], pool.shape[1])
    queries, pool = queries[:, :n_dims], pool[:, :n_dims].T
    score_bound = n_dims * math.prod(
        np.abs(matrix.astype(float)).max(initial=0) for matrix in (queries, pool)
    )
    # float64 partial sums are exact up to 2 ** 53; beyond that, fall back to Python integers.
    dtype = np.float64 if score_bound < 2**53 else object
    pool = pool.astype(dtype)
    chunk_size = max(1, SCORES_PER_CHUNK // max(shard.num_rows, 1 << BITS_PER_ROUND))
    for start in range(0, block.num_rows, chunk_size):
        scores = queries[start : start + chunk_size].astype(dtype) @ pool
        clamped = scores.clip(INT64.min, INT64.max) if dtype is object else scores
        yield block.slice(start, chunk_size), clamped.astype(np.int64)


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values, lengths = arrays.flatten_lists(vectors)
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _build_score_histograms(
    queries: pa.Table, ids: np.ndarray, scores: np.ndarray, bits: int, bin_bits: int
) -> tuple[np.ndarray, ...]:
    """Count each query's scores in ``[floor, floor + 2 ** bits)``, using bins of width ``2 ** bin_bits``.

    A bin is pruned if higher bins already contain ``wanted`` scores, since it cannot affect the result.
    """
    lower_bounds = queries["floor"].to_numpy()
    n_bins = 1 << (bits - bin_bits)
    # Unsigned wraparound sends scores below the range to the same overflow bin as scores above it.
    bins = np.minimum(
        (scores - lower_bounds[:, None]).view(np.uint64) >> bin_bits, n_bins
    ).view(np.int64)
    bins[queries["query_id"].to_numpy()[:, None] == ids] = n_bins
    bins += np.arange(len(lower_bounds))[:, None] * (n_bins + 1)
    counts = np.bincount(
        bins.ravel(), minlength=len(lower_bounds) * (n_bins + 1)
    ).reshape(len(lower_bounds), -1)[:, :-1]
    n_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    rows, bin_indices = np.nonzero(
        (counts > 0) & (n_above < queries["wanted"].to_numpy()[:, None])
    )
    return (
        rows,
        lower_bounds[rows] + (bin_indices << bin_bits),
        counts[rows, bin_indices],
    )


def _narrow_score_bounds(queries: DataFrame, histograms: DataFrame) -> DataFrame:
    """Advance ``floor`` to the k-th score's bin and set ``wanted`` to the number of scores needed from it."""
    keys = ["query_id", "version"]
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(desc("floor"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    new_bounds = (
        histograms.groupBy(*keys, "floor")
        .agg(F.sum("n").alias("n"))
        .withColumn("above", F.sum("n").over(running_window) - col("n"))
        .join(queries.select(*keys, "wanted"), keys)
        .filter("above < wanted")
        .groupBy(*keys)
        .agg(F.min("floor").alias("floor"), expr("min(wanted - above) AS wanted"))
    )
    return queries.drop("floor", "wanted").join(new_bounds, keys)


def _select_top_k_candidates(
    queries: pa.Table, ids: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Select the candidates above each query's k-th score, plus up to ``wanted`` that tie with it."""
    kth_score, max_ties = (
        queries[name].to_numpy()[:, None] for name in ("floor", "wanted")
    )
    not_self = queries["query_id"].to_numpy()[:, None] != ids
    is_tie = not_self & (scores == kth_score)
    rows, cols = np.nonzero(
        (not_self & (scores > kth_score))
        | (is_tie & (is_tie.cumsum(axis=1) <= max_ties))
    )
    return rows, ids[cols], scores[rows, cols]
