"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Filter out isolated documents, which cannot match any other document (``shingles``).
2. Deduplicate the remaining sets, sort their tokens by ascending corpus frequency, and drop tokens that
   occur in only one set. Sets with the same remaining tokens and the same original size are *twins*:
   they have the same similarity to every other set, so they are joined as a single node.
3. Apply prefix filtering: similar sets share a token in their prefixes. Each token maps to a *cell*, keyed
   by the minimum id of the sets that contain it, and each set is routed to the few cells of its prefix.
4. Group the near-duplicates in large cells into cliques, whose links need no comparisons (``cliques``).
   A cell's *probe-only* sets, such as pages from one template, are not compared with each other either.
   Partition all other candidate pairs into tiles.
5. Join each tile using set-relation skipping (``set_relations``). This returns link counts and a
   spanning forest, never the pairs themselves.
6. Merge the forests into connected components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from linklore.graph.contraction import connected_components
from linklore.llm import arrays
from linklore.llm.cliques import build_clique_forests, find_cliques
from linklore.llm.rows import (
    doc_id,
    with_shuffle_join_hint,
    unwrap_rows,
    text_or_empty,
    wrap_rows,
)
from linklore.llm.set_relations import SetRecord, find_similar_sets
from linklore.llm.shingles import isolated_documents, build_shingle_sets
from linklore.operators.joins import lookup
from linklore.plans.materialize import materialize, materialize_step
from linklore.plans.settings import shuffle_partitions

SETS_PER_BLOCK = 512
TOKENS_PER_SET = 1_024
TILE_KEYS = ["cell", "low", "high"]
# Sentinel clique id used to route a cell's probe-only sets as one clique. No real clique has this id.
PROBE_ONLY_BLOCK = -1


def jaccard_components(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for every row of ``docs``.

    Each document is represented by the set of 64-bit hashes of its ``shingle_words``-word shingles. Words
    are split on ASCII whitespace and A-Z is lowercased; a shorter text yields a single shingle. Two
    documents are linked if their Jaccard similarity is at least ``threshold``. ``component_id`` is the
    minimum id in the connected component, and ``n_links`` is the document's number of direct links.
    A tile contains two blocks of about ``block_sets`` sets, or fewer if the sets are large.

    Null texts and texts without words have empty sets and no links. Every row counts as a document, even
    if its id is null or duplicated. ``component_id`` is null only if all ids in the component are null.
    """

    def build_components() -> DataFrame:
        isolated, joined = _similarity_self_join(
            docs, shingle_words, threshold, block_sets
        )
        singletons = isolated.select("doc_id", "size", "doc_id", lit(0))
        components = joined.select("doc_id", "size", "first.doc_id", "n_links").union(
            singletons
        )
        return components.toDF("doc_id", "n_shingles", "component_id", "n_links")

    return materialize_step(docs.sparkSession, build_components).df


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the full row with the minimum id from each component found by ``jaccard_components``.

    Null ids sort last. Different texts with the same id are distinguished and ordered by their hash.
    Rows with the same id and text are deduplicated, even if the text is empty.
    """
    key = struct(doc_id().alias("doc_id"), xxhash64(text_or_empty()).alias("version"))

    def find_duplicate_keys() -> DataFrame:
        joined = _similarity_self_join(docs, shingle_words, threshold, SETS_PER_BLOCK)[
            1
        ]
        duplicates = joined.filter(
            "NOT (doc_id <=> first.doc_id AND version = first.version)"
        )
        return duplicates.select(struct("doc_id", "version").alias("key")).distinct()

    duplicate_keys = with_shuffle_join_hint(
        materialize_step(docs.sparkSession, find_duplicate_keys)
    )
    return unwrap_rows(
        wrap_rows(docs, key=key)
        .dropDuplicates(["key"])
        .join(duplicate_keys, "key", "left_anti")
    )


def _similarity_self_join(
    docs: DataFrame, n_words: int, threshold: float, block_sets: int
) -> tuple[DataFrame, DataFrame]:
    """Return the isolated documents, and the rest with ``n_links`` and their component's ``first`` row."""
    if n_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold above 0 and at most 1."
        )
    spark = docs.sparkSession
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(doc_id().alias("doc_id"), text_or_empty().alias("text"))
    isolated = with_shuffle_join_hint(
        materialize_step(spark, partial(isolated_documents, texts, n_words, ratio))
    )
    candidates = texts.join(isolated, "doc_id", "left_anti").withColumn(
        "version", xxhash64("text")
    )
    schema = "doc_id long, version long, digest binary, size long, tokens array<long>"
    shingled = materialize(
        candidates.mapInArrow(partial(_build_shingle_batches, n_words=n_words), schema)
    ).df

    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "version")
    distinct_sets = (
        shingled.filter("size > 0")
        .groupBy("digest", "size")
        .agg(
            count("*").alias("n_docs"),
            F.min(sort_key).alias("first"),
            any_value("tokens", ignoreNulls=True).alias("tokens"),
        )
    )
    # Materialize the generated ids before they are read, so a retry cannot change them.
    sets = materialize(
        distinct_sets.withColumn("set_id", monotonically_increasing_id())
    ).df
    labelled = materialize_step(spark, partial(_label_sets, sets, ratio, block_sets))
    representatives = labelled.df.groupBy("label").agg(
        F.min("first").alias("first"), count("*").alias("n_sets")
    )
    resolved = lookup(
        labelled.df.drop("first"),
        representatives,
        "label",
        row_count="n_sets",
        summary_of=labelled,
    )
    joined = lookup(
        shingled.drop("tokens"),
        resolved.drop("label", "n_sets"),
        "digest",
        "left",
        row_count="n_docs",
    )
    return isolated, joined.withColumn("first", coalesce("first", sort_key)).fillna(
        0, ["n_links"]
    )


def _build_shingle_batches(
    batches: Iterable[pa.RecordBatch], n_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's shingle set and digest. ``tokens`` is null for repeats of a set within a slice."""
    for batch in arrays.iter_batch_slices(batches):
        hashes, sizes = build_shingle_sets(batch["text"], n_words)
        digests = pa.array(
            map(xxhash.xxh3_128_digest, np.split(hashes, np.cumsum(sizes)[:-1])),
            pa.binary(),
        )
        is_first = np.zeros(len(sizes), bool)
        is_first[
            np.unique(
                digests.dictionary_encode().indices.to_numpy(), return_index=True
            )[1]
        ] = True
        offsets = arrays.lengths_to_offsets(sizes * is_first).astype(np.int32)
        token_values = hashes[is_first.repeat(sizes)].view(np.int64)
        tokens = pa.ListArray.from_arrays(
            offsets, token_values, mask=pa.array(~is_first)
        )
        columns = [batch["doc_id"], batch["version"], digests, sizes, tokens]
        yield pa.record_batch(
            columns, ["doc_id", "version", "digest", "size", "tokens"]
        )


def _label_sets(sets: DataFrame, threshold: Fraction, block_sets: int) -> DataFrame:
    """Compute the component ``label`` and per-document ``n_links`` for each distinct set."""
    spark = sets.sparkSession
    prefix_sets = materialize_step(
        spark, partial(_build_prefix_sets, sets, threshold)
    ).df
    twins = materialize(
        prefix_sets.groupBy("twin_key", "size", "twins_link").agg(
            F.min("set_id").alias("node"),
            F.sum("n_docs").alias("weight"),
            count("*").alias("n_sets"),
            *(any_value(name).alias(name) for name in ("tokens", "cells")),
        )
    )
    forests = materialize_step(
        spark, partial(_join_distinct_sets, twins.df, threshold, block_sets)
    ).df
    labels = connected_components(
        forests.filter("node != root").selectExpr("node AS src", "root AS dst")
    ).df
    linked_nodes = (
        forests.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(labels, "node")
    )
    twin_stats = twins.df.select("twin_key", "node", "weight", "n_sets").join(
        linked_nodes, "node", "left"
    )
    set_keys = prefix_sets.select("set_id", "twin_key", "twins_link")
    set_stats = lookup(set_keys, twin_stats, "twin_key", row_count="n_sets")
    return sets.join(set_stats, "set_id", "left").selectExpr(
        "digest",
        "n_docs",
        "first",
        "coalesce(label, if(twins_link, node, set_id)) AS label",
        "coalesce(n_links, 0) + if(twins_link, weight, n_docs) - 1 AS n_links",
    )


def _build_prefix_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the shared ``tokens`` and prefix ``cells`` of each set with enough shared tokens to match."""
    postings = sets.select("set_id", explode("tokens").alias("token"))
    frequencies = postings.groupBy("token").agg(
        count("*").alias("n"), F.min("set_id").alias("cell")
    )
    shared_postings = lookup(
        postings, frequencies.filter("n > 1"), "token", row_count="n"
    )
    sorted_entries = sort_array(collect_list(struct("n", "cell", "token"))).alias(
        "entries"
    )
    entries_by_set = (
        shared_postings.repartition("set_id").groupBy("set_id").agg(sorted_entries)
    )
    size = col("size")
    n_shared = F.size("entries")
    tokens = col("entries.token")
    numerator = threshold.numerator
    denominator = threshold.denominator
    prefix_length = (
        n_shared
        - expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")
        + 1
    )
    return (
        entries_by_set.join(sets.select("set_id", "size", "n_docs"), "set_id")
        .filter(prefix_length > 0)
        .select(
            "set_id",
            "size",
            "n_docs",
            struct(size, xxhash64(tokens), xxhash64(size, tokens)).alias("twin_key"),
            (
                n_shared.cast("long") * denominator >= (2 * size - n_shared) * numerator
            ).alias("twins_link"),
            tokens.alias("tokens"),
            F.slice("entries.cell", 1, prefix_length.cast("int")).alias("cells"),
        )
    )


def _join_distinct_sets(
    twins: DataFrame, threshold: Fraction, block_sets: int
) -> DataFrame:
    """Return one ``(node, root, n_links)`` row per node and tile or clique in which it has links."""
    spark = twins.sparkSession
    block_load = block_sets * TOKENS_PER_SET
    postings = _explode_prefix_cells(twins, threshold)
    probe_clique = when(col("late"), PROBE_ONLY_BLOCK).cast("long")
    large_cells = materialize(
        _aggregate_load(postings, "cell").filter(col("load") > block_load)
    )
    if not large_cells.rows:
        return _tile_forests(
            twins,
            _assign_blocks(postings.withColumn("clique", probe_clique), block_load),
            threshold,
        )
    largest_cells = (
        lookup(postings, large_cells, "cell", row_count="n")
        .groupBy("node")
        .agg(F.max(struct("n", col("cell").alias("group"))).alias("largest"))
        .select("node", "largest.*")
    )
    cliques = materialize_step(
        spark, partial(find_cliques, twins.join(largest_cells, "node"), threshold)
    )
    with_cliques = postings.join(
        with_shuffle_join_hint(cliques).drop("weight"), "node", "left"
    )
    routes = _assign_blocks(
        with_cliques.withColumn("clique", coalesce("clique", probe_clique)), block_load
    )
    return _tile_forests(twins, routes, threshold).union(build_clique_forests(cliques))


def _explode_prefix_cells(twins: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one ``(node, length, cell, late)`` posting per distinct cell in each node's prefix.

    The smaller of two similar sets needs at least the overlap required for a match of its own size, so
    their first common token falls within its shorter index prefix. A set is probe-only (``late``) in cells
    that appear only in the rest of its prefix, and two sets that are both probe-only in a cell need not
    be compared there.
    """
    numerator = threshold.numerator
    denominator = threshold.numerator + threshold.denominator
    min_overlap = expr(
        f"(2 * size * {numerator} + {denominator - 1}) div {denominator}"
    )
    index_prefix_length = greatest(F.size("tokens") - min_overlap + 1, lit(0)).cast(
        "int"
    )
    return (
        twins.withColumn(
            "n_early", F.size(array_distinct(F.slice("cells", 1, index_prefix_length)))
        )
        .withColumn("length", F.size("tokens"))
        .selectExpr(
            "node",
            "length",
            "n_early",
            "posexplode(array_distinct(cells)) AS (place, cell)",
        )
        .selectExpr("node", "length", "cell", "place >= n_early AS late")
    )


def _aggregate_load(postings: DataFrame, *keys: str) -> DataFrame:
    """Compute each group's posting count ``n`` and token ``load``, which is at least ``n * TOKENS_PER_SET``."""
    load = greatest(count("*") * TOKENS_PER_SET, F.sum("length"))
    return postings.groupBy(*keys).agg(count("*").alias("n"), load.alias("load"))


def _assign_blocks(postings: DataFrame, block_load: int) -> DataFrame:
    """Assign each node a ``block`` in each of its cells, to be compared with the first ``n_met`` blocks.

    A cell's largest clique occupies its last blocks, which are compared only with the regular blocks before them.
    """
    clique_load = coalesce("largest.load", lit(0))
    cells = (
        _aggregate_load(postings, "cell", "clique")
        .groupBy("cell")
        .agg(
            F.sum("n").alias("n"),
            F.sum("load").alias("load"),
            F.max(when(col("clique").isNotNull(), struct("load", "clique"))).alias(
                "largest"
            ),
        )
        .select(
            "cell",
            "n",
            col("largest.clique").alias("settled"),
            ceil(clique_load / block_load).alias("n_settled"),
            ceil((col("load") - clique_load) / block_load).alias("n_open"),
        )
    )
    in_largest_clique = col("clique") == col("settled")
    n_regular = col("n_open")
    node_hash = xxhash64("node")
    block = when(in_largest_clique, n_regular + pmod(node_hash, "n_settled")).otherwise(
        pmod(node_hash, n_regular)
    )
    n_compared_blocks = when(in_largest_clique, n_regular).otherwise(
        n_regular + col("n_settled")
    )
    return (
        lookup(postings, cells.filter("n > 1"), "cell", row_count="n")
        .filter(n_regular > 0)
        .withColumns({"block": block, "n_met": n_compared_blocks})
        .groupBy("node")
        .agg(collect_list(struct("cell", "clique", "block", "n_met")).alias("routes"))
    )


def _tile_forests(
    twins: DataFrame, routes: DataFrame, threshold: Fraction
) -> DataFrame:
    return (
        twins.join(routes, "node")
        .select("node", "weight", "size", "tokens", "cells", inline("routes"))
        .withColumn("other", explode(sequence(lit(0), col("n_met") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("other", "n_met")
        .repartition(shuffle_partitions(twins.sparkSession), *TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "size", "node")
        .mapInArrow(
            partial(_join_tiles, threshold=threshold),
            "node long, root long, n_links long",
        )
    )


def _join_tiles(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    forests = []
    for (cell, low, high), rows in groupby(
        _iter_tile_rows(batches), key=lambda row: row[0]
    ):
        _, nodes, weights, records = zip(*rows, strict=True)
        links = find_similar_sets(records, cell, threshold, across_blocks=low != high)
        forests.append(_build_tile_forest(np.array(nodes), np.array(weights), links))
        if len(forests) == SETS_PER_BLOCK:
            yield pa.record_batch(list(np.hstack(forests)), ["node", "root", "n_links"])
            forests = []
    if forests:
        yield pa.record_batch(list(np.hstack(forests)), ["node", "root", "n_links"])


def _iter_tile_rows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, int, int, SetRecord]]:
    for batch in batches:
        for row, tokens, cells in zip(
            batch.drop_columns(["tokens", "cells"]).to_pylist(),
            batch["tokens"],
            batch["cells"],
            strict=True,
        ):
            array_fields = tokens.values.to_numpy(), cells.values.to_numpy()
            record = SetRecord(row["size"], *array_fields, row["block"], row["clique"])
            yield tuple(row[name] for name in TILE_KEYS), row["node"], row[
                "weight"
            ], record


def _build_tile_forest(
    nodes: np.ndarray, weights: np.ndarray, links: Iterable[tuple[int, np.ndarray]]
) -> np.ndarray:
    """Return each linked node, the minimum node of its component in the tile, and its neighbours' total weight."""
    roots = nodes.copy()
    n_links = np.zeros_like(weights)
    for index, neighbours in links:
        n_links[index] += weights[neighbours].sum()
        n_links[neighbours] += weights[index]
        linked_roots = np.append(roots[neighbours], roots[index])
        if (linked_roots != linked_roots[0]).any():
            roots[np.isin(roots, linked_roots)] = linked_roots.min()
    return np.stack([nodes, roots, n_links])[:, n_links > 0]
