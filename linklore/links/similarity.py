"""Find pages with similar sets of link targets using MinHash LSH.

Pages are compared only if they collide in an LSH band (Broder, 1997; Indyk and Motwani, 1998). Each band
covers several targets, so sharing a few popular ones is not enough to form a candidate pair. Candidates
are verified exactly. Only small sets are collected into a single row, and identical target sets are
deduplicated before comparison. An exact prefilter first drops most pages that cannot have a match.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from linklore.operators.joins import lookup, salted_inner_join
from linklore.operators.links import distinct_links
from linklore.operators.statistics import count_by
from linklore.plans.materialize import (
    FIELD_BYTES,
    Materialized,
    Slice,
    materialize,
    read_union,
    materialize_in_slices,
    materialize_step,
)
from linklore.plans.settings import shuffle_partitions

MIN_BAND_WIDTH = 4
# Approximate upper bound on the similarity of unrelated pages.
BACKGROUND_SIMILARITY = 0.2
# Larger sets have about as many prefix pairs as LSH bands, so they bypass the prefilter.
MAX_SCREENED_SIZE = 50


def find_similar_pages(
    adjacency: DataFrame,
    min_similarity: Fraction = Fraction(4, 5),
    min_targets: int = 5,
    miss_chance: float = 1e-4,
) -> DataFrame:
    """Return pairs ``page_a < page_b`` whose target sets have Jaccard ``similarity >= min_similarity``.

    Self-links, duplicate links and pages with fewer than ``min_targets`` targets are ignored.
    ``miss_chance`` is the false negative rate at the threshold; it is far lower for more similar pairs.
    """
    links = materialize(distinct_links(adjacency))
    pages = materialize(_summarize_target_sets(links.df, min_targets))
    sets = materialize_step(
        adjacency.sparkSession, partial(_prefilter_sets, links, pages, min_similarity)
    )
    links.release()

    collisions = find_band_collisions(
        sets.df, *choose_lsh_bands(pages.rows, min_similarity, miss_chance)
    )
    candidates = _select_candidate_pairs(collisions, min_similarity)
    similar = _compute_overlaps(materialize(candidates), sets.df).filter(
        _meets_min_ratio(col("n_shared"), min_similarity, col("n_either"))
    )
    identical = pages.df.filter("src != set_id").selectExpr(
        "set_id AS a", "set_id AS b", "size AS n_shared", "size AS n_either"
    )
    return _expand_to_page_pairs(similar.unionByName(identical.distinct()), pages.df)


def _meets_min_ratio(part: Column, share: Fraction, total: Column) -> Column:
    """Check ``part >= share * total``, cross-multiplying to avoid rounding errors."""
    return part * share.denominator >= total * share.numerator


def _summarize_target_sets(links: DataFrame, min_targets: int) -> DataFrame:
    """Return ``(src, size, bits, set_id)``; ``set_id`` is the minimum page ID with the same 128-bit digest.

    Each target flips one of the 64 ``bits``, so the Hamming distance between two sets' ``bits`` is a lower
    bound on the size of their symmetric difference.
    """
    digest_cols = ["size", "high", "low"]
    pages = materialize(
        links.groupBy("src")
        .agg(
            count("*").alias("size"),
            bit_xor(xxhash64(lit(1), "dst")).alias("high"),
            bit_xor(xxhash64(lit(2), "dst")).alias("low"),
            expr("bit_xor(shiftleft(1L, pmod(hash(dst), 64)))").alias("bits"),
        )
        .filter(col("size") >= min_targets)
    )
    duplicate_sets = (
        pages.df.groupBy(*digest_cols)
        .agg(F.min("src").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = lookup(
        pages, duplicate_sets, digest_cols, "left", row_count="copies", summary_of=pages
    )
    return joined.select(
        "src", "size", "bits", coalesce("original", "src").alias("set_id")
    )


def _prefilter_sets(
    links: Materialized, pages: Materialized, threshold: Fraction
) -> DataFrame:
    """Return ``(src, dst, size, bits)`` for each distinct target set not ruled out by prefix filtering.

    A set shares at least a ``threshold`` fraction of its targets with any match. Under any fixed ordering,
    their first two shared targets therefore fall in both prefixes, so that pair occurs in at least two sets.
    """
    size = col("size")
    sets = (
        lookup(links, pages, "src", row_count="size")
        .filter("src = set_id")
        .drop("set_id")
    )
    hashed_targets = transform(
        collect_list("dst"), lambda dst: struct(F.hash(dst), dst.alias("dst"))
    )
    targets = sort_array(hashed_targets)["dst"].alias("targets")
    # Keep one row per target for large sets to avoid collecting them into a single array.
    split_key = when(size > MAX_SCREENED_SIZE, col("dst")).alias("apart")
    grouped = materialize(
        sets.groupBy("src", "size", "bits", split_key).agg(targets).drop("apart")
    )

    max_unshared = floor(
        size * (1 - threshold).numerator / (1 - threshold).denominator
    ).cast("int")
    pairs = (
        grouped.df.filter(size <= MAX_SCREENED_SIZE)
        .select(
            "src",
            F.slice("targets", 1, greatest(max_unshared + 2, lit(0))).alias("leading"),
        )
        .select("*", posexplode("leading").alias("place", "first"))
        .select(
            "src", "first", explode(F.slice("leading", 1, col("place"))).alias("second")
        )
        .select("src", xxhash64("first", "second").alias("pair"))
    )
    shared_pairs = count_by(pairs, "pair").filter("cnt > 1")
    matched = (
        lookup(pairs, shared_pairs, "pair", "left_semi", row_count="cnt")
        .select("src")
        .distinct()
    )
    can_match_on_one = _meets_min_ratio(lit(1), threshold, size)
    exempt = can_match_on_one | _meets_min_ratio(
        size, threshold, lit(MAX_SCREENED_SIZE + 1).cast("long")
    )
    filtered = grouped.df.filter(exempt).unionByName(
        grouped.df.filter(~exempt).join(matched, "src", "left_semi")
    )
    return filtered.select("src", explode("targets").alias("dst"), "size", "bits")


def choose_lsh_bands(
    n_sets: int, threshold: Fraction, miss_chance: float
) -> tuple[int, int]:
    """Return the number of MinHash values per band and the number of bands.

    Band width grows with ``log(n_sets)`` to keep the number of random collisions close to ``n_sets``.
    The band count limits the false negative rate at the threshold to ``miss_chance``.
    """
    width = max(
        MIN_BAND_WIDTH, math.ceil(math.log(max(n_sets, 1), 1 / BACKGROUND_SIMILARITY))
    )
    if threshold == 1:
        return width, 1
    return width, math.ceil(
        math.log(miss_chance) / math.log1p(-(float(threshold) ** width))
    )


def find_band_collisions(sets: DataFrame, width: int, n_bands: int) -> DataFrame:
    """Return set pairs ``(a, b)`` with their sizes and bits, once per band in which they collide."""
    spark = sets.sparkSession
    band_bytes = (
        sets.select(approx_count_distinct("src")).first()[0] * width * FIELD_BYTES
    )
    build_slice = partial(_find_shared_buckets, sets, width, n_bands)
    parts = materialize_in_slices(
        spark, build_slice, n_bands * band_bytes, most=n_bands
    )
    members = parts[0] if len(parts) == 1 else materialize(read_union(parts))
    left, right = (
        members.df.selectExpr(
            "bucket", f"src AS {side}", f"size AS size_{side}", f"bits AS bits_{side}"
        )
        for side in "ab"
    )
    return salted_inner_join(left, right, "bucket", summary_of=members).filter("a != b")


def _find_shared_buckets(
    sets: DataFrame, width: int, n_bands: int, part: Slice
) -> DataFrame:
    """Return the sets that share an LSH ``bucket`` in any band assigned to ``part``."""
    min_hashes = [F.min(xxhash64("dst", "band", lit(seed))) for seed in range(width)]
    band_ids = sequence(lit(part.number + 1), lit(n_bands), lit(part.total))
    # An explicit partition count stops AQE from coalescing based on the data size before the explode.
    bands = materialize(
        sets.repartition(shuffle_partitions(sets.sparkSession), "src")
        .withColumn("band", explode(band_ids))
        .groupBy("src", "size", "bits", "band")
        .agg(xxhash64(*min_hashes).alias("bucket"))
        .drop("band")
    )
    shared_buckets = materialize(count_by(bands.df, "bucket").filter("cnt > 1"))
    return lookup(bands, shared_buckets, "bucket", row_count="cnt")


def _select_candidate_pairs(collisions: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidates ``(a, b, sizes)``; ``a`` is the smaller set and ``sizes`` the sum of both sizes."""
    total_size = col("size_a") + col("size_b")
    max_overlap = least("size_a", (total_size - expr("bit_count(bits_a ^ bits_b)")) / 2)
    return (
        collisions.filter("size_a < size_b OR (size_a = size_b AND a < b)")
        .filter(_meets_min_ratio(max_overlap, threshold / (1 + threshold), total_size))
        .select("a", "b", total_size.alias("sizes"))
        .distinct()
    )


def _compute_overlaps(candidates: Materialized, sets: DataFrame) -> DataFrame:
    """Return each candidate pair's intersection and union sizes as ``(a, b, n_shared, n_either)``."""
    targets_of_a = salted_inner_join(
        sets.select(col("src").alias("a"), "dst"), candidates, "a"
    )
    distinct_b = candidates.df.select("b").distinct()
    targets_of_b = lookup(
        sets.select(col("src").alias("b"), "dst"),
        distinct_b,
        "b",
        summary_of=candidates,
    )
    overlaps = count_by(
        lookup(targets_of_a, targets_of_b, ["b", "dst"]),
        "a",
        "b",
        "sizes",
        out="n_shared",
    )
    return overlaps.selectExpr("a", "b", "n_shared", "sizes - n_shared AS n_either")


def _expand_to_page_pairs(matches: DataFrame, pages: DataFrame) -> DataFrame:
    """Expand set matches into page pairs, salting the joins to handle skew from heavily duplicated sets."""
    members = pages.select("set_id", "src")
    with_left = salted_inner_join(members.toDF("a", "left"), matches, "a")
    pairs = salted_inner_join(members.toDF("b", "right"), with_left, "b")
    return pairs.filter((col("a") != col("b")) | (col("left") < col("right"))).select(
        least("left", "right").alias("page_a"),
        greatest("left", "right").alias("page_b"),
        "n_shared",
        (col("n_shared") / col("n_either")).alias("similarity"),
    )
