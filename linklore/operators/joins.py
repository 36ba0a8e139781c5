"""Skew-aware joins that keep partitions balanced when keys are hot."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, coalesce, lit

from linklore.plans.hot_keys import SALT, HotKeys
from linklore.plans.materialize import Materialized, ensure_materialized

MAX_INLINE_VALUES = 1_000
RIGHT_SALT = "_right_salt"

Members = DataFrame | Collection
"""A set of values: a Python collection, or the first column of a DataFrame."""


def lookup(
    rows: DataFrame | Materialized,
    table: DataFrame | Materialized,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    row_count: str | None = None,
    summary_of: Materialized | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, with the lookup ``table``.

    The table is materialized and measured first. If it fits the session's broadcast threshold, it is
    broadcast and ``rows`` is not shuffled. Otherwise both sides are shuffled, with hot keys salted.
    Hot key detection reads only the key columns, and ``rows`` is never materialized.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Three optional hints save work without
    changing the result. ``row_count`` names a column of ``table`` with each key's approximate count in
    ``rows``; the table must then include every hot key. ``summary_of`` is a materialized table that
    ``table`` only filters or aggregates, so its size is an upper bound. ``hot`` supplies precomputed
    hot keys, for reuse across several joins.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left = rows.df if isinstance(rows, Materialized) else rows
    if summary_of is not None and summary_of.fits_broadcast:
        return left.join(broadcast(table), keys, how)
    right = ensure_materialized(table)
    if right.fits_broadcast:
        return left.join(broadcast(right.df), keys, how)
    if hot is None:
        hot = (
            HotKeys.from_counts(right.df, keys, row_count)
            if row_count
            else HotKeys.find(rows, keys)
        )
    # Force a sort-merge join; otherwise Spark would estimate the table's size from its compressed files.
    replicated = hot.replicate(right.df).hint("merge")
    return hot.scatter(left).join(replicated, hot.join_keys, how).drop(SALT)


def salted_inner_join(
    left: DataFrame,
    right: DataFrame | Materialized,
    on: str | Sequence[str],
    *,
    summary_of: Materialized | None = None,
) -> DataFrame:
    """Inner join two tables that may both have hot keys.

    Each side's hot keys are salted, and every pair of left and right salt buckets is joined in its
    own task. If ``right`` is small or has no hot keys, this delegates to ``lookup``, whose
    ``summary_of`` hint also applies here.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if summary_of is not None and summary_of.fits_broadcast:
        return lookup(left, right, keys, summary_of=summary_of)
    materialized = ensure_materialized(right)
    if materialized.fits_broadcast or not (
        hot_right := HotKeys.find(materialized, keys)
    ):
        return lookup(left, materialized, keys)
    hot_left = HotKeys.find(left, keys)
    left_df = hot_left.scatter(
        hot_right.replicate(left).withColumnRenamed(SALT, RIGHT_SALT)
    )
    right_df = hot_left.replicate(
        hot_right.scatter(materialized.df).withColumnRenamed(SALT, RIGHT_SALT)
    )
    return left_df.join(right_df.hint("merge"), [*hot_left.join_keys, RIGHT_SALT]).drop(
        SALT, RIGHT_SALT
    )


def collect_if_small(members: Members) -> DataFrame | list:
    """Collect the distinct non-null ``members`` into a sorted list, or return a large DataFrame unchanged."""
    if isinstance(members, DataFrame):
        head = members.take(MAX_INLINE_VALUES + 1)
        if len(head) > MAX_INLINE_VALUES:
            return members
        members = [row[0] for row in head]
    return sorted({value for value in members if value is not None})


def keep_members(df: DataFrame, col: str, members: Members) -> DataFrame:
    """Return the rows whose ``col`` is in ``members``. Duplicate members do not duplicate rows."""
    members = collect_if_small(members)
    if isinstance(members, list):
        return df.filter(F.col(col).isin(members))
    # Spark broadcasts the members if they are small at runtime, and otherwise handles semi join skew itself.
    return df.join(members.select(members[0].alias(col)), col, "left_semi").select(
        *df.columns
    )


def drop_members(df: DataFrame, col: str, members: Members) -> DataFrame:
    """Return the rows whose ``col`` is null or not in ``members``."""
    return (
        flag_members(df, col, members, "_member").filter("NOT _member").drop("_member")
    )


def flag_members(df: DataFrame, col: str, members: Members, out: str) -> DataFrame:
    """Add a boolean column ``out`` indicating whether ``col`` is in ``members``.

    Small member sets become a hash set in the generated code; large ones use a join.
    """
    members = collect_if_small(members)
    if isinstance(members, list):
        return df.withColumn(out, coalesce(F.col(col).isin(members), lit(False)))
    flags = members.select(members[0].alias(col)).distinct().withColumn(out, lit(True))
    # Hot keys cannot be detected up front on a stream, so leave that join to Spark's planner.
    joined = (
        df.join(flags, col, "left")
        if df.isStreaming
        else lookup(df, flags, col, "left")
    )
    return joined.select(*df.columns, F.col(out).isNotNull().alias(out))


def find_unreferenced_keys(
    keys: DataFrame, key: str, refs: DataFrame, ref: str
) -> DataFrame:
    """Return the distinct non-null values of ``keys[key]`` that never occur in ``refs[ref]``.

    Both sides may be large. A single aggregation replaces the anti join, so map-side partial
    aggregation reduces each hot key to one row per task before the shuffle.
    """
    candidates = keys.select(key, lit(False).alias("_used"))
    referenced = refs.select(F.col(ref).alias(key), lit(True).alias("_used"))
    return (
        candidates.unionByName(referenced)
        .filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(bool_or("_used").alias("_used"))
        .filter("NOT _used")
        .select(key)
    )
