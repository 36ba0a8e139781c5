"""Hot key detection and selective salting to mitigate data skew."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    size,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, IntegralType, StringType, StructType

from linklore.plans.materialize import Materialized
from linklore.plans.settings import hot_key_rows, shuffle_partitions

SALT = "_salt"
# The hot key threshold is half the mean rows per task; a salt bucket holds at most a quarter of that.
HOT_KEYS_PER_PARTITION = 2
SALT_BUCKETS_PER_SHARE = 4
# The count error of Spark's frequent-items sketch is at most 2.7 / counters of the total.
COUNTERS_PER_ITEM = 11
MAX_COUNTERS = 1_000_000
SKETCHES_PER_MERGE = 256


def frequent_items(df: DataFrame, item: Column, one_in: int) -> DataFrame:
    """Return ``(item, count)`` for every value that makes up at least ``1 / one_in`` of the rows.

    The count error is under a quarter of that threshold, and no value below half of it is returned.
    Each task builds a fixed-size sketch; only the sketches are shuffled, then merged in two stages.
    """
    return _frequent_items_with_total(df, item, one_in).drop("total")


def _frequent_items_with_total(df: DataFrame, item: Column, one_in: int) -> DataFrame:
    num_counters = lit(COUNTERS_PER_ITEM * one_in)
    return (
        df.select(item.alias("item"), spark_partition_id().alias("task"))
        .groupBy(floor(col("task") / SKETCHES_PER_MERGE))
        .agg(
            call_function("approx_top_k_accumulate", "item", num_counters).alias(
                "sketch"
            ),
            count("*").alias("total"),
        )
        # Without a grouping key, Spark's sketch merge fails on an empty partition.
        .groupBy(lit("all"))
        .agg(
            call_function("approx_top_k_combine", "sketch", num_counters).alias(
                "sketch"
            ),
            F.sum("total").alias("total"),
        )
        .selectExpr("total", f"inline(approx_top_k_estimate(sketch, {2 * one_in:d}))")
        .filter(col("count") * one_in >= 0.75 * col("total"))
    )


@dataclass(frozen=True)
class HotKeys:
    """The most frequent key values, identified by hash and grouped by salt bucket count.

    The threshold depends on the shuffle partition count, and each key's bucket count on its row count.
    This allows at most two hot keys and a few salt buckets per partition. Marking a key as hot only
    affects where rows are processed, never the result, so hash collisions are harmless.
    """

    keys: tuple[str, ...]
    key_hash: Column
    hashes_by_slices: Mapping[int, list[int]]

    @classmethod
    def find(cls, table: DataFrame | Materialized, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys in at most one pass over the key columns, without shuffling any rows."""
        is_materialized = isinstance(table, Materialized)
        df = table.df if is_materialized else table
        key_hash = _key_hash(df, keys)
        if is_materialized and table.fits_one_task:
            return cls(tuple(keys), key_hash, {})
        counts = _frequent_items_with_total(
            df, key_hash, _max_hot_keys(df.sparkSession)
        )
        heavy_hitters = _collect_heavy_hitters(counts)
        return cls(
            tuple(keys),
            key_hash,
            _group_by_salt_buckets(
                df.sparkSession,
                heavy_hitters,
                heavy_hitters[0].total if heavy_hitters else 0,
            ),
        )

    @classmethod
    def from_counts(
        cls,
        counts: DataFrame,
        keys: Sequence[str],
        count_col: str,
        total: int | None = None,
    ) -> HotKeys:
        """Select hot keys from the precomputed per-key counts in ``count_col``.

        Pass the ``total`` number of rows to be distributed to avoid a second pass over the table.
        """
        key_hash = _key_hash(counts, keys)
        heavy_hitters = _collect_heavy_hitters(
            counts.select(key_hash, count_col).toDF("item", "count")
        )
        if total is None:
            total = counts.agg(F.sum(count_col)).first()[0] if heavy_hitters else 0
        return cls(
            tuple(keys),
            key_hash,
            _group_by_salt_buckets(counts.sparkSession, heavy_hitters, total),
        )

    def __bool__(self) -> bool:
        return bool(self.hashes_by_slices)

    @property
    def is_hot(self) -> Column:
        """Whether a row has a hot key."""
        return self.key_hash.isin(
            [h for hashes in self.hashes_by_slices.values() for h in hashes]
        )

    @property
    def slices(self) -> Column:
        """The number of salt buckets for a row's key."""
        cases = [
            when(self.key_hash.isin(hashes), n)
            for n, hashes in self.hashes_by_slices.items()
        ]
        return coalesce(*cases, lit(1))

    @property
    def join_keys(self) -> list[str]:
        """The join keys, including the salt column if there are hot keys."""
        return [*self.keys, SALT] if self else list(self.keys)

    def scatter(self, df: DataFrame) -> DataFrame:
        """Add a salt column that distributes each hot key's rows across its salt buckets.

        The salt must be deterministic across task retries, so it ignores floats and array elements,
        which can depend on shuffle order. Including the partition id separates duplicate rows.
        """
        if not self:
            return df
        deterministic_cols = [
            field.name for field in df.schema if _is_exact(field.dataType)
        ]
        array_sizes = [
            size(field.name)
            for field in df.schema
            if isinstance(field.dataType, ArrayType)
        ]
        salt = pmod(
            F.hash(spark_partition_id(), *deterministic_cols, *array_sizes), self.slices
        )
        return df.withColumn(SALT, when(self.is_hot, salt).otherwise(0))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each hot key's rows to all its salt buckets, for joining with the salted side."""
        if not self:
            return df
        max_salt = when(self.is_hot, self.slices - 1).otherwise(0)
        return df.withColumn(SALT, explode(sequence(lit(0), max_salt)))


def _is_exact(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_exact(field.dataType) for field in data_type)
    return isinstance(data_type, IntegralType | StringType)


def _max_hot_keys(spark: SparkSession) -> int:
    return min(
        HOT_KEYS_PER_PARTITION * shuffle_partitions(spark),
        MAX_COUNTERS // COUNTERS_PER_ITEM,
    )


def _collect_heavy_hitters(counts: DataFrame) -> list[Row]:
    spark = counts.sparkSession
    candidates_df = counts.filter(col("count") > hot_key_rows(spark))
    return candidates_df.orderBy(desc("count")).take(_max_hot_keys(spark))


def _group_by_salt_buckets(
    spark: SparkSession, heavy_hitters: list[Row], total: int
) -> dict[int, list[int]]:
    """Group the keys above the hot key threshold by salt bucket count, rounded up to a power of 2."""
    threshold = total / _max_hot_keys(spark)
    groups = defaultdict(list)
    for row in heavy_hitters:
        if row["count"] > threshold:
            groups[
                1 << int(SALT_BUCKETS_PER_SHARE * row["count"] / threshold).bit_length()
            ].append(row.item)
    return dict(groups)


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys after casting them to their types in ``df``, so both sides of a join agree."""
    return xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in keys))
