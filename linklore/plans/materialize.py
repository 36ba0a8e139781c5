"""Materialization that truncates lineage, survives executor loss and collects metrics on write."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from linklore.plans.scratch import scratch_path
from linklore.plans.settings import (
    broadcast_limit,
    hot_key_rows,
    overriding,
    slice_bytes,
)
from linklore.sources.folders import Folder

FIELD_BYTES = 8
# Intermediate tables are mostly ids and scores, which do not benefit from dictionary encoding.
# Nothing reads their _SUCCESS marker.
WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Each slice rescans the step's input, so cap the slice count to keep the total work linear.
MAX_SLICES = 16


@dataclass(frozen=True)
class Materialized:
    """An intermediate result in scratch space, with the metrics collected during the write."""

    df: DataFrame
    rows: int
    size_bytes: int
    metrics: dict[str, Any]
    path: str

    @property
    def fits_broadcast(self) -> bool:
        """Whether the uncompressed size is within the session's broadcast limit."""
        return self.size_bytes <= broadcast_limit(self.df.sparkSession)

    @property
    def fits_one_task(self) -> bool:
        """Whether the row count is too low for a hot key, even if all rows have the same key."""
        return self.rows <= hot_key_rows(self.df.sparkSession)

    def projected(self, *expressions: str) -> Materialized:
        """Select SQL ``expressions`` without rematerializing, assuming a similar row width."""
        return Materialized(
            self.df.selectExpr(*expressions), self.rows, self.size_bytes, {}, self.path
        )

    def release(self) -> None:
        """Delete the scratch files early. ``df`` must not be read afterwards."""
        Folder(self.df.sparkSession, self.path).remove()


class ScratchScope:
    """The scratch tables to delete when a ``scratch_scope`` block exits."""

    def __init__(self, enclosing: ScratchScope | None) -> None:
        self._enclosing = enclosing
        self.paths: set[str] = set()

    def keep(self, table: Materialized) -> Materialized:
        """Exclude ``table`` from this scope's cleanup and transfer it to the enclosing scope, if any."""
        if table.path in self.paths:
            self.paths.remove(table.path)
            if self._enclosing:
                self._enclosing.paths.add(table.path)
        return table


_current_scope: ContextVar[ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[ScratchScope]:
    """On exit, delete the tables this thread materialized in the block, including in nested calls.

    The shuffle files of each action in the block are cleaned up as soon as that action completes.
    """
    scope = ScratchScope(_current_scope.get())
    token = _current_scope.set(scope)
    try:
        with overriding(spark, SHUFFLE_CLEANUP_SETTINGS):
            yield scope
    finally:
        _current_scope.reset(token)
        for path in scope.paths:
            Folder(spark, path).remove()


def materialize_step(
    spark: SparkSession, build: Callable[[], DataFrame], **metrics: Column
) -> Materialized:
    """Materialize the result of ``build`` and delete any intermediate tables it created."""
    with scratch_scope(spark) as scope:
        return scope.keep(materialize(build(), **metrics))


class Slice(NamedTuple):
    """One of a step's ``total`` hash buckets, identified by a 0-based ``number``."""

    number: int
    total: int

    def holds(self, key: str) -> Column:
        """Return whether a row's ``key`` hashes to this slice, independently of its partition."""
        return pmod(xxhash64(lit("slice"), key), lit(self.total)) == self.number


def materialize_in_slices(
    spark: SparkSession,
    build: Callable[[Slice], DataFrame],
    working_bytes: int,
    most: int = MAX_SLICES,
) -> list[Materialized]:
    """Materialize a step slice by slice, so only a fraction of ``working_bytes`` is on disk at once."""
    num_slices = max(1, min(most, MAX_SLICES, -(-working_bytes // slice_bytes(spark))))
    return [
        materialize_step(spark, partial(build, Slice(i, num_slices)))
        for i in range(num_slices)
    ]


def materialize(df: DataFrame, **metrics: Column) -> Materialized:
    """Write ``df`` to shared scratch space, computing the aggregate ``metrics`` in the same pass.

    The written table is compressed, supports column pruning and gives the optimizer an accurate size.
    The metrics save iterative jobs a second pass for their totals and stop conditions. Upstream
    shuffle files are cleaned up as soon as the write completes.
    """
    spark, schema = df.sparkSession, df.schema
    path = scratch_path(spark, "table")
    if scope := _current_scope.get():
        scope.paths.add(path)
    payload_sizes = [
        _payload_bytes(_quoted_column(field.name), field.dataType) for field in schema
    ]
    observation = Observation()
    observed_df = df.observe(
        observation,
        count("*").alias("_rows"),
        F.sum(_sum_payload_bytes(payload_sizes)).alias("_payload"),
        *(column.alias(name) for name, column in metrics.items()),
    )
    with overriding(spark, SHUFFLE_CLEANUP_SETTINGS):
        observed_df.write.options(**WRITE_OPTIONS).parquet(path)
    metric_values = dict(observation.get)
    row_count = metric_values.pop("_rows")
    size_bytes = row_count * FIELD_BYTES * (len(schema) + 1) + (
        metric_values.pop("_payload") or 0
    )
    materialized_df = spark.read.schema(schema).parquet(path)
    return Materialized(materialized_df, row_count, size_bytes, metric_values, path)


def materialize_by_condition(df: DataFrame, *conditions: Column) -> list[Materialized]:
    """Materialize ``df`` in one pass as one table per condition, plus a final one for unmatched rows.

    Each row goes to the first condition it matches, so consumers scan only the subset they need.
    """
    spark, schema = df.sparkSession, df.schema
    path = scratch_path(spark, "tables")
    folders = [Folder(spark, f"{path}/_part={i}") for i in range(len(conditions) + 1)]
    if scope := _current_scope.get():
        scope.paths.update(folder.path for folder in folders)
    part_index = coalesce(
        *(when(cond, i) for i, cond in enumerate([*conditions, lit(True)]))
    )
    payload_size = _sum_payload_bytes(
        [_payload_bytes(_quoted_column(field.name), field.dataType) for field in schema]
    )
    part_filters = [col("_part") == i for i in range(len(folders))]
    observation = Observation()
    observed_df = df.withColumn("_part", part_index).observe(
        observation,
        *(count_if(cond).alias(f"rows_{i}") for i, cond in enumerate(part_filters)),
        *(
            F.sum(when(cond, payload_size)).alias(f"payload_{i}")
            for i, cond in enumerate(part_filters)
        ),
    )
    # Allowing more writers than output partitions stops Spark from sorting by the partition column.
    writer_settings = {
        "spark.sql.maxConcurrentOutputFileWriters": str(len(folders) + 1)
    }
    with overriding(spark, SHUFFLE_CLEANUP_SETTINGS | writer_settings):
        observed_df.write.options(**WRITE_OPTIONS).partitionBy("_part").parquet(path)
    metric_values, tables = observation.get, []
    for i, folder in enumerate(folders):
        folder.create()
        row_count = metric_values[f"rows_{i}"]
        size_bytes = row_count * FIELD_BYTES * (len(schema) + 1) + (
            metric_values[f"payload_{i}"] or 0
        )
        materialized_df = spark.read.schema(schema).parquet(folder.path)
        tables.append(
            Materialized(materialized_df, row_count, size_bytes, {}, folder.path)
        )
    return tables


def ensure_materialized(table: DataFrame | Materialized) -> Materialized:
    """Materialize ``table``, or return it unchanged if it is already materialized."""
    return table if isinstance(table, Materialized) else materialize(table)


def read_union(tables: Sequence[Materialized]) -> DataFrame:
    """Read the union of materialized tables with the same schema in a single scan."""
    first_df = tables[0].df
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(table.path for table in tables)
    )


def _quoted_column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def _sum_payload_bytes(payload_sizes: list[Column | None]) -> Column:
    return sum((size for size in payload_sizes if size is not None), lit(0))


def _payload_bytes(value: Column, data_type: DataType) -> Column | None:
    """Estimate the variable-length bytes of ``value``, or return ``None`` for fixed-width types."""
    match data_type:
        case StringType() | BinaryType():
            size = octet_length(value)
        case StructType(fields=fields):
            payload_sizes = [
                _payload_bytes(value[field.name], field.dataType) for field in fields
            ]
            size = _sum_payload_bytes(payload_sizes) + FIELD_BYTES * len(fields)
        case ArrayType(elementType=NumericType()):
            size = array_size(value) * FIELD_BYTES
        case ArrayType(elementType=item_type):
            size = aggregate(
                value,
                array_size(value).cast("long") * FIELD_BYTES,
                lambda acc, item: _sum_payload_bytes(
                    [acc, _payload_bytes(item, item_type)]
                ),
            )
        case MapType(keyType=key_type, valueType=value_type):
            keys_size = _payload_bytes(map_keys(value), ArrayType(key_type))
            size = keys_size + _payload_bytes(map_values(value), ArrayType(value_type))
        case _:
            return None
    return coalesce(size, lit(0)).cast("long")
