"""Helpers that increase parallelism when a single scan or action would leave cores idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from linklore.plans.settings import parse_bytes, shuffle_partitions

MIN_BYTES_PER_TASK = 256 * 1024


def spread(df: DataFrame, size_bytes: int) -> DataFrame:
    """Repartition a small input across the available cores before expensive parsing.

    Spark's minimum file split size is ``openCostInBytes``. If ``size_bytes`` is enough to occupy half
    the cores at that split size, ``df`` is returned unchanged, so large inputs are never shuffled here.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if size_bytes >= num_cores / 2 * parse_bytes(
        spark.conf.get("spark.sql.files.openCostInBytes")
    ):
        return df
    num_partitions = min(num_cores, size_bytes // MIN_BYTES_PER_TASK)
    return df.repartition(num_partitions) if num_partitions > 1 else df


def repartition_for_aggregation(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before aggregating by high-cardinality ``keys``.

    By default, Spark runs a partial aggregation in each scan task, then coalesces partitions by their
    compressed size. Both leave a single task holding millions of groups, for almost no benefit.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Returns their results in order. All actions finish before the first failure is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
