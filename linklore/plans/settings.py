"""Session settings that control the library's size limits."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

HOT_KEY_ROWS = "spark.linklore.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000
BROADCAST_BYTES = "spark.linklore.broadcastBytes"
# Spark's broadcast threshold applies to compressed files, which expand by roughly this factor.
EXPANSION_FACTOR = 6
SLICE_BYTES = "spark.linklore.sliceBytes"
DEFAULT_SLICE_BYTES = "4g"


def hot_key_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key that a single task processes without skew handling."""
    return int(spark.conf.get(HOT_KEY_ROWS, str(DEFAULT_HOT_KEY_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(spark: SparkSession, row_count: int, rows_per_partition: int) -> int:
    """Return the shuffle partition count, reduced if ``row_count`` would leave partitions nearly empty.

    The minimum is 2, since Spark does not treat a single partition as partitioned by any key.
    """
    return max(2, min(shuffle_partitions(spark), -(-row_count // rows_per_partition)))


def parse_bytes(size: str) -> int:
    """Parse a Spark size string, such as ``10MB`` or ``-1``, into bytes."""
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum uncompressed bytes to broadcast, or -1 if auto broadcast is disabled."""
    threshold = parse_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))
    if threshold < 0:
        return -1
    return parse_bytes(
        spark.conf.get(BROADCAST_BYTES, str(EXPANSION_FACTOR * threshold))
    )


def slice_bytes(spark: SparkSession) -> int:
    """Return the approximate shuffle size above which a shuffle-heavy step is run in slices."""
    return parse_bytes(spark.conf.get(SLICE_BYTES, DEFAULT_SLICE_BYTES))


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` to the session for the duration of a ``with`` block."""
    current = {name: spark.conf.get(name, None) for name in settings}
    # Skip settings that already have the target value, since another thread's block may own them.
    to_restore = {
        name: value for name, value in current.items() if value != settings[name]
    }
    try:
        for name in to_restore:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name, value in to_restore.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
