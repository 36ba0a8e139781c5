"""Validation, deduplication and batching of change feeds."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros

# Changes take effect in event-time order, regardless of arrival time.
CHANGE_ORDER_COLUMNS = ("changed_at", "change_id")
CHANGE_KINDS = ("create", "rename", "delete")
DEFAULT_BATCHES = 3


def is_valid_link_change() -> Column:
    """Check that a link change has all required fields and a non-negative ``link_count``. Never null."""
    return _all_not_null("src", "dst", "link_count", "changed_at") & (
        col("link_count") >= 0
    )


def is_valid_title_change() -> Column:
    """Check that a title change has a page id, a timestamp and a known ``change_kind``. Never null."""
    has_required_fields = _all_not_null("page_id", "changed_at", "change_kind")
    return has_required_fields & col("change_kind").isin(*CHANGE_KINDS)


def is_deletion() -> Column:
    """Check whether a title change deletes its page."""
    return col("change_kind") == "delete"


def get_latest_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change per key. Uses an aggregate so hot keys are reduced before the shuffle."""
    value_columns = [
        name for name in changes.columns if name not in (*keys, *CHANGE_ORDER_COLUMNS)
    ]
    latest = changes.groupBy(*keys).agg(
        F.max(struct(*CHANGE_ORDER_COLUMNS, *value_columns)).alias("latest")
    )
    return latest.select(*keys, "latest.*").select(*changes.columns)


def build_arrival_batch_filters(
    feed: DataFrame, arrival_column: str, batches: int = DEFAULT_BATCHES
) -> list[Column]:
    """Build filters that split ``feed`` into at most ``batches`` similarly sized batches, in arrival order.

    Every row matches exactly one filter. Rows with a null timestamp in ``arrival_column`` go in the last batch.
    """
    probabilities = [i / batches for i in range(1, batches)]
    arrival_micros = feed.select(unix_micros(arrival_column).alias("micros"))
    quantiles = (
        arrival_micros.approxQuantile("micros", probabilities, 0.01)
        if probabilities
        else []
    )
    boundaries = [
        timestamp_micros(lit(int(quantile))) for quantile in sorted(set(quantiles))
    ]
    if not boundaries:
        return [lit(True)]
    arrival_time = col(arrival_column)
    middle_filters = [
        (arrival_time > start) & (arrival_time <= end)
        for start, end in pairwise(boundaries)
    ]
    return [
        arrival_time <= boundaries[0],
        *middle_filters,
        (arrival_time > boundaries[-1]) | arrival_time.isNull(),
    ]


def _all_not_null(*columns: str) -> Column:
    return reduce(and_, (col(name).isNotNull() for name in columns))
