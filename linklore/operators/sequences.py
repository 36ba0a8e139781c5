"""Skew-aware window functions for groups of any size.

A window processes each group in a single task, so it is applied directly only to non-skewed groups.
Hot keys are range-partitioned, and one summary row per range propagates results across ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from linklore.plans.hot_keys import HotKeys
from linklore.plans.materialize import Materialized, materialize, ensure_materialized

_RANGE_ID = "_piece"


def with_window_columns(
    table: DataFrame | Materialized,
    order_by: Sequence[str],
    *,
    by: Sequence[str] = (),
    descending: bool = False,
    running_sums: Mapping[str, Column] | None = None,
    next_values: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running-sum and lead columns within each group.

    ``running_sums`` include the current row; a running sum of 1 gives the row number.
    ``next_values`` are taken from the following row, and are null on a group's last row.
    ``order_by`` must be unique within a group. Neither ``by`` nor the summed values may be null.
    """
    scan = _PrefixScan(
        tuple(by), tuple(order_by), descending, running_sums or {}, next_values or {}
    )
    materialized = ensure_materialized(table)
    if materialized.fits_one_task:
        return scan.within(materialized.df, by)
    if not by:
        return scan.piecewise(materialized.df)
    hot_keys = HotKeys.find(materialized, by)
    if not hot_keys:
        return scan.within(materialized.df, by)
    non_skewed_df = scan.within(materialized.df.filter(~hot_keys.is_hot), by)
    return non_skewed_df.unionByName(
        scan.piecewise(materialized.df.filter(hot_keys.is_hot))
    )


def sorted_blocks(
    pairs_df: DataFrame, key: str, item: str, block_size: int
) -> DataFrame:
    """Split each key's items, in ascending order, into arrays of at most ``block_size``.

    ``pairs_df`` must be unique on ``(key, item)``. Returns ``key``, 0-based ``block_no`` and ``items``.
    """
    numbered_df = with_window_columns(
        pairs_df, [item], by=[key], running_sums={"_number": lit(1)}
    )
    block_no = expr(f"(_number - 1) div {block_size:d}").alias("block_no")
    return numbered_df.groupBy(key, block_no).agg(
        sort_array(collect_list(item)).alias("items")
    )


@dataclass(frozen=True)
class _PrefixScan:
    by: tuple[str, ...]
    order: tuple[str, ...]
    descending: bool
    sums: Mapping[str, Column]
    nexts: Mapping[str, Column]

    @property
    def sort_order(self) -> list[Column]:
        return [desc(name) if self.descending else asc(name) for name in self.order]

    def within(
        self, df: DataFrame, partition_cols: Sequence[str], carried: bool = False
    ) -> DataFrame:
        """Apply a window over ``partition_cols``, merging values from other ranges if ``carried``."""
        window = Window.partitionBy(*partition_cols).orderBy(*self.sort_order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        new_cols = {
            name: F.sum(value).over(running_window) for name, value in self.sums.items()
        }
        new_cols |= {
            name: lead(value).over(window) for name, value in self.nexts.items()
        }
        if carried:
            is_last_in_range = lead(lit(False), default=True).over(window)
            for name in self.sums:
                new_cols[name] = new_cols[name] + coalesce(name, lit(0))
            for name in self.nexts:
                new_cols[name] = when(is_last_in_range, col(name)).otherwise(
                    new_cols[name]
                )
        return df.withColumns(new_cols)

    def piecewise(self, df: DataFrame) -> DataFrame:
        # Range boundaries are sampled, so materialize to give both reads the same partitioning.
        repartitioned_df = df.repartitionByRange(*self.by, *self.sort_order)
        ranges_df = materialize(
            repartitioned_df.withColumn(_RANGE_ID, spark_partition_id())
        ).df
        partition_cols = [*self.by, _RANGE_ID]
        # Safe to broadcast at any scale: at most one row per shuffle partition plus one per hot key.
        carry_df = broadcast(self._carries(ranges_df))
        result_df = self.within(
            ranges_df.join(carry_df, partition_cols), partition_cols, carried=True
        )
        return result_df.select(*df.columns, *self.sums, *self.nexts)

    def _carries(self, ranges_df: DataFrame) -> DataFrame:
        """Return, for each range, the sums of all preceding ranges and the first values of the next."""
        first_by = max_by if self.descending else min_by
        sort_key = struct(*self.order)
        summaries_df = ranges_df.groupBy(*self.by, _RANGE_ID).agg(
            *(F.sum(value).alias(name) for name, value in self.sums.items()),
            *(
                first_by(value, sort_key).alias(name)
                for name, value in self.nexts.items()
            ),
        )
        window = Window.partitionBy(*self.by).orderBy(_RANGE_ID)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return summaries_df.withColumns(
            {name: F.sum(name).over(preceding_window) for name in self.sums}
            | {name: lead(name).over(window) for name in self.nexts}
        )
