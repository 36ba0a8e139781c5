"""Streaming jobs that detect trending pages, edit bursts and quick reverts in the link edit feed.

These jobs process deduplicated edits received within a day of their event time, and expect input in
``received_at`` order. This keeps state bounded without any of those edits falling behind the watermark.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    session_window,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from linklore.changes.feeds import is_valid_link_change
from linklore.functions.times import micros, micros_between, period_index
from linklore.operators.ranking import DEFAULT_TOP_N, top_n_per_group
from linklore.plans.materialize import materialize, scratch_scope
from linklore.plans.settings import overriding
from linklore.sources.folders import Folder
from linklore.sources.versioned import VersionedTable
from linklore.streaming.live_table import LiveTable

MAX_DELAY = timedelta(hours=24)
# Spark drops events that fall exactly on the watermark, so add a margin.
WATERMARK_DELAY = MAX_DELAY + timedelta(hours=1)
TREND_WINDOW = timedelta(hours=24)
TREND_PANE = timedelta(hours=6)
BURST_GAP = timedelta(minutes=30)
REVERT_SPAN = timedelta(hours=1)
# An edit can still be matched until it is a full REVERT_SPAN behind the watermark.
OPEN_SPANS = WATERMARK_DELAY // REVERT_SPAN + 1


def delivery_status() -> Column:
    """Classify a link edit as ``invalid``, ``early``, ``late`` or ``on_time``, checked in that order."""
    delay = micros_between("changed_at", "received_at")
    return (
        when(~is_valid_link_change(), "invalid")
        .when(delay < 0, "early")
        .when(delay > micros(MAX_DELAY), "late")
        .otherwise("on_time")
    )


def filter_on_time_edits(stream: DataFrame) -> DataFrame:
    """Return the on-time edits, deduplicated and watermarked on ``changed_at``."""

    # Spark shuffles all duplicates to the task holding the edit's state, so deduplicate locally first.
    # A nested function is serialized with the task, so executors do not need this package installed.
    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["change_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    on_time_edits = stream.filter(delivery_status() == "on_time").drop("received_at")
    return (
        on_time_edits.mapInArrow(deduplicate_within_batches, on_time_edits.schema)
        .withWatermark("changed_at", _format_duration(WATERMARK_DELAY))
        .dropDuplicates(["change_id", "changed_at"])
    )


class TrendingPages(LiveTable):
    """Count links set and removed per target page in 24-hour windows that slide every 6 hours (UTC).

    The stream counts each edit once, in its 6-hour pane. Each window is the sum of its four panes.
    """

    schema = "pane_start timestamp, page_id bigint, n_set bigint, n_removed bigint"
    keys = ("pane_start", "page_id")

    def current(self, n: int = DEFAULT_TOP_N) -> DataFrame:
        """Return the top ``n`` pages by links set in each window, including windows that are still open."""
        pane_start_micros = unix_micros("pane_start")
        window_starts = sequence(
            pane_start_micros - micros(TREND_WINDOW - TREND_PANE),
            pane_start_micros,
            lit(micros(TREND_PANE)),
        )
        window_counts = (
            self.table.read()
            .withColumn("start", explode(window_starts))
            .groupBy(timestamp_micros("start").alias("window_start"), "page_id")
            .agg(F.sum("n_set").alias("n_set"), F.sum("n_removed").alias("n_removed"))
        )
        return top_n_per_group(
            window_counts.filter("n_set > 0"), "window_start", "n_set", "page_id", n
        )

    def _changes(self, stream: DataFrame) -> DataFrame:
        return (
            filter_on_time_edits(stream)
            .groupBy(
                window("changed_at", _format_duration(TREND_PANE)),
                col("dst").alias("page_id"),
            )
            .agg(
                count_if(~_is_removal()).alias("n_set"),
                count_if(_is_removal()).alias("n_removed"),
            )
            .select(
                col("window.start").alias("pane_start"), "page_id", "n_set", "n_removed"
            )
        )


class EditBursts(LiveTable):
    """Sessionize each source page's edits into bursts, using a 30-minute inactivity gap."""

    schema = "src bigint, first_at timestamp, last_at timestamp, n_changes bigint, n_removed bigint"
    output_mode = "append"

    def current(self) -> DataFrame:
        """Return the closed bursts from the table and the open bursts from the state store."""
        closed_bursts = self.table.read()
        if not Folder(self.spark, f"{self.checkpoint}/commits").names("[0-9]*"):
            return closed_bursts
        state = (
            self.spark.read.format("statestore").load(self.checkpoint).select("value.*")
        )
        # If the query stops between the table write and the checkpoint commit, bursts appear in both sources.
        return closed_bursts.unionByName(self._as_bursts(state)).distinct()

    def _changes(self, stream: DataFrame) -> DataFrame:
        sessions = filter_on_time_edits(stream).groupBy(
            session_window("changed_at", _format_duration(BURST_GAP)), "src"
        )
        return self._as_bursts(
            sessions.agg(count("*"), F.sum(_is_removal().cast("long")))
        )

    @staticmethod
    def _as_bursts(sessions: DataFrame) -> DataFrame:
        return sessions.toDF("session", "src", "n_changes", "n_removed").select(
            "src",
            col("session.start").alias("first_at"),
            timestamp_micros(unix_micros("session.end") - micros(BURST_GAP)).alias(
                "last_at"
            ),
            "n_changes",
            "n_removed",
        )


class LinkReverts(LiveTable):
    """Match each edit that sets a link with every removal of that link within the next hour.

    A stream-stream join would insert and later evict every edit in the state store. Instead, each
    micro-batch is batch-joined with itself and with ``recent``, which holds edits that can still match.
    """

    schema = (
        "set_id bigint, removal_id bigint, src bigint, dst bigint, "
        "set_at timestamp, removed_at timestamp"
    )
    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        edit_schema = "change_id bigint, src bigint, dst bigint, link_count int, changed_at timestamp"
        # Retain two versions, since a batch replayed after a restart reads the previous one.
        self.recent = VersionedTable(spark, f"{path}/recent", edit_schema, retained=2)

    def _changes(self, stream: DataFrame) -> DataFrame:
        return filter_on_time_edits(stream)

    def _publish(self, batch: DataFrame, version: int) -> None:
        with scratch_scope(self.spark), overriding(
            self.spark, _adaptive_hash_join_settings(self.spark)
        ):
            previous_edits = self.recent.read(version - 1)
            previous_max_hour = previous_edits.agg(F.max(_hour())).first()[0]
            new_edits = materialize(
                batch.to(previous_edits.schema), last_hour=F.max(_hour())
            )
            all_edits = previous_edits.union(new_edits.df)
            batch_max_hour = new_edits.metrics["last_hour"]
            # Write the reverts last, since their version marks the batch as committed.
            if self.recent.latest_version() < version:
                if batch_max_hour is None or batch_max_hour == previous_max_hour:
                    self.recent.upsert(new_edits.df, version)
                else:
                    self.recent.replace(
                        all_edits.filter(_hour() >= batch_max_hour - OPEN_SPANS),
                        version,
                    )
            reverts_of_previous = _match_reverts(
                previous_edits, new_edits.df.filter(_hour() - 1 <= previous_max_hour)
            )
            self.table.upsert(
                reverts_of_previous.union(_match_reverts(new_edits.df, all_edits)),
                version,
            )


def _match_reverts(
    set_candidates: DataFrame, removal_candidates: DataFrame
) -> DataFrame:
    """Join the set events in ``set_candidates`` to the edits in ``removal_candidates`` that revert them."""
    # Including the hour in the join key reduces skew from heavily edited links and compares each
    # removal only with set events from the same or the previous hour.
    set_events = set_candidates.filter(~_is_removal()).select(
        "src",
        "dst",
        _hour().alias("hour"),
        col("change_id").alias("set_id"),
        col("changed_at").alias("set_at"),
    )
    removal_events = removal_candidates.filter(_is_removal()).select(
        "src",
        "dst",
        explode(array(_hour() - 1, _hour())).alias("hour"),
        col("change_id").alias("removal_id"),
        col("changed_at").alias("removed_at"),
    )
    return (
        set_events.join(removal_events, ["src", "dst", "hour"])
        .filter(micros_between("set_at", "removed_at").between(0, micros(REVERT_SPAN)))
        .filter("removed_at > set_at OR removal_id > set_id")
        .select("set_id", "removal_id", "src", "dst", "set_at", "removed_at")
    )


def _adaptive_hash_join_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that let AQE use a shuffled hash join if no partition exceeds the advisory size."""
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": advisory_size}


def _hour() -> Column:
    return period_index("changed_at", REVERT_SPAN)


def _is_removal() -> Column:
    return col("link_count") == 0


def _format_duration(duration: timedelta) -> str:
    return f"{duration.total_seconds():.0f} seconds"
