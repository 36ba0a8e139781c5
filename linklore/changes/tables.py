"""Edge and title tables maintained from change data capture (CDC) feeds."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linklore.changes import feeds
from linklore.operators.links import link_edges
from linklore.operators.statistics import count_by
from linklore.plans.parallelism import run_concurrently
from linklore.sources.crawl import SCHEMAS
from linklore.sources.versioned import VersionedTable


class CdcTable(ABC):
    """A table initialized from a dump and updated with the latest change for each key.

    Every row, including tombstones, records the change that produced it. Replaying a batch or applying
    an older change after a newer one is therefore a no-op, so an interrupted run is safe to retry.
    Invalid changes are quarantined in ``ignored``.
    """

    keys: tuple[str, ...]
    schema: str
    feed_schema: str

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        schema = f"{self.schema}, changed_at timestamp, change_id bigint"
        self.rows = VersionedTable(
            spark, f"{path}/rows", schema, self.keys, feeds.CHANGE_ORDER_COLUMNS
        )
        self.ignored = VersionedTable(
            spark, f"{path}/ignored", self.feed_schema, ["change_id"]
        )

    def load(self, dump: DataFrame) -> None:
        """Store the dump as the first version, unless the table is already initialized."""
        if self.rows.latest_version() < 0:
            self.rows.replace(self._from_dump(dump))

    def apply(self, batch: DataFrame) -> None:
        """Upsert a batch of changes as a new version. The cost depends on the batch, not the table size."""
        is_valid = self._is_usable()
        latest_changes = feeds.get_latest_changes(
            self._from_edits(batch.filter(is_valid)), self.keys
        )
        run_concurrently(
            self.spark,
            lambda: self.rows.upsert(latest_changes),
            lambda: self.ignored.upsert(batch.filter(~is_valid).distinct()),
        )

    def merge(
        self, dump: DataFrame, feed: DataFrame, batches: int = feeds.DEFAULT_BATCHES
    ) -> None:
        """Load the dump, then apply the feed in ``batches`` in order of arrival."""
        self.load(dump)
        for batch_filter in feeds.build_arrival_batch_filters(
            feed, "received_at", batches
        ):
            self.apply(feed.filter(batch_filter))

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the non-deleted rows, each with its latest ``change_id`` (null if never changed)."""

    @abstractmethod
    def _is_usable(self) -> Column:
        """Return a predicate that matches valid feed rows."""

    @abstractmethod
    def _from_dump(self, dump: DataFrame) -> DataFrame:
        """Convert the dump to ``schema``, with one row per key."""

    @abstractmethod
    def _from_edits(self, changes: DataFrame) -> DataFrame:
        """Convert valid changes to ``schema``, keeping ``changed_at`` and ``change_id``."""


class EdgeTable(CdcTable):
    """Link counts per ``(src, dst)`` edge, initialized from an adjacency DataFrame."""

    keys = ("src", "dst")
    schema = "src bigint, dst bigint, link_count bigint"
    feed_schema = SCHEMAS["link_changes"]

    def current(self) -> DataFrame:
        return self.rows.read().filter("link_count > 0").drop("changed_at")

    def _is_usable(self) -> Column:
        return feeds.is_valid_link_change()

    def _from_dump(self, dump: DataFrame) -> DataFrame:
        return count_by(link_edges(dump), "src", "dst", out="link_count")

    def _from_edits(self, changes: DataFrame) -> DataFrame:
        return changes.select(
            "src", "dst", col("link_count").cast("long"), *feeds.CHANGE_ORDER_COLUMNS
        )


class TitleTable(CdcTable):
    """The title of each page. Both creates and renames are applied as upserts."""

    keys = ("page_id",)
    schema = "page_id bigint, title string, deleted boolean"
    feed_schema = SCHEMAS["title_changes"]

    def current(self) -> DataFrame:
        return (
            self.rows.read()
            .filter("NOT deleted")
            .select("page_id", "title", "change_id")
        )

    def _is_usable(self) -> Column:
        return feeds.is_valid_title_change()

    def _from_dump(self, dump: DataFrame) -> DataFrame:
        return dump.select(
            "page_id", col("line").alias("title"), lit(False).alias("deleted")
        )

    def _from_edits(self, changes: DataFrame) -> DataFrame:
        is_deleted = feeds.is_deletion().alias("deleted")
        return changes.select(
            "page_id", "title", is_deleted, *feeds.CHANGE_ORDER_COLUMNS
        )
