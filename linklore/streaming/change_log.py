"""Exactly-once ingestion of the link edit feed into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from linklore.plans.materialize import materialize
from linklore.sources.crawl import SCHEMAS
from linklore.sources.versioned import VersionedTable
from linklore.streaming.edits import delivery_status
from linklore.streaming.live_table import LiveTable


class ChangeLog(LiveTable):
    """Store each edit with its delivery ``status``: invalid ones in ``quarantine``, the rest in ``table``.

    Edits are deduplicated against the ingested rows rather than streaming state. This avoids state
    growth and the need for a watermark, which could drop late edits that are not duplicates.
    """

    schema = f"{SCHEMAS['link_changes']}, status string"
    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.quarantine = VersionedTable(spark, f"{path}/quarantine", self.schema)

    def current(self) -> DataFrame:
        return self._landed(self.table.latest_version()).drop("received_at")

    def _changes(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("status", delivery_status())

    def _publish(self, batch: DataFrame, version: int) -> None:
        received_micros = unix_micros("received_at")
        edits = materialize(
            batch.distinct(), first=F.min(received_micros), last=F.max(received_micros)
        )
        # Duplicates share the original's received_at, so Parquet statistics can skip data outside this range.
        received_range = (
            timestamp_micros(lit(edits.metrics[bound]).cast("long"))
            for bound in ("first", "last")
        )
        existing_edits = self._landed(version - 1).filter(
            col("received_at").between(*received_range)
        )
        new_edits = edits.df.join(existing_edits, "change_id", "left_anti")
        # Write the main table last, since its version marks the batch as committed.
        if self.quarantine.latest_version() < version:
            self.quarantine.upsert(new_edits.filter("status = 'invalid'"), version)
        self.table.upsert(new_edits.filter("status != 'invalid'"), version)
        edits.release()

    def _landed(self, version: int) -> DataFrame:
        return self.table.read(version).unionByName(self.quarantine.read(version))
