"""Base class for streaming jobs, providing checkpointing and an exactly-once table sink."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linklore.plans.settings import overriding
from linklore.sources.versioned import VersionedTable

# Readers must finish within this many batches, after which their version may be deleted.
RETAINED_VERSIONS = 1_000
# Defaults for settings that are not already configured on the session.
STREAM_DEFAULTS = {
    # Per-word or per-page state outgrows the heap, so use RocksDB with changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions within each partition to shrink hot keys before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # No result depends on the watermark advancing, so state eviction can wait for the next batch with data.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class LiveTable(ABC):
    """A result table under ``path`` that is maintained by a streaming query.

    Batch *n* is committed as table version *n*. Writes are idempotent: a replayed batch is skipped if its
    version already exists, so restarting with the same ``path`` neither loses nor duplicates rows.
    """

    schema: str
    keys: tuple[str, ...] = ()
    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.checkpoint = f"{path}/checkpoint"
        self.table = VersionedTable(
            spark, f"{path}/table", self.schema, self.keys, retained=RETAINED_VERSIONS
        )

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query on ``stream``. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self._changes(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._on_batch)
        )
        spark = stream.sparkSession
        settings = {
            name: spark.conf.get(name, default)
            for name, default in STREAM_DEFAULTS.items()
        }
        with overriding(spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def current(self) -> DataFrame:
        """Return the result as of the latest committed batch."""
        return self.table.read()

    @abstractmethod
    def _changes(self, stream: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``_publish``."""

    def _publish(self, batch: DataFrame, version: int) -> None:
        self.table.upsert(batch, version)

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id > self.table.latest_version():
            self._publish(batch, batch_id)
        else:
            # The rows are already written, but Spark only commits state if the batch is executed.
            batch.write.format("noop").mode("append").save()
