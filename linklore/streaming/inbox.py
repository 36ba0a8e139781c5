"""Streaming file sources for an inbox directory, and replay of stored tables as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, count, when
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from linklore.changes.feeds import DEFAULT_BATCHES, build_arrival_batch_filters
from linklore.plans.scratch import scratch_path
from linklore.plans.settings import overriding, partitions_for
from linklore.sources.folders import Folder
from linklore.streaming.live_table import LiveTable

ROWS_PER_STATE_PARTITION = 15_000


def read_inbox(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files arriving under ``path``, including its subdirectories."""
    return _inbox_reader(spark, files_per_batch).schema(schema).parquet(path)


def read_text_inbox(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream each ``line`` of the text files under ``path``, with the modification time as ``crawled_at``."""
    raw_lines = _inbox_reader(spark, files_per_batch).text(path)
    return raw_lines.selectExpr(
        "value AS line", "_metadata.file_modification_time AS crawled_at"
    )


def replay(
    df: DataFrame, arrival_col: str, job: LiveTable, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Replay ``df`` through a new ``job`` in ``arrival_col`` timestamp order and return the result.

    Each batch is a directory of files moved into the inbox with a single rename, so its files are
    read in parallel while batches stay in order.
    """
    spark = df.sparkSession
    staging = Folder(spark, scratch_path(spark, "replay"))
    inbox = Folder(spark, scratch_path(spark, "inbox"))
    batch_filters = build_arrival_batch_filters(df, arrival_col, num_batches)
    batch_id = coalesce(
        *(
            when(batch_filter, f"{n:06d}")
            for n, batch_filter in enumerate(batch_filters)
        )
    )
    write_metrics = Observation()
    observed_df = df.observe(write_metrics, count("*").alias("rows"))
    observed_df.withColumn("batch", batch_id).write.partitionBy("batch").parquet(
        staging.path
    )
    inbox.create()

    num_partitions = partitions_for(
        spark, write_metrics.get["rows"], ROWS_PER_STATE_PARTITION
    )
    with overriding(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        query = job.start(read_inbox(spark, inbox.path, df.schema))
    try:
        for name in staging.names("batch=*"):
            staging.child(name).move_to(inbox.child(name))
            query.processAllAvailable()
    finally:
        query.stop()
    return job.current()


def _inbox_reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
