"""Validate the raw link dump and store it as typed Parquet."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, array_size, col, count_distinct, when

from linklore.functions.links import BLANK, MALFORMED, OK
from linklore.functions.text import join_with_spaces
from linklore.operators.links import classify_lines
from linklore.operators.statistics import count_by
from linklore.sources.folders import SaveMode, publishing

LOADED_SCHEMA = (
    "line_id bigint, file_name string, page_id bigint, links array<bigint>, line string, "
    "status string"
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadedDump:
    """A loaded link dump, stored as Parquet under ``path`` and partitioned by line status."""

    spark: SparkSession
    path: str

    def adjacency(self) -> DataFrame:
        """Return the well-formed lines as ``(line_id, page_id, links)``."""
        return (
            self._rows()
            .filter(col("status") == OK)
            .select("line_id", "page_id", "links")
        )

    def quarantine(self) -> DataFrame:
        """Return the raw malformed lines as ``(file_name, line_id, line)``."""
        malformed = self._rows().filter(col("status") == MALFORMED)
        return malformed.select("file_name", "line_id", "line")

    def ledger(self) -> DataFrame:
        """Return the load status of every input line, with its targets as a space-separated string."""
        n_links = array_size("links").cast("long").alias("n_links")
        links = join_with_spaces("links").alias("links")
        return self._rows().select("line_id", "status", "page_id", links, n_links)

    def status_counts(self) -> dict[str, int]:
        """Return the number of stored lines for each status present in the dump."""
        return dict(count_by(self._rows(), "status").collect())

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(LOADED_SCHEMA).parquet(self.path)


def load_link_dump(
    lines: DataFrame, path: str, mode: SaveMode = "overwrite"
) -> LoadedDump:
    """Split link lines into the adjacency table and the quarantine, parsing each line once.

    The load is published only if the stored ok, blank and malformed row counts sum to the input
    count. It fully overwrites any earlier load, so reruns are idempotent.
    """
    spark = lines.sparkSession
    parsed_lines = classify_lines(lines.select("line_id", "file_name", "line"))
    parsed_lines = parsed_lines.withColumn(
        "line", when(col("status") == MALFORMED, col("line"))
    )
    with publishing(spark, path, mode) as staging_path:
        parsed_lines.write.partitionBy("status").parquet(staging_path)
        stored_counts = LoadedDump(spark, staging_path).status_counts()
        expected_count = lines.count()
        if sum(stored_counts.values()) != expected_count:
            raise RuntimeError(
                f"Stored lines {stored_counts} do not add up to the {expected_count} of the input."
            )
    log.info("Loaded %d link lines: %s", expected_count, stored_counts)
    return LoadedDump(spark, path)


def link_dump_audit(lines: DataFrame) -> DataFrame:
    """Compute size and data quality metrics for each file in the dump.

    Source, link and duplicate counts cover well-formed lines only.
    """

    def weighted_sum(line_metric: Column) -> Column:
        return F.sum(line_metric.cast("long") * col("copies"))

    # Group identical lines first, to count duplicates and parse each distinct line once per file.
    distinct_lines = classify_lines(count_by(lines, "file_name", "line", out="copies"))
    status = col("status")
    n_links = array_size("links")
    n_self_links = n_links - array_size(array_remove("links", col("page_id")))
    return (
        distinct_lines.groupBy("file_name")
        .agg(
            F.sum("copies").alias("n_lines"),
            weighted_sum(status == BLANK).alias("n_blank"),
            weighted_sum(status == MALFORMED).alias("n_malformed"),
            count_distinct("page_id").alias("n_sources"),
            weighted_sum(n_links).alias("n_links"),
            weighted_sum(n_self_links).alias("n_self_links"),
            F.max(n_links).cast("long").alias("max_links"),
            F.sum(when(status == OK, col("copies") - 1)).alias("n_repeated_lines"),
        )
        .fillna(0)
    )
