"""Jobs that process saved ``word<TAB>count`` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from linklore.jobs.results import WORD_COUNTS, write_quarantine
from linklore.operators.ranking import DEFAULT_TOP_N
from linklore.plans.materialize import materialize
from linklore.sources.folders import SaveMode, publishing, write_table
from linklore.sources.text import read_named_lines
from linklore.titles.saved_counts import parse_counts, top_counts_per_file


def run_merge_saved_counts(
    spark: SparkSession, input_path: str, output_path: str, mode: SaveMode = "error"
) -> DataFrame:
    """Merge saved word counts into one set of count files, quarantining invalid lines.

    Returns each ``word`` with its total ``cnt`` and the number of files containing it, ``n_files``.
    """
    with publishing(spark, output_path, mode) as staging_path:
        invalid_line = when(col("cnt").isNull(), col("line")).alias("line")
        counts_per_file = materialize(
            parse_counts(read_named_lines(spark, input_path))
            .groupBy("file_name", "word", invalid_line)
            .agg(F.sum("cnt").alias("cnt"), count("*").alias("n_lines"))
        ).df
        merged_counts = (
            counts_per_file.filter("line IS NULL")
            .groupBy("word")
            .agg(F.sum("cnt").alias("cnt"), count("*").alias("n_files"))
        )
        WORD_COUNTS.write(merged_counts, staging_path)
        write_quarantine(counts_per_file.filter("line IS NOT NULL"), staging_path)
    return merged_counts


def run_top_saved_counts(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    n: int = DEFAULT_TOP_N,
    mode: SaveMode = "error",
) -> DataFrame:
    """Write the top N words of each saved count file as a table, without recomputing the counts."""
    return write_table(
        top_counts_per_file(read_named_lines(spark, input_path), n), output_path, mode
    )
