"""Diff the result lines of two runs of the six-job suite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    least,
    lit,
    md5,
    row_number,
    struct,
    substring_index,
    when,
)

from linklore.functions.arrays import collect_by_pos
from linklore.jobs.suite import FORMATS
from linklore.operators.reports import REPORT_LINES
from linklore.plans.materialize import materialize
from linklore.plans.scratch import scratch_path
from linklore.sources.folders import Folder, SaveMode, write_table
from linklore.sources.text import read_lines, write_named_lines

RUNS = ("old", "new")


def run_compare_runs(
    spark: SparkSession,
    old_path: str,
    new_path: str,
    output_path: str,
    mode: SaveMode = "error",
) -> DataFrame:
    """Compare two runs of the suite and write the differing result lines as a table."""
    return write_table(compare_runs(spark, old_path, new_path), output_path, mode)


def compare_runs(spark: SparkSession, old_path: str, new_path: str) -> DataFrame:
    """Return each ``(job, line)`` whose occurrence counts, ``n_old`` and ``n_new``, differ between runs.

    A checksum covers only a job's report, so equal checksums do not prove equal results. ``in_report``
    flags lines that appear in either report, and ``old_md5`` and ``new_md5`` are the checksums. Blank
    lines are ignored, and a job missing from a run is treated as having an empty result.
    """
    results = _read_result_lines(spark, "old", old_path).union(
        _read_result_lines(spark, "new", new_path)
    )
    count_exprs = (count_if(col("run") == run).alias(run) for run in RUNS)
    counts = materialize(results.groupBy("job", "line").agg(*count_exprs)).df
    # Both broadcast tables are derived from the reports, which have a bounded number of lines.
    reports = materialize(
        _build_report_lines(
            counts.unpivot(["job", "line"], list(RUNS), "run", "n").filter("n > 0")
        )
    ).df
    report_lines = reports.select(
        "job", "line", lit(True).alias("in_report")
    ).distinct()
    report_texts = reports.groupBy("job", "run").agg(
        array_join(collect_by_pos("text"), "").alias("text")
    )
    texts_by_job = (
        report_texts.groupBy("job")
        .pivot("run", list(RUNS))
        .agg(F.max("text"))
        .toDF("job", "old_text", "new_text")
    )
    return (
        counts.filter("old != new")
        .join(broadcast(report_lines), ["job", "line"], "left")
        .join(broadcast(texts_by_job), "job")
        .fillna({"in_report": False, "old_text": "", "new_text": ""})
        .select(
            "job", "line", "old", "new", "in_report", md5("old_text"), md5("new_text")
        )
        .toDF("job", "line", "n_old", "n_new", "in_report", "old_md5", "new_md5")
    )


def export_runs(lines: DataFrame) -> list[str]:
    """Export ``(run_name, job, line)`` rows to old and new run folders and return their paths."""
    spark = lines.sparkSession
    root = Folder(spark, scratch_path(spark, "runs"))
    valid_lines = lines.filter(col("run_name").isin(*RUNS) & col("job").isin(*FORMATS))
    write_named_lines(
        valid_lines.selectExpr("concat(run_name, '-', job) AS file_name", "line"),
        root.path,
    )
    for run in RUNS:
        root.child(run).create()
    for partition_dir in root.names("file_name=*"):
        job_folder = root.child(
            partition_dir.removeprefix("file_name=").replace("-", "/")
        )
        job_folder.create()
        root.child(partition_dir).move_to(job_folder.child("result"))
    return [root.child(run).path for run in RUNS]


def _read_result_lines(spark: SparkSession, run_name: str, path: str) -> DataFrame:
    run_folder = Folder(spark, path)
    if not run_folder.exists():
        raise FileNotFoundError(f"{run_folder.path} does not exist.")
    lines = spark.range(0).selectExpr("'' AS job", "'' AS line")
    for job in FORMATS:
        if (result_folder := run_folder.child(f"{job}/result")).exists():
            lines = lines.union(
                read_lines(spark, result_folder.path).select(lit(job), "line")
            )
    return lines.filter("line != ''").withColumn("run", lit(run_name))


def _build_report_lines(counts: DataFrame) -> DataFrame:
    """Return the distinct report lines per run and job; ``text`` holds a line's copies in the report."""
    last_field = substring_index("line", "\t", -1)
    numeric_value = when(
        last_field.rlike(r"\A[0-9]{1,18}\z"), last_field.try_cast("long")
    ).otherwise(0)
    style = coalesce(
        *(when(col("job") == job, fmt.report_style) for job, fmt in FORMATS.items())
    )
    sort_key = struct(when(style == "line_asc", 0).otherwise(numeric_value), "line")
    is_descending = style == "value_desc"
    report_window = Window.partitionBy("run", "job")
    ordered_window = report_window.orderBy(
        when(is_descending, sort_key).desc(), when(~is_descending, sort_key)
    )
    remaining_lines = (
        REPORT_LINES - F.sum("n").over(report_window.orderBy("pos")) + col("n")
    )
    return (
        counts.withColumn("pos", row_number().over(ordered_window))
        .filter(col("pos") <= REPORT_LINES)
        .withColumn("copies", least("n", remaining_lines))
        .filter("copies > 0")
        .withColumn("text", expr("repeat(concat(line, '\\n'), int(copies))"))
    )
