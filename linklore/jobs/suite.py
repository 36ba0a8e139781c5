"""Run all six title and link jobs as a suite, with a report and a checksum for each."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    col,
    lit,
    posexplode_outer,
    regexp_replace,
    reverse,
    split,
)

from linklore.jobs import results
from linklore.jobs.links import rank_league_file, scan_link_files
from linklore.links.popularity import get_top_by_in_degree, find_orphans
from linklore.operators.ranking import DEFAULT_TOP_N
from linklore.operators.reports import compute_checksum
from linklore.plans.materialize import materialize
from linklore.plans.parallelism import run_concurrently
from linklore.sources.dump import TextDump
from linklore.sources.folders import publishing
from linklore.sources.text import (
    BYTE_ORDER_MARK,
    read_lines,
    read_word_rules,
    write_keys,
)
from linklore.titles.counts import top_word_counts, top_word_statistics, title_count

FORMATS = {
    "title_count": results.WORD_COUNTS,
    "top_titles": results.TOP_WORDS,
    "top_title_statistics": results.TOP_WORD_STATISTICS,
    "orphan_pages": results.ORPHANS,
    "top_popular_links": results.TOP_PAGES,
    "popularity_league": results.LEAGUE_RANKS,
}


class JobError(RuntimeError):
    """Raised when a job in the suite fails. The message includes the job name."""


def run_all_jobs(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    n: int = DEFAULT_TOP_N,
    league_path: str | None = None,
) -> None:
    """Run the six jobs on a text dump and write each job's result, report and checksum.

    Outputs go to ``<output>/<job>/result``, ``report`` and ``checksum``. All three are published
    together and overwrite those of an earlier run. ``league_path`` defaults to the dump's league file.
    """
    dump = TextDump(input_path)
    suite = _Suite(spark, dump, output_path, n, league_path or dump.league)
    run_concurrently(
        spark, suite.run_word_jobs, suite.run_degree_jobs, suite.run_league_job
    )


def read_reports(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the reports as ``(job, pos, line, md5)``. An empty report yields one row with ``pos`` 0."""
    subdirs = ["report", "checksum"]
    paths = [f"{output_path}/{job}/{subdir}" for job in FORMATS for subdir in subdirs]
    reversed_segments = reverse(split("_metadata.file_path", "/"))
    content = regexp_replace("value", f"^{BYTE_ORDER_MARK}", "").alias("value")
    files = spark.read.text(paths, wholetext=True).select(
        reversed_segments[2].alias("job"), reversed_segments[1].alias("part"), content
    )
    reports_by_job = files.groupBy("job").pivot("part", subdirs).agg(F.max("value"))
    lines = posexplode_outer(array_remove(split("report", "\n"), "")).alias(
        "index", "line"
    )
    return reports_by_job.select("job", lines, "checksum").select(
        "job",
        coalesce(col("index") + 1, lit(0)).cast("long").alias("pos"),
        "line",
        btrim("checksum", lit("\n")).alias("md5"),
    )


@contextmanager
def _wrap_job_errors(job: str) -> Iterator[str]:
    try:
        yield job
    except Exception as error:
        raise JobError(f"Job {job} failed: {error}") from error


@dataclass(frozen=True)
class _Suite:
    """Runs the jobs in three independent groups, each of which reads its input once."""

    spark: SparkSession
    dump: TextDump
    output_path: str
    n: int
    league_path: str

    def run_word_jobs(self) -> None:
        with _wrap_job_errors("title_count") as job:
            rules = read_word_rules(
                self.spark, self.dump.stopwords, self.dump.delimiters
            )
            counts = materialize(
                title_count(read_lines(self.spark, self.dump.titles), rules)
            ).df
            self.publish(job, counts)
        with _wrap_job_errors("top_titles") as job:
            self.publish(job, top_word_counts(counts, self.n))
        with _wrap_job_errors("top_title_statistics") as job:
            self.publish(job, top_word_statistics(counts, self.n))

    def run_degree_jobs(self) -> None:
        with _wrap_job_errors("orphan_pages") as job:
            scan = scan_link_files(self.spark, self.dump.links)
            self.publish(job, find_orphans(scan.in_degrees), scan.malformed)
        with _wrap_job_errors("top_popular_links") as job:
            self.publish(
                job, get_top_by_in_degree(scan.in_degrees, self.n), scan.malformed
            )

    def run_league_job(self) -> None:
        with _wrap_job_errors("popularity_league") as job:
            self.publish(
                job, rank_league_file(self.spark, self.dump.links, self.league_path)
            )

    def publish(
        self, job: str, result: DataFrame, malformed: DataFrame | None = None
    ) -> None:
        with publishing(
            self.spark, f"{self.output_path}/{job}", "overwrite"
        ) as staging_path:
            result_path = f"{staging_path}/result"
            FORMATS[job].write(result, result_path)
            if malformed is not None:
                results.write_quarantine(malformed, result_path)
            # Build the report from the output files so it reflects what was actually written.
            report = materialize(
                FORMATS[job].report(self.spark, result_path)
            ).df.coalesce(1)
            write_keys(report, "line", f"{staging_path}/report", order_by=["pos"])
            write_keys(compute_checksum(report), "md5", f"{staging_path}/checksum")
