"""Text formats for job results, and quarantine output for rejected input lines."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, left, length, substring_index

from linklore.operators.reports import ReportStyle, ordered_report
from linklore.operators.statistics import STATISTICS, INTEGER_DECIMAL_TYPE
from linklore.sources.folders import SaveMode
from linklore.sources.text import read_lines, write_key_values

QUARANTINE_DIR = "_quarantine"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ResultFormat:
    """A ``key<TAB>value`` text format, with each file sorted by the SQL expressions in ``order``."""

    key: str
    key_type: str
    value: str | None
    order: tuple[str, ...]
    report_style: ReportStyle = "value_desc"
    single_file: bool = False
    value_type: str = "long"

    def write(self, result: DataFrame, path: str, mode: SaveMode = "error") -> None:
        """Write ``result`` to ``path`` in this format."""
        output_df = result.repartition(1) if self.single_file else result
        sort_cols = [expr(expression) for expression in self.order]
        write_key_values(output_df, self.key, self.value, path, mode, sort_cols)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a result as typed rows. Lines are split on the last tab, as keys may contain tabs."""
        lines = read_lines(spark, path)
        if self.value is None:
            return lines.select(col("line").cast(self.key_type).alias(self.key))
        value = substring_index("line", "\t", -1)
        key = left("line", length("line") - length(value) - 1)
        return lines.select(
            key.cast(self.key_type).alias(self.key),
            value.cast(self.value_type).alias(self.value),
        )

    def report(self, spark: SparkSession, path: str) -> DataFrame:
        """Build the ordered report for the result stored at ``path``."""
        return ordered_report(
            self.read(spark, path), self.key, self.value, self.report_style
        )


WORD_COUNTS = ResultFormat("word", "string", "cnt", ("word",))
TOP_WORDS = ResultFormat("word", "string", "cnt", ("cnt", "word"), single_file=True)
TOP_WORD_STATISTICS = ResultFormat(
    "stat",
    "string",
    "value",
    (f"find_in_set(stat, '{','.join(STATISTICS)}')",),
    report_style="line_asc",
    single_file=True,
    value_type=INTEGER_DECIMAL_TYPE,
)
ORPHANS = ResultFormat("page_id", "long", None, ("page_id",), report_style="key_asc")
IN_DEGREES = ResultFormat("page_id", "long", "in_degree", ("page_id",))
TOP_PAGES = ResultFormat(
    "page_id", "long", "in_degree", ("in_degree", "page_id"), single_file=True
)
LEAGUE_RANKS = ResultFormat(
    "page_id", "string", "league_rank", ("league_rank", "page_id"), single_file=True
)


def write_quarantine(rejected: DataFrame, output_path: str) -> int:
    """Write rejected lines as JSON to the output's quarantine folder; log and return their count.

    ``rejected`` has one row per ``(file_name, line)``, with its occurrence count in ``n_lines``.
    Readers of the output skip the folder, since its name starts with an underscore.
    """
    observation = Observation()
    lines = rejected.select("file_name", "line", "n_lines")
    observed_lines = lines.observe(observation, F.sum("n_lines").alias("total"))
    observed_lines.write.json(f"{output_path}/{QUARANTINE_DIR}")
    total = observation.get["total"] or 0
    log.info("Set %d malformed lines aside in %s", total, QUARANTINE_DIR)
    return total
