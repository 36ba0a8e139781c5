"""Short canonical reports and checksums for comparing results across runs."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, concat, lit, md5

from linklore.functions.arrays import collect_by_pos
from linklore.functions.text import format_tsv_line
from linklore.operators.ranking import add_row_numbers

REPORT_LINES = 100

ReportStyle = Literal["value_desc", "line_asc", "key_asc"]


def ordered_report(
    df: DataFrame,
    key: str,
    value: str | None,
    style: ReportStyle,
    limit: int = REPORT_LINES,
) -> DataFrame:
    """Return the first ``limit`` report lines as ``(pos, line)``. The input may be any size.

    ``value_desc`` orders by value and then by the whole line, both descending. ``line_asc`` orders
    by the line's bytes, and ``key_asc`` by the key in its native data type.
    """
    sort_col = {"value_desc": value, "line_asc": "line", "key_asc": key}.get(style)
    if sort_col is None:
        raise ValueError(
            f"Cannot order a report of {key!r} and {value!r} in style {style!r}."
        )
    ascending = style != "value_desc"
    order_by = ["leading", "line"]
    lines = df.withColumn("line", format_tsv_line(key, value)).select(
        col(sort_col).alias("leading"), "line"
    )
    top_lines = lines.orderBy(order_by, ascending=ascending).limit(limit)
    return add_row_numbers(top_lines, order_by, ascending).select("pos", "line")


def report_checksum(
    df: DataFrame,
    key: str,
    value: str | None,
    style: ReportStyle,
    limit: int = REPORT_LINES,
) -> DataFrame:
    """Return a single row with the ``md5`` checksum of the input's ``ordered_report``."""
    return compute_checksum(ordered_report(df, key, value, style, limit))


def compute_checksum(report: DataFrame) -> DataFrame:
    """Return a single row with the ``md5`` checksum of the report's newline-terminated lines."""
    lines = report.withColumn("line", concat("line", lit("\n")))
    return lines.agg(md5(array_join(collect_by_pos("line"), "")).alias("md5"))
