"""Grouped counts and exact integer statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, count, expr, lit, raise_error, when

# Statistic labels, in output order.
STATISTICS = ("Mean", "Sum", "Min", "Max", "Var")
INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def count_by(df: DataFrame, *keys: str, out: str = "cnt") -> DataFrame:
    """Count rows grouped by ``keys``."""
    return df.groupBy(*keys).agg(count("*").alias(out))


def as_bigint(value: Column) -> Column:
    """Cast an integral value to bigint, failing the job on overflow regardless of ANSI mode."""
    overflow_error = raise_error(
        concat(value.cast("string"), lit(" does not fit into 64 bits."))
    )
    return when(value.isNotNull(), coalesce(value.try_cast("long"), overflow_error))


def integer_statistics(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``exact_statistics`` with ``Var`` cast to bigint, failing the job on overflow."""
    return exact_statistics(df, col, by).withColumn("Var", as_bigint(F.col("Var")))


def exact_statistics(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n`` and ``STATISTICS`` over the non-null values of ``col``, omitting groups with none.

    ``Mean`` is truncated, and ``Var`` is the truncated mean squared deviation from that truncated
    mean: 1, 3 and 4 give 2, although the true variance is below 2. Expanding the square allows a
    single pass, and 38-digit decimals keep the intermediate sums and ``Var`` itself exact.
    """
    value = F.col(col)
    decimal_value = value.cast("decimal(19,0)")
    aggregated_df = df.groupBy(*by).agg(
        count(value).alias("n"),
        F.sum(value).alias("Sum"),
        F.min(value).cast("long").alias("Min"),
        F.max(value).cast("long").alias("Max"),
        F.sum(decimal_value * decimal_value).alias("squares"),
    )
    mean = F.col("Mean").cast("decimal(19,0)")
    return (
        aggregated_df.filter("n > 0")
        .withColumn("Mean", expr("Sum div n"))
        .withColumn(
            "spread",
            F.col("squares") - 2 * mean * F.col("Sum") + mean * mean * F.col("n"),
        )
        .withColumn("Var", expr("(spread - spread % n) / n").cast(INTEGER_DECIMAL_TYPE))
        .select(*by, "n", *STATISTICS)
    )


def summarize(df: DataFrame, col: str) -> DataFrame:
    """Return ``Mean`` (truncated), ``Sum``, ``Min`` and ``Max``, or no rows if ``col`` has no values."""
    return integer_statistics(df, col).select("Mean", "Sum", "Min", "Max")


def integer_variance(df: DataFrame, col: str) -> DataFrame:
    """Return the truncated ``Var`` around the truncated mean, or no rows if ``col`` has no values."""
    return integer_statistics(df, col).select("Var")


def stats_to_rows(summary_df: DataFrame) -> DataFrame:
    """Unpivot the statistics columns of a summary into ``(stat, value)`` rows."""
    labels = [label for label in STATISTICS if label in summary_df.columns]
    return summary_df.unpivot([], labels, "stat", "value")
