"""Word frequency distribution statistics, computed from a ``(word, cnt)`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
)

from linklore.operators.sequences import with_window_columns
from linklore.plans.materialize import materialize


def vocabulary_coverage(counts: DataFrame) -> DataFrame:
    """Rank words by descending count, with the cumulative count and coverage at each ``pos``."""
    materialized = materialize(counts, total=F.sum("cnt"))
    ranked = with_window_columns(
        materialized,
        ["cnt", "word"],
        descending=True,
        running_sums={"pos": lit(1), "running_cnt": col("cnt")},
    )
    return ranked.withColumn(
        "coverage", col("running_cnt") / lit(materialized.metrics["total"])
    )


def word_zipf_fit(counts: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ln(count) on ln(rank), with one point per word.

    Natural language has a slope near -1. The result is empty if there are fewer than two distinct counts.
    """
    log_count, log_rank = log("cnt"), log("pos")
    fit = vocabulary_coverage(counts).agg(
        count("*").alias("n_words"),
        regr_slope(log_count, log_rank).alias("slope"),
        regr_intercept(log_count, log_rank).alias("intercept"),
        regr_r2(log_count, log_rank).alias("r_squared"),
        (F.min("cnt") < F.max("cnt")).alias("varies"),
    )
    return fit.filter("varies").drop("varies")
