"""Parse and analyze word counts saved as ``word<TAB>count`` lines, from this corpus or others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from linklore.operators.ranking import DEFAULT_TOP_N, top_n_per_group
from linklore.plans.materialize import materialize
from linklore.sources.text import split_key_values


def parse_counts(lines: DataFrame) -> DataFrame:
    """Parse each line into a verbatim ``word`` and a ``cnt``, which is null unless it is 1 to 12 digits."""
    value = col("value")
    cnt = when(value.rlike(r"\A[0-9]{1,12}\z"), value.try_cast("long"))
    parsed = split_key_values(lines).withColumn("cnt", cnt)
    return parsed.withColumnRenamed("key", "word").drop("value")


def valid_counts(lines: DataFrame) -> DataFrame:
    """Parse the lines and keep those with a valid count."""
    return parse_counts(lines).filter("cnt IS NOT NULL").drop("line")


def top_counts_per_file(lines: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top ``n`` distinct ``(cnt, word)`` pairs per file, numbered in ascending order.

    Counts are not summed: a word listed with two different counts in a file yields two pairs.
    """
    pairs = valid_counts(lines).select("file_name", "word", "cnt").distinct()
    return top_n_per_group(pairs, "file_name", "cnt", "word", n, best_first=False)


def word_count_drift(counts: DataFrame, saved_lines: DataFrame) -> DataFrame:
    """Compare each word's ``cnt`` with its ``saved_cnt``, filling missing counts with 0.

    ``share_ratio`` is the word's current relative frequency divided by its saved one, so a value above 1
    means it is overrepresented in ``counts``. It is null where either count is 0.
    """
    saved = valid_counts(saved_lines).select("word", col("cnt").alias("saved_cnt"))
    combined = counts.unionByName(saved, allowMissingColumns=True).fillna(0)
    word_totals = materialize(
        combined.groupBy("word").agg(
            F.sum("cnt").alias("cnt"), F.sum("saved_cnt").alias("saved_cnt")
        ),
        total=F.sum(col("cnt").cast("double")),
        saved_total=F.sum(col("saved_cnt").cast("double")),
    )
    share = col("cnt") / lit(word_totals.metrics["total"])
    saved_share = col("saved_cnt") / lit(word_totals.metrics["saved_total"])
    has_both_counts = (col("cnt") > 0) & (col("saved_cnt") > 0)
    return word_totals.df.withColumn(
        "share_ratio", when(has_both_counts, share / saved_share)
    )
