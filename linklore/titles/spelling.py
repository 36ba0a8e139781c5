"""Detect likely misspellings in title words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    length,
    lit,
    sequence,
    struct,
    when,
)

from linklore.operators.joins import lookup
from linklore.plans.materialize import materialize

# A pattern is a string plus the position (gap) of a wildcard matching one code point; 0 means no wildcard.
DELETE_CHAR_EXPR = "concat(left(word, i - 1), substr(word, i + 1))"
TRANSPOSE_CHARS_EXPR = (
    "concat(left(word, i - 1), reverse(substr(word, i, 2)), substr(word, i + 2))"
)
EDIT_OPERATIONS = {
    "replace": ("i", DELETE_CHAR_EXPR),
    "insert": ("i", "word"),
    "delete": ("0", DELETE_CHAR_EXPR),
    "swap": ("0", TRANSPOSE_CHARS_EXPR),
}


def title_misspellings(
    counts: DataFrame, min_length: int = 5, min_ratio: int = 10
) -> DataFrame:
    """Return ``(word, cnt, suggestion, suggestion_cnt)`` for words one edit from a much more frequent word.

    An edit inserts, deletes or replaces a code point, or transposes two adjacent ones. The suggestion is the
    most frequent word with at least ``min_ratio`` times the count; ties go to the word that sorts last.
    To avoid pairwise comparisons, each word's edit patterns are joined to the most frequent word per pattern.
    """
    words = materialize(
        counts, longest=F.max(when(col("cnt") >= min_ratio, length("word")))
    )
    pattern_index = (
        words.df.filter(col("cnt") >= min_ratio)
        .withColumn("i", explode(sequence(lit(0), length("word"))))
        .groupBy(col("i").alias("gap"), expr(f"{DELETE_CHAR_EXPR} AS pattern"))
        .agg(F.max(struct("cnt", "word")).alias("best"))
    )
    patterns = ", ".join(
        f"struct({gap} AS gap, {pattern} AS pattern)"
        for gap, pattern in EDIT_OPERATIONS.values()
    )
    probes = (
        words.df.filter(
            length("word").between(min_length, (words.metrics["longest"] or 0) + 1)
        )
        .withColumn("i", explode(sequence(lit(1), length("word") + 1)))
        .selectExpr("word", "cnt", f"inline(array({patterns}))")
    )
    return (
        lookup(probes, pattern_index, ["gap", "pattern"])
        .filter(
            (col("best.cnt") >= min_ratio * col("cnt"))
            & (col("best.word") != col("word"))
        )
        .groupBy("word", "cnt")
        .agg(F.max("best").alias("best"))
        .selectExpr(
            "word", "cnt", "best.word AS suggestion", "best.cnt AS suggestion_cnt"
        )
    )
