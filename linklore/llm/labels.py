"""Binary document labels and holdout fold assignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit

from linklore.llm.rows import doc_id


def get_valid_labels(labels: DataFrame) -> DataFrame:
    """Return one ``(doc_id, label)`` row per id, dropping null ids, non-binary labels and conflicting labels."""
    label = col("label").cast("int")
    return (
        labels.filter(doc_id().isNotNull() & label.isin(0, 1))
        .groupBy(doc_id().alias("doc_id"))
        .agg(F.min(label).alias("label"), F.max(label).alias("greatest"))
        .filter("label = greatest")
        .drop("greatest")
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of the decimal ``doc_id`` modulo ``n_folds`` is ``fold``; false for null ids."""
    return coalesce(crc32(doc_id().cast("string")) % n_folds == fold, lit(False))
