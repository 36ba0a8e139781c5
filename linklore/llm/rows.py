"""Helpers for passing input columns through an operator's joins without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from linklore.plans.materialize import Materialized

ROW_COLUMN = "row"


def wrap_rows(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all columns of ``df`` in one struct to avoid name collisions, and add ``temp_columns``."""
    return df.select(
        F.struct("*").alias(ROW_COLUMN),
        *(column.alias(name) for name, column in temp_columns.items()),
    )


def unwrap_rows(wrapped_df: DataFrame, **new_columns: Column) -> DataFrame:
    """Restore the original columns and append ``new_columns``, replacing any with the same name."""
    replaced_names = {name.lower() for name in new_columns}
    retained_names = [
        name
        for name in wrapped_df.schema[ROW_COLUMN].dataType.names
        if name.lower() not in replaced_names
    ]
    return wrapped_df.select(
        *(col(ROW_COLUMN)[name].alias(name) for name in retained_names),
        *(column.alias(name) for name, column in new_columns.items()),
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add every field of ``struct`` as a column."""
    wrapped_df = wrap_rows(df, found=struct)
    return unwrap_rows(
        wrapped_df,
        **{
            name: col("found")[name]
            for name in wrapped_df.schema["found"].dataType.names
        },
    )


def with_shuffle_join_hint(table: Materialized) -> DataFrame:
    """Add a sort-merge join hint to a materialized table that grows with the corpus.

    Without the hint, Spark would broadcast the table whenever its compressed files are small enough.
    """
    return table.df.hint("merge")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return col("doc_id").cast("long")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))
