"""Title history and incremental word counts derived from the title change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from linklore.changes.feeds import (
    CHANGE_ORDER_COLUMNS,
    is_deletion,
    is_valid_title_change,
    get_latest_changes,
)
from linklore.operators.sequences import with_window_columns
from linklore.operators.words import WordRules
from linklore.sources.versioned import VersionedTable
from linklore.titles.counts import title_count

DUMP_VERSION = 0


def title_history(titles: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of page titles, with a validity interval for each version.

    ``valid_from`` is null for the dump's title, and ``valid_to`` is null for the current version.
    Each change closes the open version; a create or a rename then opens the next.
    """
    dump_titles = titles.select(
        "page_id", col("line").alias("title"), lit(True).alias("opens")
    )
    valid_changes = changes.filter(is_valid_title_change()).select(
        "page_id", "title", (~is_deletion()).alias("opens"), *CHANGE_ORDER_COLUMNS
    )
    # Dump rows have a null timestamp, so they sort before all changes.
    events = with_window_columns(
        dump_titles.unionByName(valid_changes.distinct(), allowMissingColumns=True),
        CHANGE_ORDER_COLUMNS,
        by=["page_id"],
        running_sums={"version_no": col("opens").cast("long")},
        next_values={"valid_to": col("changed_at")},
    )
    return events.filter("opens").select(
        "page_id",
        "version_no",
        "title",
        col("changed_at").alias("valid_from"),
        "valid_to",
    )


def get_word_counts_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the ``(word, cnt)`` table that ``refresh_word_counts`` maintains at ``path``."""
    return VersionedTable(spark, path, "word string, cnt bigint", ["word"])


def refresh_word_counts(
    titles: DataFrame, changes: DataFrame, rules: WordRules, path: str
) -> DataFrame:
    """Incrementally update the word counts at ``path`` and return ``(word, old_cnt, new_cnt)``.

    The full dump is counted only on the first run. Later runs tokenize only changed titles. Each
    update starts from the dump's counts, so reruns do not double-count.
    """
    table = get_word_counts_table(titles.sparkSession, path)
    if table.latest_version() < DUMP_VERSION:
        table.replace(title_count(titles, rules), DUMP_VERSION)
    old_counts = table.read(DUMP_VERSION)
    counts_with_deltas = old_counts.unionByName(
        _compute_word_count_deltas(titles, changes, rules)
    )
    table.replace(
        counts_with_deltas.groupBy("word")
        .agg(F.sum("cnt").alias("cnt"))
        .filter("cnt > 0")
    )
    new_counts = table.read().toDF("word", "new_cnt")
    return old_counts.toDF("word", "old_cnt").join(new_counts, "word", "full").fillna(0)


def _compute_word_count_deltas(
    titles: DataFrame, changes: DataFrame, rules: WordRules
) -> DataFrame:
    """Emit a ``cnt`` of -1 per word in a changed page's old title and +1 per word in its latest title."""
    latest_changes = get_latest_changes(
        changes.filter(is_valid_title_change()), ["page_id"]
    )
    old_titles = titles.join(latest_changes, "page_id", "left_semi").select(
        "line", lit(-1).alias("cnt")
    )
    new_titles = latest_changes.filter(~is_deletion()).select(
        col("title").alias("line"), lit(1).alias("cnt")
    )
    return rules.words(old_titles.unionByName(new_titles))
