"""Launch a streaming job by name on an input directory."""

from __future__ import annotations

from pyspark.sql import SparkSession

from linklore.operators.ranking import DEFAULT_TOP_N
from linklore.sources.crawl import SCHEMAS
from linklore.sources.text import read_list, read_word_rules
from linklore.streaming.change_log import ChangeLog
from linklore.streaming.dumps import (
    LiveLeague,
    LiveOrphans,
    LiveTopPages,
    LiveWordCounts,
)
from linklore.streaming.edits import EditBursts, LinkReverts, TrendingPages
from linklore.streaming.inbox import read_inbox, read_text_inbox

# Maps each job name to its class and the crawl table that defines its input schema.
STREAMS = {
    "title-count": (LiveWordCounts, "title_lines"),
    "top-popular-links": (LiveTopPages, "link_lines"),
    "orphan-pages": (LiveOrphans, "link_lines"),
    "popularity-league": (LiveLeague, "link_lines"),
    "change-log": (ChangeLog, "link_changes"),
    "trending-pages": (TrendingPages, "link_changes"),
    "edit-bursts": (EditBursts, "link_changes"),
    "link-reverts": (LinkReverts, "link_changes"),
}


def follow_inbox(
    spark: SparkSession,
    stream: str,
    input_path: str,
    output_path: str,
    stopwords_path: str | None = None,
    delimiters_path: str | None = None,
    league_path: str | None = None,
    n: int = DEFAULT_TOP_N,
    files_per_batch: int | None = None,
    text: bool = False,
    once: bool = False,
) -> None:
    """Run a streaming job on incoming files, resuming from its checkpoint if one exists."""
    job_class, table_name = STREAMS[stream]
    if job_class is LiveWordCounts:
        if not (stopwords_path and delimiters_path):
            raise ValueError(f"{stream} needs a stop-word file and a delimiter file.")
        rules = read_word_rules(spark, stopwords_path, delimiters_path)
        job = LiveWordCounts(spark, output_path, rules)
    elif job_class is LiveLeague:
        if not league_path:
            raise ValueError(f"{stream} needs a league file.")
        job = LiveLeague(spark, output_path, read_list(spark, league_path))
    elif job_class is LiveTopPages:
        job = LiveTopPages(spark, output_path, n)
    else:
        job = job_class(spark, output_path)
    if not text:
        input_df = read_inbox(spark, input_path, SCHEMAS[table_name], files_per_batch)
    elif table_name != "link_changes":
        input_df = read_text_inbox(spark, input_path, files_per_batch)
    else:
        raise ValueError(f"{stream} reads edits, which have no text form.")
    query = job.start(input_df, availableNow=True) if once else job.start(input_df)
    query.awaitTermination()
