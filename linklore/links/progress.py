"""Daily crawl progress metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from linklore.functions.times import utc_date
from linklore.operators.links import link_weights, parse_adjacency
from linklore.operators.sequences import with_window_columns


def crawl_progress(lines: DataFrame) -> DataFrame:
    """Return ``(day, n_discovered, n_fetched, n_waiting)`` per UTC day with a new discovery or fetch.

    A page is discovered when it first appears in any line, and fetched when it first appears as a
    source. ``n_waiting`` is the end-of-day backlog of discovered but unfetched pages; a growing backlog
    means the crawl is far from complete. Lines with a null ``crawled_at`` have no date and are excluded.
    """
    dated_lines = lines.filter("crawled_at IS NOT NULL").select(
        "line", utc_date("crawled_at").alias("day")
    )
    first_event_dates = (
        link_weights(parse_adjacency(dated_lines))
        .groupBy("page_id")
        .agg(
            F.min("day").alias("discovered"),
            F.min(when(col("weight") == 0, col("day"))).alias("fetched"),
        )
    )
    events = ["discovered", "fetched"]
    daily_counts = (
        first_event_dates.unpivot([], events, "event", "day")
        .filter("day IS NOT NULL")
        .groupBy("day")
        .agg(*(count_if(col("event") == event).alias(f"n_{event}") for event in events))
    )
    return with_window_columns(
        daily_counts,
        ["day"],
        running_sums={"n_waiting": col("n_discovered") - col("n_fetched")},
    )
