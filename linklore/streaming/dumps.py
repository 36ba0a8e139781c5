"""Streaming versions of the title and link jobs, updated as dump files arrive.

They aggregate over the full history, so they use no watermark and never drop late data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from linklore.links.popularity import get_top_by_in_degree
from linklore.operators.joins import Members
from linklore.operators.links import (
    in_degree,
    member_in_degree,
    page_mentions,
    parse_adjacency,
)
from linklore.operators.ranking import DEFAULT_TOP_N, competition_rank, top_n
from linklore.operators.words import WordRules
from linklore.plans.materialize import scratch_scope
from linklore.streaming.live_table import LiveTable


class LiveWordCounts(LiveTable):
    """Track each title word's count and earliest ``crawled_at``. Each batch upserts only its own words."""

    schema = "word string, cnt bigint, first_seen timestamp"
    keys = ("word",)

    def __init__(self, spark: SparkSession, path: str, rules: WordRules) -> None:
        super().__init__(spark, path)
        self.rules = rules

    def _changes(self, stream: DataFrame) -> DataFrame:
        return (
            self.rules.words(stream.select("line", "crawled_at"))
            .groupBy("word")
            .agg(count("*").alias("cnt"), F.min("crawled_at").alias("first_seen"))
        )


class LiveOrphans(LiveTable):
    """Track pages with no inbound links so far, along with their adjacency line counts."""

    schema = "page_id bigint, n_lines bigint, deleted boolean"
    keys = ("page_id",)

    def current(self) -> DataFrame:
        return self.table.read().filter("NOT deleted").drop("deleted")

    def _changes(self, stream: DataFrame) -> DataFrame:
        source_pages = page_mentions(parse_adjacency(stream.select("line"))).filter(
            "n_lines > 0"
        )
        return source_pages.select(
            "page_id", "n_lines", (col("in_degree") > 0).alias("deleted")
        )


class LiveTopPages(LiveTable):
    """Track the top ``n`` pages by in-degree, numbered in ascending order."""

    schema = "pos bigint, page_id bigint, in_degree bigint"
    keys = ("page_id",)

    def __init__(self, spark: SparkSession, path: str, n: int = DEFAULT_TOP_N) -> None:
        super().__init__(spark, path)
        self.n = n

    def _changes(self, stream: DataFrame) -> DataFrame:
        return in_degree(parse_adjacency(stream.select("line")))

    def _publish(self, batch: DataFrame, version: int) -> None:
        # In-degrees never decrease, so the new top N comes from the previous top N and this batch's top N.
        previous_top = self.table.read(version - 1).drop("pos")
        candidates = top_n(batch, "in_degree", "page_id", max(self.n, 1)).unionByName(
            previous_top
        )
        degrees = candidates.groupBy("page_id").agg(
            F.max("in_degree").alias("in_degree")
        )
        self.table.replace(get_top_by_in_degree(degrees, self.n), version)


class LiveLeague(LiveTable):
    """Track the in-degree and rank of league members with inbound links. IDs are compared as strings."""

    schema = "page_id string, in_degree bigint, league_rank bigint"
    keys = ("page_id",)
    output_mode = "complete"

    def __init__(self, spark: SparkSession, path: str, league: Members) -> None:
        super().__init__(spark, path)
        self.league = league

    def _changes(self, stream: DataFrame) -> DataFrame:
        return member_in_degree(
            parse_adjacency(stream.select("line"), "string"), self.league
        )

    def _publish(self, batch: DataFrame, version: int) -> None:
        with scratch_scope(batch.sparkSession):
            self.table.replace(
                competition_rank(batch, "in_degree", "league_rank"), version
            )
