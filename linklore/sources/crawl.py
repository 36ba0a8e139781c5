"""Readers for a crawl's Parquet tables, using explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linklore.functions.links import is_page_id
from linklore.operators.links import IdType, parse_adjacency
from linklore.operators.words import WordRules
from linklore.plans.parallelism import spread
from linklore.sources.folders import Folder

SCHEMAS = {
    "link_lines": "line_id bigint, line string, file_name string, crawled_at timestamp",
    "title_lines": "page_id bigint, line string, file_name string, crawled_at timestamp",
    "stop_words": "line_no bigint, word string",
    "delimiter_lines": "line_no bigint, line string",
    "league_lines": "line_no bigint, line string",
    "league_members": "league_id bigint, page_id bigint",
    "link_changes": (
        "change_id bigint, src bigint, dst bigint, link_count int, "
        "changed_at timestamp, received_at timestamp"
    ),
    "title_changes": (
        "change_id bigint, page_id bigint, change_kind string, title string, "
        "changed_at timestamp, received_at timestamp"
    ),
    "count_lines": "file_name string, line string",
    "run_lines": "run_name string, job string, file_name string, line string",
    "page_topics": "page_id bigint, topic string",
    "documents": "doc_id bigint, text string, lang string",
}


@dataclass(frozen=True)
class Crawl:
    """A folder containing ``<table>.parquet`` for each table in ``SCHEMAS``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def text_table(self, name: str) -> DataFrame:
        """Read a table for text parsing, repartitioning small inputs for parallelism."""
        return spread(
            self.table(name), Folder(self.spark, self._path(name)).size_bytes()
        )

    def titles(self) -> DataFrame:
        """Read one raw title ``line`` per ``page_id``."""
        return self.text_table("title_lines")

    def link_lines(self) -> DataFrame:
        """Read the raw link dump."""
        return self.text_table("link_lines")

    def adjacency(self, id_type: IdType = "long") -> DataFrame:
        """Parse the valid link lines into ``(page_id, links)`` adjacency lists."""
        return parse_adjacency(self.link_lines().select("line"), id_type)

    def word_rules(self) -> WordRules:
        """Load the crawl's delimiters and stop words."""
        delimiters_df = self.table("delimiter_lines").select("line")
        return WordRules.from_lists(
            delimiters_df, self.table("stop_words").select("word")
        )

    def league(self, id_type: IdType = "long") -> DataFrame:
        """Read the league's ``page_id`` entries as raw strings, or only the numeric ones as longs."""
        entries_df = self.table("league_lines").select(col("line").alias("page_id"))
        if id_type == "string":
            return entries_df
        numeric_df = entries_df.filter(is_page_id(col("page_id")))
        return numeric_df.select(col("page_id").try_cast("long").alias("page_id"))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
