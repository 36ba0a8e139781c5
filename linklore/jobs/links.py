"""Jobs that process a folder of link files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from linklore.functions.links import MALFORMED
from linklore.jobs.results import LEAGUE_RANKS, ORPHANS, TOP_PAGES, write_quarantine
from linklore.leagues.ranks import popularity_league
from linklore.links.popularity import get_top_by_in_degree, find_orphans
from linklore.operators.links import classify_lines, page_mentions
from linklore.operators.ranking import DEFAULT_TOP_N
from linklore.plans.materialize import materialize
from linklore.sources.folders import SaveMode, publishing
from linklore.sources.text import read_adjacency, read_list, read_named_lines


@dataclass(frozen=True)
class LinkScan:
    """Result of a single scan of the link files: per-page in-degrees and malformed lines."""

    in_degrees: DataFrame
    malformed: DataFrame


def scan_link_files(spark: SparkSession, path: str) -> LinkScan:
    """Compute in-degrees in one scan, keeping malformed lines as separate groups in the aggregation."""
    is_malformed = col("status") == MALFORMED
    parsed_lines = classify_lines(read_named_lines(spark, path)).select(
        "page_id",
        "links",
        when(is_malformed, col("file_name")).alias("file_name"),
        when(is_malformed, col("line")).alias("line"),
    )
    mentions = materialize(page_mentions(parsed_lines, "file_name", "line")).df
    in_degrees = mentions.filter("page_id IS NOT NULL").select("page_id", "in_degree")
    return LinkScan(in_degrees, mentions.filter("line IS NOT NULL"))


def run_orphan_pages(
    spark: SparkSession, input_path: str, output_path: str, mode: SaveMode = "error"
) -> int:
    """Write the ids of pages with no inbound links, sorted numerically within each file.

    Returns the number of malformed lines quarantined.
    """
    with publishing(spark, output_path, mode) as staging_path:
        scan = scan_link_files(spark, input_path)
        ORPHANS.write(find_orphans(scan.in_degrees), staging_path)
        return write_quarantine(scan.malformed, staging_path)


def run_top_popular_links(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    n: int = DEFAULT_TOP_N,
    mode: SaveMode = "overwrite",
) -> int:
    """Write the top N pages by in-degree to a single file, in ascending order.

    Returns the number of malformed lines quarantined.
    """
    with publishing(spark, output_path, mode) as staging_path:
        scan = scan_link_files(spark, input_path)
        TOP_PAGES.write(get_top_by_in_degree(scan.in_degrees, n), staging_path)
        return write_quarantine(scan.malformed, staging_path)


def run_popularity_league(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    league_path: str,
    mode: SaveMode = "overwrite",
) -> None:
    """Write the ranks of league members with inbound links to a single file, least popular first."""
    LEAGUE_RANKS.write(
        rank_league_file(spark, input_path, league_path), output_path, mode
    )


def rank_league_file(
    spark: SparkSession, input_path: str, league_path: str
) -> DataFrame:
    """Rank the members in a league file. Ids are matched as strings, so no line is malformed."""
    adjacency = read_adjacency(spark, input_path, id_type="string", strict=False)
    return popularity_league(adjacency, read_list(spark, league_path))
