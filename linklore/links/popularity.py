"""Page popularity by in-degree: orphan pages, top pages and global ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linklore.operators.links import in_degree
from linklore.operators.ranking import DEFAULT_TOP_N, competition_rank, numbered_top_n
from linklore.operators.statistics import integer_statistics, stats_to_rows


def find_orphans(in_degrees: DataFrame) -> DataFrame:
    """Return the ``page_id`` of each row whose ``in_degree`` is 0."""
    return in_degrees.filter("in_degree = 0").select("page_id")


def get_top_by_in_degree(in_degrees: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top ``n`` rows by ``in_degree`` in ascending order. Ties go to the higher page id."""
    return numbered_top_n(in_degrees, "in_degree", "page_id", n)


def orphan_pages(adjacency: DataFrame) -> DataFrame:
    """Return the source pages with no inbound links. A self-link counts as an inbound link."""
    return find_orphans(in_degree(adjacency))


def top_popular_links(adjacency: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top ``n`` pages by in-degree as ``(pos, page_id, in_degree)``, in ascending order."""
    return get_top_by_in_degree(in_degree(adjacency), n)


def global_popularity_rank(adjacency: DataFrame) -> DataFrame:
    """Rank pages with inbound links. A page's rank is the number of such pages with a lower in-degree."""
    linked_pages = in_degree(adjacency).filter("in_degree > 0")
    return competition_rank(linked_pages, "in_degree", "popularity_rank")


def in_degree_statistics(adjacency: DataFrame) -> DataFrame:
    """Return the Mean, Sum, Min, Max and Var of all page in-degrees as ``(stat, value)`` rows."""
    return stats_to_rows(integer_statistics(in_degree(adjacency), "in_degree"))
