"""Popularity ranks within leagues.

Members with no inbound links are excluded from the output and do not affect other ranks. A member's
``league_rank`` is the number of ranked members with a lower in-degree, so 0 is the least popular.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from linklore.operators.joins import Members, lookup
from linklore.operators.links import in_degree, member_in_degree
from linklore.operators.ranking import competition_rank


def get_distinct_memberships(members: DataFrame) -> DataFrame:
    """Return the distinct ``(league_id, page_id)`` pairs, excluding null page ids."""
    return (
        members.select("league_id", "page_id").filter("page_id IS NOT NULL").distinct()
    )


def popularity_league(adjacency: DataFrame, league: Members) -> DataFrame:
    """Return ``(page_id, league_rank)`` for a single league."""
    degrees = member_in_degree(adjacency, league)
    return competition_rank(degrees, "in_degree", "league_rank").drop("in_degree")


def all_league_ranks(adjacency: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``(league_id, page_id, in_degree, league_rank)`` for any number of leagues of any size."""
    linked_members = lookup(
        get_distinct_memberships(members),
        in_degree(adjacency).filter("in_degree > 0"),
        "page_id",
    )
    ranked_members = competition_rank(
        linked_members, "in_degree", "league_rank", by=["league_id"]
    )
    return ranked_members.select("league_id", "page_id", "in_degree", "league_rank")
