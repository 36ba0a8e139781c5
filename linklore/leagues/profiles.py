"""League profiles: link metrics, co-cited pages and most frequent title words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from linklore.leagues.ranks import get_distinct_memberships
from linklore.operators.joins import Members, keep_members, lookup, salted_inner_join
from linklore.operators.links import distinct_links, link_edges
from linklore.operators.ranking import DEFAULT_TOP_N, top_n_per_group
from linklore.operators.statistics import count_by
from linklore.operators.words import WordRules
from linklore.plans.materialize import Materialized, materialize
from linklore.plans.parallelism import repartition_for_aggregation


def league_scorecard(adjacency: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per league with its member, inbound link and internal link counts and top page."""
    memberships = materialize(members.select("league_id", "page_id").distinct())
    non_null_members = memberships.df.filter("page_id IS NOT NULL")
    leagues_per_page = materialize(
        count_by(non_null_members, "page_id", out="n_leagues")
    )
    links = link_edges(adjacency).select("src", col("dst").alias("page_id"))
    inbound_links = repartition_for_aggregation(
        lookup(links, leagues_per_page, "page_id"), "src", "page_id"
    )
    inbound_counts = materialize(count_by(inbound_links, "src", "page_id", "n_leagues"))

    in_degrees = inbound_counts.df.groupBy("page_id").agg(
        F.sum("cnt").alias("in_degree")
    )
    linked_member = when(col("in_degree") > 0, struct("in_degree", "page_id"))
    totals = (
        lookup(memberships.df, in_degrees, "page_id", "left", summary_of=inbound_counts)
        .groupBy("league_id")
        .agg(
            count("page_id").alias("n_members"),
            (count("page_id") - count("in_degree")).alias("n_unlinked"),
            F.sum("in_degree").alias("n_in_links"),
            F.max(linked_member)["page_id"].alias("top_page_id"),
        )
    )
    return (
        totals.join(
            _count_internal_links(inbound_counts.df, leagues_per_page, memberships),
            "league_id",
            "left",
        )
        .fillna(0, ["n_in_links", "n_inner_links"])
        .select(
            "league_id",
            "n_members",
            "n_unlinked",
            "n_in_links",
            "n_inner_links",
            "top_page_id",
        )
    )


def _count_internal_links(
    inbound_counts: DataFrame, leagues_per_page: Materialized, memberships: Materialized
) -> DataFrame:
    """Count, per league, the links whose source and target are both members.

    Each link is joined to memberships on the endpoint that belongs to fewer leagues. Otherwise a
    page with many links and many leagues would fan out to links * leagues rows.
    """
    links_by_source = inbound_counts.select(
        col("src").alias("page_id"),
        col("page_id").alias("dst"),
        col("n_leagues").alias("dst_leagues"),
        "cnt",
    )
    src, dst = col("page_id"), col("dst")
    src_has_fewer_leagues = col("n_leagues") <= col("dst_leagues")
    oriented_links = lookup(links_by_source, leagues_per_page, "page_id").select(
        when(src_has_fewer_leagues, src).otherwise(dst).alias("page_id"),
        when(src_has_fewer_leagues, dst).otherwise(src).alias("other"),
        "cnt",
    )
    candidate_links = salted_inner_join(oriented_links, memberships, "page_id").select(
        "league_id", col("other").alias("page_id"), "cnt"
    )
    internal_links = lookup(
        candidate_links, memberships, ["league_id", "page_id"], "left_semi"
    )
    return internal_links.groupBy("league_id").agg(F.sum("cnt").alias("n_inner_links"))


def league_cocitation(
    adjacency: DataFrame, league: Members, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each member's top ``n`` co-cited pages, ranked by descending count of shared sources."""
    citations = materialize(
        keep_members(distinct_links(adjacency), "dst", league).toDF("src", "page_id")
    )
    # Only the adjacency rows of sources that cite a member are exploded and shuffled.
    citing_pages = citations.df.select(col("src").alias("page_id")).distinct()
    citing_adjacency = lookup(
        adjacency, citing_pages, "page_id", "left_semi", summary_of=citations
    )
    cocitations = lookup(
        distinct_links(citing_adjacency).withColumnRenamed("dst", "related_id"),
        citations,
        "src",
    )
    cocitation_counts = count_by(
        cocitations.filter("page_id != related_id"),
        "page_id",
        "related_id",
        out="n_shared",
    )
    return top_n_per_group(cocitation_counts, "page_id", "n_shared", "related_id", n)


def league_top_words(
    titles: DataFrame, rules: WordRules, members: DataFrame, n: int = 3
) -> DataFrame:
    """Return the top ``n`` words in the titles of each league's members, most frequent first."""
    memberships = materialize(get_distinct_memberships(members)).df
    member_titles = titles.select("page_id", "line").join(
        memberships.select("page_id").distinct(), "page_id"
    )
    league_titles = lookup(memberships, member_titles, "page_id").select(
        "league_id", "line"
    )
    counts = count_by(rules.words(league_titles), "league_id", "word")
    return top_n_per_group(counts, "league_id", "cnt", "word", n)
