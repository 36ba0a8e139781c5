"""Detect cliques of near-duplicates in large groups without pairwise comparisons.

For any set C, ``|A & B| >= |A & C| + |B & C| - |C|``. Taking C as the group's *consensus* (the tokens found
in a majority of its sets), this bound proves that all sets close to C match each other. They form a
*clique*, whose edge count follows from its size. The choice of C affects how many sets skip comparison,
never which sets match.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    size,
)

from linklore.operators.joins import lookup
from linklore.plans.materialize import Materialized, materialize


def find_cliques(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(node, weight, clique)`` for sets sufficiently similar to the consensus of their ``group``.

    ``sets`` has columns ``node``, ``weight``, ``size``, ``tokens``, ``group`` and ``n``. Since ``n`` is an
    upper bound on the group's set count, a consensus is at most twice the group's mean set size.
    """
    members = materialize(
        sets.select("node", "weight", "size", "tokens", "group", "n")
    ).df
    consensus = (
        members.select("group", "n", explode("tokens").alias("token"))
        .groupBy("group", "n", "token")
        .count()
        .filter("2 * count > n")
        .groupBy("group", "n")
        .agg(collect_list("token").alias("consensus"))
    )
    # Lower bound on the overlap of two sets that are both as close to the consensus as this one.
    min_overlap = 2 * size(array_intersect("tokens", "consensus")).cast("long") - size(
        "consensus"
    )
    return (
        lookup(members.drop("n"), consensus, "group", row_count="n")
        .filter(
            min_overlap * threshold.denominator
            >= (2 * col("size") - min_overlap) * threshold.numerator
        )
        .select("node", "weight", col("group").alias("clique"))
    )


def build_clique_forests(cliques: Materialized) -> DataFrame:
    """Return ``(node, root, n_links)`` for each member of a clique with more than one node.

    ``root`` is the clique's minimum node ID and ``n_links`` is the total weight of the other members.
    """
    totals = cliques.df.groupBy("clique").agg(
        F.min("node").alias("root"),
        F.sum("weight").alias("total"),
        count("*").alias("n"),
    )
    joined = lookup(cliques, totals, "clique", row_count="n", summary_of=cliques)
    return joined.filter("n > 1").selectExpr(
        "node", "root", "total - weight AS n_links"
    )
