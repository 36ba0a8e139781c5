"""Link-based importance scores: PageRank (Brin and Page, 1998) and HITS (Kleinberg, 1999)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from linklore.graph.blocks import BACKWARD, FORWARD, LinkBlocks
from linklore.graph.iteration import advance_state
from linklore.links.degrees import compute_degrees
from linklore.operators.joins import Members, flag_members
from linklore.operators.links import all_pages, distinct_links, link_edges
from linklore.plans.materialize import materialize

DAMPING = 0.85


def page_rank(
    adjacency: DataFrame,
    league: Members | None = None,
    iterations: int = 20,
    damping: float = DAMPING,
) -> DataFrame:
    """Return PageRank as ``(page_id, score)``: the probability that a random surfer is on each page.

    The surfer follows an outgoing link with probability ``damping``; duplicate links add weight.
    Otherwise, and always at a dead end, the surfer restarts on a random page, restricted to ``league``
    members if given (personalized PageRank). The result is empty if no member is in the graph.
    """
    adjacency_df = materialize(adjacency).df
    out_degrees = compute_degrees(adjacency_df).selectExpr(
        "page_id", "out_degree AS weight"
    )
    if league is None:
        flagged = out_degrees.withColumn("restarts", lit(True))
    else:
        flagged = flag_members(out_degrees, "page_id", league, "restarts")
    pages = materialize(
        flagged, n_restarts=count_if("restarts"), n_links=F.sum("weight")
    )
    n_restarts = pages.metrics["n_restarts"]
    if not n_restarts:
        return pages.df.filter("restarts").selectExpr("page_id", "0D AS score")

    # Scores are scaled to sum to the number of restart pages, which share any rank not sent along a link.
    def compute_scores(
        inflow: np.ndarray, total: np.ndarray, block: dict[str, np.ndarray]
    ) -> np.ndarray:
        return damping * inflow + block["restarts"] * (1 - damping * total / n_restarts)

    def compute_contributions(
        inflow: np.ndarray, total: np.ndarray, block: dict[str, np.ndarray]
    ) -> np.ndarray:
        return compute_scores(inflow, total, block) / np.maximum(block["weight"], 1)

    scores = pages.df.withColumn("score", col("restarts").cast("double"))
    if iterations > 0:
        with LinkBlocks(
            link_edges(adjacency_df), pages.metrics["n_links"], pages
        ) as blocks:
            state = blocks.pack(
                scores.selectExpr("page_id", "score / greatest(weight, 1) AS share")
            )
            state = blocks.propagate(
                state, [FORWARD] * (iterations - 1), compute_contributions
            )
            state = blocks.propagate(state, [FORWARD], compute_scores)
            scores = advance_state(state, blocks.unpack([state], ["score"])).df
    return scores.select("page_id", (col("score") / n_restarts).alias("score"))


def hubs_and_authorities(adjacency: DataFrame, iterations: int = 10) -> DataFrame:
    """Return the HITS hub and authority scores as ``(page_id, hub, authority)``.

    Each score column sums to 1, unless there are no links. Self-links and duplicate links are ignored.
    """
    adjacency_df = materialize(adjacency).df
    links = materialize(distinct_links(adjacency_df))
    pages = materialize(all_pages(adjacency_df).withColumn("weight", lit(1.0)))

    # Scaling preserves ratios, so before the final normalization it only needs to keep scores in range.
    def rescale_scores(
        sums: np.ndarray, total: np.ndarray, _block: dict[str, np.ndarray]
    ) -> np.ndarray:
        return sums / np.where(total > 0, total, 1)

    with LinkBlocks(links.df, links.rows, pages) as blocks:
        directions = [FORWARD, BACKWARD] * (iterations - 1) + [FORWARD]
        state = blocks.propagate(blocks.pack(pages.df), directions, rescale_scores)
        authorities = materialize(state.df)
        hubs = blocks.propagate(state, [BACKWARD], rescale_scores)
        score_cols = ["hub", "authority"]
        totals = {name: F.sum(name) for name in score_cols}
        scores = materialize(blocks.unpack([hubs, authorities], score_cols), **totals)
    return scores.df.withColumns(
        {name: col(name) / (scores.metrics[name] or 1) for name in score_cols}
    )
