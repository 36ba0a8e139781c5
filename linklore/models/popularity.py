"""Predict a page's in-degree from its own features."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    least,
    length,
    lit,
    log1p,
    posexplode,
    regexp_count,
    when,
)

from linklore.models.holdout import is_held_out_page
from linklore.operators.links import link_edges
from linklore.operators.statistics import count_by
from linklore.plans.materialize import materialize
from linklore.plans.parallelism import repartition_for_aggregation

# Spline knots for the count features. The curve is flat past the last knot to limit the effect of outliers.
KNOTS = (1, 2, 4, 8, 16, 32, 64)
RIDGE = 1e-3


def popularity_model(titles: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Return each titled page's ``in_degree`` and ``predicted_log``, an estimate of ``ln(1 + in_degree)``.

    The ridge regression uses only the title's structure and the page's out-links as features. Pages far
    below their prediction are under-linked. Pages flagged ``held_out`` are excluded from training.
    """
    pages = titles.join(_link_statistics(adjacency), "page_id", "left").fillna(0)
    examples = materialize(
        pages.select(
            "page_id", "in_degree", is_held_out_page().alias("held_out"), _features()
        ),
        n_training=count_if(~col("held_out")),
    )
    dataset = examples.df.withColumns(
        {"features": array_to_vector("features"), "label": log1p("in_degree")}
    )
    if examples.metrics["n_training"]:
        regression = LinearRegression(
            regParam=RIDGE, solver="normal", predictionCol="predicted_log"
        )
        dataset = regression.fit(dataset.filter("NOT held_out")).transform(dataset)
    else:
        dataset = dataset.withColumn("predicted_log", lit(0.0))
    return dataset.select("page_id", "in_degree", "held_out", "predicted_log")


def _link_statistics(adjacency: DataFrame) -> DataFrame:
    """Compute each page's ``in_degree``, out-link count ``n_links`` and distinct target count ``n_targets``.

    Self-links count toward the in-degree, so they are excluded from both features to avoid label leakage.
    """
    edge_counts = count_by(
        repartition_for_aggregation(link_edges(adjacency), "src", "dst"), "src", "dst"
    )
    endpoints = edge_counts.select(
        "*", posexplode(array("src", "dst")).alias("end", "page_id")
    )
    is_out_link = (col("end") == 0) & (col("src") != col("dst"))
    return endpoints.groupBy("page_id").agg(
        F.sum(when(col("end") == 1, col("cnt"))).alias("in_degree"),
        F.sum(when(is_out_link, col("cnt"))).alias("n_links"),
        count_if(is_out_link).alias("n_targets"),
    )


def _features() -> Column:
    title = coalesce("line", lit(""))
    n_words = regexp_count(title, lit(r"[\p{L}\p{M}\p{N}]+"))
    counts = [col("n_links"), col("n_targets"), n_words]
    spline_terms = [
        log1p(least(count, lit(knot))) for count in counts for knot in KNOTS
    ]
    indicators = [
        title.rlike(pattern).cast("double") for pattern in (r"\(", ",", "[0-9]")
    ]
    return array(*spline_terms, log1p(length(title)), *indicators).alias("features")
