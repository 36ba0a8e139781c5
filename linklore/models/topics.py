"""Classify pages by topic using their titles or their neighbours in the link graph.

``topics`` contains the editor-assigned ``(page_id, topic)`` labels. Both classifiers return ``page_id``,
``predicted_topic`` and ``held_out``, which flags the labelled pages excluded from training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    lit,
    log,
    log1p,
    posexplode,
    struct,
    xxhash64,
)

from linklore.models.holdout import is_held_out_page
from linklore.models.spreading import spread_labels
from linklore.operators.joins import lookup
from linklore.operators.links import all_pages, neighbour_pairs
from linklore.operators.sequences import with_window_columns
from linklore.operators.statistics import count_by
from linklore.operators.words import WordRules
from linklore.plans.materialize import Materialized, materialize
from linklore.plans.parallelism import repartition_for_aggregation

# Pseudocount added to each word, split across topics by their share of all word occurrences.
WORD_SMOOTHING = 4.0
TOPICS_PER_ROW = 16
FIXED_POINT_SCALE = 10**6


def title_topic_classifier(
    titles: DataFrame, rules: WordRules, topics: DataFrame
) -> DataFrame:
    """Classify every title by its words using naive Bayes.

    The smoothing is chosen so that a word contributes zero to topics it never occurred with. The model is
    therefore a sparse table of ``(word, topic)`` rows, and prediction is a join against it.
    """
    training = _training_labels(topics)
    topic_counts = materialize(count_by(training, "topic", out="n_pages"))
    fallback, fallback_count = _majority_topic(topic_counts.df)
    page_words = materialize(rules.distinct_words(titles))
    word_counts = materialize(
        count_by(page_words.df.join(training, "page_id"), "word", "topic"),
        total=F.sum("cnt"),
    )
    share = (F.sum("cnt") / lit(word_counts.metrics["total"])).alias("share")
    indexed_topics = with_window_columns(
        topic_counts, ["topic"], running_sums={"number": lit(1)}
    )
    topic_stats = materialize(
        word_counts.df.groupBy("topic").agg(share).join(indexed_topics, "topic")
    )
    evidence = log1p(col("cnt") / (WORD_SMOOTHING * col("share")))
    # Fixed-point sums are order-independent, so identical titles always get identical scores.
    scaled_evidence = (
        (evidence.cast("decimal(8,6)") * FIXED_POINT_SCALE)
        .cast("long")
        .alias("evidence")
    )
    model = lookup(word_counts.df, topic_stats, "topic").select(
        "word", "number", scaled_evidence
    )
    topic_scores = _sum_topic_scores(
        page_words, model, min(max(topic_counts.rows, 1), TOPICS_PER_ROW)
    )
    margin = col("evidence") / FIXED_POINT_SCALE + log(col("n_pages") / fallback_count)
    predictions = (
        lookup(topic_scores, topic_stats, "number")
        .withColumn("advantage", margin)
        .filter("advantage > 0")
        .groupBy("page_id")
        .agg(F.max(struct("advantage", "topic"))["topic"].alias("predicted_topic"))
    )
    return _fill_missing_predictions(titles, predictions, fallback, topics)


def _sum_topic_scores(
    page_words: Materialized, model: DataFrame, width: int
) -> DataFrame:
    """Sum word ``evidence`` by page and topic ``number``, pivoting to ``width`` topics per row to join."""
    columns = [f"evidence_{i}" for i in range(width)]
    exprs = (
        f"sum(if((number - 1) % {width} = {i}, evidence, 0)) {name}"
        for i, name in enumerate(columns)
    )
    pivoted = model.groupBy("word", expr(f"(number - 1) div {width} AS part")).agg(
        *map(expr, exprs)
    )
    return (
        repartition_for_aggregation(
            lookup(page_words, pivoted, "word").drop("word"), "page_id"
        )
        .groupBy("page_id", "part")
        .agg(array(*map(F.sum, columns)).alias("sums"))
        .select("page_id", "part", posexplode("sums").alias("place", "evidence"))
        .filter("evidence > 0")
        .selectExpr("page_id", f"part * {width} + place + 1 AS number", "evidence")
    )


def link_topic_classifier(
    adjacency: DataFrame, topics: DataFrame, passes: int = 3
) -> DataFrame:
    """Classify every page in the link graph using label propagation.

    Only pages in connected components with no training label fall back to the most frequent topic.
    """
    lines = materialize(adjacency).df
    # Hash labels to integers so that voting uses Spark's fast fixed-width aggregation.
    training = _training_labels(topics).withColumn("label", xxhash64("topic"))
    topic_counts = materialize(count_by(training, "label", "topic", out="n_pages"))
    fallback, _ = _majority_topic(topic_counts.df)
    labels = spread_labels(neighbour_pairs(lines), training, passes)
    decoded = lookup(labels, topic_counts, "label").select(
        "page_id", col("topic").alias("predicted_topic")
    )
    return _fill_missing_predictions(all_pages(lines), decoded, fallback, topics)


def _training_labels(topics: DataFrame) -> DataFrame:
    return topics.filter(col("topic").isNotNull() & ~is_held_out_page())


def _majority_topic(topic_counts: DataFrame) -> tuple[str | None, int]:
    """Return the most frequent topic, used as the fallback prediction, and its training page count."""
    majority = topic_counts.orderBy(desc("n_pages"), desc("topic")).first()
    return (majority.topic, majority.n_pages) if majority else (None, 1)


def _fill_missing_predictions(
    pages: DataFrame, predictions: DataFrame, fallback: str | None, topics: DataFrame
) -> DataFrame:
    return (
        pages.select("page_id")
        .join(predictions, "page_id", "left")
        .join(topics, "page_id", "left")
        .select(
            "page_id",
            coalesce("predicted_topic", lit(fallback)).alias("predicted_topic"),
            (col("topic").isNotNull() & is_held_out_page()).alias("held_out"),
        )
    )
