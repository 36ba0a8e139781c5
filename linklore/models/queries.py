"""Queries that train and apply the models on a crawl's tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from linklore.models import popularity, themes, topics
from linklore.operators.links import symmetrize_edges, distinct_links
from linklore.plans.materialize import materialize
from linklore.plans.scratch import scratch_path
from linklore.sources.crawl import Crawl
from linklore.sources.folders import write_table

log = logging.getLogger(__name__)


def title_topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on title words and predict a topic for every titled page."""
    crawl = Crawl(spark, data_dir)
    labels = crawl.table("page_topics")
    return topics.title_topic_classifier(crawl.titles(), crawl.word_rules(), labels)


def link_topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every page's topic from nearby labelled pages in the link graph."""
    crawl = Crawl(spark, data_dir)
    return topics.link_topic_classifier(crawl.adjacency(), crawl.table("page_topics"))


def popularity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each page's popularity from its own title and out-links."""
    crawl = Crawl(spark, data_dir)
    return popularity.popularity_model(crawl.titles(), crawl.adjacency())


def title_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster titles into themes and return each page's theme with its top words."""
    crawl = Crawl(spark, data_dir)
    return themes.title_clusters(crawl.titles(), crawl.word_rules())
