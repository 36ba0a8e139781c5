"""Tests that the models outperform simple baselines on held-out data."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from linklore.models.popularity import popularity_model
from linklore.models.themes import title_clusters
from linklore.models.topics import link_topic_classifier, title_topic_classifier
from linklore.operators.statistics import count_by
from linklore.operators.words import WordRules
from linklore.sources.crawl import Crawl
from tests.helpers import (
    make_adjacency,
    collect_by_key,
    make_df,
    rows,
    run_sql,
    runs,
    targets_by_page,
)


@pytest.fixture(scope="module")
def topics(spark, sample_dir):
    return collect_by_key(Crawl(spark, sample_dir).table("page_topics").dropna())


def accuracy_gain(predictions, topics):
    """Return the held-out accuracy minus that of a majority-class baseline from the training set."""
    held_out = {
        page: topic for page, (topic, is_held_out) in predictions.items() if is_held_out
    }
    assert (
        held_out.keys()
        == {page for page in topics if page % 5 == 0} & predictions.keys()
    )
    [(majority_topic, _)] = Counter(
        topic for page, topic in topics.items() if page % 5
    ).most_common(1)
    gains = [
        (topics[page] == topic) - (topics[page] == majority_topic)
        for page, topic in held_out.items()
    ]
    return sum(gains) / len(gains)


@runs("title_topic_classifier", on=["sample"])
def test_title_topic_classifier_beats_baseline(query, topics):
    predictions = collect_by_key(query.result)
    assert (
        predictions.keys()
        == collect_by_key(run_sql("rated_titles", query.data_dir)).keys()
    )
    assert {topic for topic, _ in predictions.values()} <= set(topics.values())
    assert accuracy_gain(predictions, topics) > 0.2


@runs("link_topic_classifier", on=["sample"])
def test_link_topic_classifier_beats_baseline(query, topics):
    predictions = collect_by_key(query.result)
    assert predictions.keys() == targets_by_page(query.data_dir).keys()
    assert {topic for topic, _ in predictions.values()} <= set(topics.values())
    training_pages = [page for page in predictions if page in topics and page % 5]
    assert all(predictions[page][0] == topics[page] for page in training_pages)
    assert accuracy_gain(predictions, topics) > 0.4


@pytest.mark.background
def test_labels_propagate_to_end_of_chain(spark):
    lines = [*(f"{page}: {page + 1}" for page in range(1, 9)), "21: 22", "31:"]
    labels = make_df(
        spark,
        "page_id bigint, topic string",
        [(1, "art"), (21, "sport"), (22, "sport")],
    )
    predicted = [
        topic
        for _, topic, _ in rows(
            link_topic_classifier(make_adjacency(spark, lines), labels)
        )
    ]
    assert predicted == ["art"] * 9 + ["sport"] * 3


def suggestion_lists(result, links):
    """Return each page's ranked suggestions, asserting they are ten new targets (or all, if fewer exist)."""
    suggestions = defaultdict(list)
    for page, pos, suggestion in rows(result):
        suggestions[page].append(suggestion)
        assert pos == len(suggestions[page])
    targets = {dst for _, dst in links}
    sources = {src for src, _ in links}
    assert suggestions.keys() <= sources
    for page in sources:
        candidates = {
            target for target in targets - {page} if (page, target) not in links
        }
        assert (
            len(set(suggestions[page]) & candidates)
            == len(suggestions[page])
            == min(10, len(candidates))
        )
    return suggestions


@runs("popularity_model", on=["sample"])
def test_popularity_model_beats_baseline(query):
    pages = query.result.to_pandas()
    expected = {
        page: row[-1]
        for page, row in collect_by_key(run_sql("rated_titles", query.data_dir)).items()
    }
    assert dict(zip(pages.page_id, pages.in_degree, strict=True)) == expected
    assert (pages.held_out == (pages.page_id % 5 == 0)).all()
    actual_log = np.log1p(pages.in_degree)
    model_mse = ((pages.predicted_log - actual_log)[pages.held_out] ** 2).mean()
    baseline_mse = (
        (actual_log[~pages.held_out].mean() - actual_log[pages.held_out]) ** 2
    ).mean()
    assert model_mse < 0.9 * baseline_mse


def test_popularity_model_ignores_inbound_links_of_held_out_pages(spark, awkward_dir):
    crawl = Crawl(spark, awkward_dir)
    with_extra_links = crawl.adjacency().union(
        make_adjacency(spark, ["5: 5 5 5", "8888: 5 10 10"])
    )

    def predict(adjacency):
        return collect_by_key(
            popularity_model(crawl.titles(), adjacency).select(
                "page_id", "predicted_log"
            )
        )

    assert predict(with_extra_links) == pytest.approx(predict(crawl.adjacency()))


@runs("title_clusters", on=["sample"])
def test_title_clusters_align_with_topic_labels(query, topics):
    clusters = collect_by_key(query.result)
    assert (
        clusters.keys()
        == collect_by_key(run_sql("rated_titles", query.data_dir)).keys()
    )
    counts_by_cluster = defaultdict(Counter)
    for page in clusters.keys() & topics.keys():
        counts_by_cluster[clusters[page][0]][topics[page]] += 1
    totals = sum(counts_by_cluster.values(), Counter())
    assert sum(
        max(counts.values()) for counts in counts_by_cluster.values()
    ) > 1.8 * max(totals.values())


@pytest.mark.background(as_if_huge=True)
def test_title_clusters_separate_disjoint_vocabularies(spark):
    lines = [
        "river_bank",
        "river_delta",
        "river",
        "delta_bank",
        "song_tune",
        "song_album",
        "song",
    ]
    titles = make_df(
        spark,
        "page_id bigint, line string",
        enumerate([*lines, "album_tune", None, "_"]),
    )
    clusters = collect_by_key(
        title_clusters(titles, WordRules("_"), n_themes=2, iterations=2, n_words=3)
    )
    top_words = [set(clusters[page][2].split()) for page in range(8)]
    assert (
        top_words == [{"river", "bank", "delta"}] * 4 + [{"song", "tune", "album"}] * 4
    )
    assert clusters[8] == clusters[9] == (None, None, None)
