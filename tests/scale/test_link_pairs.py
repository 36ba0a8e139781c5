"""Links are repartitioned across all partitions before any per-link aggregation."""

import re

import pytest

from linklore.catalog import discover_queries

QUERIES = [
    "page_degrees",
    "popularity_model",
    "league_scorecard",
    "publish_next_dump",
    "orphan_changes",
]


@pytest.mark.parametrize("name", QUERIES)
def test_links_are_repartitioned_before_aggregation(
    spark, tiny_dir, name, monkeypatch, capsys
):
    dataframe_cls = type(spark.range(0))
    original_observe = dataframe_cls.observe

    def explain_and_observe(df, *metrics):
        if df.sparkSession is spark:
            df.explain()
        return original_observe(df, *metrics)

    monkeypatch.setattr(dataframe_cls, "observe", explain_and_observe)
    discover_queries()[name](spark, tiny_dir).explain()
    # In orphan_changes, (src, dst) is the key of the edits, which do benefit from map-side aggregation.
    target_pattern = "page_id" if name == "orphan_changes" else "dst|page_id"
    exchange_pattern = (
        rf"Exchange hashpartitioning\(src#\w+, (?:{target_pattern})#[^)]*\), (\w+)"
    )
    assert set(re.findall(exchange_pattern, capsys.readouterr().out)) == {
        "REPARTITION_BY_NUM"
    }
