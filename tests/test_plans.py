"""Tests for the physical plan properties that determine whether the jobs scale."""

from fractions import Fraction
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, repeat, spark_partition_id

from linklore.catalog import discover_queries
from linklore.graph.iteration import EDGES_PER_PARTITION, EdgeIndex
from linklore.links.popularity import orphan_pages, top_popular_links
from linklore.links.similarity import choose_lsh_bands, find_band_collisions
from linklore.operators.joins import lookup, salted_inner_join
from linklore.operators.sequences import with_window_columns
from linklore.plans.hot_keys import HotKeys
from linklore.plans.materialize import (
    materialize,
    materialize_by_condition,
    scratch_scope,
    materialize_step,
)
from linklore.plans.parallelism import spread
from linklore.plans.scratch import shared_folder
from linklore.plans.settings import BROADCAST_BYTES, overriding
from linklore.sources.crawl import Crawl
from linklore.sources.folders import Folder
from linklore.titles.counts import title_count, top_title_statistics
from tests.helpers import collect_by_key, make_df


@pytest.fixture
def plan(capsys):
    """Return a function that captures a DataFrame's physical plan as text."""

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return 30,000 edges, two thirds of which share one source."""
    return spark.range(30_000).selectExpr("if(id % 3 > 0, 0, id) AS src", "id AS dst")


def largest_task_share(df):
    sizes = (
        df.groupBy(spark_partition_id())
        .agg(count("*"), F.max(F.hash(*df.columns)))
        .collect()
    )
    return max(row[1] for row in sizes) / sum(row[1] for row in sizes)


def test_core_jobs_scan_once_and_shuffle_once(spark, sample_dir, plan):
    crawl = Crawl(spark, sample_dir)
    count_dfs = [
        title_count(crawl.titles(), crawl.word_rules()),
        orphan_pages(crawl.adjacency()),
    ]
    top_n_dfs = [
        top_title_statistics(crawl.titles(), crawl.word_rules()),
        top_popular_links(crawl.adjacency()),
    ]
    for plan_text in map(plan, count_dfs + top_n_dfs):
        assert plan_text.count("FileScan") == plan_text.count("Exchange") == 1
        assert "ReadSchema: struct<line:string>" in plan_text
        assert "Python" not in plan_text
    assert all("TakeOrderedAndProject" in plan(df) for df in top_n_dfs)


@pytest.mark.parametrize(
    "name", ["mutual_links", "dead_end_pages", "wanted_pages", "orphan_changes"]
)
def test_link_lines_are_split_once(spark, sample_dir, plan, name):
    assert plan(discover_queries()[name](spark, sample_dir)).count("split(") == 1


@pytest.mark.parametrize(
    "name", ["top_document_words", "top_referrers", "title_autocomplete"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, plan, name):
    lines = plan(discover_queries()[name](spark, sample_dir)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines)


def test_table_is_broadcast_only_within_threshold(spark, plan):
    # The padding is highly compressible, so the file size would underestimate the in-memory size.
    table = materialize(spark.range(1000).withColumn("padding", repeat(lit("x"), 1000)))
    assert table.size_bytes > 1_000_000
    for threshold, should_broadcast in [("2m", True), ("512k", False)]:
        with overriding(spark, {BROADCAST_BYTES: threshold}):
            assert (
                "Broadcast" in plan(lookup(spark.range(10**6), table, "id"))
            ) == should_broadcast


@pytest.mark.usefixtures("as_if_huge")
class TestHotKeys:
    def test_lookup_mitigates_skew(self, spark, skewed):
        assert (
            largest_task_share(lookup(skewed, spark.range(30_000).toDF("src"), "src"))
            < 0.25
        )

    def test_salted_join_mitigates_right_side_skew(self, spark, skewed):
        assert (
            largest_task_share(
                salted_inner_join(spark.range(30_000).toDF("src"), skewed, "src")
            )
            < 0.25
        )

    def test_salt_count_scales_with_key_frequency(self, spark):
        counts = make_df(
            spark,
            "k bigint, n bigint",
            [(1, 900_000), (2, 90_000), (3, 9_900), (4, 100)],
        )
        for partitions, expected in [
            ("8", [64, 8, 1, 1]),
            ("1000", [8192, 1024, 128, 1]),
        ]:
            with overriding(spark, {"spark.sql.shuffle.partitions": partitions}):
                replicated = HotKeys.from_counts(counts, ["k"], "n").replicate(counts)
            assert (
                list(collect_by_key(replicated.groupBy("k").count()).values())
                == expected
            )

    @pytest.mark.parametrize(
        ("name", "n_tables"),
        [
            ("keep_members", 0),
            ("topic_link_flows", 1),
            ("page_triangles", 4),
            ("title_topic_classifier", 5),
        ],
    )
    def test_detection_materializes_no_extra_tables(
        self, spark, awkward_dir, stored_tables, name, n_tables
    ):
        discover_queries()[name](spark, awkward_dir)
        assert len(stored_tables) == n_tables

    def test_materialize_step_releases_intermediate_tables(
        self, spark, skewed, stored_tables
    ):
        def step():
            numbered = with_window_columns(
                skewed, ["dst"], by=["src"], running_sums={"n": lit(1)}
            )
            return lookup(numbered, spark.range(9).toDF("src"), "src")

        result = materialize_step(spark, step)
        assert len(stored_tables) == 4
        assert [
            table.path for table in stored_tables if Folder(spark, table.path).exists()
        ] == [result.path]

    def test_row_numbering_mitigates_skew(self, skewed):
        numbered = with_window_columns(
            skewed, ["dst"], by=["src"], running_sums={"n": lit(1)}
        )
        assert largest_task_share(numbered) < 0.3

    def test_edge_index_mitigates_skew_and_is_not_reshuffled(self, spark, plan):
        ids = spark.range(8 * EDGES_PER_PARTITION)
        with EdgeIndex(
            ids.selectExpr("if(id % 3 > 0, 0, id) AS src", "id AS dst")
        ) as index:
            assert largest_task_share(index.follow(ids.toDF("page_id"))) < 0.25
            messages = index.follow(spark.range(1, 10).toDF("page_id"))
            # Trigger an action, since adaptive query execution only finalizes the plan at runtime.
            messages.collect()
            plan_above_scan, cache_scan, _ = plan(messages).partition(
                "InMemoryTableScan"
            )
            assert cache_scan and "Exchange" not in plan_above_scan


def test_lsh_collisions_stay_linear_with_few_distinct_targets(spark):
    for n_pages in (3_000, 12_000):
        edges = spark.range(7 * n_pages).selectExpr(
            "id div 7 AS src", "pmod(hash(id), 200) AS dst", "7 size", "0 bits"
        )
        assert (
            find_band_collisions(
                edges, *choose_lsh_bands(n_pages, Fraction(4, 5), 1e-4)
            ).count()
            < 2 * n_pages
        )


def test_spread_does_not_repartition_huge_or_tiny_inputs(spark):
    df = spark.range(10)
    assert spread(df, 10**12) is df
    assert spread(df, 10) is df


def test_scratch_tables_remain_in_checkpoint_dir_until_released(spark):
    table = materialize(spark.range(5), total=F.sum("id"))
    folder = Path(urlparse(table.path).path)
    assert (table.rows, table.metrics) == (5, {"total": 10})
    assert folder.is_relative_to(urlparse(shared_folder(spark)).path)
    table.release()
    assert not folder.exists()


def test_materialize_by_condition_uses_first_match_and_releases_on_scope_exit(spark):
    df = make_df(
        spark, "n bigint, text string", [(1, "a"), (2, "bb"), (3, None), (None, "cccc")]
    )
    with scratch_scope(spark) as scope:
        parts = materialize_by_condition(df, col("n") < 2, col("n") < 0, col("n") < 3)
        assert [collect_by_key(part.df) for part in parts] == [
            {1: "a"},
            {},
            {2: "bb"},
            {3: None, None: "cccc"},
        ]
        assert [(part.rows, part.size_bytes) for part in parts] == [
            (1, 25),
            (0, 0),
            (1, 26),
            (2, 52),
        ]
        scope.keep(parts[0])
    assert [Folder(spark, part.path).exists() for part in parts] == [
        True,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
