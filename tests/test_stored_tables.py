"""Tests that stored tables stay correct after reruns, out-of-order batches and failures."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from linklore.changes import queries
from linklore.changes.feeds import build_arrival_batch_filters
from linklore.changes.tables import EdgeTable, TitleTable
from linklore.changes.titles import refresh_word_counts, get_word_counts_table
from linklore.links import loading
from linklore.operators.links import in_degree
from linklore.operators.words import WordRules
from linklore.sources import versioned
from linklore.sources.crawl import SCHEMAS, Crawl
from linklore.sources.dump import TextDump
from linklore.sources.text import read_adjacency
from tests.crawls import START, write_crawl
from tests.helpers import assert_same_table, make_df, rows, run_sql

KEY_VALUE_SCHEMA = "k bigint, v string"


def test_every_version_stays_readable_across_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "COMPACTION_INTERVAL", 2)
    table = versioned.VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"])
    assert rows(table.read()) == []
    for batch in ([(1, "a"), (2, "b")], [(2, None)], [(1, "c"), (3, "d")]):
        table.upsert(make_df(spark, KEY_VALUE_SCHEMA, batch))
    assert [folder.name for folder in tmp_path.glob("snapshots/*")] == ["version=1"]
    assert rows(table.read(0)) == [(1, "a"), (2, "b")]
    assert rows(table.read(1)) == [(1, "a"), (2, None)]
    assert rows(table.read()) == [(1, "c"), (2, None), (3, "d")]


def test_version_listing_is_cached_and_writer_expires_only_its_own_versions(
    spark, tmp_path, monkeypatch
):
    other_writer = versioned.VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table = versioned.VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, retained=2)
    other_writer.replace(make_df(spark, KEY_VALUE_SCHEMA, [(0, "theirs")]))
    assert table.latest_version() == 0
    listed_paths = []
    original_names = versioned.Folder.names
    monkeypatch.setattr(
        versioned.Folder,
        "names",
        lambda *args: listed_paths.append(args[0].path) or original_names(*args),
    )
    for version in range(1, 5):
        table.replace(make_df(spark, KEY_VALUE_SCHEMA, [(version, "mine")]))
    assert not any(str(tmp_path) in path for path in listed_paths)
    assert rows(other_writer.read()) == [(4, "mine")] and rows(table.read(3)) == [
        (3, "mine")
    ]
    assert sorted(folder.name[-1] for folder in tmp_path.glob("snapshots/*")) == [
        "0",
        "3",
        "4",
    ]


@pytest.mark.parametrize(
    ("table_type", "dump", "feed_name", "result"),
    [
        (EdgeTable, Crawl.adjacency, "link_changes", "merge_link_changes"),
        (TitleTable, Crawl.titles, "title_changes", "upsert_titles"),
    ],
)
class TestEditedTables:
    def test_apply_is_idempotent_and_order_independent(
        self, spark, tmp_path, awkward_dir, table_type, dump, feed_name, result
    ):
        crawl = Crawl(spark, awkward_dir)
        table = table_type(spark, str(tmp_path))
        feed = crawl.table(feed_name)
        first, second, third = (
            feed.filter(cond)
            for cond in build_arrival_batch_filters(feed, "received_at")
        )
        table.load(dump(crawl))
        table.apply(third)
        table.apply(second)
        table.rows.compact()
        table.apply(first)
        table.apply(second)
        assert_same_table(table.current(), run_sql(result, awkward_dir))
        valid_rows = set(rows(run_sql(f"usable_{feed_name}", awkward_dir)))
        assert rows(table.ignored.read()) == [
            row for row in rows(feed.distinct()) if row not in valid_rows
        ]

    def test_failed_merge_preserves_last_version_and_can_resume(
        self, spark, tmp_path, capsys, awkward_dir, table_type, dump, feed_name, result
    ):
        crawl = Crawl(spark, awkward_dir)
        table = table_type(spark, str(tmp_path))
        feed = crawl.table(feed_name)
        table.merge(dump(crawl), feed.filter("change_id < 50"), batches=1)
        rows_before = rows(table.current())
        assert [folder.name for folder in tmp_path.glob("rows/snapshots/*")] == [
            "version=0"
        ]
        table.current().explain()
        assert capsys.readouterr().out.count("FileScan") == 2
        with pytest.raises(PySparkException):
            table.apply(feed.filter(assert_true(col("change_id") < 100).isNull()))
        assert rows(table.current()) == rows_before
        merged_df = getattr(queries, result)(spark, awkward_dir, str(tmp_path))
        assert_same_table(merged_df, run_sql(result, awkward_dir))


def test_refresh_word_counts_is_idempotent_and_skips_unchanged_titles(spark, tmp_path):
    changes = make_df(
        spark, SCHEMAS["title_changes"], [(1, 1, "rename", "red_lake", START, START)]
    )

    def refresh(unchanged_title):
        titles = make_df(
            spark,
            "page_id bigint, line string",
            [(1, "red_river"), (2, unchanged_title)],
        )
        return rows(refresh_word_counts(titles, changes, WordRules("_"), str(tmp_path)))

    assert refresh("red") == [("lake", 0, 1), ("red", 2, 2), ("river", 1, 0)]
    assert refresh("would_show_if_recounted") == refresh("red")
    assert rows(get_word_counts_table(spark, str(tmp_path)).read()) == [
        ("lake", 1),
        ("red", 2),
    ]


def test_next_dump_limits_lines_to_100_targets_and_is_valid_job_input(spark, tmp_path):
    edits = [
        (1, 1, 10, 150),
        (2, 1, 9, 50),
        (3, 1, 11, 1),
        (4, -1, 9, 1),
        (5, 2, 10**18, 1),
    ]
    tables = {
        "link_changes": [(*edit, START, START) for edit in edits],
        "title_lines": [(1, "A", "a", None)],
    }
    dump = TextDump(str(tmp_path / "next"))
    written = rows(
        queries.publish_next_dump(spark, write_crawl(tmp_path, tables), dump.folder)
    )
    lines = ["1:" + " 9" * 50 + " 10" * 50, "1:" + " 10" * 100, "1: 11"]
    assert written == [
        *(("links", 1, *block) for block in enumerate(lines)),
        ("titles", 1, 0, "A"),
    ]
    assert rows(in_degree(read_adjacency(spark, dump.links))) == [
        (1, 0),
        (9, 50),
        (10, 150),
        (11, 1),
    ]


class TestLoading:
    @pytest.fixture
    def lines(self, spark):
        # The malformed line is synthetic test data.
        values = [
            (1, "01: 2 2", "a"),
            (2, " 3: x ", "b"),
            (3, None, "b"),
            (4, "5:", "b"),
        ]
        return make_df(spark, "line_id bigint, line string, file_name string", values)

    def test_rerun_does_not_duplicate_rows(self, lines, tmp_path):
        loading.load_link_dump(lines, str(tmp_path / "dump"))
        dump = loading.load_link_dump(lines, str(tmp_path / "dump"))
        assert rows(dump.adjacency()) == [(1, 1, [2, 2]), (4, 5, [])]
        assert rows(dump.quarantine()) == [("b", 2, " 3: x ")]
        assert dump.status_counts() == {"ok": 2, "malformed": 1, "blank": 1}

    def test_load_with_row_count_mismatch_is_not_published(
        self, lines, tmp_path, monkeypatch
    ):
        classify = loading.classify_lines
        monkeypatch.setattr(
            loading, "classify_lines", lambda df: classify(df).filter("line_id > 1")
        )
        with pytest.raises(RuntimeError, match="do not add up"):
            loading.load_link_dump(lines, str(tmp_path / "dump"))
        assert list(tmp_path.iterdir()) == []
