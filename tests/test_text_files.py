"""Tests for reading and writing text files and publishing output atomically."""

import gzip

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from linklore.jobs import queries
from linklore.jobs.results import TOP_WORD_STATISTICS
from linklore.operators.statistics import integer_variance
from linklore.sources import text
from linklore.sources.folders import Folder, publishing
from linklore.titles.counts import top_word_statistics
from tests.crawls import write_crawl
from tests.helpers import make_df, part_files, rows


def test_read_lines_handles_mixed_line_endings_and_gzip_and_skips_hidden_files(
    spark, tmp_path
):
    (tmp_path / "plain").write_bytes(b"a\nb\r\nc\rd")
    (tmp_path / "packed.gz").write_bytes(gzip.compress("\né\r\n".encode()))
    (tmp_path / "_notes").write_text("skipped")
    assert rows(text.read_lines(spark, str(tmp_path))) == [
        (line,) for line in ["", *"abcdé"]
    ]


def test_read_named_lines_includes_source_file_name(spark, tmp_path):
    names = ["50% of a+b", "plain.txt"]
    for name in names:
        (tmp_path / name).write_text("x\n")
    assert rows(text.read_named_lines(spark, str(tmp_path))) == [
        (name, "x") for name in names
    ]


def test_keys_and_values_split_on_first_tab(spark, tmp_path):
    (tmp_path / "saved").write_text("a\tb\t2\n\t3\nk\n")
    assert rows(text.read_key_values(spark, str(tmp_path))) == [
        ("", "3"),
        ("a", "b\t2"),
        ("k", ""),
    ]


def test_list_entries_are_not_normalized(spark, tmp_path):
    (tmp_path / "list").write_text("The\nof \n\nThe")
    assert rows(text.read_list(spark, str(tmp_path / "list"))) == [
        ("",),
        ("The",),
        ("of ",),
    ]


def test_malformed_link_line_raises_in_strict_mode(spark, tmp_path):
    (tmp_path / "good").write_text("1: 2\n\n")
    assert rows(text.read_adjacency(spark, str(tmp_path))) == [(1, [2])]
    # The malformed line is synthetic test data.
    (tmp_path / "bad").write_text("3: x\n")
    assert rows(text.read_adjacency(spark, str(tmp_path), strict=False)) == [(1, [2])]
    with pytest.raises(PySparkException, match="Malformed link line: 3: x"):
        text.read_adjacency(spark, str(tmp_path)).collect()


def test_lines_are_written_sorted_and_unquoted(spark, tmp_path):
    df = make_df(
        spark, "k string, v bigint", [(" c,", 3), ('a"b', 1), ("", 2)]
    ).coalesce(1)
    text.write_key_values(df, "k", "v", str(tmp_path / "pairs"), order_by=["v"])
    text.write_keys(df, "v", str(tmp_path / "keys"), order_by=["k"])
    assert part_files(tmp_path / "pairs") == ['a"b\t1\n\t2\n c,\t3\n']
    assert part_files(tmp_path / "keys") == ["2\n3\n1\n"]


def test_replacing_output_requires_overwrite_mode_and_keeps_backup(spark, tmp_path):
    output = tmp_path / "out"
    text.write_keys(spark.range(1, 2).coalesce(1), "id", str(output))
    with pytest.raises(FileExistsError):
        text.write_keys(spark.range(2, 3), "id", str(output))
    assert part_files(output) == ["1\n"]
    text.write_keys(spark.range(3, 4).coalesce(1), "id", str(output), "overwrite")
    assert part_files(output) == ["3\n"]
    assert [part_files(backup) for backup in tmp_path.glob(".out.replaced-*")] == [
        ["1\n"]
    ]


def test_failed_write_preserves_existing_output_and_cleans_up(spark, tmp_path):
    output = tmp_path / "out"
    text.write_keys(spark.range(1).coalesce(1), "id", str(output))
    failing_df = spark.range(9).filter(assert_true(col("id") < 8).isNull())
    with pytest.raises(PySparkException):
        text.write_keys(failing_df, "id", str(output), "overwrite")
    assert list(tmp_path.iterdir()) == [output]
    assert part_files(output) == ["0\n"]


def test_concurrent_writes_keep_first_committed_output(spark, tmp_path):
    output = tmp_path / "out"
    with pytest.raises(FileExistsError), publishing(spark, str(output)) as staging_path:
        text.write_keys(spark.range(1, 2), "id", staging_path)
        text.write_keys(spark.range(2, 3).coalesce(1), "id", str(output))
    assert list(tmp_path.iterdir()) == [output]
    assert part_files(output) == ["2\n"]


def test_failed_publish_restores_previous_output(spark, tmp_path):
    output = tmp_path / "out"
    text.write_keys(spark.range(1).coalesce(1), "id", str(output))
    with pytest.raises(Exception, match="draft"), publishing(
        spark, str(output), "overwrite"
    ) as staging_path:
        assert not Folder(spark, staging_path).exists()
    assert list(tmp_path.iterdir()) == [output]
    assert part_files(output) == ["0\n"]


def test_byte_order_mark_is_stripped_only_at_start_of_file(spark, tmp_path):
    (tmp_path / "marked").write_text("\ufeffred\n\ufeffred\n", encoding="utf-8")
    assert rows(text.read_lines(spark, str(tmp_path / "marked"))) == [
        ("red",),
        ("\ufeffred",),
    ]
    tables = {
        "title_lines": [(page, "\ufeffred", "a", None) for page in (1, 2)],
        "count_lines": [
            ("a", "\ufeffred\t3"),
            ("a", "\ufeffred\t3"),
            ("a", "red\t2"),
            ("b", "\ufeffred\t1"),
        ],
    }
    crawl_dir = write_crawl(tmp_path, tables)
    assert rows(queries.title_count(spark, crawl_dir)) == [("\ufeffred", 2)]
    assert rows(queries.merge_saved_counts(spark, crawl_dir)) == [
        ("red", 2, 1),
        ("\ufeffred", 7, 2),
    ]


def test_variance_overflowing_bigint_is_written_exactly_or_raises(spark, tmp_path):
    counts = make_df(spark, "word string, cnt bigint", [("a", 1), ("b", 10**10)])
    output = tmp_path / "out"
    TOP_WORD_STATISTICS.write(top_word_statistics(counts), str(output))
    assert part_files(output)[0].endswith("Var\t24999999995000000000\n")
    assert rows(TOP_WORD_STATISTICS.report(spark, str(output)))[-1] == (
        5,
        "Var\t24999999995000000000",
    )
    with pytest.raises(PySparkException, match="does not fit"):
        integer_variance(counts, "cnt").collect()
