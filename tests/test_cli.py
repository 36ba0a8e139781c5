"""End-to-end tests of the CLI commands, from input files to output files."""

import hashlib
import json
import logging
import subprocess
import sys
from pathlib import Path

import pytest

import linklore
from linklore import cli
from linklore.catalog import discover_queries
from linklore.operators.links import link_edges
from linklore.operators.words import WordRules
from linklore.sources.text import read_adjacency
from linklore.streaming.dumps import LiveLeague, LiveTopPages, LiveWordCounts
from tests.crawls import write_table
from tests.helpers import assert_same_table, part_files, rows, run_sql

# Synthetic test data, including the malformed lines.
FILES = {
    "titles/a": "The_Red_River\nRed_River_(film)\nBlue__River,_of_Gold\n",
    "titles/b": "RED_red\r\nGold_Coast\r\n\r\nBlue-Coast\r\nof_the",
    "links/a": "1: 2 3 3 10\n2: 3 9\n3:\n4: 4\n# note\n\n# note\n",
    "links/b": "5: 2 9 10\n11:\n5: 3 7\n8: x\n",
    "counts/a": "red\t2\nred\t3\nblue\t1\nno tab\n",
    "counts/b": "red\t010\n",
    "misc/stopwords.txt": "the\nof\nFilm\n",
    "misc/delimiters.txt": " _\n(),",
    "misc/league.txt": "1\n2\n3\n4\n9\n10\n99\n3",
}
SIDE_FILES = (
    "--stopwords {dump}/misc/stopwords.txt --delimiters {dump}/misc/delimiters.txt"
)
JOBS = {
    "title-count": (
        "{dump}/titles {out} " + SIDE_FILES,
        "blue\t1\nblue-coast\t1\ncoast\t1\nfilm\t1\ngold\t2\nred\t4\nriver\t3\n",
    ),
    "top-titles": (
        "{dump}/titles {out} -n 3 " + SIDE_FILES,
        "gold\t2\nriver\t3\nred\t4\n",
    ),
    "top-title-statistics": (
        "{dump}/titles {out} " + SIDE_FILES,
        "Mean\t1\nSum\t13\nMin\t1\nMax\t4\nVar\t2\n",
    ),
    "orphan-pages": ("{dump}/links {out}", "1\n5\n11\n"),
    "top-popular-links": ("{dump}/links {out} -n 3", "9\t2\n10\t2\n3\t4\n"),
    "popularity-league": (
        "{dump}/links {out} --league {dump}/misc/league.txt",
        "4\t0\n10\t1\n2\t1\n9\t1\n3\t4\n",
    ),
    "merge-counts": ("{dump}/counts {out}", "blue\t1\nred\t15\n"),
}
OVERWRITING_JOBS = {"top-popular-links", "popularity-league"}


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def run(spark, tmp_path, out, monkeypatch):
    """Provide a function that runs a command on the test dump in the shared session and returns its exit status."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    for name, content in FILES.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content.encode())
    return lambda command: cli.main(
        [arg.format(dump=tmp_path, out=out) for arg in command.split()]
    )


def read_quarantine(output_dir):
    records = map(
        json.loads, "".join(part_files(output_dir / "_quarantine")).splitlines()
    )
    return sorted(
        (record["file_name"], record["line"], record["n_lines"]) for record in records
    )


@pytest.mark.parametrize("command", JOBS)
def test_job_writes_output_and_rerun_overwrites_or_fails(run, out, command):
    arguments, expected = JOBS[command]
    assert run(f"{command} {arguments}") == 0
    assert part_files(out) == [expected]
    (out / "part-stale").write_text("stale")
    if command in OVERWRITING_JOBS:
        assert run(f"{command} {arguments}") == 0
        assert part_files(out) == [expected]
    else:
        assert run(f"{command} {arguments}") == 1
        assert part_files(out) == [expected, "stale"]


@pytest.mark.parametrize(
    "command", ["top-titles", "top-title-statistics", "top-popular-links"]
)
def test_n_below_one_produces_empty_output(run, out, command):
    assert run(f"{command} {JOBS[command][0]} -n -1") == 0
    assert "".join(part_files(out)) == ""


def test_malformed_link_lines_are_quarantined_and_logged(run, out, caplog):
    with caplog.at_level(logging.INFO, "linklore"):
        assert run("orphan-pages {dump}/links {out}") == 0
    assert read_quarantine(out) == [("a", "# note", 2), ("b", "8: x", 1)]
    assert "3 malformed lines" in caplog.text


def test_invalid_counts_are_quarantined_and_merged_counts_round_trip(
    run, out, tmp_path
):
    assert run("merge-counts {dump}/counts {out}") == 0
    assert read_quarantine(out) == [("a", "no tab", 1)]
    assert run("merge-counts {out} {dump}/counts --if-exists overwrite") == 0
    assert part_files(tmp_path / "counts") == part_files(out)


def test_failed_job_leaves_no_output(run, out):
    assert run("orphan-pages {dump}/missing {out}") == 1
    assert not out.exists()


def test_run_all_reports_and_checksums_are_reproducible(run, out):
    def run_and_read_reports():
        assert run("run-all {dump} {out} -n 3") == 0
        return {
            job_dir.name: (
                *part_files(job_dir / "report"),
                *part_files(job_dir / "checksum"),
            )
            for job_dir in out.glob("[a-z]*")
        }

    first_run = run_and_read_reports()
    assert len(first_run) == 6
    assert first_run["top_popular_links"][0] == "3\t4\n9\t2\n10\t2\n"
    for report, checksum in first_run.values():
        assert checksum == hashlib.md5(report.encode()).hexdigest() + "\n"
    assert run_and_read_reports() == first_run


def test_run_all_logs_failed_job_name(run, out, caplog):
    assert run("run-all {dump} {out} --league {dump}/missing") == 1
    assert "Job popularity_league failed" in caplog.text
    assert not (out / "popularity_league").exists()


def test_query_writes_parquet_and_persists_table(
    spark, run, out, tmp_path, awkward_dir
):
    assert run(f"query upsert_titles {awkward_dir} {{out}} --store {{dump}}/table") == 0
    assert_same_table(
        spark.read.parquet(str(out)), run_sql("upsert_titles", awkward_dir)
    )
    assert (tmp_path / "table" / "rows").is_dir()
    assert run(f"query unknown {awkward_dir} {{dump}}/other") == 1


def test_stream_once_processes_available_data_and_stops(spark, run, out, tmp_path):
    (tmp_path / "inbox").mkdir()
    write_table(
        tmp_path / "inbox" / "a.parquet", "link_lines", [(1, "1: 2 3 3 5", "a", None)]
    )
    assert run("stream popularity-league {dump}/inbox {out} --once") == 1
    assert (
        run(
            "stream popularity-league {dump}/inbox {out} --once --league {dump}/misc/league.txt"
        )
        == 0
    )
    assert rows(LiveLeague(spark, str(out), []).current()) == [("2", 1, 0), ("3", 2, 1)]


def test_streams_and_queries_accept_n_where_supported(
    spark, run, out, tmp_path, tiny_dir
):
    assert run("stream top-popular-links {dump}/links {out} --text --once -n 2") == 0
    assert rows(LiveTopPages(spark, str(out)).current()) == [(1, 10, 2), (2, 3, 4)]
    assert run(f"query top_titles {tiny_dir} {{dump}}/top -n 1") == 0
    assert rows(spark.read.parquet(str(tmp_path / "top"))) == [(1, "red", 7)]
    assert run(f"query title_count {tiny_dir} {{dump}}/all -n 1") == 1


def test_compare_runs_reports_differences(spark, run, out, tmp_path):
    for name, lines in [("old", "1\n2\n"), ("new", "2\n")]:
        (tmp_path / name / "orphan_pages/result").mkdir(parents=True)
        (tmp_path / name / "orphan_pages/result/part-0").write_text(lines)
    assert run("compare-runs {dump}/old {dump}/missing {out}") == 1
    assert run("compare-runs {dump}/old {dump}/new {out}") == 0
    assert [row[:5] for row in rows(spark.read.parquet(str(out)))] == [
        ("orphan_pages", "1", 1, 0, True)
    ]


def test_stream_reads_one_text_file_per_batch(spark, run, out):
    assert (
        run(
            "stream title-count {dump}/titles {out} --text --once --files-per-batch 1 "
            + SIDE_FILES
        )
        == 0
    )
    job = LiveWordCounts(spark, str(out), WordRules(""))
    assert job.table.latest_version() == 1
    assert (
        "".join(f"{word}\t{cnt}\n" for word, cnt, _ in rows(job.current()))
        == JOBS["title-count"][1]
    )


def test_exported_dump_and_saved_backlinks_are_valid_text_inputs(
    spark, run, out, tmp_path, awkward_dir
):
    assert run(f"export {awkward_dir} {{dump}}/exported") == 0
    assert run("top-counts {dump}/exported/counts {out}") == 0
    assert_same_table(
        spark.read.parquet(str(out)), run_sql("top_saved_counts", awkward_dir)
    )
    assert (
        run(
            f"query backlink_index {awkward_dir} {{dump}}/index --store {{dump}}/backlinks"
        )
        == 0
    )
    backlinks = link_edges(read_adjacency(spark, str(tmp_path / "backlinks")))
    links = run_sql("link_multiplicity", awkward_dir).select(["src", "dst"])
    assert rows(backlinks.select("dst", "src")) == rows(links)


def test_module_entry_point_lists_all_queries():
    listing = subprocess.check_output(
        [sys.executable, "-m", "linklore", "list"],
        cwd=Path(linklore.__file__).parents[1],
        text=True,
    )
    assert [line.split()[0] for line in listing.splitlines()] == list(
        discover_queries()
    )
