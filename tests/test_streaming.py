"""Tests that streaming jobs recover from failures and handle time boundaries correctly."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from linklore.operators.joins import MAX_INLINE_VALUES
from linklore.plans.settings import overriding
from linklore.sources.crawl import SCHEMAS, Crawl
from linklore.sources.versioned import VersionedTable
from linklore.streaming.change_log import ChangeLog
from linklore.streaming.dumps import (
    LiveLeague,
    LiveOrphans,
    LiveTopPages,
    LiveWordCounts,
)
from linklore.streaming.edits import EditBursts, LinkReverts
from linklore.streaming.inbox import read_inbox
from linklore.streaming.launch import STREAMS
from tests.crawls import START, make_edge_case_tables, write_table
from tests.helpers import assert_same_table, rows, run_sql

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Yield a function that writes rows to the inbox and runs the job with an ``availableNow`` trigger."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def run(job, table, values):
        write_table(inbox / f"{len(list(inbox.iterdir()))}.parquet", table, values)
        query = job.start(
            read_inbox(spark, str(inbox), SCHEMAS[table]), availableNow=True
        )
        query.awaitTermination()
        return query

    with overriding(
        spark, {"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"}
    ):
        yield run


def at(minutes):
    return START + timedelta(minutes=minutes)


def edit(change_id, minute, link_count=1, received=None):
    return (
        change_id,
        1,
        2,
        link_count,
        at(minute),
        at(minute if received is None else received),
    )


def link_lines(*lines):
    return [(line_id, line, "file", None) for line_id, line in enumerate(lines)]


@pytest.mark.parametrize("name", STREAMS)
def test_recovers_from_failure_between_publish_and_commit(
    spark, awkward_dir, path, deliver, monkeypatch, name
):
    job_type, table = STREAMS[name]
    crawl = Crawl(spark, awkward_dir)
    extra_args = {
        LiveWordCounts: [crawl.word_rules()],
        LiveLeague: [crawl.league("string")],
    }
    job = job_type(spark, path, *extra_args.get(job_type, []))
    values = sorted(make_edge_case_tables()[table], key=lambda row: row[-1] or START)
    batch_size = len(values) // 3
    original_publish = job._publish

    def publish_then_fail(batch, version):
        original_publish(batch, version)
        raise RuntimeError("made-up stop")

    deliver(job, table, values[:batch_size])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up stop"
    ):
        patch.setattr(job, "_publish", publish_then_fail)
        deliver(job, table, values[batch_size:-batch_size])
    deliver(job, table, values[-batch_size:])
    assert_same_table(
        job.current(), run_sql("stream_" + name.replace("-", "_"), awkward_dir)
    )


def test_orphan_is_removed_after_inbound_link_arrives(spark, path, deliver):
    job = LiveOrphans(spark, path)
    deliver(job, "link_lines", link_lines("1: 3", "2:"))
    assert rows(job.current()) == [(1, 1), (2, 1)]
    deliver(job, "link_lines", link_lines("3: 1", "2:"))
    assert rows(job.current()) == [(2, 2)]


def test_top_pages_are_published_after_each_batch(spark, path, deliver):
    job = LiveTopPages(spark, path, n=2)
    deliver(job, "link_lines", link_lines("9: 1 1 1 2 2 3"))
    assert rows(job.current()) == [(1, 2, 2), (2, 1, 3)]
    deliver(job, "link_lines", link_lines("9: 3"))
    assert rows(job.current()) == [(1, 3, 2), (2, 1, 3)]


def test_ranks_league_above_inline_limit(spark, path, deliver):
    job = LiveLeague(
        spark, path, spark.range(MAX_INLINE_VALUES + 1).selectExpr("string(id)")
    )
    deliver(job, "link_lines", link_lines("1: 2 3 3 03 999999"))
    assert rows(job.current()) == [("2", 1, 0), ("3", 2, 1)]


def test_change_log_accepts_very_late_edits_and_drops_duplicates(spark, path, deliver):
    job = ChangeLog(spark, path)
    first = edit(1, 0)
    invalid = edit(2, 0, link_count=-1)
    deliver(job, "link_changes", [first, invalid, edit(3, 90 * MINUTES_PER_DAY)])
    deliver(
        job,
        "link_changes",
        [edit(4, 91 * MINUTES_PER_DAY, received=93 * MINUTES_PER_DAY)],
    )
    deliver(job, "link_changes", [first, invalid, edit(5, 1, received=0)])
    statuses = ["on_time", "invalid", "on_time", "late", "early"]
    assert rows(job.current().select("change_id", "status")) == list(
        enumerate(statuses, 1)
    )
    assert rows(job.quarantine.read().select("change_id")) == [(2,)]


def test_delayed_edit_merges_bursts_and_old_bursts_are_evicted_from_state(
    spark, path, deliver
):
    job = EditBursts(spark, path)
    deliver(
        job, "link_changes", [edit(1, 0), edit(2, 60, link_count=0), edit(3, 90.01)]
    )
    assert job.current().count() == 3
    deliver(
        job,
        "link_changes",
        [edit(4, 30, received=MINUTES_PER_DAY + 30), edit(5, 3 * MINUTES_PER_DAY)],
    )
    deliver(job, "link_changes", [edit(6, 3 * MINUTES_PER_DAY + 1)])
    finalized = [(1, at(0), at(60), 3, 1), (1, at(90.01), at(90.01), 1, 0)]
    assert rows(job.table.read()) == finalized
    assert rows(job.current()) == [
        *finalized,
        (1, at(3 * MINUTES_PER_DAY), at(3 * MINUTES_PER_DAY + 1), 2, 0),
    ]


def test_revert_window_is_inclusive_regardless_of_arrival_order(spark, path, deliver):
    job = LinkReverts(spark, path)
    removal_minutes = {1: 50, 3: 50, 4: 110, 5: 110.01, 6: 49}
    deliver(
        job,
        "link_changes",
        [edit(change_id, minute, 0) for change_id, minute in removal_minutes.items()],
    )
    deliver(job, "link_changes", [edit(7, MINUTES_PER_DAY + 50)])
    deliver(job, "link_changes", [edit(8, MINUTES_PER_DAY + 50)])
    deliver(
        job,
        "link_changes",
        [
            edit(2, 50, received=MINUTES_PER_DAY + 50),
            edit(9, 9 * MINUTES_PER_DAY),
            edit(10, 10 * MINUTES_PER_DAY, 0),
        ],
    )
    assert rows(job.current().select("set_id", "removal_id")) == [(2, 3), (2, 4)]
    progress = deliver(
        job, "link_changes", [edit(11, 11 * MINUTES_PER_DAY)]
    ).lastProgress
    assert all(0 <= operator.numRowsTotal <= 4 for operator in progress.stateOperators)


def test_reverts_use_one_state_store_and_retain_only_matchable_edits(
    spark, path, deliver
):
    job = LinkReverts(spark, path)
    query = deliver(
        job,
        "link_changes",
        [
            edit(1, 0),
            edit(2, 2 * MINUTES_PER_DAY + 59),
            edit(3, 3 * MINUTES_PER_DAY + 119),
        ],
    )
    assert [
        operator.operatorName for operator in query.lastProgress.stateOperators
    ] == ["dedupe"]
    deliver(
        job,
        "link_changes",
        [edit(4, 2 * MINUTES_PER_DAY + 119, 0, received=3 * MINUTES_PER_DAY + 119)],
    )
    assert rows(job.current().select("set_id", "removal_id")) == [(2, 4)]
    assert rows(job.recent.read().select("change_id")) == [(2,), (3,), (4,)]


def test_reverts_skip_nulls_and_duplicates_and_resume_after_failed_write(
    spark, path, deliver, monkeypatch
):
    def fail_on_reverts_upsert(table, changes, version):
        if "set_id" in changes.columns:
            raise RuntimeError("made-up stop")
        original_upsert(table, changes, version)

    original_upsert = VersionedTable.upsert
    removal = edit(3, 20, 0)
    with_nulls = [
        (10 + index, *removal[1:index], None, *removal[index + 1 :])
        for index in range(1, 5)
    ]
    deliver(
        LinkReverts(spark, path),
        "link_changes",
        [*with_nulls, edit(9, 0, link_count=-1)],
    )
    deliver(
        LinkReverts(spark, path), "link_changes", [edit(1, 20), edit(1, 20), removal]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up stop"
    ):
        patch.setattr(VersionedTable, "upsert", fail_on_reverts_upsert)
        deliver(
            LinkReverts(spark, path),
            "link_changes",
            [removal, edit(4, 70), edit(5, 75, 0)],
        )
    deliver(
        job := LinkReverts(spark, path),
        "link_changes",
        [edit(5, 75, 0), edit(6, 100, 0)],
    )
    assert rows(job.current().select("set_id", "removal_id")) == [
        (1, 3),
        (1, 5),
        (4, 5),
        (4, 6),
    ]
