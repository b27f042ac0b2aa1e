"""Tests that streaming jobs match their batch results regardless of row order, micro-batch boundaries, or restarts."""

import time
from datetime import UTC, date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import collect_list, sort_array

from perdure.functions.backoff import FixedBackoff
from perdure.functions.completion import CompletionRule
from perdure.jobs.catalog import JOBS, get_job_sql
from perdure.jobs.inboxes import follow_status_changes, store_update_stream
from perdure.jobs.retries import full_progress_condition
from perdure.sources.export import read_stream
from perdure.sources.ledger import Ledger
from perdure.streaming.archive import ExecutionArchive
from perdure.streaming.completion import StreamingCompletionTracker
from perdure.streaming.history import HistoryProgressTracker
from perdure.streaming.journal import (
    JournalAppender,
    LifecycleMetrics,
    StreamingOperationStates,
    StatusChangeFeed,
)
from perdure.streaming.timers import RetryQueue, WaitTimers
from perdure.streaming.watches import StreamingWatchEvaluator
from tests.compare import assert_same_rows
from tests.rows import (
    create_arrow_table,
    timestamp_at,
    create_df,
    corrupt_parquet_files,
    update,
    values,
)

SECONDS_PER_DAY = 86_400
STREAMING_TABLES = (
    "operation_updates",
    "callback_signals",
    "poll_readings",
    "item_reports",
    "history_events",
)
STATIC_TABLES = ("executions", "fanouts", "fanout_items")


class FileStreamSource:
    """A streaming source directory that receives one Parquet file per `deliver` call."""

    def __init__(self, spark, folder, table="operation_updates"):
        folder.mkdir()
        self.folder, self.table = folder, table
        self.stream = read_stream(spark, table, str(folder))

    def deliver(self, *rows):
        # Write to a temporary file and rename it so a running stream never reads a partial file.
        pq.write_table(create_arrow_table(self.table, rows), self.folder / "_draft")
        (self.folder / "_draft").rename(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )
        return self.stream


def wait_until(condition, timeout_seconds=180):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox")


def run_in_three_micro_batches(spark, job_name, source_dir, work_dir):
    work_dir.mkdir()
    for table in STATIC_TABLES:
        pq.write_table(
            pq.read_table(f"{source_dir}/{table}.parquet"),
            work_dir / f"{table}.parquet",
        )
    for batch_no in range(3):
        for table in STREAMING_TABLES:
            rows = pq.read_table(f"{source_dir}/{table}.parquet")
            table_dir = work_dir / f"{table}.parquet"
            table_dir.mkdir(exist_ok=True)
            pq.write_table(
                rows.take(list(range(batch_no, len(rows), 3))),
                table_dir / f"{batch_no}.parquet",
            )
        result_df = JOBS[job_name](spark, str(work_dir), out_dir=str(work_dir / "out"))
    return result_df.toArrow()


def test_journal_deduplicates_updates_that_arrive_far_apart(spark, tmp_path, inbox):
    early_update = update(1, "START", payload="é")
    later_update = update(9_000_000, "SUCCEED")
    for batch in (
        [early_update, early_update],
        [later_update],
        [early_update, update(2, "RETRY")],
    ):
        inbox.deliver(*batch)
        result_df = store_update_stream(spark, str(inbox.folder), str(tmp_path))
    assert values(result_df, "seq", "payload_bytes") == [
        (1, 2),
        (2, None),
        (9_000_000, None),
    ]
    stored_df = JournalAppender(spark, str(tmp_path)).read()
    assert_same_rows(
        stored_df,
        create_df(
            "operation_updates", [early_update, update(2, "RETRY"), later_update]
        ),
    )


def crash_after_next_commit(monkeypatch):
    original_append = Ledger.append

    def append_then_crash(*args, **kwargs):
        original_append(*args, **kwargs)
        raise RuntimeError("made-up crash")

    monkeypatch.setattr(Ledger, "append", append_then_crash)


def test_change_feed_recovers_from_crash_between_commits(
    spark, tmp_path, inbox, monkeypatch
):
    StatusChangeFeed(spark, str(tmp_path)).catch_up(
        inbox.deliver(update(2, "START"), update(3, "START", "b"))
    )
    inbox.deliver(
        update(5, "SUCCEED"), update(6, "RETRY", "b"), update(7, "START", "b")
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_after_next_commit(patch)
        StatusChangeFeed(spark, str(tmp_path)).catch_up(inbox.stream)

    inbox.deliver(update(4, "FAIL"), update(1, "FAIL", "c"))
    feed_df = follow_status_changes(spark, str(inbox.folder), str(tmp_path))
    assert values(feed_df, "delivery_no", "op_id", "old_status", "new_status") == [
        (1, "a", None, "STARTED"),
        (1, "b", None, "STARTED"),
        (2, "a", "STARTED", "SUCCEEDED"),
        (3, "c", None, "FAILED"),
    ]


def test_change_feed_maintains_state_without_python_udfs(
    spark, tmp_path, inbox, capsys
):
    batches = [
        [update(2, "START"), update(3, "PAUSE", "b")],
        [update(1, "FAIL"), update(2, "START")],
        [update(4, "RETRY"), update(5, "READY")],
        [update(6, "SUCCEED"), update(7, "STOP", "b")],
    ]
    for rows in batches:
        job = StatusChangeFeed(spark, str(tmp_path))
        query = job.start(inbox.deliver(*rows), availableNow=True)
        query.awaitTermination()
    assert values(job.read(), "delivery_no", "op_id", "old_status", "new_status") == [
        (1, "a", None, "STARTED"),
        (1, "b", None, "UNKNOWN"),
        (3, "a", "STARTED", "READY"),
        (4, "a", "READY", "SUCCEEDED"),
        (4, "b", "UNKNOWN", "STOPPED"),
    ]
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "PySpark" not in plan and "Arrow" not in plan


def test_state_is_preserved_when_committed_batch_is_replayed(
    spark, tmp_path, inbox, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_after_next_commit(patch)
        StreamingOperationStates(spark, str(tmp_path)).catch_up(
            inbox.deliver(update(1, "RETRY"), update(2, "RETRY"))
        )
    states_df = (
        StreamingOperationStates(spark, str(tmp_path))
        .catch_up(inbox.deliver(update(2, "RETRY"), update(3, "FAIL")))
        .read()
    )
    assert values(states_df, "status", "attempt", "started_at") == [
        ("FAILED", 3, timestamp_at(1))
    ]


@pytest.mark.independent
def test_persisted_timers_fire_on_monotonic_clock_not_event_time(spark, tmp_path):
    def make_wait_update(seq, op_id, seconds):
        return update(seq, "START", op_id, op_type="WAIT", wait_seconds=seconds)

    def get_fired_op_ids(as_of_seconds):
        timers = WaitTimers(
            spark, str(tmp_path), as_of=timestamp_at(as_of_seconds)
        ).catch_up(inbox.stream)
        return values(timers.read().filter("status = 'FIRED'"), "op_id")

    # The "skewed" wait has an event time far ahead of the clock and must not make other timers fire early.
    inbox = FileStreamSource(spark, tmp_path / "inbox")
    inbox.deliver(
        make_wait_update(0, "short", 50),
        make_wait_update(60, "long", 900),
        make_wait_update(5_000, "skewed", 1),
        make_wait_update(70, "longest", 2_000),
    )
    assert get_fired_op_ids(60) == ["short"]
    assert get_fired_op_ids(960) == ["long", "short"]
    inbox.deliver(make_wait_update(1, "late", 500), make_wait_update(80, "longest", 1))
    assert get_fired_op_ids(0) == ["late", "long", "short"]


@pytest.mark.independent
def test_running_stream_fires_timers_while_idle(spark, tmp_path):
    inbox = FileStreamSource(spark, tmp_path / "inbox")
    timers = WaitTimers(spark, str(tmp_path))
    query = timers.start(inbox.stream, processingTime="1 second")
    try:
        wait_until(lambda: timers.table.ledger.commits)
        wait_fields = {"op_type": "WAIT", "ts": datetime.now(UTC)}
        inbox.deliver(
            *(
                update(n, "START", str(n), wait_seconds=n, **wait_fields)
                for n in range(2, 120, 2)
            )
        )
        wait_until(
            lambda: sum(commit.row_count > 0 for commit in timers.table.ledger.commits)
            > 1
        )
    finally:
        query.stop()
    versions_df = (
        timers.table.ledger.read()
        .groupBy("op_id")
        .agg(sort_array(collect_list("status")).alias("statuses"))
    )
    assert ["FIRED", "WAITING"] in values(versions_df, "statuses")


@pytest.mark.independent
def test_retry_becomes_ready_when_due(spark, tmp_path):
    stream = FileStreamSource(spark, tmp_path / "inbox").deliver(
        update(0, "RETRY", error={"error_type": "Timeout"})
    )
    for now, status in (
        (timestamp_at(10) - timedelta(microseconds=1), "PENDING"),
        (timestamp_at(10), "READY"),
    ):
        queue = RetryQueue(
            spark,
            str(tmp_path),
            FixedBackoff(max_attempts=2, delay_seconds=10),
            as_of=now,
        )
        assert values(queue.catch_up(stream).read(), "status") == [status]


@pytest.mark.independent
def test_late_terminal_event_truncates_multi_page_history(spark, tmp_path):
    inbox = FileStreamSource(spark, tmp_path / "inbox", "history_events")
    tracker = HistoryProgressTracker(spark, str(tmp_path))
    step_events = [
        (1, event_no, timestamp_at(0), "STEP_STARTED")
        for event_no in range(50_000)
        if event_no != 20_000
    ]
    tracker.catch_up(
        inbox.deliver(*step_events, (1, 50_000, timestamp_at(9), "EXECUTION_FAILED"))
    )
    assert values(tracker.read()) == [
        (1, "EXECUTION_FAILED", timestamp_at(9), 50_000, 50_000, False)
    ]
    tracker.catch_up(
        inbox.deliver(
            (1, 20_000, timestamp_at(5), "EXECUTION_STOPPED"), *step_events[::1_000]
        )
    )
    assert values(tracker.read()) == [
        (1, "EXECUTION_STOPPED", timestamp_at(5), 20_001, 20_000, True)
    ]


def test_hooks_run_for_each_batch_and_cannot_fail_the_job(spark, tmp_path, inbox):
    hook_calls = []

    def failing_hook(_batch_no, _counts_df):
        raise RuntimeError("made-up hook failure")

    hooks = [
        failing_hook,
        lambda batch_no, counts_df: hook_calls.append(
            (batch_no, values(counts_df, "starts", "failures"))
        ),
    ]
    job = LifecycleMetrics(spark, str(tmp_path), create_df("executions", []), hooks)
    reports = []
    with job.reporting_to(lambda _report: 1 / 0, reports.append):
        job.catch_up(inbox.deliver(update(1, "START")))
        job.catch_up(inbox.deliver(update(1, "START"), update(2, "STOP")))
        wait_until(lambda: len(reports) == 2)
    input_counts = {report.delivery_no: report.arrivals[0] for report in reports}
    assert [
        (batch_no, counts["starts"], counts["failures"])
        for batch_no, counts in input_counts.items()
    ] == [(1, 1, 0), (2, 1, 1)]
    assert hook_calls == [(1, [(1, 0)]), (2, [(0, 1)])]
    assert values(job.read(), "hour_start", "workflow", "update_count") == [
        (timestamp_at(0), None, 2)
    ]


def generate_scattered_keys(batch_no):
    """Return 20 keys spread across the ID range: ten new to this batch and ten shared with the previous one."""
    return [hash((n, 7)) for n in range(10 * batch_no, 10 * batch_no + 20)]


def create_completion_tracker(spark, output_dir):
    keys = sorted(
        {key for batch_no in range(20) for key in generate_scattered_keys(batch_no)}
    )
    fanouts_df, items_df = (
        create_df("fanout_id bigint", [(key,) for key in keys * count])
        for count in (1, 2)
    )
    return StreamingCompletionTracker(
        spark, output_dir, fanouts_df, items_df, CompletionRule()
    )


def create_progress_watches(spark, output_dir):
    return StreamingWatchEvaluator(spark, output_dir, full_progress_condition())


def make_start_update_factory(op_type):
    return lambda key, seq: update(
        seq, "START", str(seq), execution_id=key, op_type=op_type, callback_id=str(key)
    )


def test_closed_executions_are_archived_and_late_updates_correct_the_archive(
    spark, tmp_path, inbox, monkeypatch
):
    def make_terminal_update(execution_id, seq, day):
        return update(
            seq,
            "SUCCEED",
            "own",
            execution_id=execution_id,
            op_type="EXECUTION",
            ts=timestamp_at(day * SECONDS_PER_DAY),
        )

    def restart_job():
        return ExecutionArchive(spark, str(tmp_path / "job"))

    start_updates = [update(2, "START", execution_id=n) for n in (1, 2, 3, 4)]
    job = restart_job().catch_up(
        inbox.deliver(
            *start_updates,
            make_terminal_update(1, 9, day=0),
            make_terminal_update(2, 9, day=0),
        )
    )
    assert values(job.live(), "execution_id") == [3, 4]

    inbox.deliver(
        *start_updates,
        update(3, "SUCCEED"),
        update(1, "START", "b"),
        make_terminal_update(2, 10, day=1),
        make_terminal_update(3, 9, day=2),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Ledger, "replace", lambda *_: 1 / 0)
        restart_job().catch_up(inbox.stream)
    job = restart_job().catch_up(inbox.stream)
    assert values(job.live(), "execution_id") == [4]
    assert values(job.read()) == [
        (1, "ARCHIVE", 1, date(2026, 3, 1), 2, 4, 3, 1),
        (2, "ARCHIVE", 1, date(2026, 3, 2), 1, 3, 2, 1),
        (3, "ARCHIVE", 2, date(2026, 3, 3), 0, 2, 2, 1),
        (4, "LIVE", None, None, None, 1, 1, 1),
    ]
    corrupt_parquet_files(
        tmp_path / "job" / "archive",
        lambda table: table["closed_on"][0].as_py() != date(2026, 3, 1),
    )
    assert values(
        job.archived(date(2026, 3, 1)), "op_id", "execution_id", "status"
    ) == [
        ("a", 1, "SUCCEEDED"),
        ("b", 1, "STARTED"),
        ("own", 1, "SUCCEEDED"),
    ]
