"""Tests for running a handler as a streaming service."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import format_string

from perdure.jobs.reminders import await_callback_with_reminder
from perdure.streaming.handlers import HandlerService
from tests.rows import timestamp_at, make_execution, corrupt_parquet_files, values
from tests.test_streams import SECONDS_PER_DAY, FileStreamSource, wait_until

pytestmark = pytest.mark.independent


def create_file_sources(spark, base_dir):
    return FileStreamSource(
        spark, base_dir / "started", "executions"
    ), FileStreamSource(spark, base_dir / "sent", "callback_signals")


def test_executions_resume_on_signal_or_timer_and_survive_restart(spark, tmp_path):
    execution_source, signal_source = create_file_sources(spark, tmp_path)
    streams = (
        execution_source.stream.withColumn(
            "callback_id", format_string("cb-%d", "execution_id")
        ),
        signal_source.stream,
    )

    def create_service(**options):
        return HandlerService(
            spark, await_callback_with_reminder, str(tmp_path / "job"), **options
        )

    def collect_outputs(service):
        outputs_df = service.read().select("execution_id", "status", "output.*")
        return values(
            outputs_df, "execution_id", "status", "reminded_at", "payload", "ended_at"
        )

    # The clock stops just before the reminders are due, because a signal with that exact timestamp can still
    # arrive, as one does in the next batch.
    execution_source.deliver(
        make_execution(1),
        make_execution(2),
        make_execution(3),
        make_execution(4, started_at=timestamp_at(600)),
    )
    signal_source.deliver(
        (9, "cb-2", timestamp_at(600), "SUCCEED", "second"),
        (1, "cb-1", timestamp_at(5), "SUCCEED", "soon"),
    )
    first_output = (1, "SUCCEEDED", None, "soon", timestamp_at(5))
    assert collect_outputs(create_service().catch_up(*streams)) == [
        first_output,
        *((n, "PENDING", None, None, None) for n in (2, 3, 4)),
    ]

    execution_source.deliver(make_execution(1), make_execution(3))
    signal_source.deliver(
        (8, "cb-2", timestamp_at(600), "SUCCEED", "first"),
        (10, "cb-none", timestamp_at(700), "HEARTBEAT"),
    )
    failing_service = create_service()
    failing_service._open.replace = lambda *_args, **_metrics: 1 / 0
    with pytest.raises(StreamingQueryException):
        failing_service.catch_up(*streams)
    assert values(
        failing_service.read().filter("status = 'SUCCEEDED'"), "execution_id"
    ) == [1, 2]

    service = create_service(as_of=timestamp_at(SECONDS_PER_DAY + 600)).catch_up(
        *streams
    )
    assert collect_outputs(service) == [
        first_output,
        (2, "SUCCEEDED", None, "first", timestamp_at(600)),
        (3, "SUCCEEDED", timestamp_at(600), None, timestamp_at(SECONDS_PER_DAY)),
        (4, "PENDING", timestamp_at(1_200), None, None),
    ]
    reminders_df = service.runner.journal.read().filter(
        "op_name = 'remind' AND op_action = 'START'"
    )
    assert values(reminders_df, "execution_id") == [3, 4]
    assert values(service.open_callbacks()) == [(4, "cb-4")]
    assert set(values(service._open.read(), "execution_id")) == {4}


def test_micro_batch_skips_files_older_than_oldest_resumed_execution(spark, tmp_path):
    execution_source, signal_source = create_file_sources(spark, tmp_path)

    def process_batch(*execution_ids, day):
        execution_source.deliver(
            *(
                make_execution(n, started_at=timestamp_at(n * SECONDS_PER_DAY))
                for n in execution_ids
            )
        )
        service = HandlerService(
            spark,
            lambda ctx: {"at": ctx.wait("nap", 60)},
            str(tmp_path / "job"),
            timestamp_at(day * SECONDS_PER_DAY),
        )
        return service.catch_up(execution_source.stream, signal_source.stream)

    assert values(process_batch(1, day=2).read(), "execution_id", "status") == [
        (1, "SUCCEEDED")
    ]
    for table in ("runs", "outputs", "journal", "admitted"):
        corrupt_parquet_files(tmp_path / "job" / table)

    # Execution 2 is redelivered while it is waiting, then 2 and 3 are both redelivered after they complete.
    process_batch(2, day=2)
    process_batch(2, 3, day=4)
    runner = process_batch(2, 3, day=9).runner
    assert values(runner.outputs(since_pass=2), "execution_id", "status") == [
        (2, "SUCCEEDED"),
        (3, "SUCCEEDED"),
    ]
    assert values(runner.runs.rows_from(2), "execution_id", "run_no") == [
        (2, 1),
        (2, 2),
        (3, 1),
    ]


def test_idle_service_advances_with_wall_clock(spark, tmp_path):
    execution_source, signal_source = create_file_sources(spark, tmp_path)
    execution_source.deliver(make_execution(1, started_at=datetime.now(UTC)))
    job_dir = str(tmp_path / "job")
    service = HandlerService(
        spark, lambda ctx: {"at": ctx.wait("nap", 20)}, job_dir, max_lag=timedelta(0)
    )
    query = service.start(
        execution_source.stream, signal_source.stream, processingTime="2 seconds"
    )
    try:
        wait_until(lambda: service._open.commits and service._open.is_empty)
    finally:
        query.stop()
    assert (
        values(service.read(), "status") == ["SUCCEEDED"]
        and service.runner.runs.commit_count <= 2
    )
