"""Tests for the Spark workload of handler passes, based on the physical plans of their table writes."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, xxhash64

from perdure.functions.tasks import build_outcome
from perdure.operators.ordering import BLOCK_ROWS_SETTING
from perdure.plans.runner import HandlerRunner
from tests.rows import timestamp_at, corrupt_parquet_files, values


@pytest.fixture
def session(spark):
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.debug.maxToStringFields", "1000")
    return isolated_session


@pytest.fixture
def writes(monkeypatch):
    """Capture the path and physical plan of every Parquet write."""
    captured_writes = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, path, *args, **kwargs):
        captured_writes.append(
            (path, writer._df._jdf.queryExecution().executedPlan().toString())
        )
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return captured_writes


def create_started_executions(session, count):
    return (
        session.range(count, numPartitions=1)
        .toDF("execution_id")
        .withColumn("started_at", lit(timestamp_at(0)))
    )


def wait_and_report_handler(ctx):
    ctx.log("begin")
    return {"woke_at": ctx.wait("nap", 10)}


def test_replay_does_not_auto_broadcast_based_on_file_size(session, tmp_path, writes):
    runner = HandlerRunner(
        session,
        wait_and_report_handler,
        str(tmp_path),
        keep_replayed_lines=True,
        stepwise=True,
    )
    original_conf = session.conf.getAll
    runner.run(
        create_started_executions(session, 30_000).withColumn(
            "execution_id", xxhash64("execution_id")
        ),
        timestamp_at(10),
    )
    assert values(runner.log.read().groupBy("run_no", "line_no").count()) == [
        (1, 1, 30_000),
        (2, 1, 30_000),
    ]
    (replay_plan,) = (plan for _, plan in writes if "_stored" in plan)
    assert not re.search(r"BroadcastExchange.*\n.*collect_list", replay_plan)
    assert not any("Join" in plan for path, plan in writes if "/log/" in path)
    assert session.conf.getAll == original_conf


def test_replay_aggregates_journal_without_extra_shuffle(session, tmp_path, writes):
    runner = HandlerRunner(
        session, wait_and_report_handler, str(tmp_path), stepwise=True
    )
    assert (
        values(
            runner.run(create_started_executions(session, 2), timestamp_at(10)),
            "output.woke_at",
        )
        == [timestamp_at(10)] * 2
    )
    (replay_plan,) = (
        plan
        for _, plan in writes
        if re.search(r"FileScan parquet \[[^\]]*op_action", plan)
    )
    assert "_stored" in replay_plan and "ObjectHashAggregate" not in replay_plan
    assert not re.search(r"hashpartitioning\([^)]*op_id", replay_plan)


def test_replay_does_not_read_unused_items_of_completed_map(session, tmp_path):
    def handler(ctx):
        doubled = ctx.map("double", lit([1, 2, 3]), lambda _scope, n, _idx: 2 * n)
        return {
            "succeeded": doubled.decision["succeeded"],
            "woke_at": ctx.wait("nap", 10),
        }

    runner = HandlerRunner(session, handler, str(tmp_path))
    runner.run(create_started_executions(session, 1), timestamp_at(0))
    corrupt_parquet_files(tmp_path / "items")
    assert values(
        runner.run(create_started_executions(session, 1), timestamp_at(10)), "output.*"
    ) == [(3, timestamp_at(10))]


def test_entries_are_numbered_in_program_order_and_parsed_once(
    session, tmp_path, writes
):
    # Synthetic payload that mimics the format a pass uses to serialize its journal entries.
    entry_like_payload = lit('\n,{"slot":1}')

    def handler(ctx):
        for name in "ab":
            ctx.map(
                name,
                lit([0, 1, 2]),
                lambda scope, n, _idx: scope.step(n, build_outcome, entry_like_payload),
                flat=True,
            )
        return {"last": ctx.step("last", build_outcome, entry_like_payload)}

    session.conf.set(BLOCK_ROWS_SETTING, "2")
    runner = HandlerRunner(session, handler, str(tmp_path))
    runner.run(create_started_executions(session, 1), timestamp_at(0))
    expected_names = [None, *"a001122a", *"b001122b", "last", "last", None]
    assert values(runner.journal.read(), "seq", "op_name") == list(
        enumerate(expected_names, 1)
    )
    (plan,) = (plan for path, plan in writes if "/journal/" in path)
    assert plan.count("Generate posexplode(from_json") == 1
