"""Tests for handler logging and run lifecycle hooks."""

import pytest
from pyspark.sql.functions import col, format_string, lit, when

from perdure.functions.backoff import NO_RETRY
from perdure.functions.tasks import build_outcome, python_task
from perdure.operators.logs import enrich_logs
from perdure.plans.runner import HandlerRunner
from tests.rows import timestamp_at, make_execution, create_df, values
from tests.test_handlers import RETRY_EVERY_TEN_SECONDS, executions

pytestmark = pytest.mark.independent


def test_replayed_logs_are_suppressed_and_step_logs_are_kept(spark, tmp_path):
    @python_task("int")
    def divide(log, attempt):
        log(f"dividing by {attempt - 1}", "DEBUG")
        return 6 // (attempt - 1)

    def handler(ctx):
        def run_child(child_ctx):
            child_ctx.log("enter")
            return child_ctx.step(
                "divide",
                divide,
                child_ctx.step_log,
                child_ctx.attempt,
                retry=RETRY_EVERY_TEN_SECONDS,
            )

        ctx.log(format_string("begin %d", "n"))
        ctx.log(when(col("n") < 0, "never"))
        ctx.child("work", run_child)
        was_replaying = ctx.is_replaying()
        ctx.step("new", build_outcome, lit(1), retry=NO_RETRY)
        ctx.log("it's done", "WARN")
        return {"before": was_replaying, "after": ctx.is_replaying()}

    for seconds in (0, 10, 20):
        runner = HandlerRunner(spark, handler, str(tmp_path))
        outputs = runner.run(executions(7), timestamp_at(seconds))
    assert values(outputs, "output.*") == [(True, False)]
    logs = runner.log.read()
    assert values(
        logs, "10 * run_no + line_no", "severity", "message", "op_name", "attempt", "ts"
    ) == [
        (11, "INFO", "begin 7", None, None, timestamp_at(0)),
        (12, "INFO", "enter", "work", None, timestamp_at(0)),
        (13, "DEBUG", "dividing by 0", "divide", 1, timestamp_at(0)),
        (23, "DEBUG", "dividing by 1", "divide", 2, timestamp_at(10)),
        (24, "WARN", "it's done", None, None, timestamp_at(10)),
    ]
    raw_logs = logs.select(
        "line_id", "invocation_id", "ts", "op_id", "severity", "message"
    )
    enriched_logs = enrich_logs(
        raw_logs,
        runner.runs.read(),
        create_df("executions", [make_execution(7)]),
        runner.journal.read(),
    )
    context_columns = ("line_id", "execution_id", "op_name", "attempt")
    assert values(enriched_logs, *context_columns) == values(logs, *context_columns)


def test_map_items_replay_independently_and_replayed_logs_can_be_kept(spark, tmp_path):
    def handler(ctx):
        def log_and_wait(item_ctx, seconds, _idx):
            item_ctx.log(format_string("nap %d", seconds))
            item_ctx.wait("nap", seconds)

        return {
            "naps": ctx.map(
                "naps", lit([5, 20, 1]), log_and_wait, max_concurrency=2
            ).total
        }

    runner = HandlerRunner(spark, handler, str(tmp_path), keep_replayed_lines=True)
    for seconds in (0, 10):
        runner.run(executions(1), timestamp_at(seconds))
    assert values(
        runner.log.read(), "10 * run_no + line_no", "message", "op_name", "is_replay"
    ) == [
        (11, "nap 5", "naps-iteration-0", False),
        (12, "nap 20", "naps-iteration-1", False),
        (21, "nap 5", "naps-iteration-0", True),
        (22, "nap 20", "naps-iteration-1", True),
        (23, "nap 1", "naps-iteration-2", False),
    ]
