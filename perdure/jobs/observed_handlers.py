"""Handlers instrumented with lifecycle hooks and logging.

Both jobs run stepwise, so every delay or wait ends a run and the next one replays from the journal.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string

from perdure.functions.backoff import NO_RETRY
from perdure.functions.tasks import TaskLogger, build_outcome
from perdure.functions.times import MAX_TIMESTAMP, timestamp_lit
from perdure.jobs.defaults import AS_OF
from perdure.jobs.fanout_handlers import ITEM_RETRY
from perdure.jobs.pricing import call_service
from perdure.plans.context import Context
from perdure.plans.hooks import Hooks
from perdure.plans.runner import HandlerRunner
from perdure.sources.export import ExportReader
from perdure.sources.ledger import Ledger, publish
from perdure.sources.storage import resolve_job_dir

COOL_DOWN_SECONDS = 60
REST_SECONDS = 10

_AUDIT_SCHEMA = """
    fanout_id bigint, run_no int, hook string, op_name string, attempt int, status string, error_type string
"""


def _raise_connection_error(_runs: DataFrame) -> None:
    raise ConnectionError("no monitoring service is set up")


# Simulates a monitoring service outage, which must not affect executions or other hooks.
FAILING_MONITOR_HOOKS = Hooks(run_start=_raise_connection_error)


def hooks_handler_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hooks: Sequence[Hooks] = (FAILING_MONITOR_HOOKS,),
) -> DataFrame:
    """Call the service for each fan-out's items in parallel and return the events recorded by the audit hooks.

    The audit hooks are registered after the caller's `hooks`.
    """
    export = ExportReader(spark, data_dir)
    job_dir = resolve_job_dir(spark, "hooked-handlers", out_dir)
    items_df = export["fanout_items"].selectExpr(
        "fanout_id AS execution_id", "item_id", "faults"
    )

    def call_service_for_item(ctx: Context, item: Column, _idx: Column) -> Column:
        return ctx.step(
            format_string("call-%d", item["item_id"]),
            call_service,
            item,
            ctx.attempt,
            retry=ITEM_RETRY,
        )

    def process_items(ctx: Context) -> dict[str, Column]:
        fanout_result = ctx.all_of("work", items_df, call_service_for_item)
        return {
            "served": fanout_result.total,
            "ready_at": ctx.wait("pause", COOL_DOWN_SECONDS),
        }

    audit_log = Ledger(spark, f"{job_dir}/audit")
    audit_hooks = replace(Hooks.for_all(audit_log.append), operation_change=None)
    runner = HandlerRunner(
        spark, process_items, job_dir, hooks=[*hooks, audit_hooks], stepwise=True
    )
    runner.run(
        export["fanouts"].selectExpr(
            "fanout_id AS execution_id", "created_at AS started_at"
        ),
        MAX_TIMESTAMP,
    )
    if audit_log.is_empty:
        return spark.createDataFrame([], _AUDIT_SCHEMA)
    return audit_log.read().selectExpr(
        *(
            "execution_id AS fanout_id",
            "run_no",
            "hook",
            "if(op_id IS NULL, 'handler', op_name) AS op_name",
        ),
        *(
            "attempt",
            "status",
            "if(status = 'FAILED', error.error_type, NULL) AS error_type",
        ),
    )


def _call_service_with_logging(
    log: TaskLogger, item: Column, attempt: Column
) -> Column:
    log("try")
    return call_service(item, attempt)


def process_item_with_logging(ctx: Context) -> dict[str, Column]:
    """Call the service for one item, wait, and confirm, logging each stage."""

    def call_in_child_context(child_ctx: Context) -> Column:
        child_ctx.log("enter")
        attempts = child_ctx.step(
            "call",
            _call_service_with_logging,
            child_ctx.step_log,
            col("item"),
            child_ctx.attempt,
            retry=ITEM_RETRY,
        )
        child_ctx.log("leave")
        return attempts

    ctx.log("begin")
    attempts = ctx.child("work", call_in_child_context)
    ctx.wait("rest", REST_SECONDS)
    ctx.log("woke")
    confirmed_attempts = ctx.step("confirm", build_outcome, attempts, retry=NO_RETRY)
    ctx.log("end")
    return {"attempts": confirmed_attempts}


def logging_handler_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Process each item in a logging handler and return all log lines, flagging duplicates emitted during replay.

    The log is also written to the `lines` table, excluding the replayed lines.
    """
    job_dir = resolve_job_dir(spark, "logging-handlers", out_dir)
    items_df = ExportReader(spark, data_dir)["fanout_items"].selectExpr(
        "item_id AS execution_id", "struct(faults) AS item"
    )
    runner = HandlerRunner(
        spark,
        process_item_with_logging,
        job_dir,
        keep_replayed_lines=True,
        stepwise=True,
    )
    runner.run(items_df.withColumn("started_at", timestamp_lit(as_of)), MAX_TIMESTAMP)
    publish(
        runner.log.read().filter("NOT is_replay").drop("is_replay"), f"{job_dir}/lines"
    )
    return runner.log.read().selectExpr(
        *(
            "execution_id AS item_id",
            "run_no",
            "int(line_no) AS line_no",
            "message",
            "op_name",
            "attempt",
        ),
        "is_replay AS suppressed",
    )
