"""A streaming service that waits for a callback and sends a reminder if none arrives within ten minutes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from perdure.functions.backoff import NO_RETRY
from perdure.functions.tasks import build_outcome
from perdure.functions.times import SECONDS_PER_DAY
from perdure.jobs.defaults import AS_OF
from perdure.operators.callbacks import get_created_callbacks
from perdure.plans.context import Context
from perdure.plans.runner import Handler
from perdure.sources.export import ExportReader
from perdure.sources.ledger import Ledger
from perdure.sources.storage import resolve_job_dir
from perdure.streaming.handlers import HandlerService

REMINDER_SECONDS = 600


def await_callback_with_reminder(ctx: Context) -> dict[str, Column]:
    """Wait up to one day for a callback, sending a single reminder if the reminder timer fires first."""
    callback = ctx.create_callback(
        "answer", SECONDS_PER_DAY, callback_id=col("callback_id")
    )
    needs_reminder = (
        ctx.first_of(callback, ctx.start_wait("patience", REMINDER_SECONDS)) == 1
    )
    reminded_at = ctx.when(
        needs_reminder,
        lambda branch_ctx: branch_ctx.step(
            "remind", build_outcome, branch_ctx.clock(), retry=NO_RETRY
        ),
    )
    response = ctx.catch(lambda callback_ctx: callback_ctx.await_callback(callback))
    return {
        "reminded_at": reminded_at,
        "payload": response["value"],
        "problem": response["error"],
        "ended_at": ctx.clock(),
    }


def serve_reminders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime | None = AS_OF,
    arrivals_dir: str | None = None,
    handler: Handler = await_callback_with_reminder,
) -> DataFrame:
    """Run each streamed execution that has a callback id in the journal, and return its response and reminder time.

    New `executions` and `callback_signals` files in `arrivals_dir` (default: the export) are processed as one batch.
    Without `as_of`, the clock advances only to the latest event time in those files.
    """
    job_dir = resolve_job_dir(spark, "reminders", out_dir)
    stream_reader = ExportReader(spark, arrivals_dir or data_dir)
    callbacks = get_created_callbacks(
        ExportReader(spark, data_dir)["operation_updates"], ["execution_id"]
    )
    callback_ledger = Ledger(spark, f"{job_dir}/callback_ids")
    callback_ids = callback_ledger.rows_of(
        callback_ledger.replace(callbacks.select("execution_id", "callback_id"))
    )
    executions, signals = (
        stream_reader.stream(table, delivery_bytes=None)
        for table in ("executions", "callback_signals")
    )
    service = HandlerService(spark, handler, job_dir, as_of)
    service.catch_up(
        executions.select("execution_id", "started_at").join(
            callback_ids, "execution_id"
        ),
        signals,
    )
    return service.read().selectExpr(
        *(
            "execution_id",
            "coalesce(output.problem.status, status) AS outcome",
            "output.reminded_at",
            "output.payload",
        ),
        *(
            "if(output.problem.status = 'FAILED', output.problem.error_type, NULL) AS error_type",
            "output.ended_at",
        ),
    )
