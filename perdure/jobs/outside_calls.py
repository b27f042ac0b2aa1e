"""Handlers with external dependencies: function invocations, callbacks and polled tasks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    least,
    lit,
    map_from_entries,
    min_by,
    sort_array,
    struct,
    transform,
    try_element_at,
    upper,
    when,
    zeroifnull,
)

from perdure.functions.backoff import NO_RETRY, AdaptiveBackoff, FixedBackoff
from perdure.functions.lifecycle import is_terminal_update
from perdure.functions.payloads import to_data_type, decode
from perdure.functions.tasks import build_outcome, require
from perdure.functions.times import MAX_TIMESTAMP
from perdure.jobs.defaults import RUN_TIMES
from perdure.jobs.resuming import run_at
from perdure.operators.callbacks import get_created_callbacks
from perdure.operators.invokes import IS_INVOKE_START, get_callee_responses
from perdure.operators.joins import lookup_join
from perdure.operators.journal import first_where, last_where, aggregate_operations
from perdure.operators.ordering import (
    GroupOrder,
    first_n_per_group,
    running_last,
    position,
)
from perdure.plans.conditions import CHECK_ORDER
from perdure.plans.context import Body, Context
from perdure.plans.runner import HandlerRunner
from perdure.sources.export import ExportReader
from perdure.sources.schemas import ERROR_SCHEMA, OPERATION_KEY
from perdure.sources.storage import resolve_job_dir, materialize

RECEIPT_SCHEMA = "ref string, count int"
RELEASE_REQUEST_SCHEMA = "subject string, tags array<string>"
EMBARGO_SECONDS = 6 * 3_600
RENDER_RETRY = FixedBackoff(max_attempts=2, delay_seconds=30)

FULL_PROGRESS = 100
CHECK_FAILED_MESSAGE = "the check itself failed"


def typed_calls_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    returns: str = RECEIPT_SCHEMA,
) -> DataFrame:
    """Replay every recorded invoke and callback, and return each response as a typed result or full error details."""
    export = ExportReader(spark, data_dir)
    response = first_where(
        is_terminal_update(), struct("op_action", "ts", "payload", "error")
    )
    recorded = materialize(
        aggregate_operations(
            export["operation_updates"],
            end=response,
            function_name=F.max("function_name"),
        )
        .filter("op_type IN ('CHAINED_INVOKE', 'CALLBACK')")
        .select(*OPERATION_KEY, "op_type", "function_name", "end")
    )

    def replay_call(ctx: Context, call: Column, _idx: Column, tenant: Column) -> Column:
        def get_response(call_ctx: Context) -> Column:
            invoke_ctx, callback_ctx = (
                call_ctx.filter(call["op_type"] == op_type)
                for op_type in ("CHAINED_INVOKE", "CALLBACK")
            )
            invoke_result = invoke_ctx.invoke(
                "call", call["function_name"], None, call["item_id"], tenant, returns
            )
            callback = callback_ctx.create_callback(
                "answer", callback_id=call["item_id"]
            )
            return coalesce(
                invoke_result, callback_ctx.await_callback(callback, returns)
            )

        return ctx.catch(get_response)

    def replay_all_calls(ctx: Context) -> dict[str, Column | DataFrame]:
        calls = recorded.selectExpr(
            "execution_id", "op_id AS item_id", "op_type", "function_name"
        )
        map_result = ctx.map("calls", calls, replay_call, col("tenant"), flat=True)
        return {"call_count": map_result.total, "calls": map_result.rows}

    runner = HandlerRunner(
        spark, replay_all_calls, resolve_job_dir(spark, "typed-calls", out_dir)
    )
    runner.run(
        export["executions"].select("execution_id", "started_at", "tenant"),
        MAX_TIMESTAMP,
        responses=recorded,
    )
    requests = (
        runner.journal.read()
        .filter(IS_INVOKE_START)
        .selectExpr("execution_id", "request_id AS op_id", "tenant")
    )
    calls = runner.table("calls").selectExpr(
        "execution_id", "item.item_id AS op_id", "item.op_type", "status", "value.*"
    )
    return lookup_join(calls, requests, OPERATION_KEY).selectExpr(
        *(*OPERATION_KEY, "op_type", "tenant"),
        "if(error IS NULL, status, coalesce(error.status, 'UNREADABLE')) AS outcome",
        *(
            f"value.`{name}` AS `result_{name}`"
            for name in calls.schema["value"].dataType.names
        ),
        *(
            f"if(error.status IS NULL, NULL, error.{name}) AS {name}"
            for name in to_data_type(ERROR_SCHEMA).names
        ),
    )


def _delay_by_progress(progress: Column, _attempt: Column) -> Column:
    return least(FULL_PROGRESS - progress, lit(300))


def _delay_by_error(cause: Column, _attempt: Column) -> Column:
    is_retryable = (cause["error_message"] == CHECK_FAILED_MESSAGE) & ~cause[
        "error_type"
    ].isin("Rejected", "Denied")
    return when(is_retryable, when(cause["error_type"] == "Throttled", 30).otherwise(5))


CHECK_BACKOFF = AdaptiveBackoff(rule=_delay_by_progress, max_attempts=60)
POLL_RETRY = AdaptiveBackoff(rule=_delay_by_error, max_attempts=3)


def poll_task(ctx: Context) -> dict[str, Column]:
    """Poll a task until it completes, shortening the delay as it progresses and restarting on a retryable error."""

    def poll(retry_ctx: Context, poll_no: int) -> Column:
        def check_progress(progress: Column, check_no: Column) -> Column:
            reading = try_element_at("readings", array(lit(poll_no), check_no))
            error_check = require(
                reading["error_type"].isNull(),
                reading["error_type"],
                CHECK_FAILED_MESSAGE,
            )
            return when(
                reading.isNotNull(),
                build_outcome(progress + zeroifnull(reading["gained"]), error_check),
            )

        options = {
            "is_done": lambda progress: progress >= FULL_PROGRESS,
            "wait": CHECK_BACKOFF,
        }
        return retry_ctx.wait_for_condition(
            "poll", check_progress, lit(0).cast("bigint"), retry_ctx.attempt, **options
        )

    return {"progress": ctx.with_retry("watch", poll, POLL_RETRY)}


def watch_handler_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the polling handler against each external task's recorded readings, and aggregate the journal per task."""
    readings = ExportReader(spark, data_dir)["poll_readings"].distinct()
    watch_window = Window.partitionBy("watch_id").orderBy(*CHECK_ORDER)
    preceding_window = watch_window.rowsBetween(Window.unboundedPreceding, -1)
    failure_position = when(col("error_type").isNotNull(), col("position"))
    # A failed check ends a poll, so a reading's poll and check numbers are derived from the preceding failures.
    poll_no = count(failure_position).over(preceding_window) + 1
    reading_key = array(
        poll_no,
        col("position") - zeroifnull(F.max(failure_position).over(preceding_window)),
    )
    watches = (
        first_n_per_group(
            readings,
            ["watch_id"],
            CHECK_ORDER,
            POLL_RETRY.max_attempts * CHECK_BACKOFF.max_attempts,
        )
        .withColumn(
            "entry",
            struct(reading_key.cast("array<int>"), struct("gained", "error_type")),
        )
        .groupBy(col("watch_id").alias("execution_id"))
        .agg(
            F.min("ts").alias("started_at"),
            map_from_entries(collect_list("entry")).alias("readings"),
        )
    )
    runner = HandlerRunner(
        spark, poll_task, resolve_job_dir(spark, "watch-handlers", out_dir)
    )
    outputs = runner.run(watches, MAX_TIMESTAMP)

    is_check = expr("op_type = 'STEP' AND op_action != 'START'")
    is_failed_check = is_check & (col("error.error_message") == CHECK_FAILED_MESSAGE)
    operation_stats = (
        runner.journal.read()
        .groupBy(*OPERATION_KEY)
        .agg(
            count_if(is_check).alias("checks"),
            F.max("seq").alias("seq"),
            last_where(is_check & col("payload").isNotNull(), "payload")
            .cast("bigint")
            .alias("progress"),
            F.sum(coalesce("delay_seconds", "wait_seconds")).alias("paused"),
            F.max(when(is_failed_check, col("error.error_type"))).alias("cause"),
        )
    )
    totals = operation_stats.groupBy("execution_id").agg(
        expr("int(count_if(checks > 0)) AS polls"),
        expr("int(sum(checks)) AS checks"),
        zeroifnull(last_where(col("checks") > 0, "progress")).alias("progress"),
        zeroifnull(F.sum("paused")).alias("waited_seconds"),
        last_where(col("cause").isNotNull(), "cause").alias("last_error"),
    )
    status = when(
        col("error.error_message") != CHECK_FAILED_MESSAGE, "EXCEEDED"
    ).otherwise(col("status"))
    summary = outputs.select("execution_id", status.alias("status")).join(
        totals, "execution_id"
    )
    return summary.withColumnRenamed("execution_id", "watch_id")


class RecordedCalls(NamedTuple):
    """The external calls recorded in an export, as DataFrames that a handler can map over in call order.

    * `callbacks`: the `callback_id`, `timeout_seconds` and `heartbeat_seconds` of each callback.
    * `invokes`: the `op_id`, `function_name` and `failed` flag of each invoke.
    """

    callbacks: DataFrame
    invokes: DataFrame


def _group_render_requests(invokes: DataFrame) -> DataFrame:
    """Group invokes into `requests` arrays, treating an invoke after a failure as its retry, up to the attempt limit."""
    order = GroupOrder(invokes, ["execution_id"], ["item_id"])
    numbered = order.running(invokes, call_no=position())
    with_last_success = order.running(
        numbered,
        before=running_last(when(~col("failed"), col("call_no")), inclusive=False),
    )
    first_call_no = (
        col("call_no")
        - (col("call_no") - zeroifnull("before") - 1) % RENDER_RETRY.max_attempts
    )
    requests = sort_array(collect_list(struct("call_no", "op_id", "function_name")))
    return with_last_success.groupBy(
        "execution_id", first_call_no.alias("item_id")
    ).agg(requests.alias("requests"))


def release_subject(ctx: Context, recorded: RecordedCalls) -> dict[str, Column]:
    """Label a subject, collect its sign-offs and renderings in parallel, and release it after an embargo."""
    decode_check = require(
        col("decode_status") == "DECODED", "BadInput", col("decode_error")
    )
    request = ctx.step(
        "input", lambda: build_outcome(col("decoded"), decode_check), retry=NO_RETRY
    )
    tags = F.filter(coalesce(request["tags"], array()), lambda tag: tag != "")
    labels = ctx.step(
        "label", build_outcome, transform(tags, lambda tag: upper(tag)), retry=NO_RETRY
    )

    def await_sign_off(item_ctx: Context, callback: Column, _idx: Column) -> Column:
        options = {
            name: callback[name]
            for name in ("timeout_seconds", "heartbeat_seconds", "callback_id")
        }
        return item_ctx.wait_for_callback(
            "sign-off", build_outcome, retry=NO_RETRY, **options
        )

    def render(
        item_ctx: Context, rendering: Column, _idx: Column, subject: Column
    ) -> Column:
        def invoke_renderer(retry_ctx: Context, attempt: int) -> Column:
            call = get(rendering["requests"], attempt - 1)
            return retry_ctx.invoke(
                "request", call["function_name"], subject, request_id=call["op_id"]
            )

        return item_ctx.with_retry("render", invoke_renderer, RENDER_RETRY)

    def build_map_branch(
        name: str, items: DataFrame, body: Callable[..., Column], *shared_args: Column
    ) -> Body:
        def run_branch(branch_ctx: Context) -> Column:
            decision = branch_ctx.map(
                name, items, body, *shared_args, flat=True
            ).decision
            completeness_check = require(decision["failed"] == 0, "Incomplete")
            return branch_ctx.step(
                "check",
                build_outcome,
                decision["succeeded"],
                completeness_check,
                retry=NO_RETRY,
            )

        return run_branch

    branches = {
        "sign_offs": build_map_branch("sign-offs", recorded.callbacks, await_sign_off),
        "renderings": build_map_branch(
            "renderings",
            _group_render_requests(recorded.invokes),
            render,
            request["subject"],
        ),
    }
    parallel_result = ctx.parallel("prepare", branches, flat=True)
    is_ready = ~array_contains(parallel_result["statuses"], "FAILED")
    return {
        "labels": labels,
        **{name: parallel_result["branches"][name]["value"] for name in branches},
        "is_ready": is_ready,
        "release_at": ctx.filter(is_ready).wait("embargo", EMBARGO_SECONDS),
    }


def user_handler_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_times: Sequence[datetime] = RUN_TIMES,
    handler: Callable[[Context, RecordedCalls], Mapping[str, Column]] = release_subject,
    input_schema: str = RELEASE_REQUEST_SCHEMA,
) -> DataFrame:
    """Run and resume a handler over all executions, using the signals and responses recorded in the export.

    The handler can read the execution's columns and its `decoded` input, and receives all recorded calls.
    """
    export = ExportReader(spark, data_dir)
    executions = export["executions"]
    updates = export["operation_updates"]
    responses = materialize(get_callee_responses(executions, updates))
    invokes = (
        updates.filter(IS_INVOKE_START)
        .groupBy(*OPERATION_KEY)
        .agg(
            F.min("seq").alias("item_id"),
            min_by("function_name", "seq").alias("function_name"),
        )
        .join(responses, list(OPERATION_KEY), "left")
        .selectExpr(
            *OPERATION_KEY,
            "item_id",
            "function_name",
            "(end.op_action != 'SUCCEED') IS TRUE AS failed",
        )
    )
    callbacks = get_created_callbacks(updates).withColumnRenamed("seq", "item_id")
    recorded = RecordedCalls(materialize(callbacks), materialize(invokes))
    runner = HandlerRunner(
        spark,
        lambda ctx: handler(ctx, recorded),
        resolve_job_dir(spark, "handler", out_dir),
    )
    inputs = decode(executions, "input_payload", input_schema)
    return run_at(
        runner, run_times, inputs, export["callback_signals"], responses
    ).select(
        "execution_id",
        "status",
        "failed_call",
        "error.error_type",
        "wake_at",
        "output.*",
    )
