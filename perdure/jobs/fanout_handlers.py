"""Handlers that fan out over many items, and the jobs that run them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, when

from perdure.functions.backoff import NO_RETRY, FixedBackoff
from perdure.functions.completion import CompletionRule
from perdure.functions.errors import error
from perdure.functions.payloads import decode, deserialize_payload
from perdure.functions.tasks import build_outcome
from perdure.functions.times import MIN_TIMESTAMP, MAX_TIMESTAMP, timestamp_lit
from perdure.jobs.defaults import RUN_TIMES
from perdure.jobs.pricing import call_service
from perdure.jobs.resuming import run_at, filter_as_of
from perdure.operators.fanouts import ITEM_KEY
from perdure.operators.journal import aggregate_operations
from perdure.plans.context import Context
from perdure.plans.runner import HandlerRunner
from perdure.sources.export import ExportReader
from perdure.sources.storage import resolve_job_dir, materialize

ITEM_RETRY = FixedBackoff(max_attempts=3, delay_seconds=2)
SETTLE_SECONDS = 1
PAUSE_SECONDS = 10
FINALIZE_SECONDS = 5


def _fanouts_to_executions(fanouts: DataFrame) -> DataFrame:
    return fanouts.withColumnsRenamed(
        {"fanout_id": "execution_id", "created_at": "started_at"}
    )


def process_item(ctx: Context, item: Column, _idx: Column) -> None:
    """Call the external service for an item with retries, then wait `SETTLE_SECONDS`."""
    ctx.step("call", call_service, item, ctx.attempt, retry=ITEM_RETRY)
    ctx.wait("settle", SETTLE_SECONDS)


def map_handler_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run each map in a handler, using that map's concurrency limit and completion rule."""
    export = ExportReader(spark, data_dir)
    items_df = export["fanout_items"].selectExpr(
        "fanout_id AS execution_id", "item_id", "faults"
    )

    def process_items(ctx: Context) -> dict[str, Column]:
        map_options = {
            "rule": CompletionRule.from_columns(),
            "max_concurrency": col("max_concurrency"),
        }
        map_result = ctx.map("serve", items_df, process_item, **map_options)
        return {"total": map_result.total, "decision": map_result.decision}

    runner = HandlerRunner(
        spark, process_items, resolve_job_dir(spark, "map-handlers", out_dir)
    )
    outputs_df = runner.run(
        _fanouts_to_executions(export["fanouts"].filter("kind = 'MAP'")), MAX_TIMESTAMP
    )
    return outputs_df.select(
        "execution_id", "output.total", "output.decision.*"
    ).selectExpr(
        *(
            "execution_id AS fanout_id",
            "total",
            "reason",
            "decided_at",
            "succeeded",
            "failed",
            "abandoned",
        ),
        "total - succeeded - failed - abandoned AS unlaunched",
    )


def large_result_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Await a majority of each fan-out's workers, suspend, and return the item results seen on replay.

    The second run receives no worker reports, so it relies entirely on the state persisted by the first.
    """
    export = ExportReader(spark, data_dir)
    executions_df = _fanouts_to_executions(
        export["fanouts"].filter("kind IN ('MAP', 'PARALLEL')")
    )
    items_df = export["fanout_items"].selectExpr("fanout_id AS execution_id", "item_id")
    quorums_df = items_df.groupBy("execution_id").agg(
        expr("count(*) DIV 2 + 1 AS majority")
    )
    # Responses are never timestamped before their call, so start at MIN_TIMESTAMP to keep reports in event-time order.
    executions_df = executions_df.withColumn("started_at", timestamp_lit(MIN_TIMESTAMP))
    executions_df = executions_df.join(quorums_df, "execution_id", "left")

    def invoke_worker(ctx: Context, item: Column, _idx: Column) -> Column:
        return ctx.invoke(
            "work", "worker", item["item_id"], request_id=item["item_id"].cast("string")
        )

    def await_quorum(ctx: Context) -> dict[str, Column | DataFrame]:
        rule = CompletionRule(min_successful=col("majority"))
        result_dfs = []
        for kind, fanout_fn in (
            ("MAP", Context.map),
            ("PARALLEL", Context.parallel_each),
        ):
            result_dfs.append(
                fanout_fn(
                    ctx.filter(col("kind") == kind),
                    "gather",
                    items_df,
                    invoke_worker,
                    rule=rule,
                ).rows
            )
        is_gathered = ctx.has_come_here()
        ctx.invoke("release", "release", request_id=lit("release"))
        return {
            "gathered": is_gathered,
            "items": DataFrame.unionByName(*result_dfs).filter("decision IS NOT NULL"),
        }

    column_mapping = {
        "fanout_id": "execution_id",
        "item_id": "request_id",
        "completed_at": "ts",
    }
    worker_responses_df = _build_responses(
        export["item_reports"]
        .dropDuplicates(list(ITEM_KEY))
        .withColumnsRenamed(column_mapping)
    )
    release_exprs = (
        "'release' AS request_id",
        "true AS ok",
        "started_at AS ts",
        "'' AS payload",
        "'' AS error_type",
    )
    release_responses_df = _build_responses(
        executions_df.selectExpr("execution_id", *release_exprs)
    )
    runner = HandlerRunner(
        spark, await_quorum, resolve_job_dir(spark, "large-results", out_dir)
    )
    suspended_df = runner.run(
        executions_df, MAX_TIMESTAMP, responses=materialize(worker_responses_df)
    ).filter("output.gathered")
    runner.run(
        executions_df.join(suspended_df, "execution_id", "left_semi"),
        MAX_TIMESTAMP,
        responses=release_responses_df,
    )
    return runner.table("items").selectExpr(
        *(
            "item.item_id",
            "execution_id AS fanout_id",
            "idx",
            "status",
            "value AS payload",
            "error.error_type",
        ),
        *("decision.reason", "decision.rebuilt"),
    )


def _build_responses(results_df: DataFrame) -> DataFrame:
    action = expr("if(ok, 'SUCCEED', 'FAIL') AS op_action")
    end_struct = struct(
        action, "ts", "payload", error(col("error_type")).alias("error")
    )
    return results_df.select(
        "execution_id", expr("string(request_id) AS op_id"), end_struct.alias("end")
    )


def notify_member(ctx: Context, flat: bool = True) -> dict[str, Column]:
    """Send one message per tag in parallel, each after a delay, and then finalize."""

    def send_message(branch_ctx: Context, tag: Column, _idx: Column) -> Column:
        branch_ctx.wait("pause", PAUSE_SECONDS)
        return branch_ctx.step("send", build_outcome, tag, retry=NO_RETRY)

    send_result = ctx.parallel_each("notify", col("tags"), send_message, flat=flat)
    return {
        "sent": send_result.decision["succeeded"],
        "final_at": ctx.wait("finalize", FINALIZE_SECONDS),
    }


def notify_handler_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_times: Sequence[datetime] = RUN_TIMES,
) -> DataFrame:
    """Notify each member using flat parallel branches and return the journaled operations."""
    members_df = ExportReader(spark, data_dir)["executions"].filter(
        "workflow = 'notify-member'"
    )
    member_tags_df = (
        decode(
            filter_as_of(run_times[-1], members_df, "started_at"),
            "input_payload",
            "tags array<string>",
        )
        .select("execution_id", "started_at", "decoded.tags")
        .filter("forall(tags, tag -> tag IS NOT NULL)")
    )
    runner = HandlerRunner(
        spark, notify_member, resolve_job_dir(spark, "notifications", out_dir)
    )
    run_at(runner, run_times, member_tags_df)
    return aggregate_operations(
        runner.journal.read().filter("op_type != 'EXECUTION'")
    ).select(
        *("execution_id", "op_id", "parent_id", "op_name", "sub_type", "status"),
        expr("if(status = 'SUCCEEDED', updated_at, NULL) AS ended_at"),
        when(
            col("sub_type") == "Step", deserialize_payload(col("payload"), "string")
        ).alias("sent"),
    )
