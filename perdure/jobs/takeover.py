"""Jobs that migrate unfinished executions from the workflow service to Spark without repeating completed work."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, format_string, lit, substring_index

from perdure.functions.backoff import NO_RETRY
from perdure.functions.lifecycle import STEP_INTERRUPTED
from perdure.functions.payloads import decode
from perdure.functions.serializers import PLAIN_TEXT
from perdure.functions.tasks import build_outcome
from perdure.functions.times import timestamp_lit
from perdure.jobs.defaults import AS_OF
from perdure.jobs.workflows import WAREHOUSE_WAIT_SECONDS
from perdure.operators.journal import get_open_executions
from perdure.plans.adoption import Adoption
from perdure.plans.context import Context
from perdure.plans.lane import ILLEGAL_STATE, NON_DETERMINISTIC
from perdure.plans.retries import ExecutionSemantics
from perdure.plans.runner import Handler, HandlerRunner
from perdure.sources.export import ExportReader
from perdure.sources.storage import resolve_job_dir


def finish_order(ctx: Context) -> dict[str, Column]:
    """Run the same order workflow as the service, and return the number of completed calls as `calls_passed`."""

    def format_receipt(prefix: str) -> Column:
        return format_string(f"{prefix}-%d", "execution_id")

    calls = (
        lambda: ctx.step(
            "hold-stock", build_outcome, format_receipt("hold"), retry=NO_RETRY
        ),
        lambda: ctx.step(
            "take-payment",
            build_outcome,
            format_receipt("charge"),
            retry=NO_RETRY,
            semantics=ExecutionSemantics.AT_MOST_ONCE,
        ),
        lambda: ctx.wait(None, WAREHOUSE_WAIT_SECONDS),
        lambda: ctx.step(
            "book-carrier", build_outcome, format_receipt("parcel"), retry=NO_RETRY
        ),
    )
    calls_passed = lit(0)
    for call in calls:
        call()
        calls_passed += ctx.has_come_here().cast("int")
    return {"calls_passed": calls_passed}


def journal_takeover_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    workflow: str = "order-fulfil",
    handler: Handler = finish_order,
) -> DataFrame:
    """Resume a workflow's open executions from the service's journal, and report where and why each one stops."""
    export = ExportReader(spark, data_dir)
    updates = export["operation_updates"]
    executions = export["executions"].filter(col("workflow") == workflow)
    open_executions = _build_takeover_executions(
        as_of, executions.join(get_open_executions(updates), "execution_id")
    )
    runner = HandlerRunner(
        spark, handler, resolve_job_dir(spark, "takeover", out_dir), adopted=updates
    )
    outputs = runner.run(open_executions, as_of)
    run_stats = (
        runner.journal.read()
        .filter("op_type != 'EXECUTION' AND parent_id IS NULL")
        .groupBy("execution_id")
        .agg(
            F.expr("int(count_if(op_action = 'SUCCEED')) AS ran"),
            bool_or(col("error.error_type") == STEP_INTERRUPTED).alias(
                "was_interrupted"
            ),
        )
    )
    results = outputs.join(run_stats, "execution_id", "left")
    return (
        executions.select("execution_id")
        .join(results, "execution_id", "left")
        .selectExpr(
            "execution_id",
            f"""CASE WHEN status IS NULL THEN 'NOT_OPEN'
                 WHEN was_interrupted AND status = 'FAILED' THEN 'INTERRUPTED'
                 WHEN failed_as IS NULL AND error.error_type = '{NON_DETERMINISTIC}' THEN 'NON_DETERMINISTIC'
                 WHEN failed_as IS NULL AND error.error_type = '{ILLEGAL_STATE}' THEN 'ILLEGAL'
                 ELSE status END AS outcome""",
            "if(status <=> 'SUCCEEDED', NULL, nvl(output.calls_passed, 0) + 1) AS stopped_call",
            "nvl(output.calls_passed, 0) - nvl(ran, 0) AS reused",
            "nvl(ran, 0) AS ran",
            "wake_at",
        )
    )


def _build_takeover_executions(
    as_of: datetime, executions: DataFrame, *input_cols: str
) -> DataFrame:
    execution_op_id = substring_index("execution_ref", "/", -1).alias("execution_op_id")
    return executions.select(
        "execution_id",
        timestamp_lit(as_of).alias("started_at"),
        execution_op_id,
        *input_cols,
    )


def pick_provider(ctx: Context) -> dict[str, Column]:
    """Request a quote from every provider and pick the first listed that succeeded. A new quote is its 1-based index."""

    def request_quote(item_ctx: Context, _provider: Column, idx: Column) -> Column:
        return item_ctx.step(
            "quote", build_outcome, (idx + 1).cast("string"), retry=NO_RETRY
        )

    quotes = ctx.map("ask-providers", col("providers"), request_quote)
    selected_provider = quotes.aggregate(
        F.expr("min_by(item, idx) FILTER (WHERE status = 'SUCCEEDED')")
    )
    return {"quotes": quotes.to_list(), "picked": selected_provider}


def map_takeover_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    handler: Handler = pick_provider,
    reads_results: bool = False,
) -> DataFrame:
    """Recover finished `quote-race` map items from the service's journal, and call only the remaining providers.

    The service stored no usable map-level result for open or closed executions, and named their items inconsistently.
    Items are therefore matched by id, and stored quotes are passed through unchanged. An execution is NON_DETERMINISTIC
    if its journal has a different call in place of the map, and ILLEGAL if the map cannot resume or has lost its results.
    """
    export = ExportReader(spark, data_dir)
    executions = decode(
        export["executions"].filter("workflow = 'quote-race'"),
        "input_payload",
        "providers array<string>",
    )
    executions = _build_takeover_executions(as_of, executions, "decoded.providers")
    adoption = Adoption(export["operation_updates"], reads_results, checks_items=False)
    job_dir = resolve_job_dir(spark, "map-takeover", out_dir)
    runner = HandlerRunner(
        spark, handler, job_dir, adopted=adoption, serializer=PLAIN_TEXT
    )
    outputs = runner.run(
        executions.filter(
            "size(providers) > 0 AND forall(providers, p -> p IS NOT NULL)"
        ),
        as_of,
    )
    executed_steps = runner.journal.read().filter(
        "op_type = 'STEP' AND op_action = 'SUCCEED'"
    )
    result_exprs = {
        "statuses": "output.quotes.status",
        "payloads": "output.quotes.value",
        "error_types": "output.quotes.error.error_type",
        "ran": "int(nvl(count, 0))",
        "picked": "output.picked",
    }
    return outputs.join(
        executed_steps.groupBy("execution_id").count(), "execution_id", "left"
    ).selectExpr(
        "execution_id",
        f"""CASE WHEN failed_as IS NULL AND error.error_type = '{NON_DETERMINISTIC}' THEN 'NON_DETERMINISTIC'
                 WHEN failed_as IS NULL AND error.error_type = '{ILLEGAL_STATE}' THEN 'ILLEGAL'
                 ELSE status END AS outcome""",
        *(
            f"if(status = 'SUCCEEDED', {expr}, NULL) AS {name}"
            for name, expr in result_exprs.items()
        ),
    )
