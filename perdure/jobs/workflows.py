"""Workflows implemented as durable handlers, and the jobs that run them across all executions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    count,
    expr,
    forall,
    format_string,
    lit,
    max_by,
    size,
    transform,
    try_add,
    when,
)

from perdure.functions.backoff import NO_RETRY
from perdure.functions.completion import (
    CUSTOM_FAILED,
    CUSTOM_SUCCEEDED,
    CompletionRule,
    Progress,
    evaluate_completion_in_order,
    is_succeeded,
)
from perdure.functions.payloads import decode, encode
from perdure.functions.tasks import build_outcome, require
from perdure.jobs.defaults import AS_OF, RUN_TIMES
from perdure.jobs.resuming import run_at
from perdure.operators.callbacks import get_created_callbacks
from perdure.plans.context import Context
from perdure.plans.runner import HandlerRunner
from perdure.plans.step_sets import run_steps
from perdure.sources.export import ExportReader
from perdure.sources.ledger import Ledger, publish
from perdure.sources.storage import resolve_job_dir, materialize

ORDER_SCHEMA = """
    orderId string, placedAt timestamp, paymentMethod string, address struct<town: string, zone: int>,
    lines array<struct<sku: string, qty: int, unitCents: int>>
"""
# The subset of input fields that each workflow's handler reads.
ORDER_TERMS_SCHEMA = (
    "paymentMethod string, lines array<struct<qty: int, unitCents: int>>"
)
APPROVAL_REQUEST_SCHEMA = "description string, timeoutSeconds int"
COMPUTE_REQUEST_SCHEMA = "multiplier int, steps int"
QUOTE_REQUEST_SCHEMA = (
    "providers array<string>, requiredSuccesses int, failureLimit int"
)

WAREHOUSE_WAIT_SECONDS = 2 * 3_600
DEFAULT_APPROVAL_SECONDS = 300
DEFAULT_QUORUM = 2


def _decode_workflow_inputs(
    export: ExportReader, workflow: str, schema: str
) -> DataFrame:
    return decode(
        export["executions"].filter(col("workflow") == workflow),
        "input_payload",
        schema,
    )


def _require_decoded_input() -> Column:
    return require(col("decode_status") == "DECODED", "BadInput", col("decode_error"))


def input_decode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode order inputs into typed columns and re-encode them; rows that fail to decode are kept with their error."""
    orders = _decode_workflow_inputs(
        ExportReader(spark, data_dir), "order-fulfil", ORDER_SCHEMA
    ).select(
        "execution_id",
        expr("decode_status AS outcome"),
        expr("decoded.orderId AS order_id"),
        expr("decoded.placedAt AS placed_at"),
        "decoded.address.town",
        array_size("decoded.lines").alias("line_count"),
        encode(col("decoded")).alias("encoded"),
        "decode_error",
        expr("if(decode_error IS NULL, NULL, input_payload) AS raw_text"),
    )
    return publish(
        orders, f"{resolve_job_dir(spark, 'order-inputs', out_dir)}/inputs"
    ).drop("decode_error", "raw_text")


def _sum_amounts(amounts: Column) -> Column:
    return aggregate(
        amounts, lit(0).cast("bigint"), lambda acc, amount: try_add(acc, amount)
    )


def _reserve_stock(order: Column) -> Column:
    quantities = order["lines"]["qty"]
    is_valid = (size(quantities) > 0) & forall(
        quantities, lambda quantity: quantity >= 1
    )
    return build_outcome(
        _sum_amounts(quantities),
        require(is_valid, "NothingToReserve", "every line needs a quantity"),
    )


def _charge_payment(order: Column) -> Column:
    lines = order["lines"]
    total_cents = _sum_amounts(
        transform(lines, lambda line: line["qty"].cast("bigint") * line["unitCents"])
    )
    return build_outcome(
        total_cents,
        require(order["paymentMethod"] != "", "NoPaymentMethod"),
        require(
            forall(lines, lambda line: line["unitCents"] >= 0),
            "BadPrice",
            "every line needs a price",
        ),
        require(total_cents.isNotNull(), "AmountTooLarge"),
    )


def fulfil_order(ctx: Context) -> dict[str, Column]:
    """Reserve stock, charge the payment, wait two hours for the warehouse, then ship the order."""
    order = ctx.step(
        "input",
        lambda: build_outcome(col("decoded"), _require_decoded_input()),
        retry=NO_RETRY,
    )
    units = ctx.step("reserve", _reserve_stock, order, retry=NO_RETRY)
    total_cents = ctx.step("payment", _charge_payment, order, retry=NO_RETRY)
    wake_at = ctx.wait("warehouse", WAREHOUSE_WAIT_SECONDS)
    parcel = ctx.step(
        "ship",
        lambda: build_outcome(format_string("parcel-%d", "execution_id")),
        retry=NO_RETRY,
    )
    return {
        "units": units,
        "total_cents": total_cents,
        "wake_at": wake_at,
        "parcel": parcel,
    }


def order_handler_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_times: Sequence[datetime] = RUN_TIMES,
) -> DataFrame:
    """Run the order handler at each of `run_times`, resuming suspended executions on each subsequent run."""
    runner = HandlerRunner(
        spark, fulfil_order, resolve_job_dir(spark, "orders", out_dir)
    )
    decoded = _decode_workflow_inputs(
        ExportReader(spark, data_dir), "order-fulfil", ORDER_TERMS_SCHEMA
    )
    orders = materialize(
        decoded.select(
            "execution_id", "started_at", "decoded", "decode_status", "decode_error"
        )
    )
    return run_at(runner, run_times, orders).selectExpr(
        "execution_id",
        "status",
        "failed_call AS failed_step",
        "output.units",
        "output.total_cents",
        "output.wake_at",
    )


def approve_spending(ctx: Context) -> dict[str, Column]:
    """Wait for the manager's approval callback, up to the timeout specified in the request."""

    def validate_request(request: Column) -> Column:
        timeout = coalesce(request["timeoutSeconds"], lit(DEFAULT_APPROVAL_SECONDS))
        timeout_check = require(
            timeout > 0, "BadInput", "timeoutSeconds must be positive"
        )
        return build_outcome(
            request.withField("timeoutSeconds", timeout),
            _require_decoded_input(),
            timeout_check,
        )

    request = ctx.step("input", validate_request, col("decoded"), retry=NO_RETRY)
    approval = ctx.create_callback(
        "manager-approval", request["timeoutSeconds"], callback_id=col("callback_id")
    )
    response = ctx.await_callback(approval)
    decision_text = array_join(
        array(request["description"], response), " - ", null_replacement=""
    )
    decision = ctx.step("record-decision", build_outcome, decision_text, retry=NO_RETRY)
    return {"deadline": approval.expires_at, "decision": decision}


def approval_handler_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run each spending approval from its callback's creation time and resolve it using the callback signals."""
    export = ExportReader(spark, data_dir)
    callbacks = get_created_callbacks(
        export["operation_updates"].filter("op_name = 'manager-approval'"),
        ["execution_id"],
    )
    approvals = (
        _decode_workflow_inputs(export, "spend-approval", APPROVAL_REQUEST_SCHEMA)
        .join(callbacks, "execution_id")
        .withColumn("started_at", col("created_at"))
    )
    runner = HandlerRunner(
        spark, approve_spending, resolve_job_dir(spark, "approvals", out_dir)
    )
    return runner.run(approvals, as_of, signals=export["callback_signals"]).selectExpr(
        "execution_id",
        "status",
        """CASE WHEN failed_call = 'input' THEN 'BAD_INPUT'
                WHEN failed_as = 'FAILED' THEN 'REJECTED'
                ELSE failed_as END AS cause""",
        "output.*",
    )


def many_steps_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the number of journaled steps that each input specifies, then replay them and sum their results."""
    requests = materialize(
        _decode_workflow_inputs(
            ExportReader(spark, data_dir), "bulk-compute", COMPUTE_REQUEST_SCHEMA
        ).selectExpr(
            "execution_id",
            "nvl(decoded.multiplier, 0) AS multiplier",
            "nvl(decoded.steps, 0) AS steps",
            "decode_status = 'DECODED' AND nvl(decoded.steps, 0) >= 0 AS is_valid",
        )
    )
    journal_dir = f"{resolve_job_dir(spark, 'many-steps', out_dir)}/journal"

    def multiply(request: Column, idx: Column) -> Column:
        return build_outcome(idx * request["multiplier"])

    run_steps(requests.filter("is_valid"), multiply, Ledger(spark, journal_dir))
    replayed = run_steps(
        requests.filter("is_valid"), multiply, Ledger(spark, journal_dir)
    )
    totals = replayed.groupBy("execution_id").agg(
        count("*").alias("step_count"),
        F.sum("value").alias("total"),
        max_by("op_id", "idx").alias("last_op_id"),
    )
    return requests.join(totals, "execution_id", "left").selectExpr(
        "execution_id",
        "if(is_valid, 'SUCCEEDED', 'FAILED') AS status",
        "CASE WHEN is_valid THEN nvl(step_count, 0) END AS step_count",
        "CASE WHEN is_valid THEN nvl(total, 0) END AS total",
        "last_op_id",
    )


def _request_quote(provider: Column) -> Column:
    return build_outcome(
        concat(lit("response:"), provider),
        require(~provider.startswith("bad-"), "ProviderDown"),
    )


def _quorum_rule(progress: Progress) -> Column:
    quorum, failure_limit = (
        expr(f"if(decoded.{name} > 0, decoded.{name}, {DEFAULT_QUORUM})")
        for name in (
            "requiredSuccesses",
            "failureLimit",
        )
    )
    return when(progress.succeeded >= quorum, CUSTOM_SUCCEEDED).when(
        progress.failed >= failure_limit, CUSTOM_FAILED
    )


def provider_quorum_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Query each execution's providers in order until the quorum or the failure limit is reached."""
    requests = _decode_workflow_inputs(
        ExportReader(spark, data_dir), "quote-race", QUOTE_REQUEST_SCHEMA
    )
    providers = col("decoded.providers")
    is_valid = forall(providers, lambda provider: provider.isNotNull()).eqNullSafe(True)
    invalid_requests = requests.filter(~is_valid).selectExpr(
        "execution_id",
        "input_payload",
        "nvl(decode_error, 'providers is no list of names') AS problem",
    )
    publish(invalid_requests, f"{resolve_job_dir(spark, 'quotes', out_dir)}/quarantine")

    num_queried = expr("decision.succeeded + decision.failed")
    outcomes = transform(F.slice(providers, 1, num_queried), _request_quote)
    decision = evaluate_completion_in_order(
        providers,
        lambda name: _request_quote(name)["error"].isNull(),
        CompletionRule(custom=_quorum_rule),
    )
    return (
        requests.filter(is_valid)
        .withColumn("decision", decision)
        .select(
            "execution_id",
            "decision.reason",
            is_succeeded(col("decision.reason")).alias("is_succeeded"),
            array_compact(outcomes["value"]).alias("responses"),
            "decision.failed",
            (size(providers) - num_queried).alias("skipped"),
        )
    )
