"""Enrich handler logs with execution metadata and flag lines duplicated by replay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from perdure.functions.ids import span_id
from perdure.operators.joins import lookup_join
from perdure.operators.journal import filter_handler_calls, aggregate_operations
from perdure.operators.ordering import as_of, running_last, total
from perdure.sources.schemas import OPERATION_KEY
from perdure.sources.storage import materialize


def enrich_logs(
    log_lines: DataFrame,
    invocations: DataFrame,
    executions: DataFrame,
    updates: DataFrame,
) -> DataFrame:
    """Deduplicate log lines and add the execution, request, operation name, attempt and span id, where known."""
    invocation_metadata = lookup_join(
        invocations.select("invocation_id", "execution_id", "request_id"),
        executions.select("execution_id", "execution_ref"),
        "execution_id",
    )
    retries = (
        updates.filter("op_action = 'RETRY'")
        .select(*OPERATION_KEY, "ts", "seq")
        .distinct()
    )
    with_retry_counts = as_of(
        lookup_join(log_lines.distinct(), invocation_metadata, "invocation_id"),
        ("ts", "line_id"),
        retries,
        ("ts", "seq"),
        OPERATION_KEY,
        strict=True,
        retries=total(lit(1)),
    )
    return lookup_join(
        with_retry_counts,
        aggregate_operations(updates).select(*OPERATION_KEY, "op_name", "op_type"),
        OPERATION_KEY,
    ).select(
        *log_lines.columns,
        "execution_id",
        "execution_ref",
        "request_id",
        "op_name",
        expr("CASE WHEN op_type = 'STEP' THEN CAST(retries + 1 AS int) END AS attempt"),
        span_id("execution_ref", "op_id").alias("span_id"),
    )


def mark_replayed(
    log_lines: DataFrame, invocations: DataFrame, updates: DataFrame
) -> DataFrame:
    """Deduplicate log lines and add `execution_id` and `suppressed`, which flags lines re-emitted during replay.

    A context that had child operations before the invocation began is replaying until it starts a new
    child. A step's body is never replayed, so its lines are never suppressed.
    """
    handler_calls = materialize(
        filter_handler_calls(aggregate_operations(updates)).select(
            *OPERATION_KEY, "parent_id", "op_type", "started_at", "first_seq"
        )
    )
    child_starts = handler_calls.selectExpr(
        "execution_id", "parent_id AS op_id", "started_at AS born_at", "first_seq"
    )
    contexts = handler_calls.filter("op_type = 'CONTEXT'").selectExpr(
        *OPERATION_KEY, "true AS is_context"
    )
    first_child_starts = (
        child_starts.groupBy(*OPERATION_KEY)
        .agg(F.min("born_at").alias("first_birth"))
        .join(contexts, list(OPERATION_KEY), "left")
        .filter("op_id IS NULL OR is_context")
    )
    with_last_child_start = as_of(
        lookup_join(
            log_lines.distinct(),
            invocations.select("invocation_id", "execution_id", "started_at"),
            "invocation_id",
        ),
        ("ts", "line_id"),
        child_starts,
        ("born_at", "first_seq"),
        OPERATION_KEY,
        last_birth=running_last(col("born_at")),
    )
    is_replaying = (
        "first_birth < started_at AND (last_birth IS NULL OR last_birth < started_at)"
    )
    return lookup_join(
        with_last_child_start, first_child_starts, OPERATION_KEY
    ).selectExpr(
        *log_lines.columns, "execution_id", f"({is_replaying}) IS TRUE AS suppressed"
    )
