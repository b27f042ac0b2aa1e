"""Aggregate the append-only journal into operation and execution state.

An operation consists of the updates that share an `execution_id` and an `op_id`. Updates are ordered by
`seq`, regardless of timestamp or arrival order, and duplicates count once. State is computed with plain
aggregations, which allow partial aggregation before the shuffle and accept actions in any order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    max_by,
    min_by,
    struct,
    when,
)

from perdure.functions.lifecycle import (
    ERROR_STATUSES,
    UNSUCCESSFUL_STATUSES,
    is_execution_terminal_update,
    is_terminal,
    outcome_label,
    is_failed_attempt,
    action_to_status,
)
from perdure.functions.times import add_seconds
from perdure.sources.schemas import OPERATION_KEY

_LATEST_FIELDS = (
    "op_type",
    "sub_type",
    "op_name",
    "parent_id",
    "op_action",
    "payload",
    "error.error_type",
    "error.error_message",
    "delay_seconds",
    "replay_children",
)


def first_where(condition: Column, value: Column | str) -> Column:
    """Aggregate function: return `value` from the first update, by `seq`, that matches `condition`."""
    return min_by(value, when(condition, col("seq")))


def last_where(condition: Column, value: Column | str) -> Column:
    """Aggregate function: return `value` from the last update, by `seq`, that matches `condition`."""
    return max_by(value, when(condition, col("seq")))


def last_payload() -> Column:
    """Aggregate function: return the last non-null payload."""
    return last_where(col("payload").isNotNull(), "payload")


def aggregate_operations(
    updates: DataFrame,
    count_conditions: Mapping[str, Column] | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Return one row per operation with its latest fields, its status, and its start and last update times.

    `count_conditions` adds the number of distinct updates that match each condition. `extra_aggs` adds
    further aggregates, which must be insensitive to duplicates. Columns that the caller does not use are
    pruned from the scan. Also supports streaming DataFrames.
    """
    count_conditions = count_conditions or {}
    combined = updates
    for name, condition in count_conditions.items():
        # Deduplicate only the keys of the matching updates to avoid shuffling the whole journal.
        matching_keys = (
            updates.filter(condition).select(*OPERATION_KEY, "seq").distinct()
        )
        combined = combined.unionByName(
            matching_keys.selectExpr(*OPERATION_KEY, f"1 AS {name}"),
            allowMissingColumns=True,
        )
    return (
        combined.groupBy(*OPERATION_KEY)
        .agg(
            *(
                expr(f"max_by({field}, seq) AS {field.split('.')[-1]}")
                for field in _LATEST_FIELDS
            ),
            expr("min(seq) AS first_seq"),
            expr("max(seq) AS last_seq"),
            expr("min_by(ts, seq) AS started_at"),
            expr("max_by(ts, seq) AS updated_at"),
            *(count(name).cast("int").alias(name) for name in count_conditions),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
        .withColumn("status", action_to_status())
    )


def get_operation_states(updates: DataFrame) -> DataFrame:
    """Return the current state of each operation, including its type-specific fields.

    A step retains its last payload and last error, even after it succeeds. A context, callback or
    invoke uses only the values from its latest update.
    """
    action = col("op_action")
    operations = aggregate_operations(
        updates,
        {"spent_attempts": is_failed_attempt()},
        kept_payload=last_payload(),
        kept_error=last_where(is_failed_attempt(), "error.error_type"),
        retry_at=last_where(action == "RETRY", add_seconds("ts", "delay_seconds")),
        wake_at=last_where(action == "START", add_seconds("ts", "wait_seconds")),
        callback_id=first_where(col("callback_id").isNotNull(), "callback_id"),
    )
    has_result = (
        "op_type IN ('CONTEXT', 'CALLBACK', 'CHAINED_INVOKE') AND op_action != 'START'"
    )
    return operations.withColumn(
        "ended_at", when(is_terminal(), col("updated_at"))
    ).selectExpr(
        *OPERATION_KEY,
        "op_type",
        "status",
        "started_at",
        "ended_at",
        "CASE WHEN op_type = 'STEP' THEN spent_attempts END AS attempt",
        f"CASE WHEN op_type = 'STEP' THEN kept_payload WHEN {has_result} THEN payload END AS payload",
        f"CASE WHEN op_type = 'STEP' THEN kept_error WHEN {has_result} THEN error_type END AS error_type",
        "CASE WHEN op_type = 'STEP' THEN retry_at END AS next_attempt_at",
        "CASE WHEN op_type = 'WAIT' THEN wake_at END AS scheduled_end_at",
        "CASE WHEN op_type = 'CALLBACK' THEN callback_id END AS callback_id",
    )


def filter_handler_calls(operations: DataFrame) -> DataFrame:
    """Keep the operations requested by a handler, excluding the EXECUTION operation itself."""
    return operations.filter("op_type != 'EXECUTION'")


def get_succeeded_operations(updates: DataFrame) -> DataFrame:
    return filter_handler_calls(aggregate_operations(updates)).filter(
        "status = 'SUCCEEDED'"
    )


def get_failed_operations(updates: DataFrame) -> DataFrame:
    """Return the operations that failed, were cancelled, timed out or were stopped."""
    return filter_handler_calls(aggregate_operations(updates)).filter(
        col("status").isin(*UNSUCCESSFUL_STATUSES)
    )


def get_operation_outcomes(updates: DataFrame) -> DataFrame:
    """Return each finished operation with its caller-visible outcome and its error, if any."""
    has_error = col("status").isin(*ERROR_STATUSES)
    return (
        filter_handler_calls(aggregate_operations(updates))
        .filter(is_terminal())
        .select(
            *OPERATION_KEY,
            "status",
            outcome_label().alias("outcome"),
            when(has_error, col("error_type")).alias("error_type"),
            when(has_error, col("error_message")).alias("error_message"),
        )
    )


def get_operations_by_name(updates: DataFrame) -> DataFrame:
    """Return the first and last operation with each name per execution, since names need not be unique."""
    return (
        filter_handler_calls(aggregate_operations(updates))
        .filter("op_name IS NOT NULL")
        .groupBy("execution_id", "op_name")
        .agg(
            count("*").alias("operation_count"),
            min_by("op_id", "first_seq").alias("first_op_id"),
            min_by("status", "first_seq").alias("first_status"),
            max_by("op_id", "first_seq").alias("last_op_id"),
            max_by("status", "first_seq").alias("last_status"),
        )
    )


def get_execution_ends(updates: DataFrame, first: bool = False) -> DataFrame:
    """Return an `end` struct per closed execution with the main fields and status of its last terminal update.

    If `first` is true, use the first terminal update instead, which is the response that a caller received.
    """
    terminal_update = struct(
        "op_action",
        action_to_status().alias("status"),
        "ts",
        "payload",
        "error.error_type",
        "error",
    )
    agg_func = min_by if first else max_by
    return (
        updates.filter(is_execution_terminal_update())
        .groupBy("execution_id")
        .agg(agg_func(terminal_update, "seq").alias("end"))
    )


def get_open_executions(updates: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return executions that have updates but no terminal update, with `extra_aggs` computed over their updates."""
    return (
        updates.groupBy("execution_id")
        .agg(
            bool_or(is_execution_terminal_update()).alias("is_closed"),
            *(value.alias(name) for name, value in extra_aggs.items()),
        )
        .filter("NOT is_closed")
        .drop("is_closed")
    )


def summarize_executions(updates: DataFrame) -> DataFrame:
    """Return each execution's status, its result or error, and its operation counts by outcome."""
    is_handler_call = col("op_type") != "EXECUTION"
    operation_counts = (
        aggregate_operations(updates)
        .groupBy("execution_id")
        .agg(
            count_if(is_handler_call).alias("operation_count"),
            count_if(is_handler_call & (col("status") == "SUCCEEDED")).alias(
                "succeeded"
            ),
            count_if(
                is_handler_call & col("status").isin(*UNSUCCESSFUL_STATUSES)
            ).alias("failed"),
        )
    )
    return operation_counts.join(
        get_execution_ends(updates), "execution_id", "left"
    ).selectExpr(
        "execution_id",
        "if(end IS NULL, 'PENDING', if(end.status = 'SUCCEEDED', 'SUCCEEDED', 'FAILED')) AS status",
        "CASE WHEN end.status = 'SUCCEEDED' THEN end.payload END AS payload",
        "CASE WHEN end.status != 'SUCCEEDED' THEN end.error_type END AS error_type",
        "operation_count",
        "succeeded",
        "failed",
        "operation_count - succeeded - failed AS unfinished",
    )
