"""Build event histories from the journal and derive execution and operation state from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    max_by,
    regexp_extract,
    sort_array,
    struct,
    when,
)

from perdure.functions.lifecycle import (
    TERMINAL_EVENTS,
    OP_TYPES,
    update_event_type,
    get_event_types,
)
from perdure.operators.ordering import position, running
from perdure.sources.schemas import OPERATION_KEY

_EVENT_TYPE_PATTERN = "^({})_(.*)".format("|".join(OP_TYPES))


def events_from_updates(updates: DataFrame) -> DataFrame:
    """Build each execution's history from the updates that map to an event, numbered from 1 in `seq` order."""
    events = (
        updates.select(
            "execution_id",
            update_event_type().alias("event_type"),
            "seq",
            "ts",
            "op_id",
            "op_name",
        )
        .filter("event_type IS NOT NULL")
        .distinct()
    )
    numbered = running(events, ["execution_id"], ["seq"], event_no=position())
    return numbered.select("execution_id", "event_no", *events.columns[1:])


def find_unsupported_updates(updates: DataFrame) -> DataFrame:
    """Return updates whose action is unsupported for their type. A step's READY emits no event but is valid."""
    return updates.filter(update_event_type().isNull()).filter(
        "op_type != 'STEP' OR op_action != 'READY'"
    )


def get_execution_results(events: DataFrame) -> DataFrame:
    """Return each execution's status, result and error; `inconsistent` flags a success that follows an error."""
    event_type = col("event_type")
    is_invocation_end = event_type == "INVOCATION_COMPLETED"
    has_error = col("error").isNotNull()
    is_success = event_type == "EXECUTION_SUCCEEDED"
    is_failure = (event_type.isin(*TERMINAL_EVENTS) & ~is_success) | (
        is_invocation_end & has_error
    )
    event_outcomes = events.select(
        "execution_id",
        "event_no",
        is_invocation_end.alias("ends_run"),
        when(is_success, "SUCCEEDED").when(is_failure, "FAILED").alias("verdict"),
        when(is_success, col("payload")).alias("payload"),
        (is_failure & has_error).alias("has_error"),
        when(is_failure, col("error.error_type")).alias("error_type"),
    ).distinct()
    return (
        event_outcomes.groupBy("execution_id")
        .agg(
            expr(
                "coalesce(max_by(verdict, event_no) FILTER (WHERE verdict IS NOT NULL), 'PENDING') AS status"
            ),
            expr(
                "max_by(payload, event_no) FILTER (WHERE payload IS NOT NULL) AS payload"
            ),
            expr("max_by(error_type, event_no) FILTER (WHERE has_error) AS error_type"),
            bool_or("has_error").alias("inconsistent"),
            count("*").alias("event_count"),
            count_if("ends_run").alias("invocation_count"),
        )
        .withColumn("inconsistent", expr("inconsistent AND status = 'SUCCEEDED'"))
    )


def get_operation_states(events: DataFrame) -> DataFrame:
    """Derive each operation's state from the history alone. A later start event never reopens an operation."""
    known_event_types = [
        event
        for op_type in OP_TYPES
        if op_type != "EXECUTION"
        for event in get_event_types(op_type)
    ]
    is_start = col("event_type").endswith("_STARTED")
    # Prefer the latest end event, falling back to the earliest start event.
    priority = struct(
        ~is_start, when(is_start, bitwise_not("event_no")).otherwise(col("event_no"))
    )
    details = struct("event_type", "op_name", "payload", "error.error_type", "attempt")
    return (
        events.filter(
            col("op_id").isNotNull() & col("event_type").isin(known_event_types)
        )
        .groupBy(*OPERATION_KEY)
        .agg(
            max_by(details, priority).alias("event"),
            count_distinct("event_no").alias("event_count"),
        )
        .withColumn(
            "op_type", regexp_extract("event.event_type", _EVENT_TYPE_PATTERN, 1)
        )
        .withColumn(
            "status", regexp_extract("event.event_type", _EVENT_TYPE_PATTERN, 2)
        )
        .selectExpr(
            *OPERATION_KEY,
            "op_type",
            "status",
            "event.op_name",
            "CASE WHEN status = 'SUCCEEDED' THEN event.payload END AS payload",
            "event.error_type",
            "CASE WHEN op_type = 'STEP' THEN if(status = 'STARTED', 1, nvl(event.attempt, 1)) END AS attempt",
            "event_count",
        )
    )


def build_operation_timelines(events: DataFrame) -> DataFrame:
    """Collect each operation's events into arrays ordered by `event_no`."""
    return (
        events.filter("op_id IS NOT NULL")
        .groupBy(*OPERATION_KEY)
        .agg(
            sort_array(collect_set(struct("event_no", "event_type", "ts"))).alias(
                "events"
            )
        )
        .selectExpr(
            *OPERATION_KEY,
            "events.event_no AS event_nos",
            "events.event_type AS event_types",
            "element_at(events, 1).ts AS first_at",
            "element_at(events, -1).ts AS last_at",
        )
    )
