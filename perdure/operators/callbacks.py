"""Operators that match external signals to callbacks and resolve callback status against timeouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    create_map,
    explode,
    expr,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from perdure.functions.lifecycle import STEP_INTERRUPTED, UNSUCCESSFUL_STATUSES
from perdure.functions.times import deadline
from perdure.operators.contexts import first_child, aggregate_children
from perdure.operators.joins import lookup_join
from perdure.operators.journal import first_where, aggregate_operations
from perdure.operators.ordering import GroupOrder, as_of, running_last, total
from perdure.sources.schemas import OPERATION_KEY
from perdure.sources.storage import materialize

RESPONSE_KINDS = ("SUCCEED", "FAIL")
SIGNAL_KINDS = (*RESPONSE_KINDS, "HEARTBEAT")
IS_CALLBACK_START = "op_type = 'CALLBACK' AND op_action = 'START'"

# Tie-break order for events with the same timestamp: creation, then signals, then timeout expiry.
_CREATION, _SIGNAL, _EXPIRY = range(3)


def get_created_callbacks(
    updates: DataFrame, key: Sequence[str] = OPERATION_KEY
) -> DataFrame:
    """Return the first callback creation for each `key`, with its seq, id, timestamp and timeouts."""
    creation = expr(
        "struct(seq, callback_id, ts AS created_at, timeout_seconds, heartbeat_seconds)"
    )
    first_creations = (
        updates.filter(IS_CALLBACK_START)
        .groupBy(*key)
        .agg(F.min(creation).alias("creation"))
    )
    return first_creations.select(*key, "creation.*")


def with_first_response(callbacks: DataFrame, signals: DataFrame) -> DataFrame:
    """Add `answer`, the earliest SUCCEED or FAIL signal at or after a callback's creation, ignoring timeouts."""
    return as_of(
        callbacks,
        ("created_at", "execution_id"),
        signals.filter(col("kind").isin(*RESPONSE_KINDS)).distinct(),
        ("ts", "signal_id"),
        ["callback_id"],
        forward=True,
        answer=running_last(struct("ts", "signal_id", "kind", "payload")),
    )


def _responded_before_timeout() -> Column:
    expiry = deadline("created_at", "timeout_seconds")
    return col("answer.ts") <= coalesce(expiry, col("answer.ts"))


def apply_signals(
    callbacks: DataFrame, signals: DataFrame, key: Sequence[str] = OPERATION_KEY
) -> DataFrame:
    """Apply the signals received so far to each callback, identified by `key`.

    Returns the accepted `answer`, or else the effective `deadline`, and the number of accepted `heartbeats`.
    Each heartbeat extends the heartbeat deadline but never the overall timeout, and signals after the
    deadline are ignored. Creations, signals and expiries share one timeline per callback id, so the cost
    stays linear even when many callbacks have the same id.
    """
    partition_cols = ["callback_id", "heartbeat_seconds"]
    order_cols = ["ts", "_side", "signal_id"]
    timeline = materialize(_build_signal_timeline(callbacks, signals, key))
    order = GroupOrder(timeline, partition_cols, order_cols)
    is_signal = col("_side") == _SIGNAL
    with_next_signal = order.running(
        timeline,
        reverse=True,
        next_signal_at=running_last(when(is_signal, col("ts")), inclusive=False),
        beats_after=total(col("kind") == "HEARTBEAT", inclusive=False),
    )

    heartbeat_deadline = deadline("ts", "heartbeat_seconds")
    misses_heartbeat = heartbeat_deadline.isNotNull() & ~(
        col("next_signal_at") <= heartbeat_deadline
    ).eqNullSafe(True)
    is_response = col("kind").isin(*RESPONSE_KINDS).eqNullSafe(True)
    stop_event = struct(
        when(
            is_response, struct("ts", "signal_id", "kind", "payload", "error_type")
        ).alias("answer"),
        when(~is_response, heartbeat_deadline).alias("lapsed_at"),
        "beats_after",
    )
    with_own_stop = order.between_passes(
        with_next_signal.withColumn(
            "own_stop", when(is_response | misses_heartbeat, stop_event)
        )
    )
    with_next_stop = order.running(
        with_own_stop,
        reverse=True,
        next_stop=running_last(when(is_signal, col("own_stop"))),
    )

    return (
        with_next_stop.filter(~is_signal)
        .groupBy(*key)
        .agg(
            min_by(coalesce("own_stop", "next_stop"), "_side").alias("stop"),
            F.max(when(col("_side") == _EXPIRY, struct("ts", "beats_after"))).alias(
                "expiry"
            ),
            F.max("beats_after").alias("beats"),
        )
        .withColumn("in_time", expr("stop.answer.ts <= nvl(expiry.ts, stop.answer.ts)"))
        .selectExpr(
            *key,
            "if(in_time, stop.answer, NULL) AS answer",
            "if(in_time, NULL, least(expiry.ts, stop.lapsed_at)) AS deadline",
            "beats - greatest(stop.beats_after, expiry.beats_after, 0) AS heartbeats",
        )
    )


def _build_signal_timeline(
    callbacks: DataFrame, signals: DataFrame, key: Sequence[str]
) -> DataFrame:
    event_times = create_map(
        lit(_CREATION),
        col("created_at"),
        lit(_EXPIRY),
        deadline("created_at", "timeout_seconds"),
    )
    lifecycle_events = callbacks.select(
        *key,
        "callback_id",
        "heartbeat_seconds",
        xxhash64(*key).alias("signal_id"),
        explode(event_times).alias("_side", "ts"),
    ).filter("ts IS NOT NULL")
    valid_signals = signals.filter(
        col("kind").isin(*SIGNAL_KINDS) & col("callback_id").isNotNull()
    )
    timeline_keys = callbacks.select("callback_id", "heartbeat_seconds").distinct()
    matched_signals = lookup_join(
        valid_signals, timeline_keys, "callback_id", "inner"
    ).distinct()
    return lifecycle_events.unionByName(
        matched_signals.withColumn("_side", lit(_SIGNAL)), allowMissingColumns=True
    )


def callback_status_columns(now: Column) -> dict[str, Column]:
    """Return the `status` and `ended_at` expressions for the output of `apply_signals`, as of `now`."""
    timed_out = col("deadline") < now
    return {
        "status": when(col("answer.kind") == "SUCCEED", "SUCCEEDED")
        .when(col("answer.kind") == "FAIL", "FAILED")
        .when(timed_out, "TIMED_OUT")
        .otherwise("STARTED"),
        "ended_at": coalesce("answer.ts", when(timed_out, col("deadline"))),
    }


def resolve_callbacks(
    callbacks: DataFrame,
    signals: DataFrame,
    now: Column,
    key: Sequence[str] = OPERATION_KEY,
) -> DataFrame:
    """Resolve each callback as of `now`: SUCCEEDED or FAILED according to its response, TIMED_OUT, or still STARTED."""
    return apply_signals(callbacks, signals, key).withColumns(
        callback_status_columns(now)
    )


def audit_signals(signals: DataFrame, updates: DataFrame) -> DataFrame:
    """Return every distinct signal with its callback and a `verdict`: ACCEPTED or the rejection reason."""
    callbacks = (
        updates.filter(f"{IS_CALLBACK_START} AND callback_id IS NOT NULL")
        .groupBy("callback_id")
        .agg(
            expr(
                "min(struct(ts AS created_at, execution_id, seq, op_id, timeout_seconds)) AS creation"
            )
        )
        .select("callback_id", "creation.*")
    )
    callbacks_with_response = with_first_response(callbacks, signals).select(
        "callback_id",
        *OPERATION_KEY,
        "created_at",
        deadline("created_at", "timeout_seconds").alias("expires_at"),
        when(
            _responded_before_timeout(), struct("answer.ts", "answer.signal_id")
        ).alias("accepted"),
    )
    verdict = (
        when(col("created_at").isNull(), "UNKNOWN_CALLBACK")
        .when(~col("kind").isin(*SIGNAL_KINDS), "UNKNOWN_KIND")
        .when(col("ts") < col("created_at"), "TOO_EARLY")
        .when(struct("ts", "signal_id") > col("accepted"), "ALREADY_ANSWERED")
        .when(col("ts") > col("expires_at"), "TOO_LATE")
        .otherwise("ACCEPTED")
    )
    return lookup_join(
        signals.distinct(), callbacks_with_response, "callback_id"
    ).select(*signals.columns, *OPERATION_KEY, verdict.alias("verdict"))


def _get_submit_and_wait_calls(
    operations: DataFrame, predicate: str, *fields: str
) -> DataFrame:
    """Return the submit-and-wait contexts matching `predicate`, with `fields` of their `callback` and `submitter`."""
    return aggregate_children(
        operations.filter("sub_type = 'WaitForCallback' OR parent_id IS NOT NULL"),
        expr(
            f"if(sub_type = 'WaitForCallback' AND {predicate}, array(op_id), array())"
        ),
        callback=first_child(col("op_type") == "CALLBACK", struct(*fields)),
        submitter=first_child(col("op_type") == "STEP", struct(*fields)),
    ).withColumnRenamed("context_id", "op_id")


def get_submit_and_wait_outcomes(
    updates: DataFrame, signals: DataFrame, now: Column
) -> DataFrame:
    """Return the outcome of each submit-and-wait call, based on its creation, submission and external response."""
    is_start = col("op_action") == "START"
    creation = first_where(
        is_start, expr("struct(callback_id, ts AS created_at, timeout_seconds)")
    )
    calls = _get_submit_and_wait_calls(
        aggregate_operations(updates, creation=creation),
        "true",
        "op_id",
        "status",
        "creation",
    )
    calls_with_response = with_first_response(
        calls.selectExpr(
            *OPERATION_KEY,
            "submitter.op_id AS submitter_id",
            "submitter.status",
            "callback.creation.*",
        ),
        signals,
    )
    submitter_key = ["execution_id", "submitter_id"]
    starts = updates.filter(is_start).selectExpr(
        "execution_id", "op_id AS submitter_id", "seq"
    )
    submit_counts = (
        lookup_join(
            starts,
            calls_with_response.select(submitter_key),
            submitter_key,
            "left_semi",
        )
        .groupBy(submitter_key)
        .agg(count_distinct("seq").cast("int").alias("starts"))
    )
    submitter_status = col("status")
    outcome = (
        when(col("created_at").isNull(), "NOT_CREATED")
        .when(submitter_status.isin(*UNSUCCESSFUL_STATUSES), "SUBMIT_FAILED")
        .when(~submitter_status.eqNullSafe("SUCCEEDED"), "SUBMITTING")
        .when(
            _responded_before_timeout(),
            expr("if(answer.kind = 'SUCCEED', 'SUCCEEDED', 'FAILED')"),
        )
        .when(deadline("created_at", "timeout_seconds") < now, "TIMED_OUT")
        .otherwise("WAITING")
    )
    return (
        lookup_join(calls_with_response, submit_counts, submitter_key)
        .withColumn("outcome", outcome)
        .selectExpr(
            *OPERATION_KEY,
            "callback_id",
            "nvl(starts, 0) AS submit_attempts",
            "outcome",
            "CASE WHEN outcome = 'SUCCEEDED' THEN answer.payload END AS payload",
        )
    )


def get_submit_and_wait_failures(updates: DataFrame) -> DataFrame:
    """Return the cause of each failed submit-and-wait call. Callback failures take precedence over submitter failures."""
    calls = _get_submit_and_wait_calls(
        aggregate_operations(updates),
        "status = 'FAILED'",
        "op_id",
        "status",
        "error_type",
    )
    callback_failed = col("callback.status").isin("FAILED", "TIMED_OUT")
    submitter_failed = col("callback").isNotNull() & col("submitter.status").isin(
        *UNSUCCESSFUL_STATUSES
    )
    cause = (
        when(callback_failed, concat(lit("CALLBACK_"), "callback.status"))
        .when(
            submitter_failed & (col("submitter.error_type") == STEP_INTERRUPTED),
            "SUBMITTER_INTERRUPTED",
        )
        .when(submitter_failed, "SUBMITTER_FAILED")
        .otherwise("UNKNOWN")
    )
    failed_child = when(callback_failed, col("callback")).when(
        submitter_failed, col("submitter")
    )
    return calls.select(
        *OPERATION_KEY,
        cause.alias("cause"),
        failed_child["op_id"].alias("cause_op_id"),
        failed_child["error_type"].alias("error_type"),
    )
