"""Operators that number step and poll attempts, pair their starts and ends, and project future retries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    expr,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from perdure.functions.backoff import (
    Backoff,
    PollingBackoff,
    jitter_fraction,
    millis_until,
)
from perdure.functions.lifecycle import STEP_INTERRUPTED, is_failed_attempt
from perdure.functions.times import add_seconds
from perdure.operators.joins import lookup_join
from perdure.operators.journal import first_where, aggregate_operations
from perdure.operators.ordering import (
    GroupOrder,
    running_last,
    position,
    running,
    total,
)
from perdure.sources.schemas import OPERATION_KEY
from perdure.sources.storage import materialize

_IS_ATTEMPT_END = "op_action IN ('SUCCEED', 'FAIL', 'RETRY')"
_IS_STEP_START = "op_type = 'STEP' AND op_action = 'START'"


def number_step_updates(updates: DataFrame, *actions: str) -> DataFrame:
    """Return the distinct step updates matching `actions`, numbered from 1 per operation as `attempt`."""
    step_updates = (
        updates.filter((col("op_type") == "STEP") & col("op_action").isin(*actions))
        .select("execution_id", "seq", "op_id")
        .distinct()
    )
    numbered = running(step_updates, OPERATION_KEY, ["seq"], attempt=position())
    return numbered.withColumn("attempt", col("attempt").cast("int"))


def _select_attempt_updates(updates: DataFrame) -> DataFrame:
    return (
        updates.filter(f"({_IS_STEP_START}) OR {_IS_ATTEMPT_END}")
        .selectExpr(
            *OPERATION_KEY,
            "seq",
            "ts",
            "invocation_id",
            "op_name",
            "sub_type",
            "op_action",
            "error.error_type",
            # A RETRY without an error is a poll that has not finished, not a failure.
            "op_action = 'FAIL' OR (op_action = 'RETRY' AND error IS NOT NULL) AS is_failure",
        )
        .distinct()
    )


def _attempt_end_struct() -> Column:
    return struct("op_action", "ts", "invocation_id", "error_type", "is_failure")


def get_step_attempts(updates: DataFrame) -> DataFrame:
    """Return one row per step attempt, even if its START is missing or duplicated."""
    step_updates = _select_attempt_updates(updates.filter("op_type = 'STEP'"))
    is_start = col("op_action") == "START"
    return (
        running(
            step_updates,
            OPERATION_KEY,
            ["seq"],
            spent=total(is_failed_attempt(), inclusive=False),
        )
        .groupBy(*OPERATION_KEY, expr("CAST(spent + 1 AS int) AS attempt"))
        .agg(
            min_by("op_name", "seq").alias("op_name"),
            min_by("sub_type", "seq").alias("sub_type"),
            first_where(is_start, "ts").alias("started_at"),
            first_where(~is_start, _attempt_end_struct()).alias("closing"),
        )
    )


def get_step_starts(updates: DataFrame) -> DataFrame:
    """Return every step START with its `attempt` number and `closing`, the next update that ends an attempt."""
    attempt_updates = _select_attempt_updates(updates)
    order = GroupOrder(attempt_updates, OPERATION_KEY, ["seq"])
    numbered = order.between_passes(
        order.running(attempt_updates, spent=total(is_failed_attempt()))
    )
    return (
        order.running(
            numbered,
            reverse=True,
            closing=running_last(when(expr(_IS_ATTEMPT_END), _attempt_end_struct())),
        )
        .filter("op_action = 'START'")
        .withColumn("attempt", expr("CAST(spent + 1 AS int)"))
        .drop("op_action", "error_type", "is_failure", "spent")
    )


def find_interrupted_attempts(updates: DataFrame, invocations: DataFrame) -> DataFrame:
    """Find step attempts left unfinished by a crashed invocation and classify their recovery.

    `recovery` is OPEN if the attempt has not ended, ABANDONED if an at-most-once step was marked
    as failed due to the interruption, and RERUN otherwise.
    """
    crashed_invocations = invocations.filter(
        "status IS NULL OR status = 'RETRYING' OR http_status IS NOT NULL"
    )
    candidate_starts = lookup_join(
        updates.filter(_IS_STEP_START),
        crashed_invocations.select("invocation_id"),
        "invocation_id",
        "left_semi",
    )
    candidate_starts = materialize(
        candidate_starts.select(*OPERATION_KEY, "seq").distinct()
    )
    affected_updates = lookup_join(
        updates,
        candidate_starts.select(*OPERATION_KEY).distinct(),
        OPERATION_KEY,
        "left_semi",
    )
    return (
        get_step_starts(affected_updates)
        .join(candidate_starts, [*OPERATION_KEY, "seq"], "left_semi")
        .filter("closing.invocation_id IS DISTINCT FROM invocation_id")
        .selectExpr(
            "execution_id",
            "seq",
            "op_id",
            "invocation_id",
            "attempt",
            f"""CASE WHEN closing IS NULL THEN 'OPEN'
                     WHEN closing.error_type = '{STEP_INTERRUPTED}' THEN 'ABANDONED'
                     ELSE 'RERUN' END AS recovery""",
            "closing.op_action AS closing_action",
        )
    )


def project_remaining_attempts(updates: DataFrame, strategy: Backoff) -> DataFrame:
    """Project the retry schedule of each unfinished step, assuming every remaining attempt fails immediately."""
    unfinished_steps = (
        aggregate_operations(updates, {"spent": is_failed_attempt()})
        .filter(
            "op_type = 'STEP' AND sub_type = 'Step' AND op_action IN ('START', 'READY', 'RETRY')"
        )
        .filter(col("spent") < strategy.max_attempts)
    )
    current_attempt = col("spent") + 1

    def backoff_before(attempt: Column) -> Column:
        delay = strategy.seconds(
            attempt - 1, jitter_fraction(*OPERATION_KEY, attempt - 1)
        )
        return when(attempt > current_attempt, delay).otherwise(0)

    attempt = col("attempt")
    cumulative_backoff = aggregate(
        sequence(current_attempt, attempt),
        lit(0).cast("bigint"),
        lambda acc, n: acc + backoff_before(n),
    )
    pending_delay = expr("if(op_action = 'RETRY', coalesce(delay_seconds, 0), 0)")
    return unfinished_steps.withColumn(
        "attempt", explode(sequence(current_attempt, lit(strategy.max_attempts)))
    ).select(
        *OPERATION_KEY,
        "attempt",
        backoff_before(attempt).alias("backoff_seconds"),
        cumulative_backoff.alias("cumulative_seconds"),
        add_seconds("updated_at", pending_delay + cumulative_backoff).alias("run_at"),
    )


def compute_poll_delays(
    readings: DataFrame, wait_backoff: Backoff, polling_backoff: PollingBackoff
) -> DataFrame:
    """Compute the condition-wait delay and the backend polling delay after each reading."""
    checks = readings.select("reading_id", "watch_id", "ts").distinct()
    order = GroupOrder(checks, ["watch_id"], ["ts", "reading_id"])
    numbered = order.between_passes(order.running(checks, attempt=position()))
    attempt = col("attempt")
    jitter = jitter_fraction("watch_id", "attempt")
    return (
        order.running(
            numbered, reverse=True, next_ts=running_last(col("ts"), inclusive=False)
        )
        .withColumn("wait_seconds", wait_backoff.delay(attempt, jitter))
        .withColumn("next_check_at", add_seconds("ts", "wait_seconds"))
        .select(
            "reading_id",
            "watch_id",
            "attempt",
            (attempt >= wait_backoff.max_attempts).alias("exceeded"),
            "wait_seconds",
            "next_check_at",
            polling_backoff.millis(attempt, jitter).alias("poll_millis"),
            millis_until("next_check_at", "next_ts").alias("until_due_millis"),
        )
    )
