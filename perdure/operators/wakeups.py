"""Wake suspended executions whose timers have expired, and detect those that are stuck."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, max_by, struct

from perdure.functions.times import timestamp_lit, add_seconds
from perdure.operators.joins import lookup_join
from perdure.operators.journal import get_open_executions, aggregate_operations
from perdure.operators.ordering import position, running
from perdure.sources.ledger import Ledger
from perdure.sources.storage import materialize


def get_due_updates(updates: DataFrame, now: datetime) -> DataFrame:
    """Return wakeup updates for due operations in open executions: READY for a retry, SUCCEED for a wait.

    Each update's `ts` is its due time, and `seq` continues the execution's sequence in due-time order.
    """
    timer_seconds = expr("""
        CASE WHEN op_type = 'STEP' AND op_action = 'RETRY' THEN delay_seconds
             WHEN op_type = 'WAIT' AND op_action = 'START' THEN wait_seconds END
    """)
    op_columns = (
        "execution_id",
        "op_id",
        "parent_id",
        "op_name",
        "op_type",
        "sub_type",
    )
    operations = aggregate_operations(
        updates, due_at=max_by(add_seconds("ts", timer_seconds), "seq")
    )
    due_ops = operations.filter(col("due_at") <= timestamp_lit(now))
    open_due_ops = lookup_join(
        due_ops,
        get_open_executions(updates, end_seq=F.max("seq")),
        "execution_id",
        "inner",
    )
    wakeups = materialize(
        open_due_ops.select(*op_columns, "due_at", "last_seq", "end_seq")
    )
    return running(
        wakeups, ["execution_id"], ["due_at", "last_seq"], turn=position()
    ).select(
        *op_columns,
        expr("end_seq + turn AS seq"),
        expr("due_at AS ts"),
        timestamp_lit(now).alias("received_at"),
        expr("if(op_type = 'STEP', 'READY', 'SUCCEED') AS op_action"),
    )


def append_due_updates(journal: Ledger, now: datetime) -> DataFrame:
    """Append the output of `get_due_updates` to the journal and return it. Idempotent for a given `now`."""
    stored_updates = journal.read()
    aligned_updates = stored_updates.limit(0).unionByName(
        get_due_updates(stored_updates, now), allowMissingColumns=True
    )
    return journal.rows_of(journal.append(aligned_updates))


def get_suspended_executions(updates: DataFrame, invocations: DataFrame) -> DataFrame:
    """Return open executions whose last run suspended, flagged `is_stuck` if no timer or response is pending."""
    is_waiting = expr("""
        (status = 'PENDING' AND op_type IN ('STEP', 'CHAINED_INVOKE'))
        OR (status = 'STARTED' AND op_type IN ('WAIT', 'CALLBACK', 'CHAINED_INVOKE'))
    """)
    waiting_counts = (
        aggregate_operations(updates)
        .groupBy("execution_id")
        .agg(count_if(is_waiting).alias("waiting_ops"))
        .join(get_open_executions(updates), "execution_id")
    )
    suspended = (
        invocations.groupBy("execution_id")
        .agg(
            F.max(struct("started_at", "invocation_id", "status", "ended_at")).alias(
                "last_run"
            )
        )
        .filter("last_run.status = 'PENDING'")
    )
    return waiting_counts.join(suspended, "execution_id").selectExpr(
        "execution_id",
        "last_run.ended_at AS suspended_at",
        "waiting_ops",
        "waiting_ops = 0 AS is_stuck",
    )
