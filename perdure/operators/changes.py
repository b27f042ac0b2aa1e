"""Change detection over the journal: between updates, daily snapshots and invocations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from perdure.functions.lifecycle import is_terminal, action_to_status
from perdure.functions.times import micros_between, to_utc_date
from perdure.operators.ordering import GroupOrder, as_of, running_last
from perdure.sources.schemas import OPERATION_KEY


def status_transitions(updates: DataFrame) -> DataFrame:
    """Return every operation status transition, with the time spent in the previous status."""
    statuses = updates.select(
        *OPERATION_KEY, "seq", "ts", action_to_status().alias("new_status")
    ).distinct()
    order = GroupOrder(statuses, OPERATION_KEY, ["seq"])
    with_old_status = order.running(
        statuses, old_status=running_last(col("new_status"), inclusive=False)
    )
    transitions = with_old_status.filter("old_status IS DISTINCT FROM new_status")
    return order.running(
        order.between_passes(transitions),
        since=running_last(col("ts"), inclusive=False),
    ).select(
        "execution_id",
        "seq",
        "op_id",
        "old_status",
        "new_status",
        micros_between("since", "ts").alias("held_micros"),
        is_terminal("old_status").eqNullSafe(True).alias("after_terminal"),
    )


def get_daily_changes(updates: DataFrame) -> DataFrame:
    """Return the operations that are new or changed status in each UTC daily snapshot relative to the previous day.

    A snapshot includes all updates received by that day, so a late-arriving update with a lower seq has no effect.
    """
    latest_per_day = updates.groupBy(
        *OPERATION_KEY, to_utc_date("received_at").alias("snapshot_day")
    ).agg(F.max(struct("seq", action_to_status().alias("status"))).alias("newest"))
    # A window partition has one row per day, regardless of how many updates the operation has.
    daily_window = Window.partitionBy(*OPERATION_KEY).orderBy("snapshot_day")
    prior_days_window = daily_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        latest_per_day.withColumn("known", F.max("newest").over(prior_days_window))
        .filter(
            "known IS NULL OR (newest.seq > known.seq AND newest.status != known.status)"
        )
        .selectExpr(
            *OPERATION_KEY,
            "snapshot_day",
            "known.status AS old_status",
            "newest.status AS new_status",
            "newest.seq",
        )
    )


def assign_to_next_invocation(updates: DataFrame, invocations: DataFrame) -> DataFrame:
    """Assign each update written by the service to the first invocation that starts at or after it.

    Sets `invocation_id` and adds `picked_up_at`. Updates with no such invocation yet are dropped.
    """
    return (
        as_of(
            updates.filter("invocation_id IS NULL"),
            ("ts", "seq"),
            invocations,
            ("started_at", "invocation_id"),
            ["execution_id"],
            forward=True,
            run=running_last(struct("invocation_id", "started_at")),
        )
        .filter("run IS NOT NULL")
        .withColumns(
            {
                "invocation_id": col("run.invocation_id"),
                "picked_up_at": col("run.started_at"),
            }
        )
        .drop("run")
    )


def get_changes_since_last_run(updates: DataFrame, invocations: DataFrame) -> DataFrame:
    """For each invocation, return the operations changed by timers or external responses since the previous one."""
    operation_updates = (
        updates.filter("op_type != 'EXECUTION'")
        .select(*OPERATION_KEY, "seq", "ts", "op_action", "invocation_id")
        .distinct()
    )
    return (
        assign_to_next_invocation(operation_updates, invocations)
        .groupBy("invocation_id", "op_id", "execution_id")
        .agg(
            count("*").alias("update_count"),
            action_to_status(max_by("op_action", "seq")).alias("status"),
            max_by(micros_between("ts", "picked_up_at"), "seq").alias("pickup_micros"),
        )
    )
