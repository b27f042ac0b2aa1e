"""Compare deployed handlers with stored journals to determine what a restart would do and whether it is safe.

A plan is a tree of nodes describing the calls made by one revision of a workflow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from perdure.functions.ids import operation_id
from perdure.functions.lifecycle import (
    is_terminal,
    is_failed_attempt,
    action_to_status,
    sub_type_to_op_type,
)
from perdure.functions.validation import call_violations
from perdure.operators.forest import traverse_ancestors
from perdure.operators.joins import lookup_join
from perdure.operators.journal import get_open_executions
from perdure.sources.schemas import OPERATION_KEY
from perdure.sources.storage import materialize

PLAN_KEY = ("workflow", "revision")


def get_planned_calls(nodes: DataFrame) -> DataFrame:
    """Return the nodes that write to the journal, with their `op_id`, `parent_id` and `op_type`.

    Each id is a chained hash of the call numbers from the root to the node. Virtual contexts contribute
    to the hash but are never used as a parent. Nodes with no path to a root have no id and are dropped.
    """
    ancestor_paths = traverse_ancestors(
        nodes, "node_id", "parent_node_id", path=struct("call_no", "is_virtual")
    )

    def derive_child_ids(acc, call):
        op_id = operation_id(acc["op_id"], call["call_no"])
        next_parent_id = when(call["is_virtual"], acc["holder"]).otherwise(op_id)
        return struct(
            op_id.alias("op_id"),
            acc["holder"].alias("parent_id"),
            next_parent_id.alias("holder"),
        )

    initial_ids = expr(
        "struct(string(NULL) AS op_id, string(NULL) AS parent_id, string(NULL) AS holder)"
    )
    return (
        ancestor_paths.filter("NOT endless AND lost_parent IS NULL AND NOT is_virtual")
        .withColumn("ids", aggregate("path", initial_ids, derive_child_ids))
        .select(
            *nodes.columns,
            "ids.op_id",
            "ids.parent_id",
            sub_type_to_op_type().alias("op_type"),
        )
    )


def validate_plans(nodes: DataFrame, executions: DataFrame) -> DataFrame:
    """Return each node's violations and the number of executions that use its plan."""
    execution_counts = executions.groupBy(*PLAN_KEY).agg(
        count("*").alias("execution_count")
    )
    return nodes.join(execution_counts, list(PLAN_KEY), "left").select(
        "node_id",
        call_violations().alias("violations"),
        zeroifnull("execution_count").alias("execution_count"),
    )


def _join_planned_calls(
    executions: DataFrame, calls: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return one row per execution and planned call. Plan size is bounded by the handler's source code."""
    return lookup_join(executions, calls, PLAN_KEY, how)


def _select_expected_updates(
    expected_ops: DataFrame, updates: DataFrame, *extra_columns: str
) -> DataFrame:
    """Prune columns and filter updates to the expected operations, so only those are sorted and aggregated."""
    projected = updates.select(*OPERATION_KEY, "seq", "op_action", *extra_columns)
    return lookup_join(
        projected, expected_ops.select(*OPERATION_KEY), OPERATION_KEY, "left_semi"
    )


def _get_latest_updates(updates: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each operation's latest update and `status`, plus `extra_aggs` computed over all its updates."""
    latest = max_by(struct(*updates.drop(*OPERATION_KEY).columns), "seq").alias(
        "latest"
    )
    aggregated = updates.groupBy(*OPERATION_KEY).agg(latest, *extra_aggs)
    return (
        aggregated.select("*", "latest.*")
        .drop("latest")
        .withColumn("status", action_to_status())
    )


def get_expected_operations(
    nodes: DataFrame, executions: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the ids of each execution's planned calls, flagging those already in the journal."""
    stored_ops = (
        updates.select(*OPERATION_KEY).distinct().withColumn("is_stored", lit(True))
    )
    return (
        _join_planned_calls(
            executions.select("execution_id", *PLAN_KEY), get_planned_calls(nodes)
        )
        .join(stored_ops, list(OPERATION_KEY), "left")
        .selectExpr(
            "execution_id",
            "node_id",
            "op_id",
            "parent_id",
            "op_type",
            "is_stored IS TRUE AS is_stored",
        )
    )


def get_resume_decisions(
    nodes: DataFrame, executions: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the restart decision and next attempt number for each planned call of each open execution."""
    open_executions = executions.join(get_open_executions(updates), "execution_id")
    calls = get_planned_calls(nodes).select(
        *PLAN_KEY, "node_id", "op_id", "at_most_once"
    )
    expected_ops = materialize(
        _join_planned_calls(open_executions.select("execution_id", *PLAN_KEY), calls)
    )
    op_updates = _select_expected_updates(
        expected_ops, updates, "op_type", "delay_seconds", "replay_children"
    ).distinct()
    stored_ops = _get_latest_updates(
        op_updates, count_if(is_failed_attempt()).cast("int").alias("spent")
    ).withColumn("is_over", is_terminal())
    decision = expr("""
        CASE
            WHEN status IS NULL THEN 'START'
            WHEN op_type = 'CONTEXT' AND status = 'SUCCEEDED' AND replay_children THEN 'REBUILD'
            WHEN is_over THEN 'CACHED'
            WHEN op_type = 'STEP' AND status = 'STARTED' AND at_most_once THEN 'INTERRUPTED'
            WHEN op_type = 'STEP' AND status IN ('STARTED', 'READY') THEN 'RERUN'
            WHEN op_type = 'STEP' AND status = 'PENDING' AND delay_seconds IS NOT NULL THEN 'WAIT_RETRY'
            WHEN op_type = 'CONTEXT' AND status = 'STARTED' THEN 'RERUN'
            WHEN op_type IN ('WAIT', 'CALLBACK', 'CHAINED_INVOKE') AND status = 'STARTED' THEN 'WAIT'
            ELSE 'ILLEGAL'
        END
    """)
    has_next_attempt = (
        "op_type = 'STEP' AND decision IN ('RERUN', 'INTERRUPTED', 'WAIT_RETRY')"
    )
    return (
        expected_ops.join(stored_ops, list(OPERATION_KEY), "left")
        .withColumn("decision", decision)
        .selectExpr(
            "execution_id",
            "node_id",
            "op_id",
            "decision",
            f"if({has_next_attempt}, spent + 1, NULL) AS next_attempt",
        )
    )


def find_rollout_mismatches(
    nodes: DataFrame, executions: DataFrame, updates: DataFrame
) -> DataFrame:
    """Find stored operations of open executions that differ from their workflow's latest revision.

    Replaying such an execution on that revision would be non-deterministic. Only the first mismatch is
    reported, checking type, name and sub-type in that order.
    """
    latest_revisions = nodes.groupBy("workflow").agg(
        F.max("revision").alias("revision")
    )
    planned_calls = (
        get_planned_calls(nodes)
        .join(latest_revisions, list(PLAN_KEY), "left_semi")
        .selectExpr(
            "workflow",
            "op_id",
            "node_id",
            "struct(op_type, op_name, sub_type) AS planned",
        )
    )
    open_executions = executions.select("execution_id", "workflow").join(
        get_open_executions(updates), "execution_id"
    )
    mismatches = (
        expr(f"""
            CASE WHEN {field} IS DISTINCT FROM planned.{field}
            THEN struct('{label}' AS mismatch, {field} AS stored_value, planned.{field} AS planned_value) END
        """)
        for label, field in (
            ("TYPE", "op_type"),
            ("NAME", "op_name"),
            ("SUBTYPE", "sub_type"),
        )
    )
    expected_ops = materialize(
        lookup_join(open_executions, planned_calls, "workflow", "inner")
    )
    return (
        expected_ops.join(
            _get_latest_updates(
                _select_expected_updates(
                    expected_ops, updates, "op_type", "op_name", "sub_type"
                )
            ),
            list(OPERATION_KEY),
        )
        .withColumn("difference", coalesce(*mismatches))
        .filter("difference IS NOT NULL")
        .select("execution_id", "node_id", "op_id", "difference.*")
    )


def find_replay_boundaries(
    nodes: DataFrame, executions: DataFrame, updates: DataFrame
) -> DataFrame:
    """Find the root call at which each open execution exits replay mode. All later calls run live."""
    plan_window = Window.partitionBy(*PLAN_KEY).orderBy("call_no", "node_id")
    root_calls = nodes.filter("parent_node_id IS NULL AND NOT is_virtual").select(
        *PLAN_KEY,
        "node_id",
        operation_id(None, col("call_no")).alias("op_id"),
        (row_number().over(plan_window) - 1).alias("calls_before"),
    )
    replay_flags = get_open_executions(
        updates, starts_in_replay=F.min("op_id") != F.max("op_id")
    )
    is_replayed = (col("starts_in_replay") & is_terminal()).eqNullSafe(True)
    live_call = when(
        col("node_id").isNotNull() & ~is_replayed,
        struct("calls_before", "node_id", "status"),
    )
    open_executions = executions.select("execution_id", *PLAN_KEY).join(
        replay_flags, "execution_id"
    )
    expected_ops = materialize(_join_planned_calls(open_executions, root_calls, "left"))
    return (
        expected_ops.join(
            _get_latest_updates(_select_expected_updates(expected_ops, updates)),
            list(OPERATION_KEY),
            "left",
        )
        .groupBy("execution_id", "starts_in_replay")
        .agg(
            F.min(live_call).alias("boundary"),
            count("node_id").cast("int").alias("calls"),
        )
        .selectExpr(
            "execution_id",
            "starts_in_replay",
            "boundary.node_id AS boundary_node_id",
            "boundary.status AS boundary_status",
            "nvl(boundary.calls_before, calls) AS replayed_calls",
            "calls - nvl(boundary.calls_before, calls) AS live_calls",
        )
    )
