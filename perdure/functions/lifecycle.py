"""Constants and column expressions for journal operation types, actions, statuses and history events."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    expr,
    lit,
    str_to_map,
    try_element_at,
)

# Operation status after each action.
STATUS_BY_ACTION = {
    "START": "STARTED",
    "RETRY": "PENDING",
    "READY": "READY",
    "SUCCEED": "SUCCEEDED",
    "FAIL": "FAILED",
    "CANCEL": "CANCELLED",
    "TIME_OUT": "TIMED_OUT",
    "STOP": "STOPPED",
}
TERMINAL_ACTIONS = ("SUCCEED", "FAIL", "CANCEL", "TIME_OUT", "STOP")
TERMINAL_STATUSES = tuple(STATUS_BY_ACTION[action] for action in TERMINAL_ACTIONS)
UNSUCCESSFUL_STATUSES = ("FAILED", "CANCELLED", "TIMED_OUT", "STOPPED")
# A cancelled operation is unsuccessful but has no error.
ERROR_STATUSES = ("FAILED", "TIMED_OUT", "STOPPED")

# Operation type for each sub-type.
OP_TYPE_BY_SUB_TYPE = {
    "Step": "STEP",
    "WaitForCondition": "STEP",
    "Wait": "WAIT",
    "Callback": "CALLBACK",
    "ChainedInvoke": "CHAINED_INVOKE",
    "RunInChildContext": "CONTEXT",
    "Map": "CONTEXT",
    "MapIteration": "CONTEXT",
    "Parallel": "CONTEXT",
    "ParallelBranch": "CONTEXT",
    "WaitForCallback": "CONTEXT",
    "WithRetry": "CONTEXT",
}

# Actions that emit a history event, by operation type.
EVENT_ACTIONS = {
    "EXECUTION": ("START", "SUCCEED", "FAIL", "TIME_OUT", "STOP"),
    "STEP": ("START", "SUCCEED", "FAIL"),
    "WAIT": ("START", "SUCCEED", "CANCEL"),
    "CALLBACK": ("START", "SUCCEED", "FAIL", "TIME_OUT"),
    "CHAINED_INVOKE": ("START", "SUCCEED", "FAIL", "TIME_OUT", "STOP"),
    "CONTEXT": ("START", "SUCCEED", "FAIL"),
}
OP_TYPES = tuple(EVENT_ACTIONS)
TERMINAL_EVENTS = (
    "EXECUTION_SUCCEEDED",
    "EXECUTION_FAILED",
    "EXECUTION_TIMED_OUT",
    "EXECUTION_STOPPED",
)

# Error type for an interrupted at-most-once step.
STEP_INTERRUPTED = "StepInterrupted"


def _map_value(col: Column | str, mapping: Mapping[str, str]) -> Column:
    lookup_map = str_to_map(
        lit(",".join(f"{key}:{value}" for key, value in mapping.items()))
    )
    return try_element_at(lookup_map, col)


def action_to_status(action: Column | str = "op_action") -> Column:
    """Map an action to its resulting status. Unrecognized actions map to UNKNOWN, which is not terminal."""
    return coalesce(_map_value(action, STATUS_BY_ACTION), lit("UNKNOWN"))


def sub_type_to_op_type(sub_type: Column | str = "sub_type") -> Column:
    """Map a sub-type to its operation type, or to null if it is unknown."""
    return _map_value(sub_type, OP_TYPE_BY_SUB_TYPE)


def is_terminal(status: Column | str = "status") -> Column:
    return (F.col(status) if isinstance(status, str) else status).isin(
        *TERMINAL_STATUSES
    )


def is_terminal_update() -> Column:
    """Return whether an update moves its operation to a terminal status."""
    return F.col("op_action").isin(*TERMINAL_ACTIONS)


def is_execution_terminal_update() -> Column:
    """Return whether an update moves the entire execution to a terminal status."""
    return (F.col("op_type") == "EXECUTION") & is_terminal_update()


def is_failed_attempt() -> Column:
    """Return whether an update records a failed attempt."""
    return F.col("op_action").isin("FAIL", "RETRY")


def get_event_types(op_type: str) -> list[str]:
    return [
        f"{op_type}_{STATUS_BY_ACTION[action]}" for action in EVENT_ACTIONS[op_type]
    ]


def update_event_type() -> Column:
    """Return the history event type for an update, or null if it has none. A step retry maps to STEP_STARTED."""
    event_types = {"STEP RETRY": "STEP_STARTED"}
    for op_type, actions in EVENT_ACTIONS.items():
        event_types.update(
            zip((f"{op_type} {action}" for action in actions), get_event_types(op_type))
        )
    return _map_value(concat_ws(" ", "op_type", "op_action"), event_types)


def outcome_label() -> Column:
    """Return the success or failure category reported to the caller of a finished operation."""
    return expr(f"""
        CASE
            WHEN status IN ('SUCCEEDED', 'CANCELLED') THEN status
            WHEN op_type = 'CHAINED_INVOKE' THEN 'INVOKE_' || status
            WHEN op_type = 'CALLBACK' AND status IN ('FAILED', 'TIMED_OUT') THEN 'CALLBACK_' || status
            WHEN op_type = 'STEP' AND status = 'FAILED' THEN CASE
                WHEN sub_type = 'WaitForCondition' THEN 'CONDITION_FAILED'
                WHEN error_type = '{STEP_INTERRUPTED}' THEN 'STEP_INTERRUPTED'
                ELSE 'STEP_FAILED' END
            WHEN op_type = 'CONTEXT' AND status = 'FAILED' THEN CASE sub_type
                WHEN 'MapIteration' THEN 'MAP_ITERATION_FAILED'
                WHEN 'ParallelBranch' THEN 'PARALLEL_BRANCH_FAILED'
                WHEN 'WaitForCallback' THEN 'WAIT_FOR_CALLBACK_FAILED'
                ELSE 'CHILD_FAILED' END
            ELSE 'UNEXPECTED'
        END
    """)
