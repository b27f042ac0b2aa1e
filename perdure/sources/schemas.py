"""Schemas of the tables that a workflow service exports. Any event table may contain exact duplicates."""

ERROR_SCHEMA = "struct<error_type: string, error_message: string, error_data: string, stack_trace: array<string>>"

JOURNAL_SCHEMA = f"""
    execution_id bigint, seq bigint, ts timestamp, received_at timestamp, invocation_id bigint,
    op_id string, parent_id string, op_name string, op_type string, sub_type string, op_action string,
    payload string, error {ERROR_SCHEMA}, wait_seconds int, delay_seconds int, timeout_seconds int,
    heartbeat_seconds int, callback_id string, function_name string, replay_children boolean
"""

# Columns that must be non-null in every journal update.
JOURNAL_REQUIRED_COLUMNS = (
    "execution_id",
    "seq",
    "ts",
    "received_at",
    "op_id",
    "op_type",
    "op_action",
)

# Rows with the same UPDATE_KEY are duplicates. Operation IDs are only unique within an execution.
UPDATE_KEY = ("execution_id", "seq")
OPERATION_KEY = ("execution_id", "op_id")

TABLE_SCHEMAS = {
    # The append-only journal. `seq` orders an execution's updates and `ts` comes from the writer's clock.
    # `invocation_id` is null for updates that the service wrote for a timer or an external response.
    "operation_updates": JOURNAL_SCHEMA,
    # One row per workflow execution, with its JSON input and the invoke operation that started it, if any.
    "executions": """
        execution_id bigint, execution_ref string, workflow string, revision int, tenant string,
        started_at timestamp, input_payload string, caller_execution_id bigint, caller_op_id string
    """,
    # One row per handler invocation. `ended_at` and `status` are null if the invocation crashed.
    "invocations": """
        invocation_id bigint, execution_id bigint, request_id string, started_at timestamp,
        ended_at timestamp, status string, trace_header string, error_type string, error_message string,
        http_status int
    """,
    # The call tree of each deployed workflow revision.
    "plan_nodes": """
        node_id bigint, workflow string, revision int, parent_node_id bigint, call_no int, op_name string,
        sub_type string, is_virtual boolean, at_most_once boolean, max_attempts int, max_concurrency int,
        wait_seconds int, timeout_seconds int, heartbeat_seconds int
    """,
    # The sequentially numbered event history that the service reports for each execution.
    "history_events": f"""
        execution_id bigint, event_no bigint, ts timestamp, event_type string, op_id string,
        parent_id string, op_name string, sub_type string, attempt int, payload string, error {ERROR_SCHEMA}
    """,
    # Captured invocation requests (rows with an empty `marker`) and their continuation pages.
    "state_pages": "invocation_id bigint, marker string, body string",
    # Callback signals sent by external systems: SUCCEED, FAIL or HEARTBEAT.
    "callback_signals": """
        signal_id bigint, callback_id string, ts timestamp, kind string, payload string, error_type string
    """,
    # Handler logs, including replayed lines. `op_id` is the step or context that wrote the line.
    "log_lines": """
        line_id bigint, invocation_id bigint, ts timestamp, op_id string, severity string, message string
    """,
    # Bulk map and parallel calls, with their concurrency and completion limits.
    "fanouts": """
        fanout_id bigint, kind string, fanout_name string, created_at timestamp, max_concurrency int,
        min_successful int, tolerated_failures int, tolerated_fraction double
    """,
    # Fan-out input items, ordered by `item_id`. `faults` lists the errors from an item's initial service calls.
    "fanout_items": """
        item_id bigint, fanout_id bigint, sku string, quantity string, unit_cents int, lots array<string>,
        faults array<string>
    """,
    # Fan-out item results reported by workers so far.
    "item_reports": """
        item_id bigint, fanout_id bigint, started_at timestamp, completed_at timestamp, ok boolean,
        payload string, error_type string
    """,
    # The result of each poll of a monitored external task.
    "poll_readings": "reading_id bigint, watch_id bigint, ts timestamp, gained int, error_type string",
}
