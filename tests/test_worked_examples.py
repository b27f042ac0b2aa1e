"""Tests that check batch jobs on small inputs against hand-computed results."""

import pytest

from perdure.functions.ids import operation_id_str
from perdure.jobs.catalog import JOBS
from tests.rows import timestamp_at, make_execution, write_export, update, values

pytestmark = pytest.mark.independent

RETRIED_STEP_UPDATES = [
    update(1, "START"),
    *[update(2, "RETRY", delay_seconds=5, payload="1", error={"error_type": "Busy"})]
    * 2,
    update(8, "START"),
    update(9, "SUCCEED"),
]


def test_step_retains_last_payload_and_error_after_success(spark, tmp_path):
    export_dir = write_export(tmp_path, operation_updates=RETRIED_STEP_UPDATES)
    columns = (
        "status",
        "started_at",
        "ended_at",
        "attempt",
        "payload",
        "error_type",
        "next_attempt_at",
    )
    assert values(JOBS["operation_state_fold"](spark, export_dir), *columns) == [
        ("SUCCEEDED", timestamp_at(1), timestamp_at(9), 1, "1", "Busy", timestamp_at(7))
    ]
    assert values(
        JOBS["status_transitions"](spark, export_dir),
        "seq",
        "old_status",
        "new_status",
        "held_micros",
    ) == [
        (1, None, "STARTED", None),
        (2, "STARTED", "PENDING", 1_000_000),
        (8, "PENDING", "STARTED", 6_000_000),
        (9, "STARTED", "SUCCEEDED", 1_000_000),
    ]


def test_pending_retry_is_scheduled_and_becomes_ready_after_earlier_wait(
    spark, tmp_path
):
    wait_update = update(3, "START", "w", op_type="WAIT", wait_seconds=1)
    export_dir = write_export(
        tmp_path,
        operation_updates=[
            *({**row, "sub_type": "Step"} for row in RETRIED_STEP_UPDATES[:3]),
            wait_update,
        ],
    )
    assert values(JOBS["retry_schedule"](spark, export_dir), "attempt", "run_at") == [
        (attempt, timestamp_at(seconds))
        for attempt, seconds in zip(range(2, 7), (7, 17, 37, 77, 137))
    ]
    due_df = JOBS["due_work_sweep"](spark, export_dir, as_of=timestamp_at(7))
    assert values(due_df, "new_seq", "op_action", "due_at") == [
        (4, "SUCCEED", timestamp_at(4)),
        (5, "READY", timestamp_at(7)),
    ]


def test_restart_replays_up_to_first_incomplete_call(spark, tmp_path):
    node_defaults = {
        "workflow": "wf",
        "revision": 1,
        "sub_type": "Step",
        "is_virtual": False,
    }
    nodes = [
        {**node_defaults, "node_id": n, "call_no": n, "at_most_once": n == 2}
        for n in (1, 2, 3, 4)
    ]
    recorded_actions = [(1, "SUCCEED"), (2, "RETRY"), (2, "START"), (3, "FAIL")]
    updates = [
        update(seq, action, operation_id_str(None, n))
        for seq, (n, action) in enumerate(recorded_actions)
    ]
    export_dir = write_export(
        tmp_path,
        plan_nodes=nodes,
        executions=[make_execution(1)],
        operation_updates=updates * 2,
    )
    assert values(
        JOBS["resume_plan"](spark, export_dir), "node_id", "decision", "next_attempt"
    ) == [
        (1, "CACHED", None),
        (2, "INTERRUPTED", 2),
        (3, "CACHED", None),
        (4, "START", None),
    ]
    assert values(JOBS["replay_boundary"](spark, export_dir)) == [
        (1, True, 2, "STARTED", 1, 3)
    ]


def test_heartbeats_keep_callback_alive_until_overall_timeout(spark, tmp_path):
    callback_fields = {
        "op_type": "CALLBACK",
        "ts": timestamp_at(0),
        "timeout_seconds": 25,
        "heartbeat_seconds": 10,
    }
    heartbeat_times = {"answered": [10, 20], "silent": [5], "overdue": [10, 20]}
    response_times = {"answered": 25, "silent": 16, "overdue": 26}
    signals = [
        (name, timestamp_at(seconds), "HEARTBEAT")
        for name in heartbeat_times
        for seconds in heartbeat_times[name]
    ]
    signals += [
        (name, timestamp_at(seconds), "SUCCEED")
        for name, seconds in response_times.items()
    ]
    export_dir = write_export(
        tmp_path,
        operation_updates=[
            update(seq, "START", name, callback_id=name, **callback_fields)
            for seq, name in enumerate(heartbeat_times)
        ],
        callback_signals=[
            (signal_id, *signal) for signal_id, signal in enumerate(signals)
        ],
    )
    assert values(
        JOBS["callback_outcomes"](spark, export_dir),
        "op_id",
        "status",
        "ended_at",
        "heartbeats",
    ) == [
        ("answered", "SUCCEEDED", timestamp_at(25), 2),
        ("overdue", "TIMED_OUT", timestamp_at(25), 2),
        ("silent", "TIMED_OUT", timestamp_at(15), 1),
    ]


def test_checkpoint_batches_split_on_count_limit_or_oversized_update(spark, tmp_path):
    updates = [
        update(seq, "START", invocation_id=1, payload="x" * 800_000 * (seq == 203))
        for seq in range(1, 205)
    ]
    batches_df = JOBS["checkpoint_batches"](
        spark, write_export(tmp_path, operation_updates=updates)
    )
    assert values(
        batches_df, "batch_no", "first_seq", "update_count", "batch_size"
    ) == [
        (1, 1, 200, 22_000),
        (2, 201, 2, 220),
        (3, 203, 1, 800_110),
        (4, 204, 1, 110),
    ]


def test_fanout_counts_reports_in_completion_order(spark, tmp_path):
    reports = [(4, 1, True), (2, 2, False), (3, 3, True), (5, 3, True)]
    export_dir = write_export(
        tmp_path,
        fanouts=[
            {
                "fanout_id": 1,
                "kind": "PARALLEL",
                "created_at": timestamp_at(0),
                "min_successful": 2,
            }
        ],
        fanout_items=[(item_id, 1) for item_id in range(1, 6)],
        item_reports=[
            (item_id, 1, None, timestamp_at(seconds), ok)
            for item_id, seconds, ok in reports * 2
        ],
    )
    decisions_df = JOBS["completion_decisions"](spark, export_dir)
    assert values(decisions_df, "reason", "succeeded", "failed", "decided_at") == [
        ("MIN_SUCCESSFUL_REACHED", 2, 1, timestamp_at(3))
    ]
    assert values(
        JOBS["completion_item_status"](spark, export_dir), "item_id", "status"
    ) == list(enumerate(["SKIPPED", "FAILED", "SUCCEEDED", "SUCCEEDED", "SKIPPED"], 1))
    assert values(
        JOBS["all_of_results"](spark, export_dir), "status", "blocking_item_id"
    ) == [("PENDING", 1)]
