"""Tests for the handler jobs on small exports, with hand-computed expected results."""

import pytest

from perdure.jobs.catalog import JOBS
from tests.compare import assert_same_rows
from tests.rows import timestamp_at, make_execution, write_export, update, values

pytestmark = pytest.mark.independent


def test_release_handler_resolves_each_recorded_call_once_across_one_or_two_runs(
    spark, tmp_path
):
    terminal_updates = {
        "i1": (10, "FAIL"),
        "i2": (100, "SUCCEED"),
        "i3": (20, "SUCCEED"),
    }
    callee_ids = {
        op_id: execution_id for execution_id, op_id in enumerate(terminal_updates, 11)
    }
    export_dir = write_export(
        tmp_path,
        executions=[
            *(
                make_execution(n, input_payload='{"subject": "s", "tags": ["a", ""]}')
                for n in (1, 2)
            ),
            *(
                make_execution(n, caller_execution_id=1, caller_op_id=op_id)
                for op_id, n in callee_ids.items()
            ),
        ],
        operation_updates=[
            *(
                update(seq, "START", op_id, op_type="CHAINED_INVOKE")
                for seq, op_id in enumerate(terminal_updates)
            ),
            *(
                update(*terminal_updates[op_id], execution_id=n, op_type="EXECUTION")
                for op_id, n in callee_ids.items()
            ),
            *(
                update(
                    seq,
                    "START",
                    f"c{seq}",
                    execution_id=n,
                    op_type="CALLBACK",
                    callback_id=f"{n}/{seq}",
                )
                for n in (1, 2)
                for seq in (4, 5)
            ),
        ],
        callback_signals=[
            (1, "1/4", timestamp_at(5), "SUCCEED"),
            (2, "1/5", timestamp_at(150), "SUCCEED"),
            (3, "2/4", timestamp_at(5), "SUCCEED"),
            (4, "2/5", timestamp_at(70), "FAIL"),
        ],
    )
    one_run_df, two_runs_df = (
        JOBS["user_handler_run"](
            spark, export_dir, run_times=[*earlier_times, timestamp_at(30_000)]
        )
        for earlier_times in ([], [timestamp_at(50)])
    )
    assert values(
        one_run_df,
        "execution_id",
        "status",
        "labels",
        "sign_offs",
        "renderings",
        "release_at",
    )[:3] == [
        (1, "SUCCEEDED", ["A"], 2, 2, timestamp_at(150 + 6 * 3_600)),
        (2, "SUCCEEDED", ["A"], None, 0, None),
        (11, "FAILED", None, None, None, None),
    ]
    assert_same_rows(one_run_df, two_runs_df)


def test_calls_return_typed_results_or_full_errors_and_propagate_tenant(
    spark, tmp_path
):
    error = {
        "error_type": "Slow",
        "error_message": "too slow",
        "error_data": "{}",
        "stack_trace": ["a|b|c|1", None],
    }
    calls = [
        (
            "SUCCEED",
            "CHAINED_INVOKE",
            {"payload": '{"ref": "r", "count": 3, "other": 1}'},
        ),
        ("SUCCEED", "CALLBACK", {"payload": '{"count": "3"}'}),
        ("SUCCEED", "CALLBACK", {"payload": "null"}),
        ("TIME_OUT", "CHAINED_INVOKE", {"error": error}),
        ("START", "CHAINED_INVOKE", {}),
    ]
    updates = [
        update(n, action, str(n), op_type=op_type, **details)
        for n, (action, op_type, details) in enumerate(calls)
    ]
    export_dir = write_export(
        tmp_path, executions=[make_execution(1, tenant="t")], operation_updates=updates
    )
    result_df = JOBS["typed_calls_run"](spark, export_dir)
    assert values(result_df.drop("execution_id", "op_type")) == [
        ("0", "t", "SUCCEEDED", "r", 3, None, None, None, None),
        ("1", None, "UNREADABLE", *[None] * 6),
        ("2", None, "SUCCEEDED", *[None] * 6),
        ("3", "t", "TIMED_OUT", None, None, *error.values()),
        ("4", "t", "PENDING", *[None] * 6),
    ]


def test_watch_polling_delay_depends_on_progress_and_errors(spark, tmp_path):
    readings_by_id = {
        1: [(40, None), (None, "Throttled"), (70, None), (30, None), (None, "Denied")],
        2: [(-500, None), (None, "Timeout")],
        3: [(None, "Timeout"), (9, None), (None, "Rejected")],
        4: [(1, None)] * 70,
    }
    readings = [
        (100 * n + poll_idx, n, timestamp_at(poll_idx), *reading)
        for n in readings_by_id
        for poll_idx, reading in enumerate(readings_by_id[n])
    ]
    assert values(
        JOBS["watch_handler_run"](spark, write_export(tmp_path, poll_readings=readings))
    ) == [
        (1, "SUCCEEDED", 2, 4, 100, 60 + 30 + 30, "Throttled"),
        (2, "PENDING", 1, 2, -500, 300 + 5, "Timeout"),
        (3, "FAILED", 2, 3, 9, 5 + 91, "Rejected"),
        (4, "EXCEEDED", 1, 60, 60, sum(range(41, 100)), None),
    ]
