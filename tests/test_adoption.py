"""Tests for resuming map and parallel calls from another writer's journal. All journals are synthetic."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, when

from perdure.functions.backoff import NO_RETRY
from perdure.functions.completion import CompletionRule
from perdure.functions.ids import operation_id_str
from perdure.functions.lifecycle import OP_TYPE_BY_SUB_TYPE
from perdure.functions.tasks import build_outcome, python_task
from perdure.jobs.catalog import JOBS, get_job_sql
from perdure.plans.runner import HandlerRunner
from perdure.sources.ledger import Ledger
from tests.compare import assert_same_rows, run_sql
from tests.rows import (
    timestamp_at,
    make_call_counter,
    make_execution,
    write_export,
    create_df,
    update,
    values,
)
from tests.test_handlers import executions

pytestmark = pytest.mark.independent


def journal(**entries_by_execution):
    """Yield journal updates from lists of (call number path, sub-type, name, action, extra columns).

    Each keyword identifies an execution, e.g. `e1` for execution 1.
    """
    for key, entries in entries_by_execution.items():
        for seq, (path, sub_type, name, action, columns) in enumerate(entries):
            op_id = None
            for call_no in path:
                op_id = operation_id_str(op_id, call_no)
            op_fields = {
                "op_type": OP_TYPE_BY_SUB_TYPE[sub_type],
                "sub_type": sub_type,
                "op_name": name,
            }
            yield update(
                seq, action, op_id, execution_id=int(key[1:]), **op_fields, **columns
            )


@pytest.mark.parametrize("kind", ["map", "flat map", "parallel_each"])
def test_adopted_run_matches_uninterrupted_run(spark, tmp_path, kind):
    record_call, get_calls = make_call_counter(tmp_path / "calls")
    pad = python_task("string")(
        lambda n, item: record_call(f"{n}/{item}") or "x" * (60 * n // item)
    )

    def handler(ctx):
        def body(scope, item, _idx, n):
            scope.wait("turn", item + 1)
            return scope.step("pad", pad, n, item, retry=NO_RETRY)

        fan_out = ctx.parallel_each if kind == "parallel_each" else ctx.map
        rule = CompletionRule(min_successful=when(col("n") == 2, 1))
        result = fan_out(
            "pads",
            lit([6, 0, 3, 2]),
            body,
            col("n"),
            rule=rule,
            flat=kind == "flat map",
        )
        ctx.wait("hand-over", 100)
        total = ctx.step(
            "total",
            build_outcome,
            result.aggregate(F.sum(length("value"))),
            retry=NO_RETRY,
        )
        reason = result.decision["reason"]
        item_results = result.to_list()
        return {
            "total": total,
            "reason": reason,
            "statuses": item_results["status"],
            "error": item_results[1]["error"],
        }

    # The three executions cover a small result, early completion, and a result too large to store.
    original_runner = HandlerRunner(spark, handler, str(tmp_path / "begun"))
    executions_df = executions(1, 2, 5_000)
    original_runner.run(executions_df, timestamp_at(50))
    calls_before = get_calls()
    adopting_runner = HandlerRunner(
        spark,
        handler,
        str(tmp_path / "adopting"),
        adopted=original_runner.journal.read(),
    )
    outputs_df = adopting_runner.run(executions_df, timestamp_at(500))
    completed_statuses = ["SUCCEEDED", "FAILED", "SUCCEEDED", "SUCCEEDED"]
    assert values(
        outputs_df,
        "output.total",
        "output.reason",
        "output.statuses",
        "output.error.error_type",
    ) == [
        (60, "ALL_COMPLETED", completed_statuses, "ZeroDivisionError"),
        (
            60,
            "MIN_SUCCESSFUL_REACHED",
            ["SKIPPED", "FAILED", "SKIPPED", "SUCCEEDED"],
            "ZeroDivisionError",
        ),
        (300_000, "ALL_COMPLETED", completed_statuses, "ZeroDivisionError"),
    ]
    assert get_calls() == calls_before
    assert set(
        values(adopting_runner.journal.read().filter("op_name IS NOT NULL"), "op_name")
    ) == {"hand-over", "total"}


def test_unjournaled_items_count_only_until_completion_decision(spark, tmp_path):
    def handler(ctx):
        rule = CompletionRule(min_successful=2)
        result = ctx.map(
            "tens",
            lit([1, 2, 3]),
            lambda _scope, item, _idx: 10 * item,
            rule=rule,
            flat=True,
        )
        return {
            "tens": result.to_list()["value"],
            "woke_at": ctx.wait("hand-over", 100),
        }

    original_runner = HandlerRunner(spark, handler, str(tmp_path / "begun"))
    original_runner.run(executions(1), timestamp_at(0))
    adopting_runner = HandlerRunner(
        spark,
        handler,
        str(tmp_path / "adopting"),
        adopted=original_runner.journal.read(),
    )
    assert values(
        adopting_runner.run(executions(1), timestamp_at(100)), "status", "output.tens"
    ) == [("SUCCEEDED", [10, 20, None])]


def test_map_recovers_items_from_stored_result_and_fails_if_missing(spark, tmp_path):
    def handler(ctx):
        outcome = ctx.catch(
            lambda c: c.map("m", lit([1, 2, 3]), multiply_by_ten).to_list()
        )
        return {"items": outcome["value"]}

    def multiply_by_ten(scope, item, _idx):
        return scope.step("ten", build_outcome, 10 * item, retry=NO_RETRY)

    def make_map_success(*items, **columns):
        payload = json.dumps(
            {"items": items, "completionReason": "MIN_SUCCESSFUL_REACHED"}
        )
        return (1,), "Map", "m", "SUCCEED", {"payload": payload, **columns}

    ok = {"status": "SUCCEEDED"}
    skipped = {"status": "SKIPPED"}
    children = [
        ((1, n), "MapIteration", f"m-iteration-{n - 1}", "SUCCEED", {"payload": str(n)})
        for n in (1, 2)
    ]
    updates = journal(
        e1=[
            make_map_success(
                {**ok, "result": 7},
                {"status": "FAILED", "error": {"errorType": "Refused"}},
                skipped,
            )
        ],
        e2=[make_map_success(ok, skipped, skipped, replay_children=True), *children],
        e3=[make_map_success(ok, ok, ok, replay_children=True), *children],
        e4=[((1,), "Map", "m", "SUCCEED", {"payload": "?"})],
        e5=[((1,), "Map", "m", "FAIL", {})],
    )
    runner = HandlerRunner(
        spark, handler, str(tmp_path), adopted=create_df("operation_updates", updates)
    )
    outputs_df = runner.run(executions(1, 2, 3, 4, 5), timestamp_at(10))
    recovered_df = outputs_df.filter("status = 'SUCCEEDED'")
    assert values(
        recovered_df,
        "execution_id",
        "output.items.value",
        "output.items.error.error_type",
    ) == [
        (1, [7, None, None], [None, "Refused", None]),
        (2, [1, None, None], [None] * 3),
    ]
    failures = values(
        outputs_df.filter("status = 'FAILED'"), "execution_id", "error.error_type"
    )
    assert failures == [(n, "IllegalOperationState") for n in (3, 4, 5)]


def test_parallel_recovers_named_branches_and_skips_unfinished_ones(spark, tmp_path):
    def handler(ctx):
        branches = {
            name: lambda branch: branch.step(
                "work", build_outcome, lit(99), retry=NO_RETRY
            )
            for name in "ab"
        }
        return {"both": ctx.parallel("both", branches)}

    parallel_success = (
        (1,),
        "Parallel",
        "both",
        "SUCCEED",
        {"payload": '{"size":2}', "replay_children": True},
    )
    branch_a_success = ((1, 1), "ParallelBranch", "a", "SUCCEED", {"payload": "1"})
    updates = journal(
        e1=[
            parallel_success,
            branch_a_success,
            ((1, 2), "ParallelBranch", "b", "START", {}),
        ],
        e2=[parallel_success, ((1, 2, 1), "Step", "work", "SUCCEED", {"payload": "2"})],
        e3=[((1,), "Parallel", "both", "START", {}), branch_a_success],
        e4=[
            parallel_success,
            branch_a_success,
            ((1, 2), "ParallelBranch", "b", "SUCCEED", {"replay_children": True}),
        ],
        e5=[parallel_success],
    )
    runner = HandlerRunner(
        spark, handler, str(tmp_path), adopted=create_df("operation_updates", updates)
    )
    outputs_df = runner.run(executions(1, 2, 3, 4, 5), timestamp_at(10)).select(
        "execution_id", "status", "output.both.*"
    )
    assert values(
        outputs_df,
        "execution_id",
        "status",
        "statuses",
        "branches.a.value",
        "branches.b.value",
    ) == [
        (1, "SUCCEEDED", ["SUCCEEDED", "SKIPPED"], 1, None),
        (2, "SUCCEEDED", ["SKIPPED", "SUCCEEDED"], None, 2),
        (3, "SUCCEEDED", ["SUCCEEDED", "SUCCEEDED"], 1, 99),
        (4, "FAILED", None, None, None),
        (5, "FAILED", None, None, None),
    ]
    assert set(
        values(runner.journal.read().filter("op_type != 'EXECUTION'"), "execution_id")
    ) == {3}


def test_takeover_job_handles_all_map_item_and_step_states_idempotently(
    spark, tmp_path
):
    def make_states(path, sub_type, name, *actions):
        details = {
            "payload": f"from {sub_type}",
            "error": {"error_type": sub_type},
            "delay_seconds": 10**8,
        }
        action_states = [
            [(path, sub_type, name, action, details)] for action in actions
        ]
        return [
            [],
            *action_states,
            [
                (
                    path,
                    sub_type,
                    name,
                    "SUCCEED",
                    {"payload": "", "replay_children": True},
                )
            ],
        ]

    step_states = make_states(
        (1, 2, 1), "Step", None, "START", "RETRY", "CANCEL"
    ) + make_states((1, 2, 1), "Wait", None, "FAIL")
    cases = [
        [*map_entries, *item_entries, *step_entries]
        for map_entries in [
            *make_states((1,), "Map", "ask-providers", "START", "CANCEL"),
            *make_states((1,), "Map", "renamed")[1:],
        ]
        for item_entries in make_states(
            (1, 2), "MapIteration", "any name", "START", "SUCCEED", "FAIL", "STOP"
        )
        for step_entries in step_states
    ]
    execution_fields = {
        "workflow": "quote-race",
        "input_payload": '{"providers": ["a", "b"]}',
    }
    export_dir = write_export(
        tmp_path,
        executions=[make_execution(n, **execution_fields) for n in range(len(cases))],
        operation_updates=list(
            journal(**{f"e{n}": entries for n, entries in enumerate(cases)})
        ),
    )
    expected = run_sql(get_job_sql("map_takeover_run"), export_dir)
    for _ in range(2):
        assert_same_rows(
            JOBS["map_takeover_run"](spark, export_dir, str(tmp_path / "out")), expected
        )
    assert set(expected["outcome"].to_pylist()) == {
        "SUCCEEDED",
        "ILLEGAL",
        "NON_DETERMINISTIC",
    }
    assert len(Ledger(spark, str(tmp_path / "out" / "journal")).commits) == 1
