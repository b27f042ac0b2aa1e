import pytest
from pyspark.sql.functions import col, expr, format_string, length, lit, repeat, when

from perdure.functions.backoff import NO_RETRY, AdaptiveBackoff, FixedBackoff
from perdure.functions.completion import PRESETS, CompletionRule
from perdure.functions.ids import operation_id_str
from perdure.functions.tasks import build_outcome, python_task, require
from perdure.operators.invokes import get_callee_responses
from perdure.operators.journal import summarize_executions
from perdure.plans.retries import ExecutionSemantics
from perdure.plans.runner import HandlerRunner, get_requested_executions
from tests.compare import assert_same_rows
from tests.rows import timestamp_at, make_call_counter, create_df, update, values

pytestmark = pytest.mark.independent

RETRY_EVERY_TEN_SECONDS = FixedBackoff(max_attempts=4, delay_seconds=10)


def executions(*execution_ids):
    return create_df(
        "execution_id bigint, started_at timestamp, n int",
        [(n, timestamp_at(0), n) for n in execution_ids],
    )


def require_at_least(value, minimum):
    return build_outcome(value, require(value >= minimum, "TooSmall"))


def get_journal_entries(runner, execution_id, *columns):
    """Return an execution's journal entries ordered by seq, excluding EXECUTION entries."""
    entries_df = runner.journal.read().filter(
        f"execution_id = {execution_id} AND op_type != 'EXECUTION'"
    )
    return [row[1:] for row in values(entries_df, "seq", *columns)]


def test_resumed_execution_skips_completed_steps(spark, tmp_path):
    record_call, get_calls = make_call_counter(tmp_path / "calls")

    @python_task("int")
    def halve(step, n):
        record_call(f"{step} {n}")
        if n % 2:
            raise ArithmeticError(f"{n} is odd")
        return n // 2

    def handler(ctx):
        half = ctx.step("first", halve, lit("first"), col("n"), retry=NO_RETRY)
        ctx.wait("it's late", 60)
        return {
            "half": half,
            "quarter": ctx.step("second", halve, lit("second"), half, retry=NO_RETRY),
        }

    def run_at(seconds):
        runner = HandlerRunner(spark, handler, str(tmp_path / "run"))
        outputs = runner.run(executions(3, 8), timestamp_at(seconds))
        return runner, values(
            outputs,
            "execution_id",
            "status",
            "output.*",
            "failed_call",
            "error.error_type",
            "wake_at",
        )

    failed_row = (3, "FAILED", None, None, "first", "ArithmeticError", None)
    assert run_at(59)[1] == [
        failed_row,
        (8, "PENDING", 4, None, None, None, timestamp_at(60)),
    ]
    runner, outputs = run_at(60)
    assert outputs == [failed_row, (8, "SUCCEEDED", 4, 2, None, None, None)]
    assert get_calls() == ["first 3", "first 8", "second 4"]

    op_ids = [operation_id_str(None, call_no) for call_no in (1, 1, 2, 2, 3, 3)]
    assert get_journal_entries(runner, 8, "op_id", "op_action") == list(
        zip(op_ids, ["START", "SUCCEED"] * 3)
    )
    summaries = summarize_executions(runner.journal.read())
    assert values(summaries, "status", "payload") == [
        ("FAILED", None),
        ("SUCCEEDED", '{"half":4,"quarter":2}'),
    ]


def test_retries_and_condition_polling_span_multiple_passes(spark, tmp_path):
    def handler(ctx):
        def is_retryable(error):
            return (error["error_type"] == "TooSmall") & (col("n") != 7)

        attempts = ctx.step(
            "flaky",
            require_at_least,
            ctx.attempt,
            col("n"),
            retry=RETRY_EVERY_TEN_SECONDS,
            retry_if=is_retryable,
        )
        options = {"is_done": lambda state: state >= 6, "wait": RETRY_EVERY_TEN_SECONDS}
        return {
            "level": ctx.wait_for_condition(
                "fill", lambda state: build_outcome(state + attempts), lit(0), **options
            )
        }

    runner = HandlerRunner(spark, handler, str(tmp_path), attempts_per_pass=2)
    outputs = runner.run(executions(1, 3, 5, 7), timestamp_at(1_000))
    assert values(outputs, "execution_id", "output.level", "error.error_type") == [
        (1, None, "AttemptsExceeded"),
        (3, 6, None),
        (5, None, "TooSmall"),
        (7, None, "TooSmall"),
    ]
    assert [
        entry
        for entry in get_journal_entries(runner, 3, "op_action", "ts", "payload")
        if entry[0] != "START"
    ] == [
        ("RETRY", timestamp_at(0), None),
        ("RETRY", timestamp_at(10), None),
        ("SUCCEED", timestamp_at(20), "3"),
        ("RETRY", timestamp_at(20), "3"),
        ("SUCCEED", timestamp_at(30), "6"),
    ]
    assert get_journal_entries(runner, 7, "op_action") == [("START",), ("FAIL",)]


def test_at_most_once_attempt_is_not_repeated_after_crash(spark, tmp_path):
    record_call, get_calls = make_call_counter(tmp_path / "calls")
    charge = python_task("int")(
        lambda n, attempt: record_call(f"{n}/{attempt}") or attempt
    )

    def handler(ctx):
        options = {
            "retry": RETRY_EVERY_TEN_SECONDS,
            "retry_if": lambda _: col("n") == 2,
        }
        return {
            "n": ctx.step(
                "charge",
                charge,
                col("n"),
                ctx.attempt,
                semantics=ExecutionSemantics.AT_MOST_ONCE,
                **options,
            )
        }

    crashing_runner = HandlerRunner(spark, handler, str(tmp_path / "run"))
    original_append = crashing_runner.journal.append

    def fail_after_first_commit(rows):
        if crashing_runner.journal.commits:
            raise RuntimeError("made-up crash")
        return original_append(rows)

    crashing_runner.journal.append = fail_after_first_commit
    with pytest.raises(RuntimeError):
        crashing_runner.run(executions(1, 2), timestamp_at(10))
    assert get_calls() == ["1/1", "2/1"]

    runner = HandlerRunner(spark, handler, str(tmp_path / "run"))
    outputs = runner.run(executions(1, 2), timestamp_at(10))
    assert values(outputs, "execution_id", "output.n", "error.error_type") == [
        (1, None, "StepInterrupted"),
        (2, 2, None),
    ]
    assert get_calls() == ["1/1", "2/1", "2/2"]
    assert get_journal_entries(runner, 2, "op_action") == [
        ("START",),
        ("RETRY",),
        ("START",),
        ("SUCCEED",),
    ]
    assert get_journal_entries(runner, 2, "ts") == [
        (timestamp_at(0),),
        (timestamp_at(0),),
        (timestamp_at(10),),
        (timestamp_at(10),),
    ]


def test_callback_waits_for_signals_from_later_run(spark, tmp_path):
    def handler(ctx):
        options = {
            "timeout_seconds": 100,
            "heartbeat_seconds": 40,
            "callback_id": format_string("cb-%d", "n"),
        }
        return {
            "answer": ctx.wait_for_callback(
                "approve", build_outcome, retry=NO_RETRY, **options
            )
        }

    signals = create_df(
        "callback_signals",
        [
            (1, "cb-1", timestamp_at(30), "HEARTBEAT"),
            (2, "cb-1", timestamp_at(70), "SUCCEED", "yes"),
            (3, "cb-2", timestamp_at(10), "FAIL", None, "Refused"),
            (4, "cb-3", timestamp_at(41), "SUCCEED", "too late"),
        ],
    )
    runner = HandlerRunner(spark, handler, str(tmp_path))
    outputs = runner.run(
        executions(1, 2, 3),
        timestamp_at(40),
        signals.filter(col("ts") <= timestamp_at(40)),
    )
    assert values(outputs, "execution_id", "status") == [
        (1, "PENDING"),
        (2, "FAILED"),
        (3, "PENDING"),
    ]
    outputs = runner.run(executions(1, 2, 3), timestamp_at(80), signals)
    assert values(outputs, "execution_id", "output.answer", "error.error_type") == [
        (1, "yes", None),
        (2, None, "Refused"),
        (3, None, "CallbackTimedOut"),
    ]
    assert get_journal_entries(runner, 1, "op_name", "op_action", "payload") == [
        ("approve", "START", None),
        ("approve-callback", "START", None),
        ("approve-submitter", "START", None),
        ("approve-submitter", "SUCCEED", '"cb-1"'),
        ("approve-callback", "SUCCEED", "yes"),
        ("approve", "SUCCEED", '"yes"'),
    ]


def test_invoke_receives_response_from_callee_handler(spark, tmp_path):
    def caller(ctx):
        return {
            "reply": ctx.recover(
                lambda c: c.invoke("ask", "check", col("n")),
                lambda _, error: error["error_type"],
            )
        }

    def callee(ctx):
        return {
            "n": ctx.step(
                "check",
                require_at_least,
                col("input_payload").cast("int"),
                lit(2),
                retry=NO_RETRY,
            )
        }

    caller_runner = HandlerRunner(spark, caller, str(tmp_path / "callers"))
    callee_runner = HandlerRunner(spark, callee, str(tmp_path / "callees"))
    empty_responses = get_callee_responses(
        create_df("executions", []), create_df("operation_updates", [])
    )
    assert values(
        caller_runner.run(executions(1, 2), timestamp_at(0), responses=empty_responses),
        "status",
    ) == ["PENDING", "PENDING"]

    requested_executions = get_requested_executions(caller_runner.journal.read())
    callee_runner.run(requested_executions, timestamp_at(0))
    outputs = caller_runner.run(
        executions(1, 2),
        timestamp_at(0),
        responses=get_callee_responses(
            requested_executions, callee_runner.journal.read()
        ),
    )
    assert values(outputs, "execution_id", "status", "output.reply") == [
        (1, "SUCCEEDED", "TooSmall"),
        (2, "SUCCEEDED", '{"n":2}'),
    ]


def test_nested_maps_write_same_journal_in_single_and_resumed_runs(spark, tmp_path):
    def handler(ctx):
        def check_cell(item_ctx, value, _idx, minimum):
            return item_ctx.step(
                "check", require_at_least, value, minimum, retry=NO_RETRY
            )

        def process_row(item_ctx, cells, idx, minimum):
            item_ctx.wait("stagger", 30 - 10 * idx)
            return item_ctx.map(
                "cells", cells, check_cell, minimum, flat=True
            ).to_list()["value"]

        grid = when(col("n") > 0, expr("array(array(9), array(1, 5), array())"))
        rule = CompletionRule(min_successful=when(col("n") > 0, 2))
        map_result = ctx.map("rows", grid, process_row, col("n"), rule=rule)
        return {"reason": map_result.decision["reason"], "items": map_result.to_list()}

    baseline_runner, resumed_runner = (
        HandlerRunner(spark, handler, str(tmp_path / name))
        for name in ("once", "twice")
    )
    outputs = baseline_runner.run(executions(0, 2), timestamp_at(25))
    assert values(
        outputs,
        "execution_id",
        "output.reason",
        "output.items.status",
        "output.items.value",
    ) == [
        (0, "ALL_COMPLETED", [], []),
        (
            2,
            "MIN_SUCCESSFUL_REACHED",
            ["SKIPPED", "SUCCEEDED", "SUCCEEDED"],
            [None, [None, 5], []],
        ),
    ]
    assert values(
        resumed_runner.run(executions(0, 2), timestamp_at(15)),
        "execution_id",
        "wake_at",
    ) == [(0, None), (2, timestamp_at(20))]
    assert_same_rows(resumed_runner.run(executions(0, 2), timestamp_at(25)), outputs)
    pass_metadata_columns = ("seq", "received_at", "invocation_id", "pass_no")
    assert_same_rows(
        *(
            runner.journal.read().drop(*pass_metadata_columns)
            for runner in (baseline_runner, resumed_runner)
        )
    )

    cells_op_id = operation_id_str(operation_id_str(operation_id_str(None, 1), 2), 2)
    failed_checks = baseline_runner.journal.read().filter(
        "op_name = 'check' AND op_action = 'FAIL'"
    )
    assert values(failed_checks, "op_id", "parent_id") == [
        (operation_id_str(operation_id_str(cells_op_id, 1), 1), cells_op_id)
    ]
    assert get_journal_entries(baseline_runner, 2, "op_name")[:3] == [
        ("rows",),
        ("rows-iteration-0",),
        ("stagger",),
    ]


def test_first_successful_branch_wins_and_retry_reruns_entire_block(spark, tmp_path):
    def handler(ctx):
        def flaky_branch(branch_ctx):
            def block(attempt_ctx, attempt):
                return attempt_ctx.step(
                    "try", require_at_least, lit(attempt), col("n"), retry=NO_RETRY
                )

            return branch_ctx.with_retry(
                "block", block, FixedBackoff(max_attempts=2, delay_seconds=10)
            )

        race_result = ctx.parallel(
            "race",
            {
                "flaky": flaky_branch,
                "slow": lambda branch_ctx: branch_ctx.wait("rest", 50),
            },
            PRESETS["first_successful"],
        )
        return {"race": race_result, "after": ctx.wait("after", 1)}

    runner = HandlerRunner(spark, handler, str(tmp_path))
    outputs = runner.run(executions(1, 2, 3), timestamp_at(100)).select(
        "execution_id", "output.race.branches.*", "output.after"
    )
    assert values(
        outputs,
        "execution_id",
        "flaky.status",
        "flaky.value",
        "slow.status",
        "slow.value",
        "after",
    ) == [
        (1, "SUCCEEDED", 1, "SKIPPED", None, timestamp_at(1)),
        (2, "SUCCEEDED", 2, "SKIPPED", None, timestamp_at(11)),
        (3, "FAILED", None, "SUCCEEDED", timestamp_at(50), timestamp_at(51)),
    ]
    started_op_names = [
        name
        for name, action in get_journal_entries(runner, 2, "op_name", "op_action")
        if action == "START"
    ]
    assert started_op_names == [
        "race",
        "flaky",
        "try",
        "block-backoff-1",
        "try",
        "slow",
        "rest",
        "after",
    ]


def test_branch_over_max_concurrency_is_queued_and_skipped_once_rule_is_met(
    spark, tmp_path
):
    def handler(ctx):
        wait_seconds = {"a": 30, "b": 10, "c": 5}
        branches = {
            name: lambda branch_ctx, s=seconds: branch_ctx.wait("rest", s)
            for name, seconds in wait_seconds.items()
        }
        rule = CompletionRule(min_successful=col("n"))
        return {
            "all": ctx.parallel("limited", branches, rule, max_concurrency=2)[
                "branches"
            ]
        }

    runner = HandlerRunner(spark, handler, str(tmp_path))
    outputs = runner.run(executions(1, 2, 3), timestamp_at(20)).select(
        "execution_id", "status", "output.all.*"
    )
    assert values(
        outputs, "execution_id", "status", "a.status", "b.value", "c.status", "c.value"
    ) == [
        (1, "SUCCEEDED", "SKIPPED", timestamp_at(10), "SKIPPED", None),
        (2, "SUCCEEDED", "SKIPPED", timestamp_at(10), "SUCCEEDED", timestamp_at(15)),
        (3, "PENDING", None, None, None, None),
    ]
    assert ("c",) not in get_journal_entries(runner, 1, "op_name")


def test_large_result_is_rebuilt_by_replaying_child_operations(spark, tmp_path):
    def handler(ctx):
        text = ctx.child(
            "build",
            lambda child_ctx: repeat(
                child_ctx.step("piece", build_outcome, lit("ab"), retry=NO_RETRY),
                200_000,
            ),
        )
        ctx.wait("pause", 10)
        return {"length": length(text)}

    runner = HandlerRunner(spark, handler, str(tmp_path))
    runner.run(executions(1), timestamp_at(0))
    assert values(
        runner.run(executions(1), timestamp_at(10)), "status", "output.length"
    ) == [("SUCCEEDED", 400_000)]
    entries = get_journal_entries(
        runner, 1, "op_name", "op_action", "payload", "replay_children"
    )
    assert entries[3] == ("build", "SUCCEED", None, True) and len(entries) == 6


def test_nondeterministic_replay_fails_and_is_not_recoverable(spark, tmp_path):
    def make_handler(wait_name):
        return lambda ctx: {
            "wake": ctx.recover(
                lambda c: c.wait(wait_name, 10), lambda _c, _error: lit(timestamp_at(0))
            )
        }

    HandlerRunner(spark, make_handler("old"), str(tmp_path)).run(
        executions(1), timestamp_at(0)
    )
    outputs = HandlerRunner(spark, make_handler("new"), str(tmp_path)).run(
        executions(1, 2), timestamp_at(10)
    )
    assert values(outputs, "execution_id", "status", "error.error_type") == [
        (1, "FAILED", "NonDeterministicExecution"),
        (2, "SUCCEEDED", None),
    ]


@pytest.mark.parametrize(
    "call",
    [
        lambda ctx: ctx.wait("short", 0),
        lambda ctx: ctx.wait("", 1),
        lambda ctx: ctx.wait("größe", 1),
        lambda ctx: ctx.wait_for_callback("n" * 247, build_outcome),
        lambda ctx: ctx.await_callback(ctx.create_callback("no signals were given")),
    ],
)
def test_invalid_calls_are_rejected_before_execution(spark, tmp_path, call):
    runner = HandlerRunner(spark, lambda ctx: {"result": call(ctx)}, str(tmp_path))
    with pytest.raises(ValueError):
        runner.run(executions(1), timestamp_at(0))
    assert runner.journal.is_empty


def test_adaptive_backoff_takes_retry_delay_from_error(spark, tmp_path):
    retry_after = AdaptiveBackoff(
        rule=lambda error, _attempt: error["error_message"].try_cast("int"),
        max_attempts=3,
    )

    def fail_first_attempt(attempt):
        return build_outcome(
            attempt, require(attempt > 1, "Busy", when(col("n") > 0, col("n")))
        )

    def handler(ctx):
        return {
            "attempts": ctx.step(
                "call", fail_first_attempt, ctx.attempt, retry=retry_after
            )
        }

    outputs = HandlerRunner(spark, handler, str(tmp_path)).run(
        executions(0, 7, 90), timestamp_at(10)
    )
    assert values(outputs, "execution_id", "status", "wake_at") == [
        (0, "FAILED", None),
        (7, "SUCCEEDED", None),
        (90, "PENDING", timestamp_at(90)),
    ]


def test_retry_block_plans_only_required_attempts(spark, tmp_path):
    planned_attempts = []

    def block(attempt_ctx, attempt):
        planned_attempts.append(attempt)
        return attempt_ctx.step(
            "try", require_at_least, lit(attempt), col("n"), retry=NO_RETRY
        )

    literal_executions = spark.sql(
        "SELECT 1L AS execution_id, timestamp'2026-03-01 00:00:00Z' AS started_at, 2 AS n"
    )
    runner = HandlerRunner(
        spark, lambda ctx: {"n": ctx.with_retry("block", block)}, str(tmp_path)
    )
    assert values(runner.run(literal_executions, timestamp_at(100)), "output.n") == [
        2
    ] and planned_attempts == [1, 2]


def test_resuming_from_adopted_journal_is_idempotent(spark, tmp_path):
    record_call, get_calls = make_call_counter(tmp_path / "calls")
    task = python_task("int")(lambda step, n: record_call(f"{step} {n}") or n)

    def handler(ctx):
        first_result = ctx.step("first", task, lit("first"), col("n"), retry=NO_RETRY)
        ctx.step(
            "pay",
            task,
            lit("pay"),
            first_result,
            retry=NO_RETRY,
            semantics=ExecutionSemantics.AT_MOST_ONCE,
        )
        return {"wake_at": ctx.wait("rest", 60)}

    def make_step_update(execution_id, call_no, name, action, **columns):
        op_id = operation_id_str(None, call_no)
        op_fields = {"op_name": name, "sub_type": "Step", "invocation_id": 99}
        return update(
            call_no, action, op_id, execution_id=execution_id, **op_fields, **columns
        )

    adopted_journal = create_df(
        "operation_updates",
        [
            *(
                make_step_update(n, 1, "first", "SUCCEED", payload="70")
                for n in (1, 2, 2)
            ),
            make_step_update(2, 2, "pay", "START"),
            make_step_update(3, 1, "renamed", "SUCCEED"),
            make_step_update(4, 1, "first", "RETRY"),
            make_step_update(5, 1, "first", "START"),
        ],
    )
    for _ in range(2):
        runner = HandlerRunner(
            spark, handler, str(tmp_path / "run"), adopted=adopted_journal
        )
        outputs = runner.run(executions(1, 2, 3, 4, 5), timestamp_at(10))
    assert values(outputs, "execution_id", "status", "error.error_type") == [
        (1, "PENDING", None),
        (2, "FAILED", "StepInterrupted"),
        (3, "FAILED", "NonDeterministicExecution"),
        (4, "FAILED", "IllegalOperationState"),
        (5, "PENDING", None),
    ]
    assert get_calls() == ["first 5", "pay 5", "pay 70"]
    assert values(runner.whole_journal().filter("execution_id = 1"), "seq") == [
        1,
        2,
        3,
        4,
        5,
    ]
