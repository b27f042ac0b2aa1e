"""Tests for map and parallel calls in handlers: concurrency limits, early completion, and oversized results."""

import heapq
import time
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    length,
    lit,
    sort_array,
)

from perdure.functions.backoff import DEFAULT_RETRY, NO_RETRY, FixedBackoff
from perdure.functions.completion import PRESETS, CompletionRule
from perdure.functions.tasks import build_outcome, python_task
from perdure.plans.runner import HandlerRunner
from tests.rows import timestamp_at, make_call_counter, values
from tests.test_handlers import executions, get_journal_entries

pytestmark = pytest.mark.independent


@pytest.mark.parametrize("kind", ["map", "parallel"])
def test_slower_branch_stays_skipped_regardless_of_result_size(spark, tmp_path, kind):
    record_call, get_calls = make_call_counter(tmp_path / "calls")
    build_payload = python_task("string")(
        lambda n, idx: record_call(f"{n}/{idx}") or "x" * n
    )

    def run_branch(ctx, delay_seconds, idx, n):
        ctx.wait("pause", delay_seconds)
        return ctx.step("answer", build_payload, n, lit(idx), retry=NO_RETRY)

    def handler(ctx):
        if kind == "map":
            results = ctx.map(
                "race",
                lit([1, 50]),
                run_branch,
                col("n"),
                rule=PRESETS["first_successful"],
            ).to_list()
        else:
            branches = {
                "a": lambda c: run_branch(c, 1, 0, col("n")),
                "b": lambda c: run_branch(c, 50, 1, col("n")),
            }
            branch_results = ctx.parallel(
                "race", branches, PRESETS["first_successful"]
            )["branches"]
            results = array(branch_results["a"], branch_results["b"])
        ctx.wait("after", 100)
        return {"statuses": results["status"], "length": length(results[0]["value"])}

    runner = HandlerRunner(spark, handler, str(tmp_path / "run"))
    # The slower branch's wait has already elapsed by the time of the first run.
    assert (
        values(runner.run(executions(10, 300_000), timestamp_at(60)), "status")
        == ["PENDING"] * 2
    )
    outputs_df = runner.run(executions(10, 300_000), timestamp_at(200))
    assert values(outputs_df, "output.length", "output.statuses") == [
        (n, ["SUCCEEDED", "SKIPPED"]) for n in (10, 300_000)
    ]
    assert get_calls() == ["10/0", "300000/0"]
    assert get_journal_entries(
        runner, 10, "op_name", "op_action"
    ) == get_journal_entries(runner, 300_000, "op_name", "op_action")
    assert values(
        runner.journal.read().filter("op_name = 'race' AND replay_children"),
        "execution_id",
    ) == [300_000]


def test_concurrency_limited_map_runs_python_task_only_for_required_items(
    spark, tmp_path
):
    record_call, get_calls = make_call_counter(tmp_path / "calls")
    invert = python_task("int")(lambda item: record_call(item) or 6 // item)

    def handler(ctx):
        def body(item_scope, item, _idx):
            return item_scope.step("invert", invert, item, retry=NO_RETRY)

        result = ctx.map(
            "try",
            lit([0, 2, 3, 6]),
            body,
            rule=PRESETS["first_successful"],
            max_concurrency=1,
        )
        return {"items": result.to_list()}

    outputs_df = HandlerRunner(spark, handler, str(tmp_path / "run")).run(
        executions(1), timestamp_at(0)
    )
    assert values(outputs_df, "output.items.status", "output.items.value") == [
        (["FAILED", "SUCCEEDED", "SKIPPED", "SKIPPED"], [None, 3, None, None])
    ]
    assert get_calls() == ["0", "2"]


def test_map_refills_slots_as_items_finish_and_stops_at_completion_decision(
    spark, tmp_path
):
    def handler(ctx):
        map_options = {"rule": CompletionRule(min_successful=3), "max_concurrency": 2}
        result = ctx.map(
            "rest",
            lit([30, 10, 5, 8, 1]),
            lambda scope, seconds, _: scope.wait("nap", seconds),
            **map_options,
        )
        return {"decision": result.decision}

    runner = HandlerRunner(spark, handler, str(tmp_path))
    assert values(runner.run(executions(1), timestamp_at(12)), "wake_at") == [
        timestamp_at(15)
    ]
    decision_df = runner.run(executions(1), timestamp_at(99)).select(
        "output.decision.*"
    )
    assert values(decision_df, "decided_at", "succeeded", "abandoned") == [
        (timestamp_at(23), 3, 1)
    ]
    iterations_df = runner.journal.read().filter("sub_type = 'MapIteration'")
    assert values(
        iterations_df.groupBy("op_name").agg(sort_array(collect_list("ts")))
    ) == [
        ("rest-iteration-0", [timestamp_at(0)]),
        ("rest-iteration-1", [timestamp_at(0), timestamp_at(10)]),
        ("rest-iteration-2", [timestamp_at(10), timestamp_at(15)]),
        ("rest-iteration-3", [timestamp_at(15), timestamp_at(23)]),
    ]


def test_empty_map_and_parallel_complete_but_only_parallel_is_journaled(
    spark, tmp_path
):
    def handler(ctx):
        empty_map = ctx.map(
            "map", array().cast("array<int>"), lambda scope, n, _: scope.wait("nap", n)
        )
        flat_parallel = ctx.parallel(
            "flat",
            {"a": lambda branch: branch.step("work", build_outcome, lit(7))},
            flat=True,
        )
        reasons = array(
            empty_map.decision["reason"], ctx.parallel("empty", {})["reason"]
        )
        return {"reasons": reasons, "a": flat_parallel["branches"]["a"]["value"]}

    runner = HandlerRunner(spark, handler, str(tmp_path))
    assert values(runner.run(executions(1), timestamp_at(0)), "output.*") == [
        (["ALL_COMPLETED"] * 2, 7)
    ]
    assert [name for (name,) in get_journal_entries(runner, 1, "op_name")] == [
        "flat",
        "work",
        "work",
        "flat",
        "empty",
        "empty",
    ]


def test_map_over_dataframe_keeps_items_and_results_as_rows(spark, tmp_path):
    items_df = spark.range(200_000).selectExpr("1L AS execution_id", "id AS item_id")

    def handler(ctx):
        doubled = ctx.map(
            "double",
            items_df,
            lambda _scope, item, _idx: 2 * item["item_id"],
            flat=True,
        )
        return {"sum": doubled.aggregate(F.sum("value")), "results": doubled.rows}

    runner = HandlerRunner(spark, handler, str(tmp_path))
    assert values(runner.run(executions(1), timestamp_at(0)), "output.sum") == [
        200_000 * 199_999
    ]
    assert (
        runner.table("results").filter("value = 2 * idx").count()
        == runner.items.read().count()
        == 200_000
    )
    assert max(values(runner.journal.read(), "nvl(length(payload), 0)")) < 1_000


@pytest.mark.parametrize(
    ("retry", "rule"),
    [
        (NO_RETRY, "all_completed"),
        (DEFAULT_RETRY, "all_completed"),
        (NO_RETRY, "all_successful"),
    ],
)
def test_large_python_map_runs_in_one_pass_and_respects_max_concurrency(
    spark, tmp_path, retry, rule
):
    @python_task("array<bigint>")
    def measure_interval(_item):
        return [time.monotonic_ns(), time.sleep(0.001) or time.monotonic_ns()]

    def handler(ctx):
        def body(scope, item, _idx):
            return scope.step("call", measure_interval, item, retry=retry)

        result = ctx.map(
            "calls",
            expr("sequence(1, 1000)"),
            body,
            rule=PRESETS[rule],
            max_concurrency=2,
        )
        return {"n": col("n"), "calls": result.rows}

    runner = HandlerRunner(spark, handler, str(tmp_path))
    assert (
        values(runner.run(executions(1), timestamp_at(0)), "status") == ["SUCCEEDED"]
        and runner.runs.commit_count == 1
    )
    events = sorted(
        event
        for interval in values(runner.table("calls"), "value")
        for event in zip(interval, (1, -1))
    )
    assert len(events) == 2_000 and max(accumulate(delta for _, delta in events)) <= 2


def simulate_map(failure_counts, max_concurrency, min_successful, tolerated_failures):
    """Return item launch times in seconds and the completion decision, given up to two attempts five seconds apart."""
    launch_times = []
    in_flight = []
    succeeded = 0
    failed = 0
    now = 0
    while (
        succeeded < min_successful
        and failed <= tolerated_failures
        and succeeded + failed < len(failure_counts)
    ):
        while len(in_flight) < max_concurrency and (idx := len(launch_times)) < len(
            failure_counts
        ):
            launch_times.append(now)
            heapq.heappush(in_flight, (now + 5 * bool(failure_counts[idx]), idx))
        now, idx = heapq.heappop(in_flight)
        succeeded = succeeded + (failure_counts[idx] < 2)
        failed = failed + (failure_counts[idx] >= 2)
    return launch_times, (timestamp_at(now), succeeded, failed, len(in_flight))


def test_queued_python_items_match_sequential_simulation(spark, tmp_path):
    # One case per execution: (failure count by item index, max concurrency, min successful, tolerated failures).
    cases = [
        ({3: 1, 5: 1}, 2, 40, 0),
        ({9: 2}, 3, 40, 0),
        ({20: 2}, 1, 40, 0),
        ({0: 1}, 4, 12, 0),
        ({}, 5, 7, 0),
    ]
    failure_counts = [
        [failures_by_idx.get(idx, 0) for idx in range(40)]
        for failures_by_idx, *_ in cases
    ]
    record_call, get_calls = make_call_counter(tmp_path / "calls")

    @python_task("int")
    def flaky_task(n, idx, failures, attempt):
        record_call((n, idx, attempt))
        return 1 // (attempt > failures)

    def handler(ctx):
        def body(scope, failures, idx, n):
            retry_once = FixedBackoff(max_attempts=2, delay_seconds=5)
            return scope.step(
                "call", flaky_task, n, idx, failures, scope.attempt, retry=retry_once
            )

        case_params = (
            failure_counts,
            *(list(param) for param in list(zip(*cases))[1:]),
        )
        items, max_concurrency, min_successful, tolerated_failures = (
            lit(param)[col("n")] for param in case_params
        )
        rule = CompletionRule(
            min_successful=min_successful, tolerated_failures=tolerated_failures
        )
        return {
            "decision": ctx.map(
                "calls",
                items,
                body,
                col("n"),
                rule=rule,
                max_concurrency=max_concurrency,
            ).decision
        }

    runner = HandlerRunner(spark, handler, str(tmp_path / "run"))
    decisions_df = runner.run(executions(*range(len(cases))), timestamp_at(99)).select(
        "execution_id", "output.decision.*"
    )
    expected = [
        simulate_map(counts, *limits)
        for counts, (_, *limits) in zip(failure_counts, cases)
    ]
    columns = ("execution_id", "decided_at", "succeeded", "failed", "abandoned")
    assert values(decisions_df, *columns) == [
        (n, *decision) for n, (_, decision) in enumerate(expected)
    ]
    starts_df = runner.journal.read().filter(
        "sub_type = 'MapIteration' AND op_action = 'START'"
    )
    launches = [
        (n, idx, timestamp_at(seconds))
        for n, (launch_times, _) in enumerate(expected)
        for idx, seconds in enumerate(launch_times)
    ]
    assert (
        sorted(
            values(
                starts_df,
                "execution_id",
                "int(substring_index(op_name, '-', -1))",
                "ts",
            )
        )
        == launches
    )
    assert [call for call in get_calls() if call.endswith(" 1)")] == sorted(
        str((n, idx, 1)) for n, idx, _ in launches
    )
    assert runner.runs.commit_count <= 4


def test_items_with_multiple_retryable_python_steps_fill_all_free_slots_per_pass(
    spark, tmp_path
):
    double = python_task("int")(lambda item: 2 * item)

    def handler(ctx):
        def body(scope, item, _idx):
            return scope.step("again", double, scope.step("double", double, item))

        return {
            "sum": ctx.map(
                "calls", expr("sequence(1, 8)"), body, max_concurrency=4
            ).aggregate(F.sum("value"))
        }

    runner = HandlerRunner(spark, handler, str(tmp_path), attempts_per_pass=1)
    assert (
        values(runner.run(executions(1), timestamp_at(0)), "output.sum") == [144]
        and runner.runs.commit_count == 2
    )
