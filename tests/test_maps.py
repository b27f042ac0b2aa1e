import math
import time
from heapq import heappop, heappush
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from perdure.functions.backoff import FixedBackoff
from perdure.functions.completion import CompletionRule
from perdure.functions.tasks import build_outcome, python_task, require
from perdure.jobs.pricing import call_service
from perdure.operators.fanouts import compute_peak_concurrency, index_items
from perdure.plans.branches import run_branches
from perdure.plans.conditions import Condition, poll_until
from perdure.plans.maps import EarlyStoppingMap, resume_map, run_map
from perdure.plans.retries import retry_blocks, retry_items
from perdure.plans.step_sets import run_steps
from perdure.sources.ledger import COMMIT_ROWS_SETTING, Ledger
from tests.rows import timestamp_at, make_call_counter, create_df, values

THREE_ATTEMPT_RETRY = FixedBackoff(max_attempts=3, delay_seconds=2)


def items(*counts):
    """Create items for one fan-out per count. Fan-out n (1-based) has item IDs starting at 100 * n."""
    return create_df(
        "fanout_items",
        [(100 * n + i, n) for n, count in enumerate(counts, 1) for i in range(count)],
    )


@pytest.fixture
def journal(spark, tmp_path):
    """Return a factory that reopens the same ledger on each call, simulating a job restart."""
    return lambda **options: Ledger(spark, str(tmp_path / "journal"), **options)


def test_map_processes_each_item_once_across_restarts(tmp_path, journal):
    record_call, get_calls = make_call_counter(tmp_path / "calls")

    @python_task("int")
    def divide_by_index(item, idx):
        record_call(item["item_id"])
        return 6 // idx

    for count in (2, 3, 3):
        outcomes = run_map(items(count), divide_by_index, journal())
    assert values(outcomes, "idx", "value", "error.error_type") == [
        (0, None, "ZeroDivisionError"),
        (1, 6, None),
        (2, 3, None),
    ]
    assert get_calls() == ["100", "101", "102"] and len(journal().commits) == 2


def test_index_items_rejects_non_unique_sort_key(spark):
    with pytest.raises(PySparkException, match="not unique in fan-out 2"):
        index_items(items(1, 2), order=["sku"]).collect()


def test_resume_map_preserves_stored_failures_and_is_idempotent(tmp_path, journal):
    record_call, get_calls = make_call_counter(tmp_path / "calls")
    stored_reports = create_df(
        "item_reports", [(100, 1, None, timestamp_at(0), False)] * 2
    )
    task = python_task("string")(lambda item: record_call(item["item_id"]) or "done")
    for origin in ("RUN", "CACHED"):
        reports = resume_map(items(2), task, journal(base=stored_reports))
        assert values(reports, "item_id", "origin", "ok", "payload") == [
            (100, "CACHED", False, None),
            (101, origin, True, '"done"'),
        ]
    assert get_calls() == ["101"] and len(journal().commits) == 1


def test_early_stop_skips_remaining_items_and_replay_runs_no_tasks(spark, tmp_path):
    record_call, get_calls = make_call_counter(tmp_path / "calls")
    task = python_task("int")(
        lambda item, idx: record_call(item["item_id"]) or 1 // (idx % 3 != 2)
    )
    fanouts = create_df("fanout_id bigint, allowed int", [(1, 0), (2, -1)])
    for _ in range(2):
        result = EarlyStoppingMap(spark, str(tmp_path), first_wave=2, growth=1).run(
            fanouts,
            items(50, 50),
            task,
            CompletionRule(tolerated_failures=col("allowed")),
        )
    assert values(result.decisions, "fanout_id", "reason", "succeeded", "failed") == [
        (1, "FAILURE_TOLERANCE_EXCEEDED", 2, 1),
        (2, "INVALID", 0, 0),
    ]
    assert values(result.outcomes, "item_id") == [100, 101, 102]
    assert get_calls() == ["100", "101", "102", "103"]


def test_map_with_unmet_custom_rule_stops_when_items_are_exhausted(spark, tmp_path):
    rule = CompletionRule(
        custom=lambda progress: when(progress.failed > 0, "CUSTOM_COMPLETION_FAILED")
    )
    result = EarlyStoppingMap(spark, str(tmp_path)).run(
        create_df("fanout_id bigint", [(1,)]),
        items(3),
        lambda _, idx: build_outcome(idx),
        rule,
    )
    assert values(result.decisions, "reason", "succeeded") == [("PENDING", 3)]


def compute_expected_launches(fanout_items):
    in_flight, is_start_known = [], True
    for idx, max_concurrency, duration, frees_slot in fanout_items:
        start_time = 100
        if idx >= max_concurrency:
            start_time, is_slot_free = heappop(in_flight)
            is_start_known &= is_slot_free
        heappush(
            in_flight,
            (math.inf if duration is None else start_time + duration, frees_slot),
        )
        yield start_time if is_start_known else None


def test_remaining_branches_are_skipped_once_rule_is_met(journal):
    branches = {
        "largest": build_outcome(
            F.max("item_id"), require(F.count("*") > 0, "NoItems")
        ),
        "count": build_outcome(F.count("*")),
    }
    fanouts = create_df("fanout_id bigint", [(1,), (2,)])
    for _ in range(2):
        results = run_branches(
            fanouts, items(2), branches, CompletionRule(min_successful=1), journal()
        )
    assert values(
        results,
        "fanout_id",
        "largest.value",
        "largest.error.error_type",
        "count.status",
        "count.value",
    ) == [
        (1, 101, None, "SKIPPED", None),
        (2, None, "NoItems", "SUCCEEDED", 0),
    ]


def test_only_unfinished_items_are_retried(tmp_path, journal):
    record_call, get_calls = make_call_counter(tmp_path / "calls")

    @python_task("int")
    def flaky_task(item, attempt):
        record_call(f"{item['item_id']}/{attempt}")
        if item["item_id"] == 100:
            raise PermissionError("made-up refusal")
        return 1 // (attempt >= item["item_id"] - 100)

    for _ in range(2):
        attempts = retry_items(
            items(3),
            flaky_task,
            THREE_ATTEMPT_RETRY,
            journal(),
            lambda error: error["error_type"] != "PermissionError",
        )
    assert values(attempts, "item_id", "attempt", "status", "delay_seconds") == [
        (100, 1, "FAILED", None),
        (101, 1, "SUCCEEDED", None),
        (102, 1, "RETRIED", 2),
        (102, 2, "SUCCEEDED", None),
    ]
    assert get_calls() == ["100/1", "101/1", "102/1", "102/2"]


def test_block_resumes_after_last_journaled_attempt(journal):
    fanouts = create_df("fanouts", [(1, "MAP")])
    faulty_items = create_df(
        "fanout_items",
        [{"item_id": 1, "fanout_id": 1, "faults": ["Timeout", "Timeout"]}],
    )

    def fail_after_first_commit(item, attempt):
        if journal().commits:
            raise RuntimeError("made-up crash")
        return call_service(item, attempt)

    with pytest.raises(RuntimeError):
        retry_blocks(
            fanouts,
            faulty_items,
            fail_after_first_commit,
            THREE_ATTEMPT_RETRY,
            journal(),
        )
    attempts = retry_blocks(
        fanouts,
        faulty_items,
        lambda _item, attempt: build_outcome(attempt),
        THREE_ATTEMPT_RETRY,
        journal(),
    )
    assert values(attempts, "attempt", "status", "wait_name") == [
        (1, "RETRIED", "retry-backoff-1"),
        (2, "SUCCEEDED", None),
    ]


def test_polling_journals_each_state_and_resumes_with_new_readings(journal):
    def append_letter(state, reading):
        return build_outcome(concat(state, reading["letter"]))

    condition = Condition(
        lit(">"), append_letter, lambda state: state.endswith("!"), THREE_ATTEMPT_RETRY
    )
    rows = [(1, timestamp_at(n), n, letter) for n, letter in enumerate("abc!")] + [
        (2, timestamp_at(0), 9, "!")
    ]
    readings = create_df(
        "watch_id int, ts timestamp, reading_id int, letter string", rows
    )
    assert values(
        poll_until(readings.filter("reading_id < 2"), condition, journal()),
        "status",
        "next_check_at",
    ) == [("PENDING", timestamp_at(3))]
    assert values(poll_until(readings, condition, journal()), "state", "status") == [
        (">!", "SUCCEEDED"),
        (">abc", "EXCEEDED"),
    ]
    assert values(journal().read().filter("watch_id = 1"), "state") == [
        ">a",
        ">ab",
        ">abc",
    ]


def test_steps_span_multiple_ranges_and_replay_from_journal(journal):
    executions = create_df(
        "execution_id bigint, steps int", [(1, 500), (2, 40_000), (3, 0)]
    )
    run_steps(executions, lambda _, idx: build_outcome(idx * 2), journal())
    replayed_steps = run_steps(
        executions, lambda _, idx: build_outcome(-idx), journal()
    )
    assert values(replayed_steps.groupBy("execution_id").sum("value")) == [
        (1, 249_500),
        (2, 40_000 * 39_999),
    ]
    assert len(journal().commits) == 1


def test_reruns_process_new_input_incrementally(spark, tmp_path):
    for count in (2, 4):
        fanouts = create_df("fanouts", [(n, "MAP") for n in range(1, count + 1)])
        faulty_items = items(*[2] * count).withColumn("faults", lit(["Timeout"]))
        item_attempts = retry_items(
            faulty_items,
            call_service,
            THREE_ATTEMPT_RETRY,
            Ledger(spark, str(tmp_path / "items")),
        )
        block_attempts = retry_blocks(
            fanouts,
            faulty_items,
            call_service,
            THREE_ATTEMPT_RETRY,
            Ledger(spark, str(tmp_path / "blocks")),
        )
        early_stopping_map = EarlyStoppingMap(spark, str(tmp_path / "map"))
        result = early_stopping_map.run(
            fanouts,
            faulty_items,
            lambda _, idx: build_outcome(idx),
            CompletionRule(min_successful=1),
        )
    assert values(item_attempts.groupBy("status").count()) == [
        ("RETRIED", 8),
        ("SUCCEEDED", 8),
    ]
    assert values(block_attempts.groupBy("status").count()) == [
        ("RETRIED", 4),
        ("SUCCEEDED", 4),
    ]
    assert values(result.decisions, "fanout_id", "succeeded") == [
        (n, 1) for n in (1, 2, 3, 4)
    ]


@pytest.mark.parametrize("runner", ["map", "retries", "early stop"])
def test_completed_ranges_are_not_reprocessed_after_crash(
    spark, tmp_path, journal, monkeypatch, request, runner
):
    spark.conf.set(COMMIT_ROWS_SETTING, "10")
    request.addfinalizer(lambda: spark.conf.unset(COMMIT_ROWS_SETTING))
    record_call, get_calls = make_call_counter(tmp_path / "calls")
    task = python_task("int")(lambda item, _: record_call(item["item_id"]) or 1)
    original_append = Ledger.append
    run = {
        "map": lambda: run_map(items(30), task, journal()),
        "retries": lambda: retry_items(items(30), task, THREE_ATTEMPT_RETRY, journal()),
        "early stop": lambda: EarlyStoppingMap(spark, str(tmp_path))
        .run(create_df("fanout_id bigint", [(1,)]), items(30), task, CompletionRule())
        .outcomes,
    }[runner]

    def fail_after_first_task_call(*args, **kwargs):
        if get_calls():
            raise RuntimeError("made-up crash")
        return original_append(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Ledger, "append", fail_after_first_task_call)
        run()
    assert 0 < len(get_calls()) < 30
    assert (
        values(run(), "item_id") == list(map(int, get_calls())) == list(range(100, 130))
    )
