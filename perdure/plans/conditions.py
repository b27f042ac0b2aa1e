"""Poll many watched tasks until a condition is met, carrying state from one check to the next."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    collect_list,
    concat,
    element_at,
    inline,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from perdure.functions.backoff import DEFAULT_CONDITION_WAIT, Backoff, jitter_fraction
from perdure.functions.times import add_seconds
from perdure.operators.ordering import first_n_per_group
from perdure.sources.ledger import Ledger
from perdure.sources.schemas import ERROR_SCHEMA

CHECK_ORDER = ("ts", "reading_id")


@dataclass(frozen=True, eq=False)
class Condition:
    """The condition that a watch polls for.

    `check(state, reading)` is a column task that returns the next state. The watch becomes FAILED as soon
    as a check fails, SUCCEEDED when `is_done(state)` is true, and EXCEEDED at `wait.max_attempts` checks.
    """

    initial: Column
    check: Callable[[Column, Column], Column]
    is_done: Callable[[Column], Column]
    wait: Backoff = DEFAULT_CONDITION_WAIT


def collect_readings(readings: DataFrame, condition: Condition) -> DataFrame:
    """Collect each watch's deduplicated readings into a time-ordered `readings` array, up to the attempt limit."""
    payload_columns = [
        name for name in readings.columns if name not in ("watch_id", *CHECK_ORDER)
    ]
    return (
        first_n_per_group(
            readings.distinct(), ["watch_id"], CHECK_ORDER, condition.wait.max_attempts
        )
        .groupBy("watch_id")
        .agg(
            sort_array(collect_list(struct(*CHECK_ORDER, *payload_columns))).alias(
                "readings"
            )
        )
    )


def evaluate_checks(condition: Condition) -> Column:
    """Return an array with the result of each check performed for a row of `collect_readings` output."""

    def build_check_result(
        attempt: Column,
        status: Column,
        state: Column,
        error: Column,
        checked_at: Column,
    ) -> Column:
        delay = condition.wait.delay(attempt, jitter_fraction("watch_id", attempt))
        return struct(
            attempt.alias("attempt"),
            status.alias("status"),
            state.alias("state"),
            error.alias("error"),
            checked_at.alias("checked_at"),
            when(status == "PENDING", add_seconds(checked_at, delay)).alias(
                "next_check_at"
            ),
        )

    def apply_check(acc: Column, reading: Column) -> Column:
        previous = element_at(acc, -1)
        attempt = previous["attempt"] + 1
        outcome = condition.check(previous["state"], reading)
        is_failed = outcome["error"].isNotNull()
        status = (
            when(is_failed, "FAILED")
            .when(condition.is_done(outcome["value"]), "SUCCEEDED")
            .when(attempt >= condition.wait.max_attempts, "EXCEEDED")
            .otherwise("PENDING")
        )
        state = when(is_failed, previous["state"]).otherwise(outcome["value"])
        current = build_check_result(
            attempt, status, state, outcome["error"], reading["ts"]
        )
        return when(
            previous["status"] == "PENDING", concat(acc, array(current))
        ).otherwise(acc)

    null = lit(None)
    initial = build_check_result(
        lit(0),
        lit("PENDING"),
        condition.initial,
        null.cast(ERROR_SCHEMA),
        null.cast("timestamp"),
    )
    return aggregate(
        "readings", array(initial), apply_check, lambda acc: F.slice(acc, 2, size(acc))
    )


def poll_until(readings: DataFrame, condition: Condition, journal: Ledger) -> DataFrame:
    """Append each check result to the journal and return the latest result per watch.

    Rerunning with later readings appends only the new checks. For out-of-order readings, use
    `perdure.streaming.watches`, which can revise earlier results.
    """
    check_results = collect_readings(readings, condition).select(
        "watch_id", inline(evaluate_checks(condition))
    )
    journal.append_new(check_results, ["watch_id", "attempt"])
    latest = max_by(struct(*check_results.columns), "attempt").alias("last")
    return journal.read().groupBy("watch_id").agg(latest).select("last.*")
