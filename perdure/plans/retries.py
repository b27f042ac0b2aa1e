"""Bulk retries, either per item or for all items of a fan-out as one block.

Attempt n runs for all pending rows together and is committed in hash-range batches. A rerun executes only the
attempts missing from the journal, including those for new input. Delays are recorded without actually sleeping.
"""

from __future__ import annotations

from collections.abc import Callable
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from perdure.functions.backoff import RetryStrategy, jitter_fraction
from perdure.functions.tasks import Task
from perdure.operators.joins import lookup_join
from perdure.sources.ledger import Ledger, split_by_hash_range
from perdure.sources.schemas import ERROR_SCHEMA
from perdure.sources.storage import materialize

ErrorPredicate = Callable[[Column], Column]


class ExecutionSemantics(Enum):
    """Whether a restart reruns or fails an attempt that started but has no recorded outcome.

    The at-most-once guarantee applies to the attempt as a whole. Spark may still rerun a lost task within it.
    """

    AT_LEAST_ONCE = "AT_LEAST_ONCE"
    AT_MOST_ONCE = "AT_MOST_ONCE"


def retry_on_any_error(_error: Column) -> Column:
    """Treat every error as retryable."""
    return lit(True)


def retry_delay(
    error: Column,
    attempt: Column,
    strategy: RetryStrategy,
    retry_if: ErrorPredicate,
    *seed_cols: Column | str,
) -> Column:
    """Return the delay before the next attempt, or null after a success, a non-retryable error or the last attempt."""
    delay = strategy.delay_after(error, attempt, jitter_fraction(*seed_cols, attempt))
    return when(error.isNotNull() & retry_if(error), delay)


def backoff_name(block_name: Column, attempt: int) -> Column:
    """Return the name of the backoff wait that follows a block's failed attempt."""
    return concat(coalesce(block_name, lit("retry")), lit(f"-backoff-{attempt}"))


def _attempt_status() -> Column:
    return expr(
        "CASE WHEN error IS NULL THEN 'SUCCEEDED' WHEN delay_seconds IS NULL THEN 'FAILED' ELSE 'RETRIED' END"
    )


def _run_retry_loop(
    input_df: DataFrame,
    key: str,
    run_attempt: Callable[[DataFrame, int], DataFrame],
    strategy: RetryStrategy,
    journal: Ledger,
) -> DataFrame:
    is_retried, pending_df, max_rows, interrupted_counts = (
        col("status") == "RETRIED",
        input_df,
        input_df.count(),
        {},
    )
    if not journal.is_empty:
        journal_df = journal.read()
        pending_df = input_df.join(journal_df.filter("attempt = 1"), key, "left_anti")
        superseded_df = journal_df.selectExpr(key, "attempt - 1 AS attempt")
        interrupted_df = materialize(
            journal_df.filter(is_retried).join(
                superseded_df, [key, "attempt"], "left_anti"
            )
        )
        interrupted_counts = dict(interrupted_df.groupBy("attempt").count().collect())
    for attempt in range(1, strategy.max_attempts + 1):
        attempt_cols = {"attempt": lit(attempt), "status": _attempt_status()}
        commits = [
            journal.append(
                run_attempt(batch_df, attempt).withColumns(attempt_cols),
                retried=count_if(is_retried),
            )
            for batch_df in split_by_hash_range(
                pending_df.select(input_df.columns), [key], max_rows
            )
        ]
        pending_df = journal.rows_of(*commits).filter(is_retried)
        max_rows = sum(commit.metrics["retried"] for commit in commits)
        if attempt in interrupted_counts:
            pending_df = pending_df.unionByName(
                interrupted_df.filter(col("attempt") == attempt)
            )
            max_rows += interrupted_counts.pop(attempt)
        if not max_rows and not interrupted_counts:
            break
    return journal.read()


def retry_items(
    items: DataFrame,
    task: Task,
    strategy: RetryStrategy,
    journal: Ledger,
    retry_if: ErrorPredicate = retry_on_any_error,
) -> DataFrame:
    """Call `task(item, attempt)` for each item until it succeeds, `retry_if` is false, or attempts are exhausted.

    Returns the journal: one row per call, with its `attempt`, `status` (SUCCEEDED, RETRIED or FAILED),
    `value`, `error` and `delay_seconds`, plus the item's cumulative `waited_seconds` and its `last_error`.
    RETRIED rows include the item itself, so later attempts read only the remaining items and avoid a shuffle.
    """

    def run_attempt(pending_df: DataFrame, attempt: int) -> DataFrame:
        delay = retry_delay(
            col("_outcome.error"), lit(attempt), strategy, retry_if, "item_id"
        )
        return (
            pending_df.withColumn("_outcome", task(col("item"), lit(attempt)))
            .withColumn("delay_seconds", delay)
            .selectExpr(
                "item_id",
                "if(delay_seconds IS NULL, NULL, item) AS item",
                "_outcome.value",
                "_outcome.error",
                "delay_seconds",
                "waited_seconds + nvl(delay_seconds, 0) AS waited_seconds",
                "nvl(_outcome.error, last_error) AS last_error",
            )
        )

    initial_df = items.select(
        "item_id", struct(*items.columns).alias("item")
    ).withColumns(
        {
            "waited_seconds": lit(0).cast("bigint"),
            "last_error": lit(None).cast(ERROR_SCHEMA),
        }
    )
    return _run_retry_loop(initial_df, "item_id", run_attempt, strategy, journal)


def retry_blocks(
    fanouts: DataFrame,
    items: DataFrame,
    task: Task,
    strategy: RetryStrategy,
    journal: Ledger,
    retry_if: ErrorPredicate = retry_on_any_error,
) -> DataFrame:
    """Call `task(item, attempt)` for every item of a fan-out, retrying the whole fan-out if any item fails.

    Returns the journal: one row per fan-out and attempt, with its `status`, the `failed_items` count, the
    `error` of the first failed item, and the `wait_name` and `delay_seconds` of the following backoff.
    """

    def run_attempt(blocks_df: DataFrame, attempt: int) -> DataFrame:
        failures_df = (
            lookup_join(items, blocks_df.select("fanout_id"), "fanout_id", "left_semi")
            .withColumn("_outcome", task(struct(*items.columns), lit(attempt)))
            .filter("_outcome.error IS NOT NULL")
            .groupBy("fanout_id")
            .agg(
                count("*").alias("failed_items"),
                min_by("_outcome.error", "item_id").alias("error"),
            )
        )
        delay = retry_delay(col("error"), lit(attempt), strategy, retry_if, "fanout_id")
        return blocks_df.join(failures_df, "fanout_id", "left").withColumns(
            {
                "failed_items": zeroifnull("failed_items"),
                "delay_seconds": delay,
                "wait_name": when(
                    delay.isNotNull(), backoff_name(col("fanout_name"), attempt)
                ),
            }
        )

    return _run_retry_loop(
        fanouts.select("fanout_id", "fanout_name"),
        "fanout_id",
        run_attempt,
        strategy,
        journal,
    )
