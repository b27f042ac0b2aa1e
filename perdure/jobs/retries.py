"""Jobs for retries, polling and backoff delay calculation."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from perdure.functions.backoff import (
    LINEAR_RETRY,
    FixedBackoff,
    Jitter,
    LinearBackoff,
    jitter_fraction,
)
from perdure.functions.tasks import build_outcome, require
from perdure.jobs.defaults import (
    NO_JITTER_CONDITION_WAIT,
    NO_JITTER_POLLING,
    NO_JITTER_RETRY,
)
from perdure.jobs.pricing import call_service
from perdure.operators import attempts
from perdure.plans.conditions import Condition, poll_until
from perdure.plans.retries import retry_blocks, retry_items
from perdure.sources.export import ExportReader
from perdure.sources.ledger import Ledger
from perdure.sources.schemas import OPERATION_KEY
from perdure.sources.storage import resolve_job_dir

# Non-retryable service errors.
FATAL_ERROR_TYPES = ("Rejected", "Denied")
SHORT_RETRY = FixedBackoff(max_attempts=3, delay_seconds=2)
FULL_PROGRESS = 100


def step_retry_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Call the service for every item, retrying with backoff only those that failed with a retryable error."""

    def is_retryable(error: Column) -> Column:
        return ~error["error_type"].isin(*FATAL_ERROR_TYPES).eqNullSafe(True)

    items = ExportReader(spark, data_dir)["fanout_items"].select("item_id", "faults")
    journal = Ledger(
        spark, f"{resolve_job_dir(spark, 'item-retries', out_dir)}/journal"
    )
    return (
        retry_items(items, call_service, NO_JITTER_RETRY, journal, is_retryable)
        .filter("status != 'RETRIED'")
        .selectExpr(
            "item_id",
            "status",
            "attempt AS attempts",
            "waited_seconds",
            "last_error.error_type AS last_error",
        )
    )


def block_retry_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Call the service for all items of each fan-out as one block, and retry the whole block if any call fails."""
    export = ExportReader(spark, data_dir)
    journal = Ledger(
        spark, f"{resolve_job_dir(spark, 'block-retries', out_dir)}/journal"
    )
    return retry_blocks(
        export["fanouts"], export["fanout_items"], call_service, SHORT_RETRY, journal
    ).selectExpr(
        "fanout_id",
        "attempt",
        "status AS outcome",
        "failed_items",
        "error.error_type",
        "wait_name",
        "CAST(delay_seconds AS int) AS wait_seconds",
    )


def full_progress_condition() -> Condition:
    """Build a condition that is met when a polled task's cumulative progress reaches `FULL_PROGRESS`."""

    def accumulate_progress(progress: Column, reading: Column) -> Column:
        error_type = reading["error_type"]
        return build_outcome(
            progress + zeroifnull(reading["gained"]),
            require(error_type.isNull(), error_type),
        )

    return Condition(
        lit(0).cast("bigint"),
        accumulate_progress,
        lambda progress: progress >= FULL_PROGRESS,
        NO_JITTER_CONDITION_WAIT,
    )


def poll_until_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Accumulate each watch's progress until it completes, a check fails or its attempts are exhausted."""
    journal = Ledger(spark, f"{resolve_job_dir(spark, 'watches', out_dir)}/journal")
    return poll_until(
        ExportReader(spark, data_dir)["poll_readings"],
        full_progress_condition(),
        journal,
    ).selectExpr(
        "watch_id",
        "status",
        "attempt AS attempts",
        "state AS progress",
        "checked_at AS last_check_at",
        "error.error_type",
    )


def retry_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retry delay after each failed step attempt under four backoff strategies."""
    strategies = {
        "exponential_seconds": NO_JITTER_RETRY,
        "linear_capped_seconds": LINEAR_RETRY,
        "linear_seconds": LinearBackoff(
            max_attempts=5, initial_seconds=2, increment_seconds=3
        ),
        "fixed_seconds": SHORT_RETRY,
    }
    failures = attempts.number_step_updates(
        ExportReader(spark, data_dir)["operation_updates"], "RETRY", "FAIL"
    )
    return failures.withColumns(
        {name: strategy.delay(col("attempt")) for name, strategy in strategies.items()}
    )


def retry_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the remaining attempts of every unfinished step to forecast retry load."""
    return attempts.project_remaining_attempts(
        ExportReader(spark, data_dir)["operation_updates"], NO_JITTER_RETRY
    )


def retry_jitter(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Compute each retry's delay with full and half jitter. The jitter is deterministic across replays."""
    attempt = col("attempt")
    fraction = jitter_fraction(*OPERATION_KEY, "attempt", seed=seed)
    return attempts.number_step_updates(
        ExportReader(spark, data_dir)["operation_updates"], "RETRY"
    ).withColumns(
        {
            "base_seconds": NO_JITTER_RETRY.seconds(attempt),
            "fraction": fraction,
            "full_seconds": replace(NO_JITTER_RETRY, jitter=Jitter.FULL).seconds(
                attempt, fraction
            ),
            "half_seconds": replace(NO_JITTER_RETRY, jitter=Jitter.HALF).seconds(
                attempt, fraction
            ),
        }
    )


def polling_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay after each check under the default condition wait and backend polling strategies."""
    return attempts.compute_poll_delays(
        ExportReader(spark, data_dir)["poll_readings"],
        NO_JITTER_CONDITION_WAIT,
        NO_JITTER_POLLING,
    )


def interrupted_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the step attempts interrupted by a crashed invocation, and report the outcome of each."""
    export = ExportReader(spark, data_dir)
    return attempts.find_interrupted_attempts(
        export["operation_updates"], export["invocations"]
    )
