"""Timers over the journal stream for wait expiry and retry scheduling."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from perdure.functions.backoff import DEFAULT_RETRY, Backoff, jitter_fraction
from perdure.functions.lifecycle import is_failed_attempt
from perdure.functions.times import add_seconds
from perdure.operators.journal import first_where, last_where, aggregate_operations
from perdure.sources.schemas import OPERATION_KEY
from perdure.streaming.base import TimedJob
from perdure.streaming.state import Alarm, keyed_summaries


class _AggregatedTimers(TimedJob):
    """Base class for timed jobs driven by a streaming aggregation that emits changed operations."""

    key = OPERATION_KEY
    output_mode = "update"

    def _on_alarm(self, df: DataFrame, fires_at: str) -> DataFrame:
        """Emit each row with the clock in a `now` column, immediately and again when the clock reaches `fires_at`.

        For each operation, the row with the highest `updates_seen` is the current version.
        """
        scheduled = df.withColumn("fires_at", expr(f"unix_micros({fires_at})"))
        alarm = Alarm(self.clock, itemgetter("fires_at"))
        return keyed_summaries(
            scheduled,
            self.key,
            partial(max, key=itemgetter("updates_seen")),
            alarm=alarm,
        )


class WaitTimers(_AggregatedTimers):
    """Track each wait as WAITING until it expires (FIRED) or a CANCEL precedes its due time (CANCELLED).

    The first START sets the due time; a START written again during replay never changes it.
    """

    def _prepare(self, updates: DataFrame) -> DataFrame:
        is_wait_start = expr(
            "op_type = 'WAIT' AND op_action = 'START' AND wait_seconds IS NOT NULL"
        )
        is_cancel = col("op_action") == "CANCEL"
        waits = (
            updates.filter(is_wait_start | is_cancel)
            .groupBy(*OPERATION_KEY)
            .agg(
                first_where(is_wait_start, add_seconds("ts", "wait_seconds")).alias(
                    "due_at"
                ),
                F.min(when(is_cancel, col("ts"))).alias("cancelled_at"),
                count("*").alias("updates_seen"),
            )
            .filter("due_at IS NOT NULL")
        )
        status = "CASE WHEN cancelled_at < due_at THEN 'CANCELLED' WHEN due_at <= now THEN 'FIRED' ELSE 'WAITING' END"
        timers = self._on_alarm(waits, "if(cancelled_at < due_at, NULL, due_at)")
        return timers.selectExpr(*OPERATION_KEY, "due_at", f"{status} AS status")


class RetryQueue(_AggregatedTimers):
    """Schedule a retry for each failed step: PENDING, then READY, until it is RECOVERED or EXHAUSTED."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        strategy: Backoff = DEFAULT_RETRY,
        as_of: datetime | None = None,
    ):
        super().__init__(spark, folder, as_of)
        self.strategy = strategy

    def _prepare(self, updates: DataFrame) -> DataFrame:
        is_failure = is_failed_attempt() & col("error").isNotNull()
        is_success = col("op_action") == "SUCCEED"
        steps = aggregate_operations(
            updates.filter((col("op_type") == "STEP") & (is_failure | is_success)),
            {"failures": is_failure},
            failure=last_where(is_failure, struct("ts", "error.error_type")),
            updates_seen=count("*"),
        )
        is_recovered = col("op_action") == "SUCCEED"
        delay = self.strategy.delay(
            col("failures"), jitter_fraction(*OPERATION_KEY, "failures")
        )
        failed_steps = steps.filter("failures > 0").select(
            *OPERATION_KEY,
            "failures",
            "failure.error_type",
            is_recovered.alias("recovered"),
            when(~is_recovered, add_seconds("failure.ts", delay)).alias(
                "next_attempt_at"
            ),
            "updates_seen",
        )
        status = """CASE WHEN recovered THEN 'RECOVERED' WHEN next_attempt_at IS NULL THEN 'EXHAUSTED'
                         WHEN next_attempt_at <= now THEN 'READY' ELSE 'PENDING' END AS status"""
        timers = self._on_alarm(failed_steps, "next_attempt_at")
        return timers.selectExpr(
            *OPERATION_KEY, "failures", "error_type", status, "next_attempt_at"
        )
