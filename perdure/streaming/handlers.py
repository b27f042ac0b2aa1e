"""Run a handler as a streaming service over executions and their callback signals."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit, unix_micros, when

from perdure.functions.lifecycle import is_terminal_update
from perdure.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    epoch_micros,
    timestamp_lit,
)
from perdure.plans.runner import Handler, HandlerRunner
from perdure.sources.ledger import Partitioning
from perdure.sources.storage import new_scratch_path, write_table
from perdure.streaming.base import DEFAULT_TICK, StreamJob, label
from perdure.streaming.state import ticks

_EPOCH = datetime.fromtimestamp(0, UTC)
_INITIAL_STATE = {"clock": 0, "next_at": 0, "next_pass": 1}


class HandlerService(StreamJob):
    """Run a handler over two time-ordered streams: executions (as accepted by `HandlerRunner.run`) and signals.

    The clock tracks event time. It stays just behind the latest timestamp, since more rows with that timestamp may
    arrive, and never passes wall-clock time. With `max_lag` it trails wall-clock time by at most that much, so timers
    fire while the streams are idle. With `as_of` it is fixed at that instant, and all earlier input is assumed to
    have arrived. Rows ahead of the clock are buffered until it reaches them.

    A micro-batch runs only the executions that are new, have received a signal, or have an expired timer. In addition
    to the `runner`'s tables, the service stores open executions, the callbacks they await, and all execution IDs
    partitioned by start date. It reads no pass or signal older than the oldest execution it resumes, so the rows
    scanned do not grow with the age of the service. A redelivered execution with the same `started_at` is ignored
    however late it arrives. `runner_options` are forwarded to the runner.
    """

    default_trigger = {"processingTime": DEFAULT_TICK}

    def __init__(
        self,
        spark: SparkSession,
        handler: Handler,
        folder: str,
        as_of: datetime | None = None,
        max_lag: timedelta | None = None,
        **runner_options: Any,
    ):
        super().__init__(spark, folder)
        self.runner = HandlerRunner(spark, handler, folder, **runner_options)
        self._as_of, self._max_lag = as_of, max_lag
        self._signals = self._ledger("signals", Partitioning.by_time("ts"))
        self._admitted = self._ledger("admitted", Partitioning.by_time("started_at"))
        self._open = self._ledger("open")

    def open_callbacks(self) -> DataFrame:
        """Return the `execution_id` and `callback_id` of each callback that can still receive a signal."""
        callbacks = self._open.read().filter("_listens_to IS NOT NULL")
        return callbacks.selectExpr("execution_id", "_listens_to AS callback_id")

    def _open_executions(self) -> DataFrame:
        return self._open.read().filter("_listens_to IS NULL").drop("_listens_to")

    def read(self) -> DataFrame:
        """Return the runner's outputs. Executions that start after the current clock are reported as PENDING."""
        pending = self._open_executions().selectExpr(
            "execution_id", "'PENDING' AS status"
        )
        outputs = self.runner.outputs()
        return outputs.unionByName(
            pending.join(outputs, "execution_id", "left_anti"), allowMissingColumns=True
        )

    def _prepare(self, executions: DataFrame, signals: DataFrame) -> DataFrame:
        events = executions.selectExpr(
            "started_at AS time", "struct(*) AS execution"
        ).unionByName(
            signals.selectExpr("ts AS time", "struct(*) AS signal"),
            allowMissingColumns=True,
        )
        return events.unionByName(ticks(events), allowMissingColumns=True)

    def _deliver(self, batch: DataFrame, batch_id: int) -> None:
        batch_label = label(batch_id)
        if self._open.find(batch_label):
            return
        batch, batch_metrics = write_table(
            batch, new_scratch_path(self.spark), latest=unix_micros(F.max("time"))
        )
        prev_state = (
            self._open.commits[-1].metrics if self._open.commits else _INITIAL_STATE
        )
        clock = max(prev_state["clock"], self._clock(batch_metrics["latest"]))
        max_signal_ts = max(
            (commit.metrics["latest"] or 0 for commit in self._signals.commits),
            default=0,
        )
        has_due_timer = (
            prev_state["next_at"] is not None and prev_state["next_at"] <= clock
        )
        if (
            batch_metrics["latest"] is None
            and max_signal_ts <= prev_state["clock"]
            and not has_due_timer
        ):
            return
        now = _EPOCH + timedelta(microseconds=clock)

        new_signals = batch.filter("signal IS NOT NULL").select("signal.*")
        self._signals.append(new_signals, batch_label, latest=unix_micros(F.max("ts")))
        # Take the first pass from the last committed batch, so a retry finds the passes written by its failed attempt.
        new_executions = self._admit(
            batch.filter("execution IS NOT NULL").select("execution.*"), batch_label
        )
        active = new_executions.withColumns(
            {"_wake_at": col("started_at"), "_first_pass": lit(prev_state["next_pass"])}
        )
        if not self._open.is_empty:
            existing = self._open_executions()
            buffered = self._signals_between(
                prev_state["clock"] + 1, min(clock, max_signal_ts)
            )
            rescheduled = self._roused(
                existing,
                new_signals.filter(col("ts") <= timestamp_lit(now)).union(buffered),
            )
            active = rescheduled.unionByName(
                active.join(existing, "execution_id", "left_anti")
            )
        is_due = col("_wake_at") <= timestamp_lit(now)
        active, due_metrics = write_table(
            active.dropDuplicates(["execution_id"]),
            new_scratch_path(self.spark),
            since=unix_micros(F.min(when(is_due, col("started_at")))),
            since_pass=F.min(when(is_due, col("_first_pass"))),
        )

        runnable = active.filter(is_due).drop("_wake_at")
        waiting = active.filter(~is_due.eqNullSafe(True))
        open_dfs = [waiting]
        if not self._open.is_empty:
            open_dfs.append(
                self._open.read()
                .filter("_listens_to IS NOT NULL")
                .join(waiting, "execution_id", "left_semi")
            )
        if due_metrics["since"] is not None or not self._open.commits:
            signals = self._signals_between(due_metrics["since"] or clock, clock)
            since_pass = due_metrics["since_pass"] or 1
            outputs = self.runner.run(
                runnable.drop("_first_pass"), now, signals, since_pass=since_pass
            )
            pending = outputs.filter("status = 'PENDING'").selectExpr(
                "execution_id", "wake_at AS _wake_at"
            )
            suspended = runnable.join(pending, "execution_id")
            open_dfs += [suspended, self._callbacks_of(suspended, since_pass)]
        # Commit executions and their callbacks atomically, so a retried batch resumes the same executions.
        still_open = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), open_dfs
        )
        next_state = {"clock": lit(clock), "next_pass": lit(self.runner.next_pass)}
        self._open.replace(
            still_open,
            batch_label,
            next_at=unix_micros(F.min("_wake_at")),
            **next_state,
        )

    def _admit(self, executions: DataFrame, batch_label: str) -> DataFrame:
        """Record and return executions not seen in earlier batches. Only their start-date partitions are scanned."""
        commit = self._admitted.append_new(
            executions.select("execution_id", "started_at"),
            ["execution_id"],
            batch_label,
        )
        return executions.join(
            self._admitted.rows_of(commit), "execution_id", "left_semi"
        )

    def _clock(self, max_event_time: int | None) -> int:
        if self._as_of is not None:
            return epoch_micros(self._as_of)
        wall_time = datetime.now(UTC)
        watermark = min((max_event_time or 1) - 1, epoch_micros(wall_time))
        return (
            watermark
            if self._max_lag is None
            else max(watermark, epoch_micros(wall_time - self._max_lag))
        )

    def _signals_between(self, start: int, end: int) -> DataFrame:
        start_day, end_day = (
            micros // (SECONDS_PER_DAY * MICROS_PER_SECOND) for micros in (start, end)
        )
        return self._signals.rows_in(range(start_day, end_day + 1)).filter(
            unix_micros("ts").between(start, end)
        )

    def _roused(self, executions: DataFrame, signals: DataFrame) -> DataFrame:
        """Mark executions as due if one of the signals matches a callback they await."""
        signalled = self.open_callbacks().join(
            signals.select("callback_id").distinct(), "callback_id"
        )
        flags = signalled.selectExpr("execution_id", "true AS _roused").distinct()
        flagged = executions.join(flags, "execution_id", "left")
        return flagged.withColumn(
            "_wake_at", expr("if(_roused, started_at, _wake_at)")
        ).drop("_roused")

    def _callbacks_of(self, suspended: DataFrame, since_pass: int) -> DataFrame:
        entries = self.runner.journal_of(suspended, since_pass)
        callbacks = entries.filter("op_type = 'CALLBACK'").groupBy(
            "execution_id", "op_id"
        )
        states = callbacks.agg(
            F.max("callback_id").alias("_listens_to"),
            bool_or(is_terminal_update()).alias("is_over"),
        )
        return states.filter("_listens_to IS NOT NULL AND NOT is_over").select(
            "execution_id", "_listens_to"
        )
