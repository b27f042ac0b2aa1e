"""Streaming jobs that persist the journal, aggregate operation state, and emit status changes and metrics."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count_if, lit, when

from perdure.functions.lifecycle import (
    STATUS_BY_ACTION,
    is_terminal_update,
    is_failed_attempt,
    action_to_status,
)
from perdure.functions.times import truncate_to_utc_hour
from perdure.operators.joins import lookup_join
from perdure.operators.journal import last_payload, last_where, aggregate_operations
from perdure.sources.ledger import Partitioning
from perdure.sources.schemas import OPERATION_KEY, UPDATE_KEY
from perdure.streaming.base import (
    KeyedJob,
    StreamJob,
    drain_if_stored,
    label,
    store_new_updates,
)
from perdure.streaming.state import latest_with_before

Hook = Callable[[int, DataFrame], None]

_STATUSES = [*STATUS_BY_ACTION.values(), "UNKNOWN"]

_log = logging.getLogger(__name__)


class JournalAppender(StreamJob):
    """Append each update from an at-least-once stream exactly once, however late a duplicate arrives.

    The query is stateless. Duplicates share the same `ts`, so only that date's journal partition is checked for them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.journal = self._ledger("journal", Partitioning.by_time("ts"))

    def _deliver(self, batch: DataFrame, batch_id: int) -> None:
        store_new_updates(batch, self.journal, batch_id)

    def read(self) -> DataFrame:
        return self.journal.read()


class StreamingOperationStates(KeyedJob):
    """Maintain each operation's current state by running the batch aggregation as a streaming query."""

    key = OPERATION_KEY
    table_name = "operations"
    output_mode = "update"

    def _prepare(self, updates: DataFrame) -> DataFrame:
        states = aggregate_operations(
            updates,
            {"attempt": is_failed_attempt()},
            kept_error=last_where(is_failed_attempt(), "error.error_type"),
            kept_payload=last_payload(),
        )
        return states.selectExpr(
            *OPERATION_KEY,
            "op_type",
            "status",
            "last_seq",
            "attempt",
            "kept_error AS error_type",
            "kept_payload AS payload",
            "started_at",
        )


class StatusChangeFeed(StreamJob):
    """Append a change feed row for each operation that first appears or changes status in a micro-batch."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._feed = self._ledger("feed")

    def _prepare(self, updates: DataFrame) -> DataFrame:
        statuses = lit(_STATUSES)
        encoded = updates.withColumn(
            "status", array_position(statuses, action_to_status()).cast("int")
        )
        changed = latest_with_before(encoded, OPERATION_KEY, "status", "seq").filter(
            "before IS DISTINCT FROM status"
        )
        codes = {name: col(name) for name in ("before", "status")}
        return changed.withColumns(
            {
                name: when(code.isNotNull(), statuses[code - 1])
                for name, code in codes.items()
            }
        )

    def _deliver(self, batch: DataFrame, batch_id: int) -> None:
        drain_if_stored(batch, self._feed, batch_id)
        columns = (
            f"{batch_id} AS delivery_no",
            "before AS old_status",
            "status AS new_status",
        )
        self._feed.append(batch.selectExpr(*OPERATION_KEY, *columns), label(batch_id))

    def read(self) -> DataFrame:
        return self._feed.read()


class LifecycleMetrics(StreamJob):
    """Count starts, retries, successes and failures per hour, workflow and operation type.

    Each hook is called with the batch ID and that batch's incremental counts. A hook that raises is
    logged and skipped. After a restart a hook may receive a batch again, with the same ID. The job's
    per-batch reports contain the same counts over the raw input, including duplicates.
    """

    GROUP = ("hour_start", "workflow", "op_type")
    COUNTS = ("update_count", "starts", "retries", "successes", "failures")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        executions: DataFrame,
        hooks: Sequence[Hook] = (),
    ):
        super().__init__(spark, folder)
        self._workflows = executions.select("execution_id", "workflow")
        self._hooks = hooks
        self._counted = self._ledger("counted_updates", Partitioning.by_time("ts"))
        self._counts = self._ledger("counts")

    def _arrival_counts(self) -> dict[str, Column]:
        action = col("op_action")
        conditions = (
            lit(True),
            action == "START",
            action == "RETRY",
            action == "SUCCEED",
        )
        return dict(
            zip(
                self.COUNTS,
                map(
                    count_if,
                    (*conditions, is_terminal_update() & (action != "SUCCEED")),
                ),
            )
        )

    def _prepare(self, updates: DataFrame) -> DataFrame:
        return updates.select(*UPDATE_KEY, "ts", "op_type", "op_action")

    def _deliver(self, batch: DataFrame, batch_id: int) -> None:
        new_updates = store_new_updates(batch, self._counted, batch_id)
        counts = (count.alias(name) for name, count in self._arrival_counts().items())
        enriched = lookup_join(
            new_updates.withColumn("hour_start", truncate_to_utc_hour("ts")),
            self._workflows,
            "execution_id",
        )
        batch_counts = enriched.groupBy(*self.GROUP).agg(*counts)
        committed_counts = self._counts.rows_of(
            self._counts.append(batch_counts, label(batch_id))
        )
        for hook in self._hooks:
            try:
                hook(batch_id, committed_counts)
            except Exception:
                _log.exception("hook %r failed on delivery %d", hook, batch_id)

    def read(self) -> DataFrame:
        return (
            self._counts.read()
            .groupBy(*self.GROUP)
            .agg(*(F.sum(name).alias(name) for name in self.COUNTS))
        )
