"""Archive closed executions so that the live state table only holds open ones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct, when

from perdure.functions.lifecycle import is_execution_terminal_update, is_terminal
from perdure.functions.times import to_utc_date
from perdure.operators.joins import lookup_join
from perdure.sources.ledger import Partitioning, StateTable
from perdure.sources.operation_store import (
    STATE_INPUT_COLUMNS,
    flatten_states,
    merge_states,
    partial_states,
)
from perdure.sources.schemas import OPERATION_KEY
from perdure.sources.storage import materialize
from perdure.streaming.base import StreamJob, label, store_new_updates


class ExecutionArchive(StreamJob):
    """Store operations of open executions in a live table, and of closed ones in an archive partitioned by close date.

    An execution is archived in the micro-batch that contains its first terminal update. Subsequent updates, however
    late, are upserted into the archive and never reopen it. A later terminal update may move it to another partition.

    Each micro-batch rewrites the live table. Beyond that, it only reads the keys of closed executions, the applied
    updates for the dates in the batch (for deduplication), and the archive partitions of the executions it updates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._applied = self._ledger("applied_updates", Partitioning.by_time("ts"))
        self._live = self._ledger("live")
        self._closed = StateTable(spark, f"{folder}/closed", ["execution_id"])
        by_close_date = Partitioning(col("closed_on"))
        self._archive = StateTable(
            spark, f"{folder}/archive", ["closed_on", *OPERATION_KEY], by_close_date
        )

    def live(self) -> DataFrame:
        """Return the state of every operation in the open executions."""
        return flatten_states(self._live.read(), "last.op_type")

    def archived(self, *days: date) -> DataFrame:
        """Return operations of executions closed on the given UTC dates (default: all), pruning other partitions."""
        states = (self._archive.rows_in(days) if days else self._archive.read()).filter(
            "NOT has_moved"
        )
        return flatten_states(
            states, "last.op_type", "closed_on", "archived_in", "late_updates"
        )

    def read(self) -> DataFrame:
        """Return each execution's storage location (`place`) and aggregate counts over its operations there."""
        dfs_by_location = {"LIVE": self.live(), "ARCHIVE": self.archived()}
        live, archived = (
            df.withColumn("place", lit(location))
            for location, df in dfs_by_location.items()
        )
        return (
            live.unionByName(archived, allowMissingColumns=True)
            .groupBy("execution_id", "place", "archived_in", "closed_on")
            .agg(
                *(F.sum(name).alias(name) for name in ("late_updates", "update_count")),
                count("*").alias("operation_count"),
                count_if(~is_terminal()).alias("unfinished"),
            )
        )

    def _prepare(self, updates: DataFrame) -> DataFrame:
        return updates.select(*STATE_INPUT_COLUMNS)

    def _deliver(self, batch: DataFrame, batch_id: int) -> None:
        # Write each table before the tables it is derived from, so a retried batch sees its inputs unchanged.
        batch_label = label(batch_id)
        updates = store_new_updates(batch, self._applied, batch_id)
        states = (
            partial_states(updates)
            if self._live.is_empty
            else partial_states(updates).unionByName(self._live.read())
        )
        if not self._closed.ledger.find(batch_label):
            closed = materialize(self._closed_among(updates, batch_id))
            self._archive.upsert(
                self._archive_changes(states, closed, batch_id), batch_label
            )
            self._closed.upsert(closed, batch_label)
        closed_ids = self._closed.rows_of(self._closed.ledger.find(batch_label)).select(
            "execution_id"
        )
        self._live.replace(
            merge_states(lookup_join(states, closed_ids, "execution_id", "left_anti")),
            batch_label,
        )

    def _closed_among(self, updates: DataFrame, batch_id: int) -> DataFrame:
        """Return closed executions with new updates, their terminal update (`closing`) and prior date (`was_on`)."""
        terminal_update = when(
            is_execution_terminal_update(),
            struct("seq", to_utc_date("ts").alias("day")),
        )
        affected = updates.groupBy("execution_id").agg(
            F.max(terminal_update).alias("closing")
        )
        if self._closed.is_empty:
            affected = affected.selectExpr(
                "*", "if(false, struct(closing, 0 AS archived_in), NULL) AS known"
            )
        else:
            # A terminal update is only ever superseded by a later one, so the maximum is the latest version.
            versions = self._closed.ledger.read().join(
                affected, "execution_id", "left_semi"
            )
            latest = versions.groupBy("execution_id").agg(
                expr("max(struct(closing, archived_in)) AS known")
            )
            affected = affected.join(latest, "execution_id", "left")
        return affected.selectExpr(
            *(
                "execution_id",
                "greatest(closing, known.closing) AS closing",
                "known.closing.day AS was_on",
            ),
            f"nvl(known.archived_in, {batch_id}) AS archived_in",
        ).filter("closing IS NOT NULL")

    def _archive_changes(
        self, states: DataFrame, closed: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the archive rows to upsert. An operation that changes partition leaves a tombstone in the old one."""
        late_updates = expr(
            f"if(archived_in < {batch_id}, update_count, 0L) AS late_updates"
        )
        partials = lookup_join(states, closed, "execution_id", "inner").select(
            *states.columns, late_updates
        )
        tombstones = []
        if not self._archive.is_empty:
            archived_keys = closed.filter("was_on IS NOT NULL").selectExpr(
                "execution_id", "was_on AS closed_on"
            )
            existing = self._archive.rows_in(
                self._archive.ledger.partitioning.cells_of(archived_keys), archived_keys
            )
            existing = lookup_join(
                materialize(existing),
                closed.select("execution_id", "closing"),
                "execution_id",
            )
            moved, unmoved = (
                existing.filter(f"closed_on {op} closing.day").drop("closing")
                for op in ("!=", "=")
            )
            updated = unmoved.join(
                partials.select(*OPERATION_KEY).distinct(), list(OPERATION_KEY)
            )
            partials = partials.unionByName(
                moved.unionByName(updated).select(partials.columns)
            )
            tombstones = [moved.withColumn("has_moved", lit(True))]
        metadata = closed.selectExpr(
            "execution_id",
            "closing.day AS closed_on",
            "archived_in",
            "false AS has_moved",
        )
        changes = lookup_join(
            merge_states(partials, F.sum("late_updates").alias("late_updates")),
            metadata,
            "execution_id",
        )
        return changes.unionByName(*tombstones) if tombstones else changes
