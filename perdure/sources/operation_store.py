"""An operation state table that is updated incrementally on each load, without re-aggregating the journal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from perdure.functions.lifecycle import is_failed_attempt, action_to_status
from perdure.functions.times import SECONDS_PER_DAY
from perdure.operators.joins import lookup_join
from perdure.sources.ledger import Ledger, Partitioning
from perdure.sources.schemas import OPERATION_KEY, UPDATE_KEY

# Journal columns needed to compute an operation's state.
STATE_INPUT_COLUMNS = (*OPERATION_KEY, "seq", "ts", "op_type", "op_action", "payload")


def partial_states(updates_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Convert each deduplicated update to a partial state, tagging order-dependent values with their source `seq`."""
    return updates_df.select(
        *OPERATION_KEY,
        expr("struct(seq, ts AS started_at) AS first"),
        struct("seq", action_to_status().alias("status"), "op_type").alias("last"),
        expr("if(payload IS NULL, NULL, struct(seq, payload)) AS result"),
        lit(1).cast("bigint").alias("update_count"),
        is_failed_attempt().cast("bigint").alias("failed_attempts"),
        *extra_cols,
    )


def merge_states(states_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial states per operation. Input order is irrelevant, so a late update never overwrites a newer one."""
    return states_df.groupBy(*OPERATION_KEY).agg(
        F.min("first").alias("first"),
        *(F.max(name).alias(name) for name in ("last", "result")),
        *(F.sum(name).alias(name) for name in ("update_count", "failed_attempts")),
        *extra_aggs,
    )


def flatten_states(states_df: DataFrame, *extra_cols: str) -> DataFrame:
    return states_df.selectExpr(
        *(*OPERATION_KEY, "last.status", "last.seq AS last_seq", "first.started_at"),
        *("update_count", "failed_attempts", "result.payload", *extra_cols),
    )


class OperationStore:
    """Merges batches of updates into a merge-on-read table with one row per operation.

    Applied updates are tracked in a separate time-partitioned table, and each load is deduplicated against the
    partitions it touches. Loads are therefore idempotent and can be retried after a failure at any point, with or
    without new data. Each load appends one aggregated state per affected operation without reading existing state, so
    its cost does not grow with the table. The state table is hash-partitioned by `execution_id`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_seconds: int = SECONDS_PER_DAY,
        buckets: int = 16,
    ):
        time_partitioning = Partitioning.by_time("ts", partition_seconds)
        self._applied = Ledger(
            spark, f"{folder}/applied_updates", partitioning=time_partitioning
        )
        self._states = Ledger(
            spark,
            f"{folder}/operations",
            partitioning=Partitioning.by_hash("execution_id", buckets),
        )

    def apply(self, updates_df: DataFrame, load_id: int) -> None:
        self._merge_last_load()
        self._applied.append_new(
            updates_df.select(*STATE_INPUT_COLUMNS, lit(load_id).alias("last_load")),
            UPDATE_KEY,
        )
        self._merge_last_load()

    def compact(self) -> None:
        """Rewrite the table with one stored row per operation, which makes reads cheaper after many loads."""
        self._merge_last_load()
        self._states.replace(
            _merge_loaded_states(self._states.read()),
            loads=lit(self._applied.commit_count),
        )

    def read(self, executions_df: DataFrame | None = None) -> DataFrame:
        """Return all operations, or only those of the `execution_id`s in `executions_df`, pruning other partitions."""
        states_df = self._states.read()
        if executions_df is not None:
            ids_df = executions_df.select("execution_id")
            states_df = lookup_join(
                self._states.rows_near(ids_df), ids_df, "execution_id", "left_semi"
            )
        return flatten_states(_merge_loaded_states(states_df), "last_load")

    def _merge_last_load(self) -> None:
        merged_load_count = (
            self._states.commits[-1].metrics["loads"] if self._states.commits else 0
        )
        if merged_load_count < self._applied.commit_count:
            states_df = _merge_loaded_states(
                partial_states(
                    self._applied.rows_of(self._applied.commits[-1]), "last_load"
                )
            )
            self._states.append(states_df, loads=lit(self._applied.commit_count))


def _merge_loaded_states(states_df: DataFrame) -> DataFrame:
    return merge_states(states_df, F.max("last_load").alias("last_load"))
