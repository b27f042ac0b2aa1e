"""Jobs that aggregate, store and inspect the journal."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by

from perdure.functions.times import time_range_filters
from perdure.jobs.defaults import AS_OF, LOAD_CUTOFFS
from perdure.operators import batching, changes, journal, wakeups
from perdure.operators.joins import lookup_join
from perdure.sources.export import ExportReader
from perdure.sources.large_payloads import OffloadedJournal, PayloadFileStore
from perdure.sources.ledger import Ledger, publish
from perdure.sources.operation_store import OperationStore
from perdure.sources.schemas import OPERATION_KEY, UPDATE_KEY
from perdure.sources.storage import resolve_job_dir


def operation_state_fold(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the journal into a table with the current state of every operation."""
    states_df = journal.get_operation_states(
        ExportReader(spark, data_dir)["operation_updates"]
    )
    return publish(
        states_df, f"{resolve_job_dir(spark, 'operation-states', out_dir)}/operations"
    )


def operation_state_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cuts: Sequence[datetime] = LOAD_CUTOFFS,
) -> DataFrame:
    """Upsert updates into the operation state table in incremental loads, split by arrival time."""
    updates_df = ExportReader(spark, data_dir)["operation_updates"]
    job_dir = resolve_job_dir(spark, "operation-store", out_dir)
    loads = list(enumerate(time_range_filters("received_at", cuts), start=1))
    # A second run applies the last load. It cannot tell whether the first run finished, so it reapplies the previous load.
    for run_loads in (loads[:-1], loads[-2:]):
        store = OperationStore(spark, job_dir)
        for load_no, arrival_filter in run_loads:
            store.apply(updates_df.filter(arrival_filter), load_no)
    return store.read()


def due_work_sweep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Trigger due retries and waits by appending updates to the job's own copy of the journal."""
    updates_df = ExportReader(spark, data_dir)["operation_updates"]
    journal_copy = Ledger(
        spark, f"{resolve_job_dir(spark, 'sweep', out_dir)}/journal", base=updates_df
    )
    return wakeups.append_due_updates(journal_copy, as_of).selectExpr(
        *OPERATION_KEY, "op_action", "ts AS due_at", "seq AS new_seq"
    )


def stuck_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List suspended executions and flag those with nothing pending that could resume them."""
    export = ExportReader(spark, data_dir)
    return wakeups.get_suspended_executions(
        export["operation_updates"], export["invocations"]
    )


def payload_offload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the journal with large payloads offloaded to a side table, and return a checksum of each restored payload."""
    offloaded_journal = OffloadedJournal(
        spark, resolve_job_dir(spark, "offloaded-journal", out_dir)
    )
    offloaded_journal.append(ExportReader(spark, data_dir)["operation_updates"])
    return (
        offloaded_journal.read()
        .filter("payload IS NOT NULL")
        .selectExpr(
            *UPDATE_KEY,
            "CAST(octet_length(payload) AS bigint) AS payload_bytes",
            "if(is_offloaded, 'SIDE', 'INLINE') AS placement",
            "sha2(payload, 256) AS restored_sha256",
        )
    )


def payload_file_envelopes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Round-trip each operation's result through a payload envelope, offloading large results to files."""
    export = ExportReader(spark, data_dir)
    results_df = (
        export["operation_updates"]
        .filter("op_action = 'SUCCEED' AND payload IS NOT NULL")
        .groupBy(*OPERATION_KEY)
        .agg(max_by("payload", "seq").alias("payload"))
    )
    enriched_df = lookup_join(
        results_df,
        export["executions"].select("execution_id", "execution_ref"),
        "execution_id",
        "inner",
    )
    file_store = PayloadFileStore(
        spark, resolve_job_dir(spark, "payload-files", out_dir)
    )
    return file_store.resolve(file_store.store(enriched_df)).selectExpr(
        *OPERATION_KEY,
        "if(file_path IS NULL, 'data', 'file') AS envelope_kind",
        "file_path",
        "envelope",
        "CAST(octet_length(payload) AS bigint) AS resolved_bytes",
    )


def checkpoint_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch each run's updates, in order, into checkpoint requests within the service's limits."""
    update_sizes_df = (
        ExportReader(spark, data_dir)["operation_updates"]
        .filter("invocation_id IS NOT NULL")
        .select(
            "execution_id",
            "invocation_id",
            "seq",
            batching.estimate_update_size().alias("size"),
        )
        .distinct()
    )
    batches_df = batching.pack_batches(
        update_sizes_df, ["execution_id", "invocation_id"]
    )
    renamed_df = batches_df.withColumnRenamed("item_count", "update_count")
    return renamed_df.withColumn("update_count", col("update_count").cast("int"))


def execution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each journaled execution's status, result or error, and operations."""
    return journal.summarize_executions(
        ExportReader(spark, data_dir)["operation_updates"]
    )


def operation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each completed operation by the type of success or failure returned to its caller."""
    return journal.get_operation_outcomes(
        ExportReader(spark, data_dir)["operation_updates"]
    )


def operations_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each execution's operations by name, with the first and last occurrence of each name."""
    return journal.get_operations_by_name(
        ExportReader(spark, data_dir)["operation_updates"]
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List status transitions with the time spent in the previous status, and flag those after a terminal status."""
    return changes.status_transitions(
        ExportReader(spark, data_dir)["operation_updates"]
    )


def state_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily change feed of operations that are new or have changed status since the previous day."""
    return changes.get_daily_changes(ExportReader(spark, data_dir)["operation_updates"])


def updated_since_last_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each run, list the operations updated externally while its execution was suspended."""
    export = ExportReader(spark, data_dir)
    return changes.get_changes_since_last_run(
        export["operation_updates"], export["invocations"]
    )
