"""Jobs that correlate callbacks and invokes with their responses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from perdure.functions.times import timestamp_lit
from perdure.jobs.defaults import AS_OF
from perdure.operators import callbacks, invokes
from perdure.sources.export import ExportReader
from perdure.sources.ledger import publish
from perdure.sources.schemas import OPERATION_KEY
from perdure.sources.storage import resolve_job_dir, materialize


def callback_outcomes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Resolve each callback from external signals, applying its overall and heartbeat timeouts."""
    export = ExportReader(spark, data_dir)
    created_df = callbacks.get_created_callbacks(export["operation_updates"])
    resolved_df = callbacks.resolve_callbacks(
        created_df, export["callback_signals"], timestamp_lit(as_of)
    )
    return resolved_df.select(
        *OPERATION_KEY, "status", "answer.signal_id", "ended_at", "heartbeats"
    )


def callback_signal_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each signal and write rejected signals, with their verdicts, to the `rejected` table."""
    export = ExportReader(spark, data_dir)
    audited_df = materialize(
        callbacks.audit_signals(export["callback_signals"], export["operation_updates"])
    )
    publish(
        audited_df.filter("verdict != 'ACCEPTED'"),
        f"{resolve_job_dir(spark, 'signal-audit', out_dir)}/rejected",
    )
    return audited_df.select("signal_id", *OPERATION_KEY, "verdict")


def wait_for_callback_run(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the outcome of each submit-and-wait call across callback creation, submission and response."""
    export = ExportReader(spark, data_dir)
    return callbacks.get_submit_and_wait_outcomes(
        export["operation_updates"], export["callback_signals"], timestamp_lit(as_of)
    )


def callback_failure_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each submit-and-wait failure to either the callback or the submitter."""
    return callbacks.get_submit_and_wait_failures(
        ExportReader(spark, data_dir)["operation_updates"]
    )


def invoke_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each invoke to the execution it started and identify undelivered responses."""
    export = ExportReader(spark, data_dir)
    return invokes.correlate_invokes(export["operation_updates"], export["executions"])


def invoke_call_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each execution to the root of its invoke call tree and aggregate the downstream work."""
    export = ExportReader(spark, data_dir)
    return invokes.build_call_trees(export["executions"], export["invocations"])
