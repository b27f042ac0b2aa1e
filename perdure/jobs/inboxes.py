"""Jobs that ingest the journal files that producers write to a landing directory (`inbox`).

The jobs are incremental: rerunning with the same `out_dir` adds only new data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perdure.sources.export import read_stream
from perdure.sources.ingest import JournalIngest
from perdure.sources.schemas import UPDATE_KEY
from perdure.sources.storage import resolve_job_dir
from perdure.streaming.archive import ExecutionArchive
from perdure.streaming.journal import JournalAppender, StatusChangeFeed


def load_json_journal(
    spark: SparkSession, inbox: str, out_dir: str | None = None
) -> DataFrame:
    """Validate, deduplicate and store updates from JSON Lines files, and report where each was routed and why."""
    ingest = JournalIngest(spark, resolve_job_dir(spark, "ingest", out_dir))
    ingest.load(inbox)
    return ingest.receipts()


def store_update_stream(
    spark: SparkSession, inbox: str, out_dir: str | None = None
) -> DataFrame:
    """Append updates from new Parquet files to a journal exactly once, and return the journal's contents."""
    job = JournalAppender(spark, resolve_job_dir(spark, "streamed-journal", out_dir))
    journal_df = job.catch_up(read_stream(spark, "operation_updates", inbox)).read()
    return journal_df.selectExpr(
        *UPDATE_KEY,
        "ts",
        "op_id",
        "op_action",
        "CAST(octet_length(payload) AS bigint) AS payload_bytes",
    )


def follow_status_changes(
    spark: SparkSession, inbox: str, out_dir: str | None = None
) -> DataFrame:
    """Process all new Parquet files as one micro-batch and append the resulting status changes to a change feed."""
    job = StatusChangeFeed(spark, resolve_job_dir(spark, "status-feed", out_dir))
    return job.catch_up(
        read_stream(spark, "operation_updates", inbox, delivery_bytes=None)
    ).read()


def archive_closed_executions(
    spark: SparkSession, inbox: str, out_dir: str | None = None
) -> DataFrame:
    """Process all new Parquet files as one micro-batch, archive closed executions, and return each execution's location."""
    job = ExecutionArchive(spark, resolve_job_dir(spark, "execution-archive", out_dir))
    return job.catch_up(
        read_stream(spark, "operation_updates", inbox, delivery_bytes=None)
    ).read()
