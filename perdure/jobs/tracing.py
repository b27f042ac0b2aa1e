"""Jobs that build traces and enriched logs from invocations, the journal and raw log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perdure.operators import logs, traces
from perdure.sources.export import ExportReader
from perdure.sources.ledger import publish
from perdure.sources.schemas import OPERATION_KEY
from perdure.sources.storage import resolve_job_dir, materialize


def trace_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all spans as one table, and return a trace summary for each execution.

    Re-exporting overwrites the table with the updated spans, so it creates no duplicates.
    """
    export = ExportReader(spark, data_dir)
    spans = traces.build_all_spans(
        export["operation_updates"], export["invocations"], export["executions"]
    )
    return traces.summarize_traces(
        publish(spans, f"{resolve_job_dir(spark, 'traces', out_dir)}/spans")
    )


def invocation_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one span per handler invocation, deriving the trace id from its trace header or its execution."""
    export = ExportReader(spark, data_dir)
    return traces.build_invocation_spans(
        export["invocations"], export["executions"]
    ).drop("error_type")


def operation_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one span per operation and invocation, linking spans from later invocations to the first."""
    export = ExportReader(spark, data_dir)
    run_updates = traces.assign_updates_to_runs(
        export["operation_updates"], export["invocations"]
    )
    return traces.build_operation_spans(run_updates, export["executions"]).select(
        *OPERATION_KEY,
        "invocation_id",
        "span_name",
        "status",
        "span_id",
        "link_span_id",
        "parent_span_id",
    )


def attempt_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one span per step attempt, with its timestamps and outcome."""
    return traces.build_attempt_spans(
        ExportReader(spark, data_dir)["operation_updates"]
    )


def log_enrich(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the log lines enriched with their execution, request, operation name, attempt and span id."""
    export = ExportReader(spark, data_dir)
    enriched_lines = logs.enrich_logs(
        export["log_lines"],
        export["invocations"],
        export["executions"],
        export["operation_updates"],
    )
    return publish(
        enriched_lines, f"{resolve_job_dir(spark, 'enriched-log', out_dir)}/lines"
    ).select(
        "line_id",
        "execution_id",
        "execution_ref",
        "request_id",
        "op_name",
        "attempt",
        "span_id",
        "severity",
        "message",
    )


def log_replay_filter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the log without the duplicate lines emitted during replay, and return each line's `suppressed` flag."""
    export = ExportReader(spark, data_dir)
    flagged_lines = materialize(
        logs.mark_replayed(
            export["log_lines"], export["invocations"], export["operation_updates"]
        )
    )
    publish(
        flagged_lines.filter("NOT suppressed").drop("suppressed"),
        f"{resolve_job_dir(spark, 'filtered-log', out_dir)}/lines",
    )
    return flagged_lines.select("line_id", "execution_id", "suppressed")
