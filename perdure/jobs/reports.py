"""Jobs that report on durations, health and errors across all workflows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from perdure.functions.times import timestamp_lit
from perdure.jobs.defaults import AS_OF
from perdure.operators import health
from perdure.sources.export import ExportReader


def operation_durations(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report duration statistics by workflow, operation type and operation name."""
    export = ExportReader(spark, data_dir)
    return health.compute_duration_stats(
        export["operation_updates"], export["executions"], timestamp_lit(as_of)
    )


def operation_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 durations of finished operations, per workflow and type."""
    export = ExportReader(spark, data_dir)
    quantiles = {"p50_micros": 0.5, "p95_micros": 0.95, "p99_micros": 0.99}
    return health.estimate_duration_quantiles(
        export["operation_updates"], export["executions"], quantiles
    )


def workflow_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report execution outcomes and durations per workflow revision and day."""
    export = ExportReader(spark, data_dir)
    return health.compute_daily_health(
        export["executions"],
        export["invocations"],
        export["operation_updates"],
        export["history_events"],
    )


def error_reach_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of executions and tenants affected by each error type, per day and overall."""
    export = ExportReader(spark, data_dir)
    return health.estimate_error_impact(
        export["operation_updates"], export["executions"]
    )


def stack_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stack frame occurrences for each error type."""
    return health.count_stack_frames(ExportReader(spark, data_dir)["operation_updates"])


def api_error_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify failed checkpoint calls as retryable or not, and report whether another invocation followed."""
    return health.get_failed_checkpoints(ExportReader(spark, data_dir)["invocations"])
