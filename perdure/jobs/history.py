"""Jobs that publish event histories and reconstruct state from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perdure.operators import history
from perdure.sources.export import ExportReader
from perdure.sources.ledger import publish
from perdure.sources.schemas import UPDATE_KEY
from perdure.sources.storage import resolve_job_dir


def history_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the journal as numbered event histories and quarantine updates with no matching event type."""
    updates_df = ExportReader(spark, data_dir)["operation_updates"]
    job_dir = resolve_job_dir(spark, "history", out_dir)
    publish(
        history.find_unsupported_updates(updates_df).dropDuplicates(list(UPDATE_KEY)),
        f"{job_dir}/unsupported",
    )
    events_df = history.events_from_updates(updates_df).sortWithinPartitions(
        "execution_id", "event_no"
    )
    return publish(events_df, f"{job_dir}/events")


def history_execution_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each execution's status, result and error, derived from its event history."""
    results_df = history.get_execution_results(
        ExportReader(spark, data_dir)["history_events"]
    )
    return publish(
        results_df, f"{resolve_job_dir(spark, 'execution-results', out_dir)}/results"
    )


def history_operation_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the state of every operation using only the event history."""
    return history.get_operation_states(ExportReader(spark, data_dir)["history_events"])


def operation_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each operation's history events in order, for inspection."""
    return history.build_operation_timelines(
        ExportReader(spark, data_dir)["history_events"]
    )
