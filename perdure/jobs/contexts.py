"""Jobs that analyze the hierarchy of nested contexts in the journal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perdure.operators import contexts
from perdure.operators.journal import aggregate_operations
from perdure.sources.export import ExportReader


def context_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the direct children of every context and of each execution's root."""
    return contexts.count_children(
        aggregate_operations(ExportReader(spark, data_dir)["operation_updates"])
    )


def context_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each operation's depth, root, name path and descendant count."""
    return contexts.compute_ancestry(
        aggregate_operations(ExportReader(spark, data_dir)["operation_updates"])
    )


def flatten_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parent each operation would have if iterations, branches and retry blocks were not journaled."""
    return contexts.flatten(
        aggregate_operations(ExportReader(spark, data_dir)["operation_updates"])
    )


def context_result_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the per-item results of map and parallel calls whose results were omitted from the journal."""
    return contexts.rebuild_results(
        aggregate_operations(ExportReader(spark, data_dir)["operation_updates"])
    )


def failure_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root-cause operation of each failed execution."""
    updates_df = ExportReader(spark, data_dir)["operation_updates"]
    failed_df = (
        updates_df.filter("op_type = 'EXECUTION' AND op_action = 'FAIL'")
        .select("execution_id")
        .distinct()
    )
    return failed_df.join(
        contexts.find_root_causes(aggregate_operations(updates_df)),
        "execution_id",
        "left",
    )
