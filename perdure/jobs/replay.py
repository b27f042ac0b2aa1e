"""Jobs that validate deployed handlers against the journal before a restart or rollout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perdure.operators import replay
from perdure.sources.export import ExportReader


def _load_plans_and_journal(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    export = ExportReader(spark, data_dir)
    return export["plan_nodes"], export["executions"], export["operation_updates"]


def plan_operation_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the operation ids of each execution's planned calls, and flag those already in the journal."""
    return replay.get_expected_operations(*_load_plans_and_journal(spark, data_dir))


def plan_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each deployed call's name, durations and counts, and count the affected executions."""
    export = ExportReader(spark, data_dir)
    return replay.validate_plans(export["plan_nodes"], export["executions"])


def resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action a restart would take for each planned call of every unfinished execution."""
    return replay.get_resume_decisions(*_load_plans_and_journal(spark, data_dir))


def replay_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored operations that would break unfinished executions under the latest revision."""
    return replay.find_rollout_mismatches(*_load_plans_and_journal(spark, data_dir))


def replay_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the call at which each unfinished execution switches from replay to live execution."""
    return replay.find_replay_boundaries(*_load_plans_and_journal(spark, data_dir))
