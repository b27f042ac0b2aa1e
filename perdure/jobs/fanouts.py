"""Jobs that compute the outcomes of bulk map and parallel calls from worker reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from perdure.functions.completion import PRESETS, CompletionRule, is_succeeded
from perdure.functions.ids import operation_id
from perdure.operators import fanouts
from perdure.operators.joins import lookup_join
from perdure.sources.export import ExportReader
from perdure.sources.storage import materialize


def _load_unstarted_fanouts(export: ExportReader) -> DataFrame:
    return fanouts.init_progress(
        export["fanouts"].select("fanout_id", *fanouts.THRESHOLDS),
        export["fanout_items"],
    )


def completion_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine when and why each fan-out completes, based on its success and failure thresholds."""
    export = ExportReader(spark, data_dir)
    running_counts_df = fanouts.add_running_counts(export["item_reports"])
    return fanouts.apply_completion_rule(
        _load_unstarted_fanouts(export),
        running_counts_df,
        CompletionRule.from_columns(),
    ).select(
        "fanout_id",
        "total",
        "reason",
        "succeeded",
        "failed",
        expr("total - succeeded - failed AS remaining"),
        "decided_at",
        is_succeeded(col("reason")).alias("is_succeeded"),
    )


def completion_item_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's final status after applying its fan-out's completion thresholds."""
    export = ExportReader(spark, data_dir)
    running_counts_df = materialize(fanouts.add_running_counts(export["item_reports"]))
    decisions_df = fanouts.apply_completion_rule(
        _load_unstarted_fanouts(export),
        running_counts_df,
        CompletionRule.from_columns(),
    )
    return fanouts.get_item_statuses(
        export["fanout_items"], running_counts_df, decisions_df
    )


def completion_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fan-out's outcome under every preset completion rule."""
    export = ExportReader(spark, data_dir)
    rules = {**PRESETS, "quarter_tolerated": CompletionRule(tolerated_fraction=0.25)}
    comparison_df = fanouts.compare_rules(
        _load_unstarted_fanouts(export),
        fanouts.add_running_counts(export["item_reports"]),
        rules,
    )
    return comparison_df.select(
        "fanout_id", "preset", "reason", "succeeded", "failed", "decided_at"
    )


def map_result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each fan-out's results in input order, keeping only statuses when the results are too large."""
    export = ExportReader(spark, data_dir)
    return fanouts.paginate_results(export["fanout_items"], export["item_reports"])


def all_of_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parallel call's branch results in argument order, or the first blocking branch."""
    export = ExportReader(spark, data_dir)
    return fanouts.all_of(
        export["fanouts"].filter("kind = 'PARALLEL'"),
        export["fanout_items"],
        export["item_reports"],
    )


def any_of_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first item to complete in each fan-out and its lead over the next one."""
    return fanouts.get_first_completions(ExportReader(spark, data_dir)["item_reports"])


def first_successes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest `min_successful` successes of each fan-out, defaulting to one if it is null."""
    export = ExportReader(spark, data_dir)
    quotas_df = export["fanouts"].selectExpr(
        "fanout_id", "nvl(min_successful, 1) AS quota"
    )
    return fanouts.get_first_successes(quotas_df, export["item_reports"])


def item_indexing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each map item an index, name and operation ID that are stable across replays."""
    export = ExportReader(spark, data_dir)
    maps_df = (
        export["fanouts"].filter("kind = 'MAP'").select("fanout_id", "fanout_name")
    )
    map_op_id = operation_id(None, 1)
    idx = col("idx")
    return lookup_join(
        fanouts.index_items(export["fanout_items"]), maps_df, "fanout_id", "inner"
    ).select(
        "item_id",
        "fanout_id",
        "idx",
        fanouts.iteration_name(col("fanout_name"), idx).alias("iteration_name"),
        fanouts.iteration_id(map_op_id, idx).alias("op_id"),
    )


def concurrency_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fan-out's observed peak concurrency with its configured limit."""
    export = ExportReader(spark, data_dir)
    return fanouts.compute_peak_concurrency(export["fanouts"], export["item_reports"])
