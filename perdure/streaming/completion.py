"""Evaluate each fan-out's completion rule over a stream of item reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count_if, lit, sort_array, struct

from perdure.functions.completion import (
    INVALID,
    PENDING,
    CompletionRule,
    evaluate_completion_in_order,
)
from perdure.functions.payloads import with_columns_no_pushdown
from perdure.operators.fanouts import (
    COMPLETION_ORDER,
    ITEM_KEY,
    progress_from_columns,
    apply_completion_rule,
    add_running_counts,
    init_progress,
)
from perdure.sources.ledger import Partitioning
from perdure.sources.storage import materialize
from perdure.streaming.base import KeyedJob, label

DEFAULT_STATE_ITEMS = 16_384

_DECISION_COLUMNS = ("fanout_id", "reason", "succeeded", "failed", "decided_at")
_REPORT_COLUMNS = (*ITEM_KEY, "completed_at", "ok")


class StreamingCompletionTracker(KeyedJob):
    """Maintain a completion decision for every valid, non-empty fan-out that has at least one report.

    Fan-outs and their items are snapshotted on first start. Spark's state store holds each fan-out's distinct
    reports, so a late report still revises the decision, and a micro-batch reads only the fan-outs it affects.

    A fan-out with more than `max_state_items` items is too large for a single state key and takes a separate path
    with the same results. The state store deduplicates its reports per item and keeps running totals. If a threshold
    rule is not met at those totals, it cannot have been met earlier. Once it is met, the reports are read from the
    fan-out's own table partition and ordered with a distributed sort.
    """

    key = ("fanout_id",)
    table_name = "decisions"
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fanouts: DataFrame,
        items: DataFrame,
        rule: CompletionRule,
        max_state_items: int = DEFAULT_STATE_ITEMS,
    ):
        super().__init__(spark, folder)
        self.rule = rule
        self._large_reports = self._ledger(
            "large_reports", Partitioning(col("fanout_id"))
        )
        valid = (
            init_progress(fanouts, items)
            .filter("total > 0")
            .filter(~rule.reason(progress_from_columns()).eqNullSafe(INVALID))
        )
        registry = self._ledger("fanouts")
        flagged = valid.withColumn("is_large", col("total") > max_state_items)
        commit = registry.append(flagged, "registered", large=count_if("is_large"))
        self._fanouts = registry.rows_of(commit)
        self._has_large = commit.metrics["large"] > 0

    def _prepare(self, reports: DataFrame) -> DataFrame:
        decisions = self._decided_in_state(reports.select(*_REPORT_COLUMNS))
        if not self._has_large:
            return decisions
        large_ids = self._fanouts.filter("is_large").select("fanout_id")
        deduped = (
            reports.select(*_REPORT_COLUMNS)
            .join(large_ids, "fanout_id")
            .dropDuplicates(list(ITEM_KEY))
        )
        counts = (
            count_if("ok").alias("succeeded"),
            count_if(~col("ok")).alias("failed"),
        )
        totals = deduped.groupBy("fanout_id").agg(*counts)
        return decisions.unionByName(deduped, allowMissingColumns=True).unionByName(
            totals, allowMissingColumns=True
        )

    def _decided_in_state(self, reports: DataFrame) -> DataFrame:
        fanouts = self._fanouts.filter("NOT is_large").drop(
            "succeeded", "failed", "is_large"
        )
        grouped = reports.join(fanouts, "fanout_id").groupBy(fanouts.columns)
        collected = grouped.agg(
            sort_array(collect_set(struct(*COMPLETION_ORDER, "ok"))).alias("reports")
        )
        decision = evaluate_completion_in_order(
            col("reports"), lambda report: report["ok"], self.rule, col("total")
        )
        return with_columns_no_pushdown(collected, cut=decision).selectExpr(
            *("fanout_id", f"nvl(cut.reason, '{PENDING}') AS reason"),
            *("bigint(cut.succeeded) AS succeeded", "bigint(cut.failed) AS failed"),
            "if(cut.reason IS NULL, NULL, get(reports, cut.succeeded + cut.failed - 1).completed_at) AS decided_at",
        )

    def _deliver(self, batch: DataFrame, batch_id: int) -> None:
        if self._has_large:
            batch = materialize(batch)
            self._large_reports.append(
                batch.filter("item_id IS NOT NULL").select(*_REPORT_COLUMNS),
                label(batch_id),
            )
            totals = batch.filter("reason IS NULL AND item_id IS NULL").select(
                "fanout_id", "succeeded", "failed"
            )
            batch = (
                batch.filter("reason IS NOT NULL")
                .select(*_DECISION_COLUMNS)
                .unionByName(self._decided_from_table(totals))
            )
        super()._deliver(batch, batch_id)

    def _decided_from_table(self, totals: DataFrame) -> DataFrame:
        progress = totals.join(
            self._fanouts.filter("is_large").drop("succeeded", "failed"), "fanout_id"
        )
        is_pending = self.rule.reason(progress_from_columns()).isNull() & lit(
            self.rule.custom is None
        )
        candidates = progress.filter(~is_pending).withColumns(
            {"succeeded": lit(0), "failed": lit(0)}
        )
        decided = apply_completion_rule(
            candidates,
            add_running_counts(self._large_reports.rows_near(candidates)),
            self.rule,
        )
        pending = progress.filter(is_pending).withColumn("reason", lit(PENDING))
        return decided.unionByName(pending, allowMissingColumns=True).select(
            *_DECISION_COLUMNS
        )
