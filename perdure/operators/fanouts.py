"""Fan-out operators: index items, evaluate completion rules and collect results.

Within a `fanout_id`, items are keyed by `item_id`, which also defines their input order. A report records
an item's outcome, including `ok` and `completed_at`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    expr,
    format_string,
    inline,
    lit,
    raise_error,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from perdure.functions.completion import INVALID, PENDING, CompletionRule, Progress
from perdure.functions.ids import operation_id
from perdure.functions.times import micros_between
from perdure.operators.joins import lookup_join
from perdure.operators.ordering import (
    first_n_per_group,
    running_last,
    position,
    running,
    total,
)
from perdure.sources.large_payloads import INLINE_LIMIT_BYTES
from perdure.sources.storage import materialize

ITEM_KEY = ("fanout_id", "item_id")
COMPLETION_ORDER = ("completed_at", "item_id")
THRESHOLDS = ("min_successful", "tolerated_failures", "tolerated_fraction")


def index_items(items: DataFrame, order: Sequence[str] = ("item_id",)) -> DataFrame:
    """Add `idx`, the zero-based index of each item within its fan-out.

    Ties in `order` raise an error when the result is evaluated, because a replay could otherwise assign
    the same index to a different item.
    """
    sort_key = struct(*order)
    numbered = running(
        items,
        ["fanout_id"],
        order,
        idx=position(),
        _before=running_last(sort_key, inclusive=False),
    )
    tie_error = raise_error(
        format_string("the input order is not unique in fan-out %s", "fanout_id")
    )
    idx = when(col("_before") == sort_key, tie_error).otherwise(col("idx") - 1)
    return numbered.withColumn("idx", idx).drop("_before")


def iteration_name(map_name: Column, idx: Column) -> Column:
    return concat(
        coalesce(map_name, lit("map")), lit("-iteration-"), idx.cast("string")
    )


def iteration_id(map_id: Column, idx: Column) -> Column:
    return operation_id(map_id, idx + 1)


def init_progress(fanouts: DataFrame, items: DataFrame) -> DataFrame:
    """Add each fan-out's initial progress: `total` is the item count, and `succeeded` and `failed` are 0."""
    totals = items.groupBy("fanout_id").agg(count("*").alias("total"))
    zero = lit(0).cast("bigint")
    return fanouts.join(totals, "fanout_id", "left").withColumns(
        {"total": zeroifnull("total"), "succeeded": zero, "failed": zero}
    )


def progress_from_columns() -> Progress:
    """Build a `Progress` from the columns produced by `init_progress` and `apply_completion_rule`."""
    return Progress(col("succeeded"), col("failed"), col("total"))


def add_running_counts(reports: DataFrame) -> DataFrame:
    """Deduplicate reports and add `completion_no` and `successes`, an inclusive running count per fan-out."""
    deduplicated = reports.select(*ITEM_KEY, "completed_at", "ok").distinct()
    return running(
        deduplicated,
        ["fanout_id"],
        COMPLETION_ORDER,
        completion_no=position(),
        successes=total(col("ok")),
    )


def apply_completion_rule(
    fanouts: DataFrame, running_counts: DataFrame, rule: CompletionRule
) -> DataFrame:
    """Advance each fan-out's progress through `running_counts`, up to the first report that satisfies `rule`.

    Updates `succeeded` and `failed`, and adds `reason` (PENDING if undecided) and `decided_at`. The rule
    is also evaluated before the first report, which handles empty fan-outs and invalid thresholds.
    """
    group_cols = [
        name for name in fanouts.columns if name not in ("succeeded", "failed")
    ]
    progress_by_report = lookup_join(
        running_counts, fanouts, "fanout_id", "inner"
    ).selectExpr(
        *group_cols,
        "succeeded + successes AS succeeded",
        "failed + completion_no - successes AS failed",
        "completed_at",
    )
    reason = rule.reason(progress_from_columns())
    # Counts never decrease, so their minimums over the rows that satisfy the rule come from the deciding report.
    return (
        progress_by_report.unionByName(fanouts, allowMissingColumns=True)
        .withColumn("holds", reason.isNotNull())
        .groupBy(group_cols)
        .agg(
            expr(
                "coalesce(min(succeeded) FILTER (WHERE holds), max(succeeded)) AS succeeded"
            ),
            expr("coalesce(min(failed) FILTER (WHERE holds), max(failed)) AS failed"),
            expr(
                "min_by(completed_at, succeeded + failed) FILTER (WHERE holds) AS decided_at"
            ),
        )
        .withColumn("reason", coalesce(reason, lit(PENDING)))
    )


def compare_rules(
    fanouts: DataFrame, running_counts: DataFrame, rules: Mapping[str, CompletionRule]
) -> DataFrame:
    """Run `apply_completion_rule` for several threshold rules in one pass, with each rule's name in `preset`."""
    if any(rule.custom for rule in rules.values()):
        raise ValueError("only threshold rules can be compared in one pass")
    presets = (
        struct(
            lit(name).alias("preset"), *map(Column.alias, rule.thresholds(), THRESHOLDS)
        )
        for name, rule in rules.items()
    )
    candidates = fanouts.drop(*THRESHOLDS).select("*", inline(array(*presets)))
    # An empty fan-out completes under any preset, so `min_successful` must not make it invalid.
    candidates = candidates.withColumn(
        "min_successful", expr("if(total > 0, min_successful, NULL)")
    )
    return apply_completion_rule(
        candidates, running_counts, CompletionRule.from_columns()
    )


def get_item_statuses(
    items: DataFrame, running_counts: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Return each item's status: its outcome if reported by the decision, else SKIPPED, or PENDING if undecided."""
    cutoffs = decisions.filter(col("reason") != INVALID).selectExpr(
        "fanout_id", "reason", "succeeded + failed AS cut"
    )
    is_within_cutoff = col("completion_no") <= col("cut")
    status = (
        when(is_within_cutoff & col("ok"), "SUCCEEDED")
        .when(is_within_cutoff, "FAILED")
        .when(col("reason") == PENDING, "PENDING")
        .otherwise("SKIPPED")
    )
    return lookup_join(
        items.join(running_counts, list(ITEM_KEY), "left"),
        cutoffs,
        "fanout_id",
        "inner",
    ).select(
        "item_id",
        "fanout_id",
        status.alias("status"),
        when(is_within_cutoff, col("completion_no")).alias("completion_no"),
    )


def join_reports(items: DataFrame, reports: DataFrame) -> DataFrame:
    """Left join items to their deduplicated reports. Report columns are null for items without a report."""
    return items.join(reports.dropDuplicates(list(ITEM_KEY)), list(ITEM_KEY), "left")


def get_pending_items(items: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the items that have no report and still need to run."""
    return items.join(reports.select(*ITEM_KEY).distinct(), list(ITEM_KEY), "left_anti")


def paginate_results(
    items: DataFrame,
    reports: DataFrame,
    page_size: int = 1_000,
    limit_bytes: int = INLINE_LIMIT_BYTES,
) -> DataFrame:
    """Collect each fan-out's results into arrays in input order, paginated to bound the array size.

    A fan-out whose payloads total at least `limit_bytes` is flagged as `stripped` and keeps only its statuses.
    """
    items = items.select(*ITEM_KEY)
    payload_sizes = reports.selectExpr(
        *ITEM_KEY, "ok", "if(ok, octet_length(payload), 0) AS bytes"
    )
    fanout_flags = (
        join_reports(items, payload_sizes)
        .groupBy("fanout_id")
        .agg(
            (zeroifnull(F.sum("bytes")) >= limit_bytes).alias("stripped"),
            expr("bool_and(ok <=> true) AS all_succeeded"),
        )
    )
    entry = expr("""
        struct(
            idx,
            CASE ok WHEN true THEN 'SUCCEEDED' WHEN false THEN 'FAILED' ELSE 'SKIPPED' END AS status,
            CASE WHEN ok AND NOT stripped THEN payload END AS payload,
            CASE WHEN NOT ok AND NOT stripped THEN error_type END AS error_type
        )
    """)
    return (
        lookup_join(
            join_reports(index_items(items), reports), fanout_flags, "fanout_id"
        )
        .groupBy(
            "fanout_id",
            expr(f"idx DIV {page_size:d} AS page_no"),
            "stripped",
            "all_succeeded",
        )
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .selectExpr(
            "fanout_id",
            "page_no",
            "entries.status AS statuses",
            "entries.payload AS payloads",
            "entries.error_type AS error_types",
            "stripped",
            "all_succeeded",
        )
    )


def all_of(fanouts: DataFrame, items: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each fan-out's payloads in input order, or its first failed or pending item.

    Payloads are collected into a single array, and only for fan-outs in which every item succeeded. For
    fan-outs too large for one array, use `paginate_results`.
    """
    fanout_ids = fanouts.select("fanout_id")
    outcomes = join_reports(
        lookup_join(items.select(*ITEM_KEY), fanout_ids, "fanout_id", "left_semi"),
        reports,
    )
    blocking_items = (
        outcomes.filter("ok IS NOT TRUE")
        .groupBy("fanout_id")
        .agg(F.min(struct("item_id", "ok", "error_type")).alias("blocker"))
    )
    collected_payloads = (
        lookup_join(
            outcomes, blocking_items.select("fanout_id"), "fanout_id", "left_anti"
        )
        .groupBy("fanout_id")
        .agg(sort_array(collect_list(struct("item_id", "payload"))).alias("entries"))
    )
    return (
        fanout_ids.join(blocking_items, "fanout_id", "left")
        .join(collected_payloads, "fanout_id", "left")
        .selectExpr(
            "fanout_id",
            "if(blocker IS NULL, 'SUCCEEDED', if(blocker.ok IS NULL, 'PENDING', 'FAILED')) AS status",
            "blocker.item_id AS blocking_item_id",
            "blocker.error_type",
            "CASE WHEN blocker IS NULL THEN coalesce(entries.payload, array()) END AS payloads",
        )
    )


def get_first_completions(reports: DataFrame) -> DataFrame:
    """Return each fan-out's earliest report, successful or not, and the time from it to the second report."""
    report = struct(*COMPLETION_ORDER, "ok", "payload", "error_type")
    first_completions = reports.groupBy("fanout_id").agg(F.min(report).alias("winner"))
    completion_times = reports.select("fanout_id", *COMPLETION_ORDER).distinct()
    second_completions = first_n_per_group(
        completion_times, ["fanout_id"], COMPLETION_ORDER, 2
    ).filter("position = 2")
    return first_completions.join(second_completions, "fanout_id", "left").select(
        "fanout_id",
        "winner.item_id",
        "winner.completed_at",
        "winner.ok",
        "winner.payload",
        "winner.error_type",
        micros_between("winner.completed_at", "completed_at").alias("lead_micros"),
    )


def get_first_successes(quotas: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the first `quota` successes of each fan-out in `quotas`, and whether the quota was met."""
    successes = (
        reports.filter("ok")
        .select("fanout_id", *COMPLETION_ORDER, "payload")
        .distinct()
    )
    success_counts = (
        reports.filter("ok")
        .groupBy("fanout_id")
        .agg(count_distinct("item_id").alias("available"))
    )
    numbered = running(
        successes, ["fanout_id"], COMPLETION_ORDER, success_no=position()
    )
    return (
        lookup_join(
            numbered, quotas.join(success_counts, "fanout_id"), "fanout_id", "inner"
        )
        .filter("success_no <= quota")
        .selectExpr(
            "fanout_id",
            "CAST(success_no AS int) AS success_no",
            "item_id",
            "completed_at",
            "payload",
            "available >= quota AS quorum_met",
        )
    )


def compute_peak_concurrency(fanouts: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute each fan-out's peak concurrency, when it was first reached, and whether it exceeds the limit."""
    concurrency_deltas = materialize(
        reports.filter("started_at < completed_at")
        .select(*ITEM_KEY, "started_at", "completed_at")
        .distinct()
        .selectExpr(
            "fanout_id", "stack(2, started_at, 1, completed_at, -1) AS (moment, change)"
        )
        .groupBy("fanout_id", "moment")
        .agg(F.sum("change").alias("change"))
    )
    peaks = (
        running(
            concurrency_deltas,
            ["fanout_id"],
            ["moment"],
            in_flight=total(col("change")),
        )
        .groupBy("fanout_id")
        .agg(
            F.max("in_flight").alias("peak"),
            expr("min_by(moment, struct(-in_flight, moment)) AS peak_at"),
        )
    )
    return fanouts.join(peaks, "fanout_id", "left").selectExpr(
        "fanout_id",
        "nvl(peak, 0) AS peak",
        "peak_at",
        "(nvl(peak, 0) > max_concurrency) IS TRUE AS over_limit",
    )
