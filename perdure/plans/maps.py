"""Durable map operations: apply a task to every item of many fan-outs and journal each outcome once.

Items are rows keyed by `fanout_id` and `item_id`, where `item_id` defines the input order. A task receives
the item as a struct of its columns; see `perdure.functions.tasks`. Each run processes only the items missing
from its journal and commits them in hash-range batches.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    current_timestamp,
    expr,
    greatest,
    least,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
)

from perdure.functions.completion import PENDING, CompletionRule
from perdure.functions.payloads import encode
from perdure.functions.tasks import Task
from perdure.functions.validation import validate_count
from perdure.operators.fanouts import (
    ITEM_KEY,
    progress_from_columns,
    apply_completion_rule,
    index_items,
    add_running_counts,
    get_pending_items,
    init_progress,
)
from perdure.operators.joins import lookup_join
from perdure.sources.ledger import Commit, Ledger, StateTable, split_by_hash_range
from perdure.sources.storage import materialize


def item_status() -> Column:
    """Return SUCCEEDED if the row's `error` column is null, otherwise FAILED."""
    return expr("if(error IS NULL, 'SUCCEEDED', 'FAILED')")


def _apply(indexed_df: DataFrame, task: Task) -> DataFrame:
    outcomes_df = indexed_df.withColumn(
        "_outcome", task(struct(*indexed_df.drop("idx").columns), col("idx"))
    )
    return outcomes_df.select(*ITEM_KEY, "idx", "_outcome.value", "_outcome.error")


def run_map(items: DataFrame, task: Task, journal: Ledger) -> DataFrame:
    """Run `task(item, idx)` on items missing from `journal` and return every item's `idx`, `value` and `error`."""
    pending_df = index_items(items)
    if not journal.is_empty:
        pending_df = get_pending_items(pending_df, journal.read())
    for batch_df in split_by_hash_range(pending_df, ITEM_KEY, items.count()):
        journal.append(_apply(batch_df, task))
    return journal.read()


def resume_map(items: DataFrame, task: Task, reports: Ledger) -> DataFrame:
    """Run `task(item)` on items that have no report yet and append the results to `reports`.

    Returns one report per item, with `origin` set to CACHED or RUN. Stored failures are not retried.
    """
    stored_df = reports.read()

    def process_batch(batch_df: DataFrame) -> Commit:
        reports_df = batch_df.withColumn(
            "_outcome", task(struct(*items.columns))
        ).select(
            *ITEM_KEY,
            current_timestamp().alias("started_at"),
            current_timestamp().alias("completed_at"),
            col("_outcome.error").isNull().alias("ok"),
            encode(col("_outcome.value")).alias("payload"),
            "_outcome.error.error_type",
        )
        return reports.append(reports_df)

    new_df = reports.rows_of(
        *map(
            process_batch,
            split_by_hash_range(
                get_pending_items(items, stored_df), ITEM_KEY, items.count()
            ),
        )
    )
    cached_df = stored_df.dropDuplicates(list(ITEM_KEY)).join(
        items, list(ITEM_KEY), "left_semi"
    )
    return cached_df.withColumn("origin", lit("CACHED")).unionByName(
        new_df.withColumn("origin", lit("RUN"))
    )


def map_nested(elements: Column, task: Callable[[Column], Column]) -> Column:
    """Apply a column task to each element of an array and return `struct<values, succeeded, failed>`.

    `values` preserves the array order, with null for failed elements. The array is already in a single
    row, so no shuffle is needed.
    """
    outcomes = transform(elements, lambda element: task(element))
    failed_count = array_size(
        F.filter(outcomes, lambda outcome: outcome["error"].isNotNull())
    )
    return struct(
        outcomes["value"].alias("values"),
        (array_size(elements) - failed_count).alias("succeeded"),
        failed_count.alias("failed"),
    )


class MapRun(NamedTuple):
    """Each fan-out's decision (`total`, `succeeded`, `failed`, `reason`) and the item outcomes counted toward it."""

    decisions: DataFrame
    outcomes: DataFrame


class EarlyStoppingMap:
    """Processes items in waves, in input order, and stops each fan-out once its completion rule is met.

    The wave size is the largest of the minimum item count the rule still needs, `first_wave`, and `growth`
    times the completed count. This bounds wasted work by a constant factor and keeps the number of waves
    logarithmic in the size of the largest fan-out. Outcomes and decisions are checkpointed after every wave,
    so a restart resumes from there. A rerun processes new fan-outs and keeps the stored decisions.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, first_wave: int = 32, growth: int = 8
    ):
        validate_count("first_wave", first_wave)
        validate_count("growth", growth)
        self._outcomes = Ledger(spark, f"{base_path}/outcomes")
        self._decisions = StateTable(spark, f"{base_path}/decisions", ["fanout_id"])
        self.first_wave = first_wave
        self.growth = growth

    def run(
        self, fanouts: DataFrame, items: DataFrame, task: Task, rule: CompletionRule
    ) -> MapRun:
        """Run `task(item, idx)` until every fan-out is decided by `rule` or has no items left."""
        progress = progress_from_columns()
        min_wave_size = greatest(progress.completed * self.growth, lit(self.first_wave))
        remaining = progress.total - progress.completed
        wave_size = least(
            greatest(rule.items_surely_needed(progress), min_wave_size), remaining
        )
        is_pending = (col("reason") == PENDING) & (progress.completed < progress.total)
        existing_df = None if self._decisions.is_empty else self._decisions.read()
        new_df = (
            fanouts
            if existing_df is None
            else fanouts.join(existing_df, "fanout_id", "left_anti")
        )
        # Evaluate the rule up front to exclude empty fan-outs and those with invalid limits.
        progress_df = init_progress(new_df, items).withColumn(
            "reason", coalesce(rule.reason(progress), lit(PENDING))
        )
        if existing_df is not None:
            progress_df = progress_df.unionByName(existing_df.filter(is_pending))
        # A crashed run may have stored outcomes that are not yet counted in any decision.
        prior_outcomes_df = None if self._outcomes.is_empty else self._outcomes.read()
        indexed_df = None
        next_wave_size = zeroifnull(F.sum(when(is_pending, wave_size)))
        while (
            commit := self._decisions.upsert(progress_df, next_wave=next_wave_size)
        ).metrics["next_wave"]:
            pending_df = (
                self._decisions.rows_of(commit).filter(is_pending).drop("reason")
            )
            if indexed_df is None:
                indexed_df = materialize(index_items(items))
            bounds_df = pending_df.select(
                "fanout_id", progress.completed.alias("_from"), wave_size.alias("_size")
            )
            wave_df = lookup_join(indexed_df, bounds_df, "fanout_id", "inner").filter(
                "idx >= _from AND idx < _from + _size"
            )
            outcomes_df = self._run_wave(
                wave_df.select(*items.columns, "idx"),
                commit.metrics["next_wave"],
                task,
                prior_outcomes_df,
            )
            if outcomes_df.isEmpty():
                raise ValueError(
                    "an undecided fan-out has fewer items than when it was started"
                )
            # Count items in input order, regardless of the order in which they were processed.
            reports_df = outcomes_df.selectExpr(
                *ITEM_KEY, "idx AS completed_at", "error IS NULL AS ok"
            )
            progress_df = apply_completion_rule(
                pending_df, add_running_counts(reports_df), rule
            ).select(progress_df.columns)

        decisions_df = self._decisions.read()
        if self._outcomes.is_empty:
            empty_df = items.limit(0).withColumn("idx", lit(0).cast("bigint"))
            return MapRun(decisions_df, _apply(empty_df, task))
        cutoffs_df = decisions_df.select("fanout_id", progress.completed.alias("_cut"))
        counted_df = lookup_join(
            self._outcomes.read(), cutoffs_df, "fanout_id", "inner"
        ).filter("idx < _cut")
        return MapRun(decisions_df, counted_df.drop("_cut"))

    def _run_wave(
        self,
        wave_df: DataFrame,
        wave_size: int,
        task: Task,
        prior_outcomes_df: DataFrame | None,
    ) -> DataFrame:
        """Run a wave's items and return their outcomes, reusing any already in `prior_outcomes_df`."""
        batches = split_by_hash_range(
            (
                wave_df
                if prior_outcomes_df is None
                else get_pending_items(wave_df, prior_outcomes_df)
            ),
            ITEM_KEY,
            wave_size,
        )
        outcomes_df = self._outcomes.rows_of(
            *(self._outcomes.append(_apply(batch_df, task)) for batch_df in batches)
        )
        return (
            outcomes_df
            if prior_outcomes_df is None
            else outcomes_df.unionByName(
                prior_outcomes_df.join(wave_df, list(ITEM_KEY), "left_semi")
            )
        )
