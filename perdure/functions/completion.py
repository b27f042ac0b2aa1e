"""Completion rules that determine when and why a map or parallel call is complete."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, col, floor, least, lit, size, struct, when

from perdure.functions.validation import validate_count

ALL_COMPLETED = "ALL_COMPLETED"
MIN_SUCCESSFUL_REACHED = "MIN_SUCCESSFUL_REACHED"
FAILURE_TOLERANCE_EXCEEDED = "FAILURE_TOLERANCE_EXCEEDED"
CUSTOM_SUCCEEDED = "CUSTOM_COMPLETION_SUCCEEDED"
CUSTOM_FAILED = "CUSTOM_COMPLETION_FAILED"
INVALID = "INVALID"
PENDING = "PENDING"


@dataclass(frozen=True, eq=False)
class Progress:
    """Item counts that a rule is evaluated against, before the first item and after each item completes."""

    succeeded: Column
    failed: Column
    total: Column

    @property
    def completed(self) -> Column:
        return self.succeeded + self.failed


@dataclass(frozen=True, eq=False, kw_only=True)
class CompletionRule:
    """Completion criteria, given as either thresholds (constants or columns, null when unset) or a custom rule.

    `custom` maps a `Progress` to a completion reason, or to null to continue. By default, the call
    completes once all its items have completed.
    """

    min_successful: int | Column | None = None
    tolerated_failures: int | Column | None = None
    tolerated_fraction: float | Column | None = None
    custom: Callable[[Progress], Column] | None = None

    def __post_init__(self) -> None:
        thresholds = (
            self.min_successful,
            self.tolerated_failures,
            self.tolerated_fraction,
        )
        if self.custom and any(threshold is not None for threshold in thresholds):
            raise ValueError("a custom rule cannot be combined with thresholds")
        validate_count("min_successful", self.min_successful)
        if isinstance(self.tolerated_failures, int) and self.tolerated_failures < 0:
            raise ValueError(
                f"tolerated_failures cannot be negative, as {self.tolerated_failures} is"
            )
        if (
            isinstance(self.tolerated_fraction, (int, float))
            and not 0 <= self.tolerated_fraction <= 1
        ):
            raise ValueError(
                f"tolerated_fraction must be from 0 to 1, not {self.tolerated_fraction}"
            )

    @classmethod
    def from_columns(cls) -> CompletionRule:
        """Build a rule that reads per-group thresholds from the columns of the same names."""
        return cls(
            min_successful=col("min_successful"),
            tolerated_failures=col("tolerated_failures"),
            tolerated_fraction=col("tolerated_fraction"),
        )

    @property
    def can_stop_early(self) -> bool:
        return any(setting is not None for setting in vars(self).values())

    def thresholds(self) -> tuple[Column, Column, Column]:
        return (
            lit(self.min_successful).cast("bigint"),
            lit(self.tolerated_failures).cast("bigint"),
            lit(self.tolerated_fraction).cast("double"),
        )

    def reason(self, progress: Progress) -> Column:
        """Return the completion reason, or null if the call is incomplete. Success takes precedence over failure."""
        if self.custom:
            return self.custom(progress)
        min_successful, max_failures, max_fraction = self.thresholds()
        return (
            when(
                ~min_successful.between(1, progress.total)
                | (max_failures < 0)
                | ~max_fraction.between(0, 1),
                INVALID,
            )
            .when(progress.succeeded >= min_successful, MIN_SUCCESSFUL_REACHED)
            .when(
                progress.failed > least(max_failures, progress.total * max_fraction),
                FAILURE_TOLERANCE_EXCEEDED,
            )
            .when(progress.completed >= progress.total, ALL_COMPLETED)
        )

    def items_surely_needed(self, progress: Progress) -> Column:
        """Return a lower bound on how many more items must complete before a valid rule can be satisfied."""
        if self.custom:
            return lit(1)
        min_successful, max_failures, max_fraction = self.thresholds()
        failure_limit = least(max_failures, floor(progress.total * max_fraction))
        return least(
            min_successful - progress.succeeded,
            failure_limit - progress.failed + 1,
            progress.total - progress.completed,
        )


PRESETS = {
    "all_completed": CompletionRule(),
    "all_successful": CompletionRule(tolerated_failures=0),
    "first_successful": CompletionRule(min_successful=1),
}


def is_succeeded(reason: Column) -> Column:
    """Return whether a completion reason indicates success, or null while the call is pending."""
    return when(
        reason != PENDING,
        reason.isin(ALL_COMPLETED, MIN_SUCCESSFUL_REACHED, CUSTOM_SUCCEEDED),
    )


def evaluate_completion_in_order(
    items: Column,
    is_success: Callable[[Column], Column],
    rule: CompletionRule,
    total: Column | None = None,
) -> Column:
    """Evaluate the elements of an array column in order until `rule` is satisfied, skipping the rest.

    Returns `struct<succeeded, failed, reason>`, with a null reason if the array is exhausted first. Pass the
    number of registered items as `total` when the array contains only the completed ones.
    """
    total = size(items) if total is None else total

    def get_reason(counts: Column) -> Column:
        return rule.reason(Progress(counts["succeeded"], counts["failed"], total))

    def build_counts(succeeded: Column, failed: Column) -> Column:
        return struct(succeeded.alias("succeeded"), failed.alias("failed"))

    def update_counts(counts: Column, item: Column) -> Column:
        return (
            when(get_reason(counts).isNotNull(), counts)
            .when(
                is_success(item),
                build_counts(counts["succeeded"] + 1, counts["failed"]),
            )
            .otherwise(build_counts(counts["succeeded"], counts["failed"] + 1))
        )

    initial_counts = build_counts(lit(0), lit(0))
    return aggregate(
        items,
        initial_counts,
        update_counts,
        lambda counts: counts.withField("reason", get_reason(counts)),
    )
