"""Skew-tolerant running aggregates over ordered groups.

A window function sends a whole group to one task, and a single execution or fan-out can be a third of
a table. This module splits oversized groups into consecutive blocks, runs a window over each block, and
merges the result with the totals of the preceding blocks. The output is identical to that of a plain
window, which is used directly when no group is oversized.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    from_json,
    get,
    last,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from perdure.operators.joins import lookup_join
from perdure.sources.storage import materialize

BLOCK_COLUMN = "_block"
BLOCK_ROWS_SETTING = "spark.perdure.minBlockRows"
DEFAULT_BLOCK_ROWS = 65_536

_SAMPLES_PER_BLOCK = 16
_BLOCKS_PER_PARTITION = 4


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over a group's preceding rows, optionally including the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    inclusive: bool
    empty: int | None = None

    def over(self, window: WindowSpec) -> Column:
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.inclusive else -1
        )
        result = self.aggregate(self.value).over(frame)
        return result if self.empty is None else coalesce(result, lit(self.empty))


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def total(value: Column, inclusive: bool = True) -> RunningAggregate:
    """Return the running sum of an integer column, or the running count of a boolean condition."""
    return RunningAggregate(
        value.cast("bigint"),
        F.sum,
        lambda block_sum, offset: block_sum + coalesce(offset, lit(0)),
        inclusive,
        0,
    )


def position() -> RunningAggregate:
    """Return the 1-based row number within the group."""
    return total(lit(1))


def running_last(value: Column, inclusive: bool = True) -> RunningAggregate:
    """Return the most recent non-null value (forward fill)."""
    return RunningAggregate(value, _last_non_null, coalesce, inclusive)


def running_min(value: Column, inclusive: bool = True) -> RunningAggregate:
    """Return the running minimum."""
    return RunningAggregate(value, F.min, least, inclusive)


def get_min_block_rows(spark: SparkSession) -> int:
    """Return the row count below which splitting a group is not worth an extra pass."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))


class GroupOrder:
    """The sort order within groups, and the split points that divide oversized groups into blocks.

    Split points are computed from a hash sample of `rows` and affect only load balancing, never results.
    They can be reused for any DataFrame with the same key and order columns.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str], order: Sequence[str]):
        self.key = list(key)
        self.order = list(order)
        self._cuts, self._cut_count = self._draw_cuts(rows.select(*key, *order))

    @property
    def is_split(self) -> bool:
        return self._cut_count > 0

    def running(
        self, rows: DataFrame, *, reverse: bool = False, **columns: RunningAggregate
    ) -> DataFrame:
        """Add running aggregate columns. With `reverse`, accumulate in descending order."""
        direction = desc if reverse else asc
        sort_columns = [direction(name) for name in self.order]
        if not self.is_split:
            window = Window.partitionBy(*self.key).orderBy(*sort_columns)
            return rows.withColumns(
                {name: agg.over(window) for name, agg in columns.items()}
            )

        blocks = self.with_block(rows)
        block_totals = (
            self.of_split_groups(blocks)
            .groupBy(*self.key, BLOCK_COLUMN)
            .agg(
                *(
                    self._block_total(agg, reverse).alias(name)
                    for name, agg in columns.items()
                )
            )
        )
        group_window = Window.partitionBy(*self.key).orderBy(direction(BLOCK_COLUMN))
        prefix_totals = block_totals.select(
            *self.key,
            BLOCK_COLUMN,
            *(
                replace(agg, value=col(name), inclusive=False)
                .over(group_window)
                .alias(f"_carried_{name}")
                for name, agg in columns.items()
            ),
        )
        block_window = Window.partitionBy(*self.key, BLOCK_COLUMN).orderBy(
            *sort_columns
        )
        merged_columns = {
            name: agg.merge(agg.over(block_window), col(f"_carried_{name}"))
            for name, agg in columns.items()
        }
        # Safe to broadcast: `prefix_totals` has at most two rows per split point, and `_draw_cuts` caps those.
        return (
            lookup_join(blocks, broadcast(prefix_totals), [*self.key, BLOCK_COLUMN])
            .withColumns(merged_columns)
            .drop(BLOCK_COLUMN, *(f"_carried_{name}" for name in columns))
        )

    def between_passes(self, rows: DataFrame) -> DataFrame:
        """Materialize an expensive input to `running` if groups are split, since it is then read twice."""
        return materialize(rows) if self.is_split else rows

    def with_block(self, rows: DataFrame) -> DataFrame:
        """Add `BLOCK_COLUMN`: the number of split points at or before the row, found by binary search."""
        if not self.is_split:
            return rows.withColumn(BLOCK_COLUMN, lit(0))
        sort_key = struct(*self.key, *self.order)
        strides = lit(
            [1 << bit for bit in reversed(range(self._cut_count.bit_length()))]
        )

        def search_step(index: Column, stride: Column) -> Column:
            return when(
                get(self._cuts, index + stride - 1) <= sort_key, index + stride
            ).otherwise(index)

        return rows.withColumn(BLOCK_COLUMN, F.aggregate(strides, lit(0), search_step))

    def of_split_groups(self, blocks: DataFrame) -> DataFrame:
        """Filter to rows whose block starts or ends at a split point within their own group."""

        def matches_group_key(split_point: Column) -> Column:
            return struct(
                *(split_point[name].alias(name) for name in self.key)
            ) == struct(*self.key)

        lower = get(self._cuts, col(BLOCK_COLUMN) - 1)
        upper = get(self._cuts, col(BLOCK_COLUMN))
        return blocks.filter(matches_group_key(lower) | matches_group_key(upper))

    def _block_total(self, agg: RunningAggregate, reverse: bool) -> Column:
        if agg.aggregate is not _last_non_null:
            return agg.aggregate(agg.value)
        last_by = min_by if reverse else max_by
        return last_by(agg.value, when(agg.value.isNotNull(), struct(*self.order)))

    def _draw_cuts(self, sort_keys: DataFrame) -> tuple[Column | None, int]:
        """Return a sorted constant array of (key, order) split points, and its length.

        There are at most a few split points per shuffle partition.
        """
        spark = sort_keys.sparkSession
        block_rows = get_min_block_rows(spark)
        samples_per_block = min(_SAMPLES_PER_BLOCK, block_rows)
        stride = block_rows // samples_per_block

        def sample_by_hash(modulus: int) -> DataFrame:
            return sort_keys.filter(xxhash64(*sort_keys.columns) % modulus == 0)

        sample_count = sample_by_hash(stride).count()
        if sample_count < 2 * samples_per_block:
            return None, 0
        target_samples = (
            samples_per_block
            * _BLOCKS_PER_PARTITION
            * int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        sample = (
            sample_by_hash(stride * math.ceil(sample_count / target_samples))
            .distinct()
            .limit(2 * target_samples)
        )
        rank = row_number().over(Window.partitionBy(*self.key).orderBy(*self.order))
        split_points_json, count = (
            sample.withColumn("_rank", rank)
            .filter(col("_rank") % samples_per_block == 0)
            .agg(to_json(collect_list(struct(*sort_keys.columns))), F.count("*"))
            .first()
        )
        return (
            sort_array(from_json(lit(split_points_json), ArrayType(sort_keys.schema))),
            count,
        )


def running(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    *,
    reverse: bool = False,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates partitioned by `key` and sorted by `order`, which must be unique per key.

    Computing the split points eagerly reads the key and order columns. That is one narrow scan for a
    table, even if filtered or deduplicated, but join or aggregation output should be materialized first.
    """
    return GroupOrder(rows, key, order).running(rows, reverse=reverse, **columns)


def as_of(
    rows: DataFrame,
    row_order: tuple[str, str],
    events: DataFrame,
    event_order: tuple[str, str],
    key: Sequence[str],
    *,
    forward: bool = False,
    strict: bool = False,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over the events that share each row's key, using a union instead of a range join.

    Each order is a time column and a numeric tie-breaker id. Events at or before the row's time are
    included. With `forward`, events at or after it are included instead, so `running_last` returns the
    next event. `strict` excludes events at exactly the row's time.
    """
    event_side = 1 if forward != strict else -1
    event_rows = events.select(
        *key,
        col(event_order[0]).alias("_time"),
        lit(event_side).alias("_side"),
        col(event_order[1]).alias("_tie"),
        *(agg.value.alias(name) for name, agg in columns.items()),
    )
    sort_columns = {
        "_time": col(row_order[0]),
        "_side": lit(0),
        "_tie": col(row_order[1]),
    }
    timeline = materialize(
        rows.withColumns(sort_columns).unionByName(event_rows, allowMissingColumns=True)
    )
    event_aggs = {name: replace(agg, value=col(name)) for name, agg in columns.items()}
    return (
        running(timeline, key, list(sort_columns), reverse=forward, **event_aggs)
        .filter("_side = 0")
        .drop(*sort_columns)
    )


def first_n_per_group(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], count: int
) -> DataFrame:
    """Return the first `count` rows of each group, with a 1-based row number in `position`."""
    if count < int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Below this threshold Spark also applies the rank limit before the shuffle, so no task gets a whole group.
        ranked = rows.withColumn(
            "position", row_number().over(Window.partitionBy(*key).orderBy(*order))
        )
    else:
        ranked = running(rows, key, order, position=position())
    return ranked.filter(col("position") <= count)
