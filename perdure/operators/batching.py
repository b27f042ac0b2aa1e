"""Pack ordered rows into request batches limited by both item count and size.

Greedy packing looks sequential, but a block of rows has only `max_items` possible entry offsets: the open
batch carried over from the previous block takes between 0 and `max_items - 1` of its rows. An oversized
group can therefore be packed in parallel. Each block computes a transition table over all entry offsets,
a short scan of those tables resolves the actual offsets, and the blocks are then split independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit

from perdure.functions.validation import validate_count
from perdure.operators.joins import lookup_join
from perdure.operators.ordering import BLOCK_COLUMN, GroupOrder
from perdure.sources.storage import materialize

# Limits for a single checkpoint request, and the size overhead of an update's fixed fields.
MAX_REQUEST_UPDATES = 200
MAX_REQUEST_SIZE = 750 * 1024
UPDATE_OVERHEAD = 100


def estimate_update_size() -> Column:
    """Estimate the size of a journal update in a request, in UTF-16 code units."""
    length_exprs = (
        f"if(length({name}) = octet_length({name}), length({name}), length(encode({name}, 'UTF-16BE')) DIV 2)"
        for name in ("op_id", "op_type", "op_action", "nvl(payload, '')")
    )
    return expr(" + ".join(length_exprs)) + UPDATE_OVERHEAD


def pack_batches(
    df: DataFrame,
    key: Sequence[str],
    max_items: int = MAX_REQUEST_UPDATES,
    max_size: int = MAX_REQUEST_SIZE,
) -> DataFrame:
    """Pack each group's rows into numbered batches. Rows must have a unique `seq` and a `size`.

    Rows are appended to a batch until it is full or the next row would exceed `max_size`. A row larger
    than `max_size` gets its own batch, and rows are never reordered to fill a batch.
    """
    validate_count("max_items", max_items)
    validate_count("max_size", max_size)
    # Materialize so that sizes, which require reading full payloads, are computed only once.
    df = materialize(df.selectExpr(*key, "CAST(seq AS bigint)", "CAST(size AS bigint)"))
    group_totals = df.groupBy(*key).agg(
        lit(1).alias("batch_no"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        count("*").alias("item_count"),
        F.sum("size").alias("batch_size"),
    )
    fits_one_batch = (col("item_count") <= max_items) & (col("batch_size") <= max_size)
    multi_batch_rows = materialize(
        lookup_join(
            df, group_totals.filter(~fits_one_batch).select(*key), key, "left_semi"
        )
    )
    return group_totals.filter(fits_one_batch).unionByName(
        _pack_in_blocks(multi_batch_rows, _BatchPacker(list(key), max_items, max_size))
    )


def _pack_in_blocks(df: DataFrame, packer: _BatchPacker) -> DataFrame:
    key = packer.key
    key_schema = df.select(key).schema.toDDL()
    order = GroupOrder(df, key, ["seq"])
    blocks = order.with_block(df)
    if order.is_split:
        transition_schema = ", ".join(
            f"{name} array<bigint>"
            for name in ("head", "begun", "open_items", "open_size")
        )
        entry_offsets = (
            order.of_split_groups(blocks)
            .groupBy(*key, BLOCK_COLUMN)
            .applyInArrow(
                lambda block: packer.routes(block),
                f"{key_schema}, {BLOCK_COLUMN} int, {transition_schema}",
            )
            .groupBy(key)
            .applyInArrow(
                lambda group: packer.entries(group),
                f"{key_schema}, {BLOCK_COLUMN} int, entry long, before long",
            )
        )
        # Safe to broadcast: one row per block of a split group, and `GroupOrder` caps the number of blocks.
        blocks = lookup_join(
            blocks, broadcast(entry_offsets), [*key, BLOCK_COLUMN]
        ).fillna(0, ["entry", "before"])
    else:
        blocks = blocks.withColumns({"entry": lit(0), "before": lit(0)})
    partial_batch_schema = f"{key_schema}, batch_no long, first_seq long, last_seq long, item_count long, batch_size long"
    return (
        blocks.groupBy(*key, BLOCK_COLUMN)
        .applyInArrow(lambda block: packer.cut(block), partial_batch_schema)
        .groupBy(*key, col("batch_no").cast("int").alias("batch_no"))
        .agg(
            F.min("first_seq").alias("first_seq"),
            F.max("last_seq").alias("last_seq"),
            F.sum("item_count").alias("item_count"),
            F.sum("batch_size").alias("batch_size"),
        )
    )


@dataclass(frozen=True)
class _BatchPacker:
    """Executor-side packing logic, applied to one block or to one group's transition tables."""

    key: list[str]
    max_items: int
    max_size: int

    def _reach(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the prefix sums of row sizes and the exclusive end index of a batch starting at each row."""
        prefix_sums = np.concatenate(([0], np.cumsum(block["size"].to_numpy())))
        row_indices = np.arange(len(block))
        ends_by_size = (
            np.searchsorted(prefix_sums, prefix_sums[:-1] + self.max_size, side="right")
            - 1
        )
        return prefix_sums, np.clip(
            ends_by_size, row_indices + 1, row_indices + self.max_items
        )

    def routes(self, block: pa.Table) -> pa.Table:
        """Build a block's transition table: per entry offset, the number of batches started and the final open batch."""
        block = block.sort_by("seq")
        prefix_sums, batch_ends = self._reach(block)
        starts = np.arange(min(self.max_items, len(block)))
        batch_counts = np.ones_like(starts)
        while (has_next_batch := batch_ends[starts] < len(block)).any():
            batch_counts += has_next_batch
            starts = np.where(has_next_batch, batch_ends[starts], starts)
        return self._keyed(
            block,
            **{BLOCK_COLUMN: block[BLOCK_COLUMN].slice(0, 1)},
            head=[prefix_sums[1 : self.max_items + 1]],
            begun=[batch_counts],
            open_items=[len(block) - starts],
            open_size=[prefix_sums[-1] - prefix_sums[starts]],
        )

    def entries(self, transitions: pa.Table) -> pa.Table:
        """Resolve each block's entry offset (rows added to the open batch) and the number of batches started earlier."""
        transitions = transitions.sort_by(BLOCK_COLUMN)
        entry_offsets, prior_batch_counts = [], []
        batch_count = 0
        open_items = self.max_items
        open_size = 0
        for transition in transitions.to_pylist():
            head_prefix_sums = transition["head"]
            max_rows_by_size = int(
                np.searchsorted(
                    head_prefix_sums, self.max_size - open_size, side="right"
                )
            )
            entry_offset = min(self.max_items - open_items, max_rows_by_size)
            entry_offsets.append(entry_offset)
            prior_batch_counts.append(batch_count)
            if entry_offset == len(head_prefix_sums):
                open_items = open_items + entry_offset
                open_size = open_size + head_prefix_sums[-1]
            else:
                batch_count += transition["begun"][entry_offset]
                open_items = transition["open_items"][entry_offset]
                open_size = transition["open_size"][entry_offset]
        return self._keyed(
            transitions,
            **{BLOCK_COLUMN: transitions[BLOCK_COLUMN]},
            entry=entry_offsets,
            before=prior_batch_counts,
        )

    def cut(self, block: pa.Table) -> pa.Table:
        """Split a block at batch boundaries and return partial aggregates for each batch it overlaps."""
        block = block.sort_by("seq")
        prefix_sums, batch_ends = self._reach(block)
        entry_offset = block["entry"][0].as_py()
        prior_batch_count = block["before"][0].as_py()
        bounds = [0, entry_offset] if entry_offset else [0]
        while bounds[-1] < len(block):
            bounds.append(batch_ends[bounds[-1]])
        starts = np.array(bounds[:-1])
        stops = np.array(bounds[1:])
        seq = block["seq"].to_numpy()
        return self._keyed(
            block,
            batch_no=np.arange(len(starts))
            + (prior_batch_count if entry_offset else prior_batch_count + 1),
            first_seq=seq[starts],
            last_seq=seq[stops - 1],
            item_count=stops - starts,
            batch_size=prefix_sums[stops] - prefix_sums[starts],
        )

    def _keyed(self, group: pa.Table, **columns: Sequence) -> pa.Table:
        """Build a table from `columns` with the grouping key repeated on every row."""
        keys = group.select(self.key).take(
            np.zeros(len(next(iter(columns.values()))), dtype=int)
        )
        return pa.table({**{name: keys[name] for name in self.key}, **columns})
