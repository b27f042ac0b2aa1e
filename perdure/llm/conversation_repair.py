"""Repair chat transcripts into the training format: an optional system turn, then complete user/assistant exchanges.

Each conversation is split into blocks of consecutive turns, and most fit in a single block. For longer ones, each block
is summarized as edges between `edit_paths` states, and the summaries are merged recursively until they fit in one task.
That task chooses the boundary states, so each block can be repaired independently with the same result as repairing
the whole conversation at once.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    arrow_udf,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    right,
    rtrim,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from perdure.llm.documents import WHITE_SPACE
from perdure.llm.edit_paths import (
    CLOSED,
    NOTHING,
    Edge,
    EditCosts,
    collapse_layers,
    find_min_cost_edits,
    trace_boundary_states,
    build_layers,
)
from perdure.operators.joins import lookup_join
from perdure.operators.ordering import running_last, running, total
from perdure.sources.storage import materialize, new_scratch_path, write_table

FAULTS = ("blank", "duplicate", "truncated")
COUNTS = ("gaps", *FAULTS, "illegal", "cost")

_BLOCK_KEY = ["conv_id", "block"]
_EDGES_SCHEMA = "array<struct<source: int, target: int, cost: long, digits: string>>"
_EDITS_SCHEMA = (
    "struct<cost: long, audit: string, turns: array<struct<index: int, role: string>>>"
)
_DEFAULT_BOUNDARY_STATES = {"entry": NOTHING, "exit": CLOSED}


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), *, block_turns: int = 512
) -> DataFrame:
    """Apply the minimum-cost edits to each conversation in `turns`, which has `conv_id`, `turn`, `role` and `text`.

    Turns are kept (K), assigned a new role (R) or deleted (D), and empty turns are inserted (I), so that the role
    initials match `(s?(ua)+)?`. Cost ties are broken by the lexicographically smallest `audit`, the string of edit
    codes. Only the first matching fault is reported for a turn: `blank` if it has no words, `duplicate` if an earlier
    turn has the same role and text, or `truncated` if its last word does not end in one of `.!?`. Blank and duplicate
    turns are always deleted.

    Returns one row per `conv_id` and zero-based `block` of up to `block_turns` turns, with the repaired `messages`,
    the `audit` and `cost`, and counts of each fault, of `gaps` in the turn numbers and of `illegal` adjacent role
    pairs. `is_whole` marks a first block that is not full. The combined result of a conversation's blocks does not
    depend on the block size.

    Turns are ordered by number (nulls first), then by role and text, so a repeated row counts as a duplicate. A null
    text is blank, a null or empty role is never valid, and rows with a null `conv_id` form one conversation. Texts are
    never truncated. Other columns are ignored, and empty input produces empty output.
    """
    if block_turns < 2:
        raise ValueError(f"a block needs at least two turns, not {block_turns}")
    is_whole = col("is_whole")
    blocks, metrics = write_table(
        _blocks(turns, block_turns),
        new_scratch_path(turns.sparkSession),
        last=F.max(when(~is_whole, col("block"))),
    )
    with_states = _with_faults(blocks.where(is_whole), lit(None).cast("array<int>"))
    with_states = with_states.withColumns(
        {name: lit(state) for name, state in _DEFAULT_BOUNDARY_STATES.items()}
    )
    if metrics["last"] is not None:
        split_blocks = blocks.where(~is_whole)
        split_blocks = materialize(
            _with_faults(
                lookup_join(
                    split_blocks, _find_cross_block_duplicates(split_blocks), _BLOCK_KEY
                ),
                col("said"),
            ).drop("said")
        )
        collapse_udf = _make_rowwise_udf(
            lambda shape: collapse_layers(build_layers(shape, costs)), _EDGES_SCHEMA
        )
        layers = split_blocks.select(*_BLOCK_KEY, collapse_udf("shape").alias("edges"))
        with_states = with_states.unionByName(
            lookup_join(
                split_blocks,
                _find_boundary_states(layers, metrics["last"], block_turns, costs),
                _BLOCK_KEY,
            )
        )

    edits_udf = _make_rowwise_udf(
        lambda shape, entry, exit_state: find_min_cost_edits(
            shape, entry, exit_state, costs
        ),
        _EDITS_SCHEMA,
    )
    messages_expr = """transform(edits.turns, edited -> struct(
        coalesce(edited.role, get(messages, edited.index).role) AS role,
        coalesce(get(messages, edited.index).text, '') AS text
    ))"""
    return with_states.withColumn(
        "edits", edits_udf("shape", "entry", "exit")
    ).selectExpr(
        *(
            *_BLOCK_KEY,
            "is_whole",
            f"{messages_expr} AS messages",
            "edits.audit",
            "edits.cost",
            "gaps",
            "illegal",
        ),
        *(
            f"bigint(size(filter(faults, fault -> fault = '{fault}'))) AS {fault}"
            for fault in FAULTS
        ),
    )


def _blocks(turns: DataFrame, block_turns: int) -> DataFrame:
    """Group turns into blocks with ordered `messages`, an `is_whole` flag, and `gaps` and `illegal` counts."""
    ordered = running(
        turns.selectExpr(
            "conv_id",
            "bigint(turn) AS turn",
            "nvl(role, '') AS role",
            "nvl(text, '') AS text",
        ),
        ["conv_id"],
        ["turn", "role", "text"],
        place=total(lit(1), inclusive=False),
        last_turn=running_last(col("turn"), inclusive=False),
        last_initial=running_last(expr("left(role, 1)"), inclusive=False),
    )
    return ordered.groupBy("conv_id", expr(f"place DIV {block_turns} AS block")).agg(
        expr(
            "sort_array(collect_list(struct(place, struct(role, text) AS message))).message AS messages"
        ),
        expr(f"max(place) < {block_turns - 1} AS is_whole"),
        expr("sum(greatest(turn - last_turn - 1, 0)) AS gaps"),
        expr(
            "count_if(last_initial || left(role, 1) NOT IN ('su', 'ua', 'au')) AS illegal"
        ),
    )


def _find_cross_block_duplicates(blocks: DataFrame) -> DataFrame:
    """Return, as `said`, the indices of each block's messages that appear in an earlier block of the conversation."""
    digests = blocks.select(*_BLOCK_KEY, posexplode("messages")).selectExpr(
        *_BLOCK_KEY,
        "pos",
        "unhex(sha2(length(col.role) || ':' || col.role || col.text, 256)) AS digest",
    )
    first_seen = digests.groupBy("conv_id", "digest").agg(
        F.min("block").alias("first_block")
    )
    duplicates = lookup_join(digests, first_seen, ["conv_id", "digest"], "inner").where(
        "block > first_block"
    )
    return duplicates.groupBy(_BLOCK_KEY).agg(collect_list("pos").alias("said"))


def _with_faults(blocks: DataFrame, duplicate_indices: Column) -> DataFrame:
    """Add per-message `faults` and the block's `shape`, which encodes everything the edit search needs from it."""

    def classify_fault(message: Column, index: Column) -> Column:
        last_character = right(rtrim(message["text"], lit(WHITE_SPACE)), lit(1))
        is_duplicate = (array_position("messages", message) <= index) | array_contains(
            duplicate_indices, index
        )
        return (
            when(last_character == "", "blank")
            .when(is_duplicate, "duplicate")
            .when(~last_character.isin(*".!?"), "truncated")
            .otherwise("none")
        )

    shape_expr = "array_join(zip_with(messages.role, faults, (role, fault) -> rpad(role, 1) || left(fault, 1)), '')"
    return blocks.withColumn(
        "faults", transform("messages", classify_fault)
    ).withColumn("shape", expr(shape_expr))


def _find_boundary_states(
    layers: DataFrame, last_block: int, fan_in: int, costs: EditCosts
) -> DataFrame:
    """Find each block's entry and exit states in its conversation's minimum-cost repair, given the blocks' `edges`."""
    groups = materialize(
        layers.groupBy("conv_id", expr(f"block DIV {fan_in} AS group"))
        .agg(expr("sort_array(collect_list(struct(block, edges))).edges AS layers"))
        .withColumnRenamed("group", "block")
    )

    def parse_layers(raw_layers: list[list[dict]]) -> list[list[Edge]]:
        return [[Edge(**edge) for edge in layer] for layer in raw_layers]

    if last_block < fan_in:
        with_states = groups.withColumns(
            {name: lit(state) for name, state in _DEFAULT_BOUNDARY_STATES.items()}
        )
    else:
        collapse_udf = _make_rowwise_udf(
            lambda raw_layers: collapse_layers(parse_layers(raw_layers)), _EDGES_SCHEMA
        )
        parent_layers = groups.select(
            *_BLOCK_KEY, collapse_udf("layers").alias("edges")
        )
        with_states = lookup_join(
            groups,
            _find_boundary_states(parent_layers, last_block // fan_in, fan_in, costs),
            _BLOCK_KEY,
        )
    trace_udf = _make_rowwise_udf(
        lambda raw_layers, entry, exit_state: trace_boundary_states(
            parse_layers(raw_layers), entry, exit_state, costs
        ),
        "array<struct<entry: int, exit: int>>",
    )
    block_states = with_states.select(
        *_BLOCK_KEY, posexplode(trace_udf("layers", "entry", "exit"))
    )
    return block_states.selectExpr(
        "conv_id", f"block * {fan_in} + pos AS block", "col.*"
    )


def _make_rowwise_udf(
    func: Callable[..., Any], return_ddl: str
) -> Callable[..., Column]:
    result_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*row) for row in zip(*(column.to_pylist() for column in columns))],
            arrow_type,
        )

    return arrow_udf(apply, result_type)
