"""Operators over each execution's tree of nested contexts. Input DataFrames come from `aggregate_operations`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    concat,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    transform,
    when,
)

from perdure.functions.lifecycle import ERROR_STATUSES, is_terminal
from perdure.operators.forest import traverse_ancestors
from perdure.operators.joins import lookup_join
from perdure.operators.journal import filter_handler_calls
from perdure.operators.ordering import position, running
from perdure.sources.schemas import OPERATION_KEY
from perdure.sources.storage import materialize

# Context subtypes that are not recorded in the journal under flat nesting.
VIRTUAL_SUB_TYPES = ("MapIteration", "ParallelBranch", "WithRetry")


def aggregate_children(
    operations: DataFrame, context_ids: Column, **aggregates: Column
) -> DataFrame:
    """Aggregate the children of the selected contexts in one pass, keeping contexts that have no children.

    `context_ids` is an array of the contexts each operation requests an output row for; null denotes the root.
    The aggregates must filter on `is_child`, because each group also contains the requesting row.
    """
    child_entries = array(
        struct(col("parent_id").alias("context_id"), lit(True).alias("is_child"))
    )
    request_entries = transform(
        context_ids,
        lambda id_: struct(id_.alias("context_id"), lit(False).alias("is_child")),
    )
    return (
        operations.select("*", inline(concat(child_entries, request_entries)))
        .groupBy("execution_id", "context_id")
        .agg(
            bool_and("is_child").alias("_unasked"),
            *(agg.alias(name) for name, agg in aggregates.items()),
        )
        .filter("NOT _unasked")
        .drop("_unasked")
    )


def first_child(condition: Column, value: Column | str) -> Column:
    """Build an aggregate for `aggregate_children` that returns `value` of the earliest child matching `condition`."""
    return min_by(value, when(col("is_child") & condition, col("first_seq")))


def count_children(operations: DataFrame) -> DataFrame:
    """Count the direct children of every context and of each execution's root, which has a null `context_id`."""
    is_call = col("op_type") != "EXECUTION"
    is_child_call = col("is_child") & is_call
    return aggregate_children(
        operations,
        expr("if(op_type = 'CONTEXT', array(NULL, op_id), array(NULL))"),
        child_count=count_if(is_child_call),
        unfinished_count=count_if(is_child_call & ~is_terminal()),
        has_children=bool_or(is_child_call),
        first_child_id=first_child(is_call, "op_id"),
    )


def compute_ancestry(operations: DataFrame) -> DataFrame:
    """Compute each operation's depth, root, name path and descendant count, or nulls if no root is reachable."""
    ancestry = traverse_ancestors(
        filter_handler_calls(operations).select(*OPERATION_KEY, "parent_id", "op_name"),
        "op_id",
        "parent_id",
        ["execution_id"],
        top=col("op_id"),
        path=col("op_name"),
        sums={"subtree_size": lit(1)},
    )
    return ancestry.withColumn(
        "rooted", expr("NOT endless AND lost_parent IS NULL")
    ).selectExpr(
        *OPERATION_KEY,
        "rooted",
        "CASE WHEN rooted THEN depth END AS depth",
        "CASE WHEN rooted THEN top END AS root_op_id",
        "CASE WHEN rooted THEN path END AS name_path",
        "CASE WHEN rooted THEN subtree_size - 1 END AS descendant_count",
    )


def flatten(
    operations: DataFrame, virtual_sub_types: tuple[str, ...] = VIRTUAL_SUB_TYPES
) -> DataFrame:
    """Remove virtual contexts from the tree, reparenting their operations to the nearest non-virtual ancestor."""
    is_virtual = col("sub_type").isin(*virtual_sub_types).eqNullSafe(True)
    edges = materialize(
        operations.select(*OPERATION_KEY, "parent_id", is_virtual.alias("is_virtual"))
    )
    # Only virtual contexts are traversed, so `lost_parent` is the nearest non-virtual ancestor.
    non_virtual_ancestors = traverse_ancestors(
        edges.filter("is_virtual"), "op_id", "parent_id", ["execution_id"]
    ).selectExpr(
        "execution_id", "op_id AS parent_id", "struct(lost_parent, depth) AS exit"
    )
    return lookup_join(
        edges.filter("NOT is_virtual"),
        non_virtual_ancestors,
        ["execution_id", "parent_id"],
    ).selectExpr(
        *OPERATION_KEY,
        "if(exit IS NULL, parent_id, exit.lost_parent) AS flat_parent_id",
        "if(exit IS NULL, 0, exit.depth + 1) AS levels_removed",
    )


def rebuild_results(operations: DataFrame) -> DataFrame:
    """Rebuild the results of map and parallel calls that succeeded without storing a result, one row per item.

    Items are the call's iterations or branches, indexed from 0 in start order. An item that never finished
    is SKIPPED, and `needs_rebuild` marks an item that did not store its own result either.
    """
    has_unstored_result = (
        "sub_type IN ('Map', 'Parallel') AND status = 'SUCCEEDED' AND replay_children"
    )
    is_item = "sub_type IN ('MapIteration', 'ParallelBranch')"
    candidates = materialize(operations.filter(f"({has_unstored_result}) OR {is_item}"))
    parent_keys = candidates.filter(has_unstored_result).selectExpr(
        "execution_id", "op_id AS parent_id"
    )
    items = lookup_join(
        candidates.filter(is_item), parent_keys, parent_keys.columns, "left_semi"
    )
    numbered = running(items, parent_keys.columns, ["first_seq"], turn=position())
    return numbered.withColumn("is_over", is_terminal()).selectExpr(
        "execution_id",
        "parent_id AS context_id",
        "turn - 1 AS idx",
        "op_id",
        "CASE WHEN status = 'SUCCEEDED' THEN status WHEN is_over THEN 'FAILED' ELSE 'SKIPPED' END AS status",
        "CASE WHEN status = 'SUCCEEDED' AND replay_children IS NOT TRUE THEN payload END AS payload",
        "CASE WHEN is_over AND status != 'SUCCEEDED' THEN error_type END AS error_type",
        "status = 'SUCCEEDED' AND replay_children IS TRUE AS needs_rebuild",
    )


def find_root_causes(operations: DataFrame) -> DataFrame:
    """Find the root cause of each execution's failure by following the last failed child down from the root."""
    details = struct("op_id", "op_name", "op_type", "error_type")
    last_failed_children = (
        filter_handler_calls(operations)
        .filter(col("status").isin(*ERROR_STATUSES))
        .groupBy("execution_id", "parent_id")
        .agg(max_by(details, "last_seq").alias("child"))
        .withColumn("child_id", col("child.op_id"))
    )
    return (
        traverse_ancestors(
            last_failed_children,
            "parent_id",
            "child_id",
            ["execution_id"],
            top=col("child"),
        )
        .filter("parent_id IS NULL")
        .selectExpr(
            "execution_id",
            "top.op_id AS cause_op_id",
            "top.op_name",
            "top.op_type",
            "top.error_type",
            "depth",
        )
    )
