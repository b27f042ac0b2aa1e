"""Ancestor traversal for parent-child hierarchies of arbitrary depth.

Nested contexts, chains of invoked executions, planned calls and linked state pages are all forests that
may contain missing parents and cycles. The traversal uses pointer jumping: each iteration doubles the
distance covered from each node, so a chain of length n takes about log2(n) iterations, and no tree has to
fit in one task. Each iteration reads only the previous one's output, so a few deep trees do not cause the
many shallow ones to be reshuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, struct

from perdure.operators.joins import lookup_join
from perdure.sources.storage import new_scratch_path, write_table

_NEXT = "_next"


def traverse_ancestors(
    nodes: DataFrame,
    id_col: str,
    parent_col: str,
    scope_cols: Sequence[str] = (),
    *,
    top: Column | None = None,
    path: Column | None = None,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Follow `parent_col` from every node to its root. Node ids are unique, and resolved, within `scope_cols`.

    Returns the input columns plus:

    * `endless`: whether the traversal reaches a cycle, in which case the other added columns are null;
    * `depth`: the number of edges between the node and its root;
    * `lost_parent`: the parent id that the root references but that is missing from `nodes`;
    * `top`, if provided: that expression's value at the root;
    * `path`, if provided: that expression's values from the root down to the node;
    * each entry of `sums`: that expression summed over the node and all its descendants.
    """
    sums = dict(sums or {})
    state = {
        "depth": lit(0),
        "lost_parent": lit(None).cast(nodes.schema[parent_col].dataType),
    }
    if top is not None:
        state["top"] = top
    if path is not None:
        state["path"] = array(path)
    initial_values = {
        _NEXT: col(parent_col),
        **state,
        **{name: value.cast("bigint") for name, value in sums.items()},
    }

    completed, active, active_count = _checkpoint_paths(
        nodes.withColumns(initial_values)
    )
    columns = completed.columns
    completed_dfs = [completed]
    active_dfs = []
    carried_targets = []
    while active_count:
        active_dfs.append(active)
        # A path can only reach a node that was active, or was a jump target, in the previous iteration.
        targets = [
            _as_jump_targets(df, id_col, scope_cols, list(state))
            for df in (active, completed)
        ]
        to_advance = (
            _add_descendant_sums(active, active, id_col, scope_cols, list(sums))
            if sums
            else active
        )
        advanced = _jump_pointers(
            to_advance,
            reduce(DataFrame.unionByName, targets + carried_targets),
            scope_cols,
            list(state),
        )
        completed, active, new_active_count = _checkpoint_paths(advanced)
        matched_targets = completed.filter("_ahead IS NOT NULL").selectExpr(
            *scope_cols, f"_landing AS {_NEXT}", "_ahead"
        )
        carried_targets, active = [
            matched_targets.dropDuplicates([*scope_cols, _NEXT])
        ], active.select(columns)
        completed_dfs.append(completed.select(columns))
        # No progress means only cyclic paths remain: the shortest finite path would have completed by now.
        if new_active_count == active_count:
            break
        active_count = new_active_count

    resolved = reduce(DataFrame.unionByName, completed_dfs)
    if sums and active_dfs:
        with_initial_sums = resolved.withColumns(
            {name: initial_values[name] for name in sums}
        )
        resolved = _add_descendant_sums(
            with_initial_sums,
            reduce(DataFrame.unionByName, active_dfs),
            id_col,
            scope_cols,
            list(sums),
        )
    resolved = resolved.drop(_NEXT).withColumn("endless", lit(False))
    if not active_count:
        return resolved
    cyclic = active.select(*nodes.columns, lit(True).alias("endless"))
    return resolved.unionByName(cyclic, allowMissingColumns=True)


def _checkpoint_paths(paths: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Write one iteration to scratch storage and return the completed paths, active paths and active count."""
    checkpointed, metrics = write_table(
        paths, new_scratch_path(paths.sparkSession), climbing=count(_NEXT)
    )
    return (
        checkpointed.filter(f"{_NEXT} IS NULL"),
        checkpointed.filter(f"{_NEXT} IS NOT NULL"),
        metrics["climbing"],
    )


def _as_jump_targets(
    paths: DataFrame, id_col: str, scope_cols: Sequence[str], state_cols: list[str]
) -> DataFrame:
    return paths.selectExpr(
        *scope_cols,
        f"{id_col} AS {_NEXT}",
        f"struct({', '.join([_NEXT, *state_cols])}) AS _ahead",
    )


def _jump_pointers(
    active: DataFrame,
    targets: DataFrame,
    scope_cols: Sequence[str],
    state_cols: list[str],
) -> DataFrame:
    """Extend each path with its target node's path, keeping the target's id in `_landing` and state in `_ahead`."""
    update_exprs = {
        _NEXT: f"_ahead.{_NEXT}",
        "depth": "depth + coalesce(_ahead.depth + 1, 0)",
        "lost_parent": f"if(_ahead IS NULL, {_NEXT}, _ahead.lost_parent)",
        "top": "if(_ahead IS NULL, top, _ahead.top)",
        "path": "if(_ahead IS NULL, path, concat(_ahead.path, path))",
    }
    updated_cols = {name: expr(update_exprs[name]) for name in (_NEXT, *state_cols)}
    return lookup_join(active, targets, [*scope_cols, _NEXT]).withColumns(
        {"_landing": col(_NEXT), **updated_cols}
    )


def _add_descendant_sums(
    nodes: DataFrame,
    active: DataFrame,
    id_col: str,
    scope_cols: Sequence[str],
    sum_cols: list[str],
) -> DataFrame:
    """Add to each node the sums of the active paths that point to it.

    Before iteration k, a node's sums cover 2^k levels and its pointer is exactly 2^k levels above it, so
    every descendant is counted once.
    """
    descendant_sums = active.groupBy(*scope_cols, col(_NEXT).alias(id_col)).agg(
        struct(*(F.sum(name).alias(name) for name in sum_cols)).alias("_below")
    )
    return (
        lookup_join(nodes, descendant_sums, [*scope_cols, id_col])
        .withColumns(
            {name: expr(f"{name} + coalesce(_below.{name}, 0)") for name in sum_cols}
        )
        .drop("_below")
    )
