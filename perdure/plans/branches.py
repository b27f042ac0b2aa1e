"""Parallel calls: run named branches, each with its own result type, over a fan-out's shared items."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, struct, when

from perdure.functions.completion import CompletionRule, evaluate_completion_in_order
from perdure.functions.validation import validate_name
from perdure.operators.joins import lookup_join
from perdure.sources.ledger import Ledger


def run_branches(
    fanouts: DataFrame,
    items: DataFrame,
    branches: Mapping[str, Column],
    rule: CompletionRule,
    journal: Ledger,
) -> DataFrame:
    """Run all branches for the fan-outs not yet in `journal`, in a single pass over the items.

    A branch is an outcome column built from aggregates over a fan-out's items, so a failure is returned as
    a value and does not affect other branches. Branches complete in the given order, and any remaining once
    `rule` is decided are SKIPPED. Each fan-out is journaled with `reason`, `succeeded`, `failed`, `skipped`,
    and one `struct<status, value, error>` column named after each branch.
    """
    if not branches:
        raise ValueError("a parallel call needs at least one branch")
    for name in branches:
        validate_name(name)
    if not journal.is_empty:
        fanouts = fanouts.join(journal.read(), "fanout_id", "left_anti")

    results = struct(*(branch.alias(name) for name, branch in branches.items())).alias(
        "_results"
    )
    pending_items = lookup_join(
        items, fanouts.select("fanout_id"), "fanout_id", "left_semi"
    )
    empty_input_results = items.limit(0).agg(results).scalar()
    fanout_results = fanouts.join(
        pending_items.groupBy("fanout_id").agg(results), "fanout_id", "left"
    ).withColumn("_results", coalesce("_results", empty_input_results))

    outcomes = [col("_results")[name] for name in branches]
    decision = evaluate_completion_in_order(
        array(*(o["error"].isNull() for o in outcomes)), lambda ok: ok, rule
    )
    completed_count = expr("_decision.succeeded + _decision.failed")

    def build_branch_result(index: int, outcome: Column) -> Column:
        result = when(completed_count > index, outcome)
        status = (
            when(result.isNull(), "SKIPPED")
            .when(result["error"].isNull(), "SUCCEEDED")
            .otherwise("FAILED")
        )
        return struct(
            status.alias("status"),
            result["value"].alias("value"),
            result["error"].alias("error"),
        )

    journal.append(
        fanout_results.withColumn("_decision", decision).select(
            "fanout_id",
            "_decision.*",
            (len(branches) - completed_count).alias("skipped"),
            *(
                build_branch_result(index, outcomes[index]).alias(name)
                for index, name in enumerate(branches)
            ),
        )
    )
    return journal.read()
