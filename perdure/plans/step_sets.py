"""Executions that start a data-dependent number of independent steps and await them all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, zeroifnull

from perdure.functions.ids import operation_id
from perdure.functions.tasks import Task
from perdure.sources.ledger import Ledger, split_by_hash_range

STEP_KEY = ["execution_id", "idx"]
_STEPS_PER_RANGE = 16_384


def run_steps(executions: DataFrame, task: Task, journal: Ledger) -> DataFrame:
    """Run `task(execution, idx)` for each `idx` below an execution's `steps`, skipping journaled steps.

    Returns the journal, with each step's `op_id`, `value` and `error`. Replays are idempotent and append
    nothing. Steps are repartitioned by index range, so a very large execution is spread across the cluster.
    """
    num_partitions = int(
        executions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    steps_df = (
        executions.filter("steps > 0")
        .withColumn(
            "_first", expr(f"explode(sequence(0L, steps - 1L, {_STEPS_PER_RANGE}L))")
        )
        .repartition(num_partitions, "execution_id", "_first")
        .withColumn(
            "idx",
            expr(
                f"explode(sequence(_first, least(_first + {_STEPS_PER_RANGE}, steps) - 1))"
            ),
        )
    )
    if not journal.is_empty:
        steps_df = steps_df.join(journal.read(), STEP_KEY, "left_anti")
    op_id = operation_id(None, col("idx") + 1).alias("op_id")
    (total_steps,) = (
        executions.filter("steps > 0").agg(zeroifnull(F.sum("steps"))).first()
    )
    for batch_df in split_by_hash_range(steps_df, STEP_KEY, total_steps):
        outcomes_df = batch_df.withColumn(
            "_outcome", task(struct(*executions.columns), col("idx"))
        )
        journal.append(
            outcomes_df.select(*STEP_KEY, op_id, "_outcome.value", "_outcome.error")
        )
    return journal.read()
