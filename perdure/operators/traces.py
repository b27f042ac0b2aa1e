"""Build trace spans from runs and the journal, nested as invocation > operation > attempt.

All ids are deterministic hashes of the entities they identify, so rebuilding the spans is idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    lower,
    max_by,
    min_by,
    struct,
    when,
)

from perdure.functions.ids import (
    derive_trace_id,
    parse_parent_span_id,
    parse_trace_id,
    span_id,
)
from perdure.functions.lifecycle import is_terminal_update, action_to_status
from perdure.operators.attempts import get_step_attempts, get_step_starts
from perdure.operators.changes import assign_to_next_invocation
from perdure.operators.joins import lookup_join
from perdure.sources.schemas import OPERATION_KEY
from perdure.sources.storage import materialize


def _invocation_span_id() -> Column:
    return span_id(lit("invocation"), col("invocation_id").cast("string"))


def _span_name(op_type: Column) -> Column:
    return coalesce("op_name", lower("sub_type"), lower(op_type))


def _attempt_columns() -> dict[str, Column]:
    return {
        "span_name": concat(
            _span_name(lit("STEP")), lit(" attempt "), col("attempt").cast("string")
        ),
        "ended_at": col("closing.ts"),
        "status": expr(
            "CASE closing.is_failure WHEN true THEN 'FAILED' WHEN false THEN 'SUCCEEDED' END"
        ),
        "error_type": col("closing.error_type"),
    }


def _with_execution_ref(df: DataFrame, executions: DataFrame) -> DataFrame:
    return lookup_join(
        df, executions.select("execution_id", "execution_ref"), "execution_id", "inner"
    )


def build_invocation_spans(invocations: DataFrame, executions: DataFrame) -> DataFrame:
    """Build one span per run, using the header's trace id or falling back to one derived from the execution."""
    first_runs = invocations.groupBy("execution_id").agg(
        expr("min(struct(started_at, invocation_id)) AS first_run")
    )
    execution_lookup = executions.select("execution_id", "execution_ref").join(
        first_runs, "execution_id"
    )
    is_failed = col("status") == "FAILED"
    return (
        lookup_join(invocations, execution_lookup, "execution_id", "inner")
        .withColumn("given_trace", parse_trace_id("trace_header"))
        .select(
            "invocation_id",
            "execution_id",
            coalesce("given_trace", derive_trace_id("execution_ref")).alias("trace_id"),
            _invocation_span_id().alias("span_id"),
            when(
                col("given_trace").isNotNull(), parse_parent_span_id("trace_header")
            ).alias("parent_span_id"),
            expr("invocation_id = first_run.invocation_id AS is_first"),
            "started_at",
            "ended_at",
            "status",
            when(is_failed, col("error_type")).alias("error_type"),
            when(is_failed, col("error_message")).alias("error_message"),
        )
    )


def assign_updates_to_runs(updates: DataFrame, invocations: DataFrame) -> DataFrame:
    """Assign each of the handler's updates to the run that wrote it or first observed it."""
    op_updates = updates.filter("op_type != 'EXECUTION'").selectExpr(
        *OPERATION_KEY,
        "seq",
        "ts",
        "invocation_id",
        "parent_id",
        "op_name",
        "op_type",
        "sub_type",
        "op_action",
        "if(error IS NULL, NULL, struct(error.error_type)) AS error",
    )
    assigned_updates = assign_to_next_invocation(
        op_updates.distinct(), invocations
    ).select(op_updates.columns)
    return op_updates.filter("invocation_id IS NOT NULL").unionByName(assigned_updates)


def build_operation_spans(run_updates: DataFrame, executions: DataFrame) -> DataFrame:
    """Build one span per operation and run from the output of `assign_updates_to_runs`.

    An operation's first span has the id `span_id(execution_ref, op_id)`, which also appears in its log
    lines. Spans from later runs get their own ids and link back to the first.
    """
    span_fields = struct(
        _span_name(col("op_type")).alias("span_name"),
        when(is_terminal_update(), action_to_status())
        .otherwise("PENDING")
        .alias("status"),
        when(is_terminal_update(), col("ts")).alias("ended_at"),
        when(is_terminal_update(), col("error.error_type")).alias("error_type"),
        "parent_id",
    )
    op_runs = materialize(
        run_updates.groupBy(*OPERATION_KEY, "invocation_id")
        .agg(
            F.min("seq").alias("seq"),
            min_by("ts", "seq").alias("started_at"),
            max_by(span_fields, "seq").alias("at"),
        )
        .select(*OPERATION_KEY, "invocation_id", "seq", "started_at", "at.*")
    )
    multi_run_ops = (
        op_runs.groupBy(*OPERATION_KEY)
        .agg(F.min("seq").alias("first_seq"), count("*").alias("visits"))
        .filter("visits > 1")
    )
    op_runs = lookup_join(op_runs, multi_run_ops, OPERATION_KEY).withColumn(
        "continues", expr("seq > first_seq")
    )
    continued_parents = op_runs.filter("continues").selectExpr(
        "execution_id",
        "op_id AS parent_id",
        "invocation_id",
        "true AS parent_continues",
    )

    def resolve_span_id(op_id_col: str, continues_col: str) -> Column:
        continuation_id = span_id(
            "execution_ref", op_id_col, concat_ws("/", "execution_id", "invocation_id")
        )
        return when(col(continues_col), continuation_id).otherwise(
            span_id("execution_ref", op_id_col)
        )

    with_parent_flags = lookup_join(
        op_runs, continued_parents, ["execution_id", "parent_id", "invocation_id"]
    )
    return _with_execution_ref(with_parent_flags, executions).select(
        *OPERATION_KEY,
        "invocation_id",
        "span_name",
        "status",
        resolve_span_id("op_id", "continues").alias("span_id"),
        when(col("continues"), span_id("execution_ref", "op_id")).alias("link_span_id"),
        resolve_span_id("parent_id", "parent_continues").alias("parent_span_id"),
        derive_trace_id("execution_ref").alias("trace_id"),
        "started_at",
        "ended_at",
        "error_type",
    )


def build_attempt_spans(updates: DataFrame) -> DataFrame:
    """Build one span per step attempt, across runs."""
    return (
        get_step_attempts(updates)
        .withColumns(_attempt_columns())
        .selectExpr(
            *OPERATION_KEY,
            "attempt",
            "span_name",
            "started_at",
            "ended_at",
            "status AS outcome",
            "error_type",
        )
    )


def build_all_spans(
    updates: DataFrame, invocations: DataFrame, executions: DataFrame
) -> DataFrame:
    """Union all spans into one table, with `kind` set to INVOCATION, OPERATION or ATTEMPT.

    An operation span's parent is its context, or its run if it has none. If the operation is still open,
    its span ends when the run does. Each step start produces an attempt span, whose parent is the step's
    span in the same run.
    """
    invocation_spans = materialize(build_invocation_spans(invocations, executions))
    run_updates = materialize(assign_updates_to_runs(updates, invocations))
    run_context = invocation_spans.selectExpr(
        "execution_id", "invocation_id", "struct(trace_id, ended_at) AS run"
    )
    operation_spans = materialize(
        lookup_join(
            build_operation_spans(run_updates, executions),
            run_context,
            ["execution_id", "invocation_id"],
        )
        .withColumns(
            {
                "trace_id": coalesce("run.trace_id", "trace_id"),
                "parent_span_id": coalesce("parent_span_id", _invocation_span_id()),
                "ended_at": coalesce("ended_at", "run.ended_at"),
            }
        )
        .drop("run")
    )
    join_keys = [*OPERATION_KEY, "invocation_id"]
    parent_spans = operation_spans.selectExpr(
        *join_keys, "trace_id", "span_id AS parent_span_id"
    )
    attempt_spans = lookup_join(
        get_step_starts(run_updates), parent_spans, join_keys, "inner"
    ).select(
        *parent_spans.columns,
        span_id("parent_span_id", col("seq").cast("string")).alias("span_id"),
        col("ts").alias("started_at"),
        "attempt",
        *(column.alias(name) for name, column in _attempt_columns().items()),
    )
    return (
        invocation_spans.withColumns(
            {"kind": lit("INVOCATION"), "span_name": lit("invocation")}
        )
        .unionByName(
            operation_spans.withColumn("kind", lit("OPERATION")),
            allowMissingColumns=True,
        )
        .unionByName(
            attempt_spans.withColumn("kind", lit("ATTEMPT")), allowMissingColumns=True
        )
    )


def summarize_traces(spans: DataFrame) -> DataFrame:
    """Aggregate `build_all_spans` output into span counts and a time range for each execution that has run."""
    return (
        spans.groupBy("execution_id")
        .agg(
            expr("count_if(kind = 'INVOCATION') AS invocation_spans"),
            expr("count_if(kind = 'OPERATION') AS operation_spans"),
            expr("count(link_span_id) AS linked_spans"),
            expr("count_if(kind = 'ATTEMPT') AS attempt_spans"),
            expr("min(started_at) FILTER (WHERE kind = 'INVOCATION') AS started_at"),
            expr("max(ended_at) FILTER (WHERE kind = 'INVOCATION') AS ended_at"),
        )
        .filter("invocation_spans > 0")
    )
