"""Chained invokes between executions: match requests to responses and build call trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    row_number,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from perdure.functions.lifecycle import action_to_status
from perdure.functions.times import micros_between, add_seconds
from perdure.operators.forest import traverse_ancestors
from perdure.operators.joins import lookup_join
from perdure.operators.journal import (
    get_execution_ends,
    first_where,
    aggregate_operations,
)
from perdure.operators.ordering import running_last, position, running, running_min
from perdure.sources.schemas import OPERATION_KEY
from perdure.sources.storage import new_scratch_path, write_table

IS_INVOKE_START = "op_type = 'CHAINED_INVOKE' AND op_action = 'START'"

# Each level of the response search splits a range of terminal updates into 16 buckets.
_BITS_PER_LEVEL = 4


def get_callee_responses(executions: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each calling operation's earliest callee, with the callee's first terminal update in `end`."""
    callees = (
        executions.filter(
            "caller_execution_id IS NOT NULL AND caller_op_id IS NOT NULL"
        )
        .groupBy("caller_execution_id", "caller_op_id")
        .agg(F.min(struct("started_at", "execution_id", "tenant")).alias("callee"))
        .select("caller_execution_id", "caller_op_id", "callee.*")
    )
    return callees.join(
        get_execution_ends(updates, first=True), "execution_id", "left"
    ).selectExpr(
        "caller_execution_id AS execution_id",
        "caller_op_id AS op_id",
        "execution_id AS callee_id",
        "tenant",
        "end",
    )


def correlate_invokes(updates: DataFrame, executions: DataFrame) -> DataFrame:
    """Join each invoke to its callee's outcome; `delivered` is false if the caller never recorded that outcome."""
    request = first_where(expr(IS_INVOKE_START), struct("function_name", "ts"))
    invokes = aggregate_operations(updates, request=request).filter(
        "request IS NOT NULL"
    )
    return invokes.join(
        get_callee_responses(executions, updates), list(OPERATION_KEY), "left"
    ).select(
        *OPERATION_KEY,
        "request.function_name",
        "callee_id",
        "tenant",
        expr(
            "coalesce(end.status, if(callee_id IS NULL, 'UNMATCHED', 'RUNNING')) AS outcome"
        ),
        "end.payload",
        "end.error_type",
        micros_between("request.ts", "end.ts").alias("latency_micros"),
        expr("status AS caller_status"),
        expr("status = end.status AS delivered"),
    )


def match_responses(messages: DataFrame, timeout_seconds: int) -> DataFrame:
    """Match each request to its `response`: the operation's next terminal update, by `seq`, with `ts <= due_at`.

    `messages` contains the START and terminal updates of invokes. A lookahead resolves a request when the
    next terminal update meets the deadline, or when none does. A search is needed only when the next one
    is late but a later one, because of clock skew, is on time.
    """
    is_request = col("op_action") == "START"
    terminal_update = when(
        ~is_request,
        struct("seq", "ts", action_to_status().alias("status"), "error_type"),
    )
    messages = messages.distinct()
    needs_search = expr("(response.ts > due_at AND earliest <= due_at) IS TRUE")
    requests, metrics = write_table(
        running(
            messages,
            OPERATION_KEY,
            ["seq"],
            reverse=True,
            response=running_last(terminal_update),
            earliest=running_min(terminal_update["ts"]),
        )
        .filter(is_request)
        .withColumn("due_at", add_seconds("ts", timeout_seconds)),
        new_scratch_path(messages.sparkSession),
        tangled=count_if(needs_search),
    )
    columns = [*OPERATION_KEY, "seq", "ts", "function_name", "due_at"]
    resolved = requests.filter(~needs_search).selectExpr(
        *columns, "if(response.ts <= due_at, response, NULL) AS response"
    )
    if not metrics["tangled"]:
        return resolved
    terminal_updates = messages.filter(~is_request).select(
        *OPERATION_KEY, "seq", terminal_update.alias("end")
    )
    return resolved.unionByName(
        _find_first_end_before_deadline(
            requests.filter(needs_search).select(columns), terminal_updates
        )
    )


def _find_first_end_before_deadline(
    requests: DataFrame, terminal_updates: DataFrame
) -> DataFrame:
    """Find each request's response by searching progressively smaller buckets, avoiding an all-pairs join.

    A bucket is a candidate if it extends past the request and contains a terminal update that meets the
    deadline. Only the first candidate can be a false positive, when that update precedes the request, so
    keeping two candidates per level is enough.
    """
    relevant_updates = lookup_join(
        terminal_updates,
        requests.select(*OPERATION_KEY).distinct(),
        OPERATION_KEY,
        "left_semi",
    )
    numbered, metrics = write_table(
        running(relevant_updates, OPERATION_KEY, ["seq"], turn=position()),
        new_scratch_path(terminal_updates.sparkSession),
        most=F.max("turn"),
    )
    bucket_window = Window.partitionBy(*OPERATION_KEY, "seq").orderBy("part")
    candidates = requests.withColumn("run", lit(0))
    for shift in reversed(range(0, metrics["most"].bit_length(), _BITS_PER_LEVEL)):
        buckets = numbered.groupBy(
            *OPERATION_KEY,
            shiftright("turn", shift + _BITS_PER_LEVEL).alias("run"),
            shiftright("turn", shift).alias("part"),
        ).agg(F.max("end").alias("response"), F.min("end.ts").alias("earliest"))
        candidates = (
            lookup_join(
                candidates.select(*requests.columns, "run"),
                buckets,
                [*OPERATION_KEY, "run"],
                "inner",
            )
            .filter("response.seq > seq AND earliest <= due_at")
            .withColumns({"rank": row_number().over(bucket_window), "run": col("part")})
            .filter("rank <= 2")
        )
    return candidates.filter("rank = 1").select(*requests.columns, "response")


def build_call_trees(executions: DataFrame, invocations: DataFrame) -> DataFrame:
    """Return each execution's root and depth, with the execution and invocation counts of its subtree."""
    invocation_counts = invocations.groupBy("execution_id").agg(
        count("*").alias("runs")
    )
    hierarchy = traverse_ancestors(
        executions.select("execution_id", "caller_execution_id").join(
            invocation_counts, "execution_id", "left"
        ),
        "execution_id",
        "caller_execution_id",
        top=col("execution_id"),
        sums={"tree_executions": lit(1), "tree_invocations": zeroifnull("runs")},
    )
    return hierarchy.selectExpr(
        "execution_id",
        "top AS origin_id",
        "depth",
        "tree_executions",
        "tree_invocations",
    )
