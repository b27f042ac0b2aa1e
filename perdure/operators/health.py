"""Fleet-wide health reports on operation durations, execution outcomes and error sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    posexplode,
    regexp_replace,
    when,
    zeroifnull,
)

from perdure.functions.errors import RETRYABLE_CLASSES, classify_api_error, parse_frame
from perdure.functions.lifecycle import TERMINAL_EVENTS, is_terminal
from perdure.functions.times import micros_between, to_utc_date
from perdure.operators.joins import lookup_join
from perdure.operators.journal import (
    get_execution_ends,
    filter_handler_calls,
    aggregate_operations,
)
from perdure.operators.ordering import running_last, running
from perdure.sources.schemas import UPDATE_KEY

# Percentiles have a rank error of at most 1 in 10,000; HLL sketches have a standard error of about 0.6%.
PERCENTILE_ACCURACY = 10_000
SKETCH_LOG_SIZE = 15


def _get_operations_with_workflow(
    updates: DataFrame, executions: DataFrame
) -> DataFrame:
    return lookup_join(
        aggregate_operations(updates),
        executions.select("execution_id", "workflow"),
        "execution_id",
        "inner",
    )


def compute_duration_stats(
    updates: DataFrame, executions: DataFrame, now: Column
) -> DataFrame:
    """Compute mean and max duration per workflow, type and name, measuring open operations up to `now`.

    The numeric suffix is stripped from each name so that the iterations of a map are grouped together.
    """
    duration_micros = micros_between(
        "started_at", when(is_terminal(), col("updated_at")).otherwise(now)
    )
    return (
        filter_handler_calls(_get_operations_with_workflow(updates, executions))
        .groupBy(
            "workflow",
            "op_type",
            regexp_replace("op_name", r"-[0-9]+\z", "").alias("base_name"),
        )
        .agg(
            count("*").alias("operation_count"),
            count_if(~is_terminal()).alias("open_count"),
            avg(duration_micros).alias("mean_micros"),
            F.max(duration_micros).alias("max_micros"),
        )
    )


def estimate_duration_quantiles(
    updates: DataFrame, executions: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate duration quantiles, in microseconds, of finished operations per workflow and type."""
    duration_micros = micros_between("started_at", "updated_at")
    estimates = percentile_approx(
        duration_micros, list(quantiles.values()), PERCENTILE_ACCURACY
    )
    return (
        _get_operations_with_workflow(updates, executions)
        .filter(is_terminal())
        .groupBy("workflow", "op_type")
        .agg(
            count("*").alias("operation_count"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def compute_daily_health(
    executions: DataFrame, invocations: DataFrame, updates: DataFrame, events: DataFrame
) -> DataFrame:
    """Aggregate execution outcomes and usage per revision and start day, preferring the journal to the history."""
    terminal_events = (
        events.filter(col("event_type").isin(*TERMINAL_EVENTS))
        .groupBy("execution_id")
        .agg(expr("max_by(struct(event_type, ts), event_no) AS closing"))
    )
    invocation_stats = invocations.groupBy("execution_id").agg(
        count("*").alias("runs"),
        F.sum(micros_between("started_at", "ended_at")).alias("busy"),
    )
    is_success = expr(
        "coalesce(end.status = 'SUCCEEDED', closing.event_type = 'EXECUTION_SUCCEEDED')"
    )
    elapsed_micros = micros_between("started_at", coalesce("end.ts", "closing.ts"))
    return (
        executions.join(get_execution_ends(updates), "execution_id", "left")
        .join(terminal_events, "execution_id", "left")
        .join(invocation_stats, "execution_id", "left")
        .groupBy("workflow", "revision", to_utc_date("started_at").alias("start_day"))
        .agg(
            count("*").alias("execution_count"),
            count_if(is_success).alias("succeeded"),
            count_if(~is_success).alias("failed"),
            count_if(is_success.isNull()).alias("pending"),
            zeroifnull(F.sum("runs")).alias("invocation_count"),
            zeroifnull(F.sum("busy")).alias("busy_micros"),
            zeroifnull(F.sum(elapsed_micros)).alias("elapsed_micros"),
        )
    )


def estimate_error_impact(updates: DataFrame, executions: DataFrame) -> DataFrame:
    """Estimate the distinct executions and tenants affected by each error type, per UTC day and overall.

    The overall rows have a null `error_day`. They merge the daily HLL sketches, so the journal is read once.
    """
    errors = (
        updates.filter("error.error_type IS NOT NULL")
        .select(*UPDATE_KEY, "error.error_type", to_utc_date("ts").alias("error_day"))
        .distinct()
    )
    # HLL sketches ignore empty strings, so prefix each tenant name; a null tenant stays null.
    tenants = executions.selectExpr("execution_id", "'tenant:' || tenant AS tenant")
    daily_sketches = (
        lookup_join(errors, tenants, "execution_id")
        .groupBy("error_type", "error_day")
        .agg(
            count("*").alias("errors"),
            hll_sketch_agg("execution_id", SKETCH_LOG_SIZE).alias("executions"),
            hll_sketch_agg("tenant", SKETCH_LOG_SIZE).alias("tenants"),
        )
    )
    return daily_sketches.groupingSets(
        [["error_type", "error_day"], ["error_type"]], "error_type", "error_day"
    ).agg(
        F.sum("errors").alias("error_count"),
        hll_sketch_estimate(hll_union_agg("executions")).alias("execution_estimate"),
        hll_sketch_estimate(hll_union_agg("tenants")).alias("tenant_estimate"),
    )


def count_stack_frames(updates: DataFrame) -> DataFrame:
    """Count stack frames per error type and code location. Malformed frames are grouped together."""
    frames = (
        updates.filter("size(error.stack_trace) > 0")
        .select(*UPDATE_KEY, "error.error_type", "error.stack_trace")
        .distinct()
        .select(
            "execution_id",
            "error_type",
            posexplode("stack_trace").alias("depth", "frame"),
        )
        .withColumn("place", parse_frame(col("frame")))
    )
    location_cols = (
        "place.class_name",
        "place.method_name",
        "place.file_name",
        "place.line_no",
    )
    return frames.groupBy("error_type", *location_cols).agg(
        count("*").alias("frame_count"),
        count_if(col("depth") == 0).alias("top_count"),
        count_distinct("execution_id").alias("execution_count"),
    )


def get_failed_checkpoints(invocations: DataFrame) -> DataFrame:
    """Return invocations whose checkpoint call failed, with the error class and the next invocation, if any."""
    http_status = col("http_status")
    error_class = when(
        http_status.isNotNull(),
        classify_api_error(col("error_type"), col("error_message"), http_status),
    )
    classified = invocations.select(
        "execution_id", "started_at", "invocation_id", error_class.alias("error_class")
    )
    next_id = running_last(col("invocation_id"), inclusive=False)
    return (
        running(
            classified,
            ["execution_id"],
            ["started_at", "invocation_id"],
            reverse=True,
            next_invocation_id=next_id,
        )
        .filter("error_class IS NOT NULL")
        .select(
            "invocation_id",
            "error_class",
            col("error_class").isin(*RETRYABLE_CLASSES).alias("retryable"),
            "next_invocation_id",
        )
    )
