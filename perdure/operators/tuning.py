"""Estimate retry limits and callback timeouts from historical data.

Both models are tables of grouped counts. They are trained in one aggregation, persisted like any other
table, scored with joins, and fully deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    log,
    struct,
)

from perdure.functions.lifecycle import is_failed_attempt
from perdure.functions.times import MICROS_PER_SECOND, micros_between
from perdure.operators.callbacks import IS_CALLBACK_START, with_first_response
from perdure.operators.joins import lookup_join
from perdure.operators.ordering import GroupOrder, running_last, total
from perdure.sources.schemas import OPERATION_KEY

# Attempt numbers are capped at this value, so this and later attempts share one recovery rate.
LATE_ATTEMPT = 4
# Prior weights (pseudo-counts): the number of examples a group needs to outweigh its parent level's rate.
ERROR_TYPE_PRIOR = 2
ATTEMPT_PRIOR = 20

# Response times are binned into log-scale buckets, each 1% wider than the previous one.
BUCKET_GROWTH = 1.01
# Minimum number of examples for a callback name to get its own timeout.
MIN_NAME_EXAMPLES = 5
# Fallback timeout when no callback has received a response yet.
DEFAULT_TIMEOUT_SECONDS = 3_600.0


def build_retry_examples(updates: DataFrame) -> DataFrame:
    """Return failed step attempts whose retry has finished, labeled `recovered` if that retry succeeded."""
    attempt_outcomes = (
        updates.filter("op_action IN ('SUCCEED', 'FAIL', 'RETRY')")
        .selectExpr(
            *OPERATION_KEY,
            "seq",
            "ts",
            "op_action",
            "error.error_type",
            "op_type = 'STEP' AND op_action = 'RETRY' AND error IS NOT NULL AS is_example",
        )
        .distinct()
    )
    order = GroupOrder(attempt_outcomes, OPERATION_KEY, ["seq"])
    previous = running_last(
        struct("seq", "ts", "error_type", "is_example"), inclusive=False
    )
    return (
        order.running(
            attempt_outcomes,
            previous=previous,
            attempt=total(is_failed_attempt(), inclusive=False),
        )
        .filter("previous.is_example")
        .selectExpr(
            *OPERATION_KEY,
            "previous.seq",
            "previous.ts",
            "previous.error_type",
            f"least(attempt, {LATE_ATTEMPT}) AS attempt",
            "op_action = 'SUCCEED' AS recovered",
        )
    )


def fit_recovery_model(examples: DataFrame) -> DataFrame:
    """Count examples and recoveries at three rollup levels: overall, by error type, and by error type and attempt."""
    return examples.rollup("error_type", "attempt").agg(
        expr("2 - grouping(error_type) - grouping(attempt) AS level"),
        count("*").alias("examples"),
        count_if("recovered").alias("recoveries"),
    )


def predict_recovery(retries: DataFrame, model: DataFrame) -> DataFrame:
    """Add the recovery `probability`.

    Each level's rate is smoothed towards its parent level's, which is also the fallback for unseen values.
    """
    overall_rate = (
        model.filter("level = 0")
        .selectExpr("(recoveries + 1) / (examples + 2)")
        .scalar()
    )
    scored = retries.withColumn("probability", coalesce(overall_rate, lit(0.5)))
    levels = (
        (["error_type"], ERROR_TYPE_PRIOR),
        (["error_type", "attempt"], ATTEMPT_PRIOR),
    )
    for features, prior in levels:
        counts = model.filter(col("level") == len(features)).select(
            *features, "examples", "recoveries"
        )
        smoothed = expr(
            f"(nvl(recoveries, 0) + {prior} * probability) / (nvl(examples, 0) + {prior})"
        )
        scored = (
            lookup_join(scored, counts, features)
            .withColumn("probability", smoothed)
            .drop("examples", "recoveries")
        )
    return scored


def build_response_examples(updates: DataFrame, signals: DataFrame) -> DataFrame:
    """Return callbacks that received a response, even a late one, with the latency in `answer_seconds`."""
    callback_starts = (
        updates.filter(IS_CALLBACK_START)
        .selectExpr("execution_id", "seq", "op_name", "callback_id", "ts AS created_at")
        .distinct()
    )
    latency_seconds = micros_between("created_at", "answer.ts") / MICROS_PER_SECOND
    return (
        with_first_response(callback_starts, signals)
        .filter("answer IS NOT NULL")
        .select(
            "execution_id",
            "seq",
            "op_name",
            "created_at",
            latency_seconds.alias("answer_seconds"),
        )
    )


def fit_timeout_model(examples: DataFrame, coverage: float = 0.9) -> DataFrame:
    """Estimate timeouts, per callback name and overall, that cover a `coverage` fraction of future responses."""
    bucket = ceil(log(BUCKET_GROWTH, greatest("answer_seconds", lit(1.0))))
    histogram = (
        examples.withColumn("bucket", bucket)
        .groupingSets([["op_name", "bucket"], ["bucket"]], "op_name", "bucket")
        .agg(expr("grouping(op_name) = 1 AS is_overall"), count("*").alias("answers"))
    )
    # Window partitions stay small: one row per bucket, under 2,000 for response times of up to ten years.
    name_window = Window.partitionBy("is_overall", "op_name")
    example_count = col("examples")
    return (
        histogram.withColumn("examples", F.sum("answers").over(name_window))
        .withColumn("answered", F.sum("answers").over(name_window.orderBy("bucket")))
        # A new response time falls below the kth smallest of n observations with probability k / (n + 1).
        .filter(col("answered") >= least(coverage * (example_count + 1), example_count))
        .filter(col("is_overall") | (example_count >= MIN_NAME_EXAMPLES))
        .groupBy("is_overall", "op_name", "examples")
        .agg(F.pow(BUCKET_GROWTH, F.min("bucket")).alias("suggested_seconds"))
    )


def suggest_timeouts(callbacks: DataFrame, model: DataFrame) -> DataFrame:
    """Add `suggested_seconds` by callback name, falling back to the overall timeout for rare or unseen names."""
    overall_timeout = model.filter("is_overall").select("suggested_seconds").scalar()
    timeouts_by_name = model.filter("NOT is_overall").select(
        "op_name", "suggested_seconds"
    )
    return lookup_join(callbacks, timeouts_by_name, "op_name").withColumn(
        "suggested_seconds",
        coalesce("suggested_seconds", overall_timeout, lit(DEFAULT_TIMEOUT_SECONDS)),
    )
