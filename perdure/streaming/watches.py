"""Maintain each watch's state over a stream of checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import element_at

from perdure.plans.conditions import CHECK_ORDER, Condition, evaluate_checks
from perdure.streaming.base import KeyedJob
from perdure.streaming.state import Summary, earliest, keyed_summaries


class StreamingWatchEvaluator(KeyedJob):
    """Evaluate a condition for each watch, ordering readings by event time rather than arrival time.

    The state holds each watch's earliest readings, up to the attempt limit. Later readings cannot
    affect the result, so the state stays bounded even if a watch is polled indefinitely.
    """

    key = ("watch_id",)
    table_name = "watches"

    def __init__(self, spark: SparkSession, folder: str, condition: Condition):
        super().__init__(spark, folder)
        self.condition = condition

    def _prepare(self, readings: DataFrame) -> DataFrame:
        max_attempts = self.condition.wait.max_attempts

        def merge_readings(states: list[Summary]) -> Summary:
            return {
                "readings": earliest(
                    [state["readings"] for state in states], CHECK_ORDER, max_attempts
                )
            }

        partials = readings.selectExpr(
            "watch_id", "array(struct(* EXCEPT (watch_id))) AS readings"
        )
        latest_result = element_at(evaluate_checks(self.condition), -1).alias(
            "standing"
        )
        return (
            keyed_summaries(partials, self.key, merge_readings)
            .select("watch_id", latest_result)
            .select("watch_id", "standing.*")
        )
