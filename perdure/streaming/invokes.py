"""Match streamed function invocation requests to their responses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, unix_micros

from perdure.functions.lifecycle import is_terminal_update, action_to_status
from perdure.functions.times import MICROS_PER_SECOND
from perdure.functions.validation import validate_seconds
from perdure.sources.schemas import OPERATION_KEY, UPDATE_KEY
from perdure.streaming.base import TimedJob
from perdure.streaming.state import Alarm, Summary, keyed_summaries


class InvokeResponseTracker(TimedJob):
    """Track each request's outcome: its response status, or WAITING and then OVERDUE after `patience_seconds`.

    Deduplicated requests and terminal updates are matched per operation in a stream-stream join, so they may arrive
    in either order with any delay. Each request keeps the first response whose event time is within the timeout.
    Such a response replaces OVERDUE even if it arrives late.
    """

    key = UPDATE_KEY

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        patience_seconds: int = 900,
        as_of: datetime | None = None,
    ):
        super().__init__(spark, folder, as_of)
        validate_seconds("patience_seconds", patience_seconds)
        self.patience_seconds = patience_seconds

    def _prepare(self, updates: DataFrame) -> DataFrame:
        invokes = updates.filter("op_type = 'CHAINED_INVOKE'")
        timeout_micros = self.patience_seconds * MICROS_PER_SECOND
        requests = invokes.filter("op_action = 'START'").selectExpr(
            *UPDATE_KEY,
            "op_id",
            "function_name",
            f"unix_micros(ts) + {timeout_micros}L AS due_at",
        )
        response = struct(
            "seq",
            unix_micros("ts").alias("at"),
            action_to_status().alias("status"),
            "error.error_type",
        )
        responses = invokes.filter(is_terminal_update()).select(
            *OPERATION_KEY, response.alias("response")
        )
        matched = requests.dropDuplicates().join(
            responses.dropDuplicates(), list(OPERATION_KEY)
        )
        candidates = matched.filter(
            "response.seq > seq AND response.at <= due_at"
        ).unionByName(requests, True)
        return keyed_summaries(
            candidates,
            self.key,
            _select_first_response,
            alarm=Alarm(self.clock, _get_overdue_time),
        ).selectExpr(
            *(*UPDATE_KEY, "op_id", "function_name"),
            "coalesce(response.status, if(due_at < unix_micros(now), 'OVERDUE', 'WAITING')) AS outcome",
            *(
                "response.error_type",
                f"response.at - due_at + {timeout_micros}L AS latency_micros",
            ),
        )


def _select_first_response(candidates: list[Summary]) -> Summary:
    matched = (request for request in candidates if request["response"])
    return min(
        matched, key=lambda request: request["response"]["seq"], default=candidates[0]
    )


def _get_overdue_time(request: Summary) -> int | None:
    return None if request["response"] else request["due_at"] + 1
