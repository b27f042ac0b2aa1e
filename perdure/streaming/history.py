"""Track each execution's streamed history up to its terminal event."""

from __future__ import annotations

from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    element_at,
    expr,
    shiftright,
    struct,
    when,
)

from perdure.functions.lifecycle import TERMINAL_EVENTS
from perdure.streaming.base import KeyedJob
from perdure.streaming.state import Summary, keyed_summaries

_PAGE_BITS = 14


class HistoryProgressTracker(KeyedJob):
    """Track each execution's terminal event and whether all events up to it have arrived.

    Each history is bucketed into pages of 16,384 event numbers, each with its own state, so a long history is
    distributed across the cluster. The per-execution state holds only a few counts per page.
    """

    key = ("execution_id",)
    table_name = "progress"
    output_mode = "update"

    def _prepare(self, events: DataFrame) -> DataFrame:
        terminal_event = when(
            col("event_type").isin(*TERMINAL_EVENTS),
            struct("event_no", "event_type", "ts"),
        )
        pages = events.groupBy(
            "execution_id", shiftright("event_no", _PAGE_BITS).alias("page")
        ).agg(
            collect_set("event_no").alias("numbers"),
            F.min(terminal_event).alias("closing"),
        )
        page_counts_expr = """array(struct(
            page, size(numbers) AS seen, closing, through, size(filter(numbers, n -> n <= through)) AS counted,
            size(filter(numbers, n -> n BETWEEN 1 AND through)) AS from_one
        )) AS pages"""
        pages = pages.withColumn(
            "through", expr("coalesce(closing.event_no, array_max(numbers))")
        )
        histories = keyed_summaries(
            pages.selectExpr("execution_id", page_counts_expr), self.key, _merge_pages
        )
        received_count_expr = "aggregate(pages.from_one, 0L, (a, b) -> a + b)"
        return histories.withColumn("last", element_at("pages", -1)).selectExpr(
            *(
                "execution_id",
                "last.closing.event_type AS closing_type",
                "last.closing.ts AS closed_at",
            ),
            "aggregate(pages.counted, 0L, (a, b) -> a + b) AS event_count",
            "last.through AS last_event_no",
            f"last.closing IS NOT NULL AND {received_count_expr} >= last.through AS is_complete",
        )


def _merge_pages(histories: list[Summary]) -> Summary:
    """Keep the most complete version of each page, in order, through the first page with a terminal event."""
    versions = sorted(
        (page for history in histories for page in history["pages"]),
        key=itemgetter("page", "seen"),
    )
    pages = list({page["page"]: page for page in versions}.values())
    terminal_index = next(
        (index for index, page in enumerate(pages) if page["closing"]), len(pages)
    )
    return {"pages": pages[: terminal_index + 1]}
