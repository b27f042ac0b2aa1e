"""Incremental handler runs over point-in-time snapshots of an export."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from perdure.functions.times import timestamp_lit
from perdure.plans.runner import HandlerRunner


def run_at(
    runner: HandlerRunner,
    run_times: Sequence[datetime],
    executions: DataFrame,
    signals: DataFrame | None = None,
    responses: DataFrame | None = None,
) -> DataFrame:
    """Run the handler at each of `run_times` with inputs filtered as of that time. The final run is unfiltered."""
    for as_of in run_times[:-1]:
        runner.run(
            filter_as_of(as_of, executions, "started_at"),
            as_of,
            filter_as_of(as_of, signals, "ts"),
            filter_as_of(as_of, responses, "end.ts"),
        )
    return runner.run(executions, run_times[-1], signals, responses)


def filter_as_of(
    as_of: datetime, df: DataFrame | None, timestamp_col: str
) -> DataFrame | None:
    return None if df is None else df.filter(col(timestamp_col) <= timestamp_lit(as_of))
