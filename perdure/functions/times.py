"""Timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Sentinels for runs without time bounds: earlier than any recorded timestamp, and later than any timer.
MIN_TIMESTAMP = datetime(1900, 1, 2, tzinfo=UTC)
MAX_TIMESTAMP = datetime(9999, 1, 1, tzinfo=UTC)


def epoch_micros(dt: datetime) -> int:
    if dt.tzinfo is None:
        raise ValueError(f"{dt} needs a time zone")
    return (dt - datetime.fromtimestamp(0, UTC)) // timedelta(microseconds=1)


def timestamp_lit(dt: datetime) -> Column:
    return timestamp_micros(lit(epoch_micros(dt)))


def add_seconds(timestamp: Column | str, seconds: Column | str | int) -> Column:
    seconds = col(seconds) if isinstance(seconds, str) else lit(seconds)
    return timestamp_micros(
        unix_micros(timestamp) + seconds.cast("bigint") * MICROS_PER_SECOND
    )


def deadline(start: Column | str, seconds: Column | str) -> Column:
    """Return the time at which a timeout expires. A null or sub-second timeout means no limit and returns null."""
    seconds = col(seconds) if isinstance(seconds, str) else seconds
    return when(seconds >= 1, add_seconds(start, seconds))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def to_utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def time_range_filters(time_col: str, cutoffs: Sequence[datetime]) -> list[Column]:
    """Return filters that split rows into ranges at ascending `cutoffs`. A row at a cutoff falls in the later range."""
    before_cutoff = [
        lit(False),
        *(col(time_col) < timestamp_lit(cutoff) for cutoff in cutoffs),
        lit(True),
    ]
    return [
        ~before_start & before_end
        for before_start, before_end in pairwise(before_cutoff)
    ]
