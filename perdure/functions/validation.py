"""Validation of names, durations and counts, both for Python arguments and as column expressions over stored rows."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, expr, length, when

from perdure.functions.lifecycle import OP_TYPES, STATUS_BY_ACTION, sub_type_to_op_type

MAX_NAME_LENGTH = 256
# A submit-and-wait call names its two child operations by appending these suffixes to its own name.
CALLBACK_SUFFIX = "-callback"
SUBMITTER_SUFFIX = "-submitter"
MAX_CALLBACK_NAME_LENGTH = MAX_NAME_LENGTH - len(SUBMITTER_SUFFIX)

_NON_PRINTABLE_PATTERN = r"[^\x20-\x7e]"


def validate_name(name: str | None, max_length: int = MAX_NAME_LENGTH) -> None:
    if name is not None and (
        not 0 < len(name) <= max_length or re.search(_NON_PRINTABLE_PATTERN, name)
    ):
        raise ValueError(
            f"a name must be 1 to {max_length} printable ASCII characters, not {name!r}"
        )


def validate_seconds(param_name: str, seconds: float | Column | None) -> None:
    """Raise ValueError for a duration under one second. Columns are skipped, as their values are only known per row."""
    if isinstance(seconds, (int, float)) and not seconds >= 1:
        raise ValueError(f"{param_name} must be at least one second, not {seconds}")


def validate_count(param_name: str, count: int | Column | None) -> None:
    if isinstance(count, int) and count < 1:
        raise ValueError(f"{param_name} must be at least 1, not {count}")


def _violated_rules(**rules: Column) -> Column:
    """Return an array with the names of the rules whose violation condition is true, in argument order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in rules.items()))
    )


def update_violations() -> Column:
    """Return the names of the rules that a journal update violates, or an empty array if it is valid."""
    op_name = col("op_name")
    return _violated_rules(
        TYPE=~col("op_type").isin(*OP_TYPES),
        ACTION=~col("op_action").isin(*STATUS_BY_ACTION),
        SUBTYPE=col("sub_type").isNotNull()
        & ~sub_type_to_op_type().eqNullSafe(col("op_type")),
        NAME=~length(op_name).between(1, MAX_NAME_LENGTH)
        | op_name.rlike(_NON_PRINTABLE_PATTERN),
        DURATION=expr("""
            least(wait_seconds, delay_seconds, timeout_seconds, heartbeat_seconds) < 1
            OR (op_type = 'WAIT' AND op_action = 'START' AND wait_seconds IS NULL)
            OR (op_action = 'RETRY' AND delay_seconds IS NULL)
        """),
    )


def call_violations() -> Column:
    """Return the names of the rules that a deployed call violates, or an empty array if it is valid."""
    op_name = col("op_name")
    adds_suffix = col("sub_type") == "WaitForCallback"
    return _violated_rules(
        SUBTYPE=sub_type_to_op_type().isNull(),
        NAME_EMPTY=op_name == "",
        NAME_LENGTH=length(op_name)
        > when(adds_suffix, MAX_CALLBACK_NAME_LENGTH).otherwise(MAX_NAME_LENGTH),
        NAME_CHARS=op_name.rlike(_NON_PRINTABLE_PATTERN),
        DURATION=expr("""
            least(wait_seconds, timeout_seconds, heartbeat_seconds) < 1
            OR (sub_type = 'Wait' AND wait_seconds IS NULL)
        """),
        COUNT=expr("least(max_attempts, max_concurrency) < 1"),
    )
