"""Helpers for building error structs, parsing stack frames and classifying API errors."""

from __future__ import annotations

import traceback
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, split, struct, when

# Error types indicating that the encryption key is unusable. These are not retryable.
KEY_ERROR_TYPES = (
    "KMSAccessDeniedException",
    "KMSDisabledException",
    "KMSInvalidStateException",
    "KMSNotFoundException",
)
# Error type and message prefix that identify a stale checkpoint token.
STALE_TOKEN_TYPE = "InvalidParameterValueException"
STALE_TOKEN_MESSAGE = "Invalid Checkpoint Token"
TOO_MANY_REQUESTS = 429
RETRYABLE_CLASSES = ("TRANSIENT", "STALE_TOKEN")

_FRAME_PATTERN = r"^[^|]*\|[^|]*\|[^|]*\|-?[0-9]{1,9}\z"


def error(error_type: Column | str, message: Column | str | None = None) -> Column:
    """Build an error struct in the journal's schema. String arguments are literals, not column names."""
    return struct(
        lit(error_type).alias("error_type"),
        lit(message).cast("string").alias("error_message"),
        expr("CAST(NULL AS string) AS error_data"),
        expr("CAST(NULL AS array<string>) AS stack_trace"),
    )


def serialize_exception(exception: BaseException) -> dict[str, Any]:
    """Convert a Python exception to the journal's error schema, with the innermost stack frame first."""
    frames = [
        f"{frame.f_globals.get('__name__')}|{frame.f_code.co_name}|{frame.f_code.co_filename}|{line_no}"
        for frame, line_no in traceback.walk_tb(exception.__traceback__)
    ]
    return {
        "error_type": type(exception).__name__,
        "error_message": str(exception).encode(errors="replace").decode(),
        "error_data": None,
        "stack_trace": frames[::-1],
    }


def parse_frame(frame: Column) -> Column:
    """Parse a `class|method|file|line` stack frame into a struct, or return null if it is malformed."""
    fields = split(frame, r"\|")
    return when(
        frame.rlike(_FRAME_PATTERN),
        struct(
            fields[0].alias("class_name"),
            fields[1].alias("method_name"),
            fields[2].alias("file_name"),
            fields[3].cast("int").alias("line_no"),
        ),
    )


def classify_api_error(
    error_type: Column, message: Column, http_status: Column
) -> Column:
    """Classify an error as KEY_ERROR, TRANSIENT, STALE_TOKEN or CLIENT_ERROR. Retry only `RETRYABLE_CLASSES`."""
    return (
        when(error_type.isin(*KEY_ERROR_TYPES), "KEY_ERROR")
        .when(
            (http_status == TOO_MANY_REQUESTS) | ~http_status.between(400, 499),
            "TRANSIENT",
        )
        .when(
            (error_type == STALE_TOKEN_TYPE) & message.startswith(STALE_TOKEN_MESSAGE),
            "STALE_TOKEN",
        )
        .otherwise("CLIENT_ERROR")
    )
