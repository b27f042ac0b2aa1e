"""Deterministic operation, trace and span ids that are stable across replays."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_substr,
    sha2,
    substring,
    translate,
)

_WHITESPACE_PATTERN = r"[\x00-\x20]*"


def operation_id(scope_id: Column | None, call_no: Column | int) -> Column:
    """Return the id of a scope's nth call (1-based). The root scope has a null id."""
    return sha2(
        concat_ws("-", lit(scope_id).cast("string"), lit(call_no).cast("string")), 256
    )


def operation_id_sql(scope_id: str, call_no: str) -> str:
    """Return the SQL equivalent of `operation_id`. Both arguments are SQL expressions."""
    return f"sha2(concat_ws('-', {scope_id}, string({call_no})), 256)"


def operation_id_str(scope_id: str | None, call_no: int) -> str:
    """Compute `operation_id` in plain Python, for a call that is known before any data is read."""
    hash_input = str(call_no) if scope_id is None else f"{scope_id}-{call_no}"
    return hashlib.sha256(hash_input.encode()).hexdigest()


def span_id(*parts: Column | str) -> Column:
    """Hash `parts` to a span id of 16 hex digits, or return null if any part is null."""
    delimited_parts = [item for part in parts for item in (lit(":"), part)]
    return substring(sha2(concat(*delimited_parts[1:]), 256), 1, 16)


def derive_trace_id(execution_ref: Column | str) -> Column:
    """Derive a fallback trace id for an execution that was not given one."""
    return substring(sha2(execution_ref, 256), 1, 32)


def _extract_header_field(header: Column | str, key: str) -> Column:
    """Extract the last value for `key` from a `key=value;key=value` header, trimmed and lowercased."""
    pattern = rf"(?s)^(?:.*;)?{_WHITESPACE_PATTERN}{key}{_WHITESPACE_PATTERN}={_WHITESPACE_PATTERN}([^;]*?){_WHITESPACE_PATTERN}(?:;|\z)"
    return lower(regexp_extract(header, pattern, 1))


def _match_hex_digits(text: Column, num_digits: int) -> Column:
    return regexp_substr(text, lit(rf"^[0-9a-f]{{{num_digits}}}\z"))


def parse_trace_id(header: Column | str) -> Column:
    """Parse the trace id from a header such as `Root=1-<8 hex>-<24 hex>;Parent=<16 hex>`; null if invalid."""
    raw_trace_id = regexp_extract(
        _extract_header_field(header, "Root"), r"(?s)^1-(.*)", 1
    )
    return _match_hex_digits(translate(raw_trace_id, "-", ""), 32)


def parse_parent_span_id(header: Column | str) -> Column:
    """Parse the parent span id from a trace header; null if invalid. Only meaningful with a valid trace id."""
    return _match_hex_digits(_extract_header_field(header, "Parent"), 16)
