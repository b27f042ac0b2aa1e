"""Helpers for comparing a DataFrame with reference results that DuckDB computes from the same tables."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from perdure.sources.schemas import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value: Any) -> Any:
    if isinstance(value, list):
        return tuple(_normalize_value(entry) for entry in value)
    if isinstance(value, dict):
        return tuple((name, _normalize_value(entry)) for name, entry in value.items())
    return float(f"{value:.12g}") if isinstance(value, float) else value


def to_row_multiset(table: pa.Table) -> Counter:
    """Return the rows as a multiset, ignoring row and column order."""
    names = sorted(table.column_names)
    columns = (
        (
            table[name].cast(pa.int64())
            if pa.types.is_timestamp(table[name].type)
            else table[name]
        )
        for name in names
    )
    return Counter(
        zip(*(map(_normalize_value, column.to_pylist()) for column in columns))
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    actual_rows = to_row_multiset(actual)
    expected_rows = to_row_multiset(expected)
    unexpected = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert not unexpected and not missing, (
        f"columns {sorted(actual.column_names)}\n"
        f"{unexpected.total()} surplus, such as {str(sorted(unexpected, key=str)[:3]):.900}\n"
        f"{missing.total()} missing, such as {str(sorted(missing, key=str)[:3]):.900}"
    )
