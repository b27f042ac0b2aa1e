"""Helpers for building and inspecting small test DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from perdure.sources.schemas import TABLE_SCHEMAS

START = datetime(2026, 3, 1, tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def create_arrow_table(schema: str, rows: Iterable[dict[str, Any] | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts (missing columns are null). `schema` is DDL or a table name."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(TABLE_SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(schema: str, rows: Iterable[dict[str, Any] | tuple]) -> DataFrame:
    return SparkSession.active().createDataFrame(create_arrow_table(schema, rows))


def update(seq: int, action: str, op_id: str = "a", **columns: Any) -> dict[str, Any]:
    """Build a journal update row, by default for a step in execution 1 at `seq` seconds after `START`."""
    defaults = {
        "execution_id": 1,
        "op_type": "STEP",
        "ts": timestamp_at(seq),
        "received_at": timestamp_at(seq),
    }
    return {**defaults, "seq": seq, "op_id": op_id, "op_action": action, **columns}


def make_execution(execution_id: int, **columns: Any) -> dict[str, Any]:
    defaults = {
        "execution_ref": "wf/root",
        "workflow": "wf",
        "revision": 1,
        "started_at": timestamp_at(0),
    }
    return {**defaults, "execution_id": execution_id, **columns}


def write_export(export_dir: Path, **tables: list) -> str:
    """Write the given tables as Parquet and return the export directory. All other tables are written empty."""
    for table in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(table, tables.get(table, [])),
            export_dir / f"{table}.parquet",
        )
    return str(export_dir)


def values(df: DataFrame, *columns: str) -> list[Any]:
    """Collect rows sorted by the first column, as tuples or as scalars if there is only one column."""
    selected_df = df.selectExpr(*columns) if columns else df
    table = selected_df.toArrow()
    rows = sorted(
        zip(*(column.to_pylist() for column in table.columns)),
        key=lambda row: (row[0] is None, row[0], str(row)),
    )
    return [row[0] for row in rows] if table.num_columns == 1 else rows


def make_call_counter(calls_dir: Path):
    """Return two functions: one records a call from any worker process, the other lists the recorded calls."""
    calls_dir.mkdir()

    def record_call(call: Any) -> None:
        (calls_dir / uuid4().hex).write_text(str(call))

    return record_call, lambda: sorted(path.read_text() for path in calls_dir.iterdir())


def corrupt_parquet_files(
    table_dir: Path, predicate: Callable[[pa.Table], bool] = lambda _table: True
) -> Callable[[], None]:
    """Corrupt matching Parquet files to verify that they are never read. Return a function that restores them."""
    files = (
        file
        for file in table_dir.rglob("part-*.parquet")
        if pq.read_metadata(file).num_rows
    )
    original_contents = {
        file: file.read_bytes()
        for file in files
        if predicate(pq.ParquetFile(file).read())
    }
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))

    def restore() -> None:
        for file, content in original_contents.items():
            file.write_bytes(content)

    return restore
