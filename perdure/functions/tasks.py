"""Tasks: the per-row functions that steps, maps and retries execute.

A task maps columns to an *outcome*, a `struct<value, error>` with at most one field set. Failures are
captured as data, so a failing row never affects other rows or the job. Write a task with `build_outcome`
and `require` to stay in the JVM, or wrap a Python function with `python_task`. Spark cannot catch exceptions
raised by column expressions, so column tasks should use the `try_` functions on potentially invalid values.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, coalesce, lit, struct, to_json, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from perdure.functions.errors import serialize_exception, error
from perdure.sources.schemas import ERROR_SCHEMA

Task = Callable[..., Column]


def require(
    condition: Column, error_type: Column | str, message: Column | str | None = None
) -> Column:
    """Return an error struct if `condition` is false or null, and null otherwise."""
    return when(~condition.eqNullSafe(True), error(error_type, message))


def build_outcome(value: Column, *requirements: Column) -> Column:
    """Build an outcome with the first failed requirement's error, or with `value`, evaluated only if all pass."""
    first_error = coalesce(*requirements, lit(None).cast(ERROR_SCHEMA))
    return struct(
        when(first_error.isNull(), value).alias("value"), first_error.alias("error")
    )


def outcome_type(return_type: str) -> DataType:
    return DataType.fromDDL(f"struct<value: {return_type}, error: {ERROR_SCHEMA}>")


def call_safely(
    func: Callable[..., Any], args: tuple, value_type: pa.DataType
) -> dict[str, Any]:
    """Call `func` and return its outcome. An exception or a result that does not fit `value_type` fails only this call."""
    try:
        return {"value": pa.scalar(func(*args), value_type).as_py(), "error": None}
    except Exception as exception:
        return {"value": None, "error": serialize_exception(exception)}


class TaskLogger:
    """Placeholder task argument that is replaced by a per-attempt logger, which the task calls with each message.

    Column tasks can log a column; null values produce no log line. The outcome of a task that takes a logger has an
    extra `lines` field containing a JSON array of (severity, message) pairs.
    """

    def __init__(self) -> None:
        self.lines: list[tuple[str, Any]] = []

    def __call__(self, message: Any, severity: str = "INFO") -> None:
        self.lines.append((severity, message))


def has_logger_arg(args: Sequence[Any]) -> bool:
    return any(isinstance(arg, TaskLogger) for arg in args)


class PythonTask:
    """Runs a row-wise Python function as an Arrow UDF, catching exceptions per row."""

    def __init__(self, function: Callable[..., Any], returns: str):
        self.function = function
        self.returns = returns

    def __call__(
        self, *args: Column | TaskLogger, where: Column | bool = True
    ) -> Column:
        func = self.function
        result_type = outcome_type(self.returns)
        logger_mask = [isinstance(arg, TaskLogger) for arg in args]
        result_type = (
            result_type.add("lines", "string") if any(logger_mask) else result_type
        )
        value_type = to_arrow_type(result_type).field("value").type

        def process_row(values: tuple) -> dict[str, Any]:
            if not any(logger_mask):
                return call_safely(func, values, value_type)
            logger = TaskLogger()
            result = call_safely(
                func,
                tuple(
                    logger if is_logger else v
                    for is_logger, v in zip(logger_mask, values)
                ),
                value_type,
            )
            return {
                **result,
                "lines": json.dumps(
                    [(severity, str(message)) for severity, message in logger.lines]
                ),
            }

        columns = (
            lit(0) if is_logger else arg for is_logger, arg in zip(logger_mask, args)
        )
        return self._apply(process_row, result_type, lit(where), *columns)

    def _apply(
        self,
        process_row: Callable[[tuple], dict],
        result_type: DataType,
        where: Column,
        *args: Column,
    ) -> Column:
        arrow_type = to_arrow_type(result_type)

        def process_batch(*columns: pa.Array) -> pa.Array:
            rows = zip(*(column.to_pylist() for column in columns))
            return pa.array(
                [process_row(row[1:]) if row[0] else None for row in rows], arrow_type
            )

        # The optimizer may duplicate or reorder a deterministic UDF, and this one can have side effects.
        return arrow_udf(process_batch, result_type).asNondeterministic()(where, *args)


def python_task(return_type: str) -> Callable[[Callable[..., Any]], PythonTask]:
    """Return a decorator that wraps a Python function as a task whose value has the Spark type `return_type`.

    Spark reruns work after an executor is lost, so the function must be idempotent.
    """
    return lambda func: PythonTask(func, return_type)


def call_task_when(condition: Column, task: Task, *args: Column | TaskLogger) -> Column:
    """Run `task` only on rows where `condition` is true, returning its outcome for those rows and null for the rest."""
    if isinstance(task, PythonTask):
        # Spark evaluates a Python UDF for every row, even inside `when`.
        return task(*args, where=condition)
    if not has_logger_arg(args):
        return when(condition, task(*args))
    logger = TaskLogger()
    result = task(*(logger if isinstance(arg, TaskLogger) else arg for arg in args))
    log_lines = array(
        *(
            array(lit(severity), lit(message).cast("string"))
            for severity, message in logger.lines
        )
    )
    return when(
        condition,
        result.withField("lines", to_json(log_lines.cast("array<array<string>>"))),
    )
