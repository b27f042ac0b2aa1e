"""Job registry and access to each job's reference SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib.resources import files
from types import ModuleType

from pyspark.sql import DataFrame

from perdure.jobs import (
    callbacks,
    contexts,
    encodings,
    fanout_handlers,
    fanouts,
    history,
    inboxes,
    journal,
    maps,
    models,
    observed_handlers,
    outside_calls,
    reminders,
    replay,
    reports,
    requests,
    retries,
    stages,
    streams,
    takeover,
    tracing,
    workflows,
)

_MODULES = (
    workflows,
    fanout_handlers,
    outside_calls,
    takeover,
    observed_handlers,
    encodings,
    stages,
    maps,
    retries,
    fanouts,
    requests,
    journal,
    history,
    contexts,
    replay,
    callbacks,
    tracing,
    reports,
    models,
    streams,
    reminders,
)


def _discover_jobs(
    input_param: str, *modules: ModuleType
) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' public functions whose first parameter is `spark` and whose second is named by `input_param`."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", input_param]
    }


JOBS = _discover_jobs("data_dir", *_MODULES)
INBOX_JOBS = _discover_jobs("inbox", inboxes)

_SQL_DIR = files("perdure.jobs") / "sql"


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs in `shared_terms.sql`, such as `operations`, to a query."""
    return f"{(_SQL_DIR / 'shared_terms.sql').read_text()}SELECT * FROM (\n{query})"


def get_job_sql(job_name: str) -> str | None:
    """Return a job's reference DuckDB SQL, if any. It assumes default arguments and views named after the tables."""
    sql_file = _SQL_DIR / f"{job_name}.sql"
    return with_shared_ctes(sql_file.read_text()) if sql_file.is_file() else None
