"""Jobs built from named, checkpointed stages: each stage is computed once and read from storage on restart.

    def program(job: Scope) -> DataFrame:
        items = job.stage("load", lambda: spark.read.parquet(source))
        return job.scope("pricing", lambda pricing: pricing.stage("totals", lambda: compute_totals(items)))

    StagedJob(spark, base_path).run(program)

The program is replayed from the beginning on every run, so it must make the same calls in the same order.
"""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import count
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from perdure.functions.backoff import DEFAULT_RETRY, Backoff, jitter_fraction
from perdure.functions.errors import serialize_exception
from perdure.functions.ids import operation_id_str
from perdure.functions.lifecycle import STEP_INTERRUPTED, OP_TYPE_BY_SUB_TYPE
from perdure.functions.validation import validate_name, validate_seconds
from perdure.plans.retries import ExecutionSemantics
from perdure.sources.schemas import JOURNAL_SCHEMA
from perdure.sources.storage import Folder, write_table

Result = TypeVar("Result")
Entry = dict[str, Any]

_log = logging.getLogger(__name__)


class StageFailed(Exception):
    """A stage or scope failed permanently, in this run or an earlier one. `error` is the journaled error."""

    def __init__(self, name: str, error: dict[str, Any]):
        super().__init__(
            f"{name} failed with {error['error_type']}: {error.get('error_message')}"
        )
        self.name = name
        self.error = error


class NonDeterministicJob(Exception):
    """The program made a call that does not match the one journaled at that position."""


class JobStopped(BaseException):
    """Aborts a run as if the process were killed: nothing more is journaled, and the next run resumes from there."""


@dataclass(frozen=True)
class StageVisit:
    """A stage reached during a run, with an `outcome` of COMPUTED or CACHED."""

    stage_name: str
    outcome: str
    op_id: str
    row_count: int


class StagedJob:
    """A single run of a job whose journal and stage results are stored under `base_path`.

    The journal has a few entries per stage and uses the standard schema, so all journal operators can read it.
    If `stop_after` is set, the run raises `JobStopped` after the stage with that name.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        stop_after: str | None = None,
        sleep: Callable[[float], None] = time.sleep,
    ):
        self.spark = spark
        self.folder = base_path
        self.stop_after = stop_after
        self.sleep = sleep
        self.visits: list[StageVisit] = []
        self._files = Folder(spark, f"{base_path}/journal")
        self._entries: list[Entry] = [
            json.loads(self._files.read_text(name)) for name in self._files.names()
        ]

    def run(self, program: Callable[[Scope], Result]) -> Result:
        return program(Scope(self, None, None))

    def journal(self) -> DataFrame:
        return self.spark.read.schema(JOURNAL_SCHEMA).json(f"{self.folder}/journal")

    def entries_of(self, op_id: str) -> list[Entry]:
        return [entry for entry in self._entries if entry["op_id"] == op_id]

    def record(self, entry: Entry) -> None:
        seq = len(self._entries) + 1
        now = datetime.now(UTC).isoformat()
        entry = {"execution_id": 0, "seq": seq, "ts": now, "received_at": now, **entry}
        self._files.publish(f"{seq:08d}.json", json.dumps(entry).encode())
        self._entries.append(entry)


class _Operation:
    """A single call made by the program, along with its journaled state."""

    def __init__(
        self,
        job: StagedJob,
        op_id: str,
        parent_id: str | None,
        name: str,
        sub_type: str,
    ):
        validate_name(name)
        self.job, self.op_id, self.name = job, op_id, name
        self._identity = {
            "op_id": op_id,
            "parent_id": parent_id,
            "op_name": name,
            "op_type": OP_TYPE_BY_SUB_TYPE[sub_type],
            "sub_type": sub_type,
        }
        last_entry = self.last
        if last_entry and (last_entry["sub_type"], last_entry["op_name"]) != (
            sub_type,
            name,
        ):
            raise NonDeterministicJob(
                f"the program calls {sub_type} {name!r} where the journal has "
                f"{last_entry['sub_type']} {last_entry['op_name']!r}"
            )

    @property
    def last(self) -> Entry:
        entries = self.job.entries_of(self.op_id)
        return entries[-1] if entries else {}

    @property
    def action(self) -> str | None:
        return self.last.get("op_action")

    @property
    def attempt(self) -> int:
        return 1 + sum(
            entry["op_action"] == "RETRY" for entry in self.job.entries_of(self.op_id)
        )

    def record(self, action: str, **details: Any) -> None:
        self.job.record({**self._identity, "op_action": action, **details})

    def sleep_out(self, seconds: float) -> None:
        """Sleep until `seconds` after the last entry, so a restart waits only for the remaining time."""
        elapsed = datetime.now(UTC) - datetime.fromisoformat(self.last["ts"])
        self.job.sleep(max(0.0, seconds - elapsed.total_seconds()))

    def raise_if_failed(self) -> None:
        if self.action == "FAIL":
            raise StageFailed(self.name, self.last["error"])


class Scope:
    """A namespace for calls. Each call's ID is derived from the scope ID and the call's sequence number."""

    def __init__(self, job: StagedJob, scope_id: str | None, parent_id: str | None):
        self._job = job
        self._scope_id = scope_id
        self._parent_id = parent_id
        self._call_numbers = count(1)

    def stage(
        self,
        name: str,
        build: Callable[[], DataFrame],
        semantics: ExecutionSemantics = ExecutionSemantics.AT_LEAST_ONCE,
        retry: Backoff = DEFAULT_RETRY,
    ) -> DataFrame:
        """Return the checkpointed result of `build`, calling it only if no run has stored the result yet."""
        stage = self._operation(name, "Step")
        outcome = "CACHED" if stage.action == "SUCCEED" else "COMPUTED"
        if stage.action == "START" and semantics is ExecutionSemantics.AT_MOST_ONCE:
            interrupted_error = {
                "error_type": STEP_INTERRUPTED,
                "error_message": "a run died during this attempt",
            }
            self._fail_attempt(stage, interrupted_error, retry)
        while stage.action != "SUCCEED":
            stage.raise_if_failed()
            self._attempt(stage, build, retry)

        result = json.loads(stage.last["payload"])
        self._job.visits.append(
            StageVisit(name, outcome, stage.op_id, result["row_count"])
        )
        if name == self._job.stop_after:
            raise JobStopped(f"stopped after {name}")
        reader = self._job.spark.read.schema(StructType.fromJson(result["schema"]))
        return reader.parquet(f"{self._job.folder}/{result['path']}")

    def scope(self, name: str, body: Callable[[Scope], Result]) -> Result:
        """Run `body` in a nested scope. An uncaught `StageFailed` fails the scope itself.

        On restart, a completed scope is re-entered and rebuilds its result from its checkpointed stages.
        """
        scope = self._operation(name, "RunInChildContext")
        scope.raise_if_failed()
        if scope.action is None:
            scope.record("START")
        try:
            result = body(Scope(self._job, scope.op_id, scope.op_id))
        except StageFailed as exc:
            scope.record("FAIL", error=exc.error)
            raise StageFailed(name, exc.error) from exc
        if scope.action == "START":
            scope.record("SUCCEED", replay_children=True)
        return result

    def wait(self, name: str, seconds: int) -> None:
        """Pause for `seconds`. The wait is journaled, so a restart does not reset the timer."""
        validate_seconds("seconds", seconds)
        wait = self._operation(name, "Wait")
        if wait.action is None:
            wait.record("START", wait_seconds=seconds)
        if wait.action == "START":
            wait.sleep_out(wait.last["wait_seconds"])
            wait.record("SUCCEED")

    def with_retry(
        self,
        name: str,
        body: Callable[[Scope, int], Result],
        retry: Backoff = DEFAULT_RETRY,
    ) -> Result:
        """Run `body(scope, attempt)`. If a stage fails, retry all of its stages after a named backoff wait."""
        block_id = self._next_id()
        block = Scope(self._job, block_id, self._parent_id)
        for attempt in range(1, retry.max_attempts):
            try:
                return body(block, attempt)
            except StageFailed:
                block.wait(
                    f"{name}-backoff-{attempt}", self._delay(retry, block_id, attempt)
                )
        return body(block, retry.max_attempts)

    def _next_id(self) -> str:
        return operation_id_str(self._scope_id, next(self._call_numbers))

    def _operation(self, name: str, sub_type: str) -> _Operation:
        return _Operation(self._job, self._next_id(), self._parent_id, name, sub_type)

    def _attempt(
        self, stage: _Operation, build: Callable[[], DataFrame], retry: Backoff
    ) -> None:
        if stage.action == "RETRY":
            stage.sleep_out(stage.last["delay_seconds"])
        if stage.action != "START":
            stage.record("START")
        # Each attempt writes to its own directory; only the path recorded in the SUCCEED entry is ever read.
        path = f"stages/{stage.op_id}/{uuid.uuid4().hex}"
        try:
            result_df, metrics = write_table(
                build(), f"{self._job.folder}/{path}", row_count=F.count("*")
            )
        except Exception as exc:
            _log.warning(
                "attempt %d of stage %s failed",
                stage.attempt,
                stage.name,
                exc_info=True,
            )
            self._fail_attempt(stage, serialize_exception(exc), retry)
        else:
            stage.record(
                "SUCCEED",
                payload=json.dumps(
                    {"path": path, "schema": result_df.schema.jsonValue(), **metrics}
                ),
            )

    def _fail_attempt(
        self, stage: _Operation, error: dict[str, Any], retry: Backoff
    ) -> None:
        if stage.attempt < retry.max_attempts:
            stage.record(
                "RETRY",
                error=error,
                delay_seconds=self._delay(retry, stage.op_id, stage.attempt),
            )
        else:
            stage.record("FAIL", error=error)

    def _delay(self, retry: Backoff, op_id: str, attempt: int) -> int:
        jitter = jitter_fraction(lit(self._job.folder), lit(op_id), lit(attempt))
        return (
            self._job.spark.range(1)
            .select(retry.seconds(lit(attempt), jitter))
            .first()[0]
        )
