"""Run a durable handler over many executions, with journaling, suspension and resumption."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    from_json,
    least,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from perdure.functions.lifecycle import is_terminal_update, action_to_status
from perdure.functions.payloads import encode
from perdure.functions.serializers import JSON, Serializer
from perdure.functions.times import epoch_micros, timestamp_lit
from perdure.functions.validation import validate_count
from perdure.operators.invokes import IS_INVOKE_START
from perdure.operators.joins import lookup_join
from perdure.operators.ordering import position, running
from perdure.plans.adoption import Adoption
from perdure.plans.context import Context
from perdure.plans.fanout import STORED_ITEM_KEY
from perdure.plans.hooks import Hooks, announce
from perdure.plans.lane import (
    REQUEST_COLUMNS,
    Call,
    History,
    Lane,
    World,
    journal_entries,
    lines_of,
    notes_of,
    quoted,
    stored_calls,
    update,
)
from perdure.session import override_settings
from perdure.sources.ledger import (
    Commit,
    Ledger,
    Partitioning,
    StateTable,
    split_by_hash_range,
    get_rows_per_commit,
)
from perdure.sources.schemas import ERROR_SCHEMA, JOURNAL_SCHEMA, UPDATE_KEY
from perdure.sources.storage import (
    materialize,
    new_scratch_path,
    scratch_scope,
    write_table,
)

Handler = Callable[[Context], Mapping[str, Column | DataFrame]]

EXECUTION_OP_ID = "execution"

_STATIC_BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
_ADAPTIVE_BROADCAST_SETTING = "spark.sql.adaptive.autoBroadcastJoinThreshold"
_MAX_BROADCAST_IDS = 500_000
_EXECUTIONS_PER_PARTITION = 50_000


class HandlerRunner:
    """Runs a handler and stores its `journal`, `runs`, `log`, fan-out `items` and outputs under `base_path`.

    A pass runs each unfinished execution once: it replays the journal and advances as far as the current time and
    external responses allow, or only to the next wait or delay if `stepwise` is set. A pass's journal entries are
    committed atomically, so a crashed pass can simply be rerun. Large inputs are split into hash-range batches, each
    with its own passes. `attempts_per_pass` trades query plan size against the passes needed to retry a Python task.

    `runs` has one row per execution and pass, with a 1-based `run_no`. `log` holds the lines from `Context.log` and
    the step logs; lines that a context repeats during replay are dropped, or flagged `is_replay` if
    `keep_replayed_lines` is set. Both tables also include rows from crashed passes and are compatible with
    `perdure.operators.logs`. The journal, runs and outputs are partitioned by pass, and resuming an execution reads
    only the passes it took part in.

    `adopted` is a journal started by another writer, from which executions resume. `serializer` is the default for
    calls that do not specify one. `hooks` are notified after each pass is journaled; the notification is lost if the
    job crashes in between.
    """

    def __init__(
        self,
        spark: SparkSession,
        handler: Handler,
        base_path: str,
        attempts_per_pass: int = 3,
        adopted: DataFrame | Adoption | None = None,
        *,
        serializer: Serializer = JSON,
        hooks: Sequence[Hooks] = (),
        keep_replayed_lines: bool = False,
        stepwise: bool = False,
    ):
        validate_count("attempts_per_pass", attempts_per_pass)
        self.handler = handler
        self.attempts_per_pass = attempts_per_pass
        self._by_pass = Partitioning(col("pass_no"), clustered=True)
        self.runs = Ledger(spark, f"{base_path}/runs", partitioning=self._by_pass)
        self.log = Ledger(spark, f"{base_path}/log")
        self.journal = Ledger(spark, f"{base_path}/journal", partitioning=self._by_pass)
        self.items = StateTable(
            spark, f"{base_path}/items", STORED_ITEM_KEY, self._by_pass
        )
        self._outputs = StateTable(
            spark, f"{base_path}/outputs", ["execution_id"], self._by_pass
        )
        self._adoption = (
            Adoption(adopted) if isinstance(adopted, DataFrame) else adopted
        )
        self._settings = {
            "serializer": serializer,
            "is_stepwise": stepwise,
            "is_observed": bool(hooks),
        }
        self._hooks = hooks
        self._keep_replayed_lines = keep_replayed_lines
        self._folder = base_path

    @property
    def next_pass(self) -> int:
        """The 1-based number of the next pass."""
        return self.runs.commit_count + 1

    def run(
        self,
        executions: DataFrame,
        now: datetime,
        signals: DataFrame | None = None,
        responses: DataFrame | None = None,
        *,
        since_pass: int = 1,
    ) -> DataFrame:
        """Start or resume executions and run each until it finishes or is waiting for an event after `now`.

        `executions` has `execution_id`, `started_at` and any columns the handler reads; an optional `execution_op_id`
        sets the ID of the execution's own operation. `signals` resolve callbacks, and `responses`, as returned by
        `get_callee_responses`, resolve invokes. Both must contain everything received so far.

        If none of the executions ran before a given pass, set `since_pass` to that pass number. Earlier passes are
        then not read, and only outputs written from that pass onward are returned.
        """
        pending_df = executions
        if not self._outputs.is_empty:
            finished_df = self._outputs.ledger.rows_from(since_pass).filter(
                "status != 'PENDING'"
            )
            pending_df = executions.join(finished_df, "execution_id", "left_anti")
        now_sql = f"timestamp_micros({epoch_micros(now)})"
        env = World(
            now_sql,
            self.next_pass,
            signals,
            responses,
            self.attempts_per_pass,
            **self._settings,
        )
        with scratch_scope(executions.sparkSession), ExitStack() as stack:
            # A streaming micro-batch has its own SparkSession.
            sessions = {executions.sparkSession, self.journal.spark}
            for spark in sessions:
                stack.enter_context(
                    override_settings(spark, _get_broadcast_settings(spark))
                )
            # Materialize the inputs so they are computed once and the optimizer cannot inline them into every call.
            pending_df, metrics = write_table(
                pending_df, new_scratch_path(executions.sparkSession), size=count("*")
            )
            for spark in sessions:
                stack.enter_context(
                    override_settings(spark, _get_pass_settings(spark, metrics["size"]))
                )
            for batch_df in split_by_hash_range(
                pending_df, ["execution_id"], metrics["size"]
            ):
                self._run_passes(batch_df, metrics["size"], now, env, since_pass)
        return self.outputs(since_pass)

    def outputs(self, since_pass: int = 1) -> DataFrame:
        """Return one row per execution that ran in `since_pass` or later.

        `status` is SUCCEEDED, FAILED or PENDING, and `output` holds the handler's result columns computed so
        far. Failed executions have `failed_call`, `failed_as` and `error`. Pending executions have `wake_at`,
        unless only an external response can resume them.
        """
        return self._outputs.rows_from(since_pass).drop("pass_no")

    def table(self, name: str) -> DataFrame:
        """Return the handler's output table `name`, with each execution's rows from its latest pass."""
        latest_df = self._outputs.read().selectExpr("execution_id", "pass_no AS _pass")
        return lookup_join(
            self._table(name).read(),
            latest_df.hint("merge"),
            latest_df.columns,
            "left_semi",
        ).drop("_pass")

    def whole_journal(self) -> DataFrame:
        """Return the union of the adopted journal, if any, and this runner's entries."""
        journal_df = self.journal.read()
        return (
            journal_df
            if self._adoption is None
            else self._adoption.journal.unionByName(
                journal_df, allowMissingColumns=True
            )
        )

    def journal_of(self, executions: DataFrame, since_pass: int = 1) -> DataFrame:
        """Return this runner's entries for `executions`, scanning only their passes from `since_pass` onward."""
        ids_df = executions.select("execution_id")
        return lookup_join(
            self.journal.rows_near(self._runs_of(ids_df, since_pass)),
            ids_df,
            "execution_id",
            "left_semi",
        )

    def _table(self, name: str) -> Ledger:
        return Ledger(self.journal.spark, f"{self._folder}/tables/{name}")

    def _runs_of(self, executions: DataFrame, since_pass: int) -> DataFrame:
        return self.runs.rows_from(since_pass).join(
            executions.select("execution_id"), "execution_id", "left_semi"
        )

    def _run_passes(
        self,
        executions: DataFrame,
        max_rows: int,
        now: datetime,
        env: World,
        since_pass: int,
    ) -> None:
        runnable_df = executions
        while True:
            prior_commit_count = self.journal.commit_count
            prior_runs_df = (
                None if self.runs.is_empty else self._runs_of(runnable_df, since_pass)
            )
            with scratch_scope(executions.sparkSession):
                pass_env = self._with_history(
                    env, runnable_df, max_rows, now, prior_runs_df
                )
                commit = self._pass(runnable_df, now, pass_env, prior_runs_df)
            # Also stop if the pass journaled nothing, since the next pass would be identical.
            if (
                not commit.metrics["runnable"]
                or self.journal.commit_count == prior_commit_count
            ):
                return
            resumable_df = self._outputs.rows_of(commit).filter(_is_resumable(now))
            runnable_df = executions.join(resumable_df, "execution_id", "left_semi")
            max_rows = commit.metrics["runnable"]

    def _with_history(
        self,
        env: World,
        executions: DataFrame,
        max_rows: int,
        now: datetime,
        prior_runs_df: DataFrame | None,
    ) -> World:
        ids_df = executions.select("execution_id")
        journal_dfs = []
        if passes := (
            [] if self.journal.is_empty else self._by_pass.cells_of(prior_runs_df)
        ):
            entries_df = self.journal.rows_in(passes)
            hinted_ids_df = ids_df.hint(
                "broadcast" if max_rows <= _MAX_BROADCAST_IDS else "shuffle_hash"
            )
            # Only fan-out items can skew an execution. Root entries keep the partitioning used to aggregate them.
            root_entries_df = entries_df.filter("lane_id = ''").join(
                hinted_ids_df, "execution_id", "left_semi"
            )
            journal_dfs += [
                root_entries_df,
                lookup_join(
                    entries_df.filter("lane_id != ''"),
                    hinted_ids_df,
                    "execution_id",
                    "left_semi",
                ),
            ]
            if not self.items.is_empty:
                env = replace(
                    env, stored_items=self.items.rows_in(passes, hinted_ids_df)
                )
        if adoption := self._adoption:
            # Adopted entries have no pass number. Cap terminal updates at `now`, whatever the other writer's clock was.
            capped_ts = when(
                is_terminal_update(), least("ts", timestamp_lit(now))
            ).otherwise(col("ts"))
            adopted_df = lookup_join(
                adoption.journal, ids_df, "execution_id", "left_semi"
            ).dropDuplicates(list(UPDATE_KEY))
            null_cols = {
                "pass_no": lit(None).cast("bigint"),
                "lane_id": lit(None).cast("string"),
            }
            journal_dfs.append(adopted_df.withColumns({"ts": capped_ts, **null_cols}))
            adoption_options = {
                "reads_results": adoption.reads_results,
                "checks_items": adoption.checks_items,
            }
            env = replace(env, is_adopted=True, **adoption_options)
        if not journal_dfs:
            return env
        if not env.is_adopted:
            return replace(
                env,
                stored=History(entries_df.select("execution_id", "seq"), *journal_dfs),
            )
        history_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), journal_dfs
        )
        calls_df = materialize(stored_calls(history_df))
        return replace(
            env,
            stored=History(
                calls_df.selectExpr("execution_id", "call.end_seq AS seq"),
                calls=calls_df,
            ),
        )

    def _pass(
        self,
        executions: DataFrame,
        now: datetime,
        env: World,
        prior_runs_df: DataFrame | None,
    ) -> Commit:
        lane = Lane.of_executions(
            _with_run_columns(executions, prior_runs_df, env), env
        )
        op_id = (
            "execution_op_id"
            if "execution_op_id" in executions.columns
            else quoted(EXECUTION_OP_ID)
        )
        execution = Call(lane, "true", op_id, quoted(None), quoted(None), None)
        execution.begin()
        lane.let(
            _is_first_run=f"_is_first_run AND {execution.stored('signature')} IS NULL"
        )
        results = self.handler(Context(lane))
        output_struct = struct(
            *(
                value.alias(name)
                for name, value in results.items()
                if isinstance(value, Column)
            )
        )
        output, payload = lane.let(output_struct, encode(output_struct))
        terminal_update = update(
            "if(_halt IS NULL, 'SUCCEED', 'FAIL')",
            payload=f"if(_halt IS NULL, {payload}, NULL)",
            error="_halt.error",
        )
        execution.log(
            f"NOT {execution.is_over} AND _halt.kind IS DISTINCT FROM 'SUSPENDED'",
            terminal_update,
        )
        state_cols = (
            *lane.KEY,
            *lane.RUN,
            "_place",
            "_log",
            "_notes",
            "_halt",
            "_clock",
            "_resumed_at",
        )
        final_state_df = materialize(
            lane.rows.selectExpr(*state_cols, f"{output} AS output")
        ).select(
            "*",
            expr(
                "if(_halt IS NULL, 'SUCCEEDED', if(_halt.kind = 'SUSPENDED', 'PENDING', 'FAILED')) AS status"
            ),
            from_json("_halt.error", ERROR_SCHEMA).alias("error"),
        )

        # Commit dependencies first: journal entries are looked up by run, fan-out decisions depend on their items,
        # and outputs depend on their tables.
        pass_no = lit(self.next_pass).cast("bigint")
        pass_cols = {
            "pass_no": pass_no,
            "invocation_id": xxhash64("execution_id", pass_no),
        }
        runs_df = self.runs.rows_of(
            self.runs.append(_runs(final_state_df.withColumns(pass_cols)))
        )
        notes_df = (
            reduce(DataFrame.unionByName, note_dfs)
            if (note_dfs := lane.notes(final_state_df))
            else None
        )
        if lane.has_lines:
            lines_df = _extract_log_lines(
                notes_df, bool(lane.nested_notes), pass_cols["invocation_id"]
            )
            self.log.append(
                lines_df
                if self._keep_replayed_lines
                else lines_df.filter("NOT is_replay")
            )
        if lane.decided_items:
            self.items.upsert(
                reduce(DataFrame.unionByName, lane.decided_items).withColumn(
                    "pass_no", pass_no
                )
            )
        entries_df = journal_entries(lane.stretches(final_state_df)).withColumns(
            {"received_at": timestamp_lit(now), **pass_cols}
        )
        self.journal.append(
            entries_df.select(
                *DataType.fromDDL(JOURNAL_SCHEMA).names,
                "pass_no",
                "lane_id",
                *REQUEST_COLUMNS,
            )
        )
        announce(self._hooks, runs_df, None if notes_df is None else notes_of(notes_df))
        for name, result in results.items():
            if isinstance(result, DataFrame):
                self._table(name).append(result.withColumn("_pass", pass_no))
        outputs_df = final_state_df.select(
            *("execution_id", "status", "output", expr("_halt.op_name AS failed_call")),
            when(
                expr("_halt.op_action IS NOT NULL"), action_to_status("_halt.op_action")
            ).alias("failed_as"),
            *("error", "_halt.wake_at", pass_no.alias("pass_no")),
        )
        return self._outputs.upsert(outputs_df, runnable=count_if(_is_resumable(now)))


def _get_broadcast_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that broadcast a table only if its files are tiny or its runtime size is under the threshold.

    Spark estimates table size from file size. Handler tables repeat the same IDs and names for every execution, so a
    few megabytes of Parquet can expand to gigabytes in memory.
    """
    threshold = spark.conf.get(_STATIC_BROADCAST_SETTING)
    if threshold.startswith("-"):
        return {}
    return {
        _ADAPTIVE_BROADCAST_SETTING: spark.conf.get(_ADAPTIVE_BROADCAST_SETTING, None)
        or threshold,
        _STATIC_BROADCAST_SETTING: "128k",
    }


def _get_pass_settings(spark: SparkSession, num_executions: int) -> dict[str, str]:
    """Return settings that minimize sorts and spills in a pass. Values already set on the session take precedence."""
    batch_size = min(num_executions, get_rows_per_commit(spark))
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        batch_size // _EXECUTIONS_PER_PARTITION,
    )
    defaults = {
        # Partitions are sized by compressed bytes, and these rows are about 20x larger once decompressed.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        # Lists are collected over so many keys that hash aggregation would fall back to re-sorting sorted rows.
        "spark.sql.execution.useObjectHashAggregateExec": "false",
        "spark.sql.parquet.compression.codec": "zstd",
    }
    return {key: spark.conf.get(key, None) or value for key, value in defaults.items()}


def _with_run_columns(
    executions: DataFrame, prior_runs_df: DataFrame | None, env: World
) -> DataFrame:
    """Add the `Lane.RUN` columns and `_resumed_at`. In logical time, a run starts at the previous run's `wake_at`."""
    run_no = next_at = last_seq = "NULL"
    if prior_runs_df is not None:
        latest_run = expr(
            "max(struct(run_no, coalesce(wake_at, ended_at) AS next_at)) AS _before"
        )
        executions = executions.join(
            prior_runs_df.groupBy("execution_id").agg(latest_run),
            "execution_id",
            "left",
        )
        run_no = "_before.run_no"
        next_at = "_before.next_at"
    if env.stored is not None:
        max_seq_df = env.stored.numbers.groupBy("execution_id").agg(
            F.max("seq").alias("_end_seq")
        )
        executions = executions.join(max_seq_df, "execution_id", "left")
        last_seq = "_end_seq"
    return executions.selectExpr(
        "*",
        f"nvl({run_no}, 0) + 1 AS _run_no",
        f"{run_no} IS NULL AS _is_first_run",
        f"nvl({last_seq}, 0L) AS _last_seq",
        f"nvl({next_at}, started_at) AS _resumed_at",
    ).drop("_before", "_end_seq")


def _runs(final_state_df: DataFrame) -> DataFrame:
    """Build the `runs` table rows for a pass."""
    return final_state_df.selectExpr(
        *(
            "invocation_id",
            "execution_id",
            "'pass-' || pass_no AS request_id",
            "pass_no",
        ),
        *(
            "_run_no AS run_no",
            "_is_first_run AS is_first_run",
            "least(_resumed_at, _clock) AS started_at",
        ),
        *("_clock AS ended_at", "status", "error", "_halt.wake_at"),
    )


def _extract_log_lines(
    notes_df: DataFrame, is_nested: bool, invocation_id: Column
) -> DataFrame:
    """Extract the log lines from a pass's notes, with `line_no` in program order within each run."""
    lines_df = lines_of(notes_df)
    if is_nested:
        lines_df = running(
            materialize(lines_df.drop("line_no")),
            ["execution_id"],
            ["place"],
            line_no=position(),
        )
    tagged_df = lines_df.select(
        expr("* EXCEPT (place, run_no)"), invocation_id.alias("invocation_id"), "run_no"
    )
    return tagged_df.withColumn("line_id", xxhash64("invocation_id", "line_no"))


def _is_resumable(now: datetime) -> Column:
    return col("wake_at") <= timestamp_lit(now)


def get_requested_executions(journal: DataFrame) -> DataFrame:
    """Return the executions requested by a journal's invokes, as input for the invoked `workflow`'s runner."""
    return journal.filter(IS_INVOKE_START).selectExpr(
        "xxhash64(execution_id, op_id) AS execution_id",
        "function_name AS workflow",
        "tenant",
        "ts AS started_at",
        "payload AS input_payload",
        "execution_id AS caller_execution_id",
        "request_id AS caller_op_id",
    )
