"""Tests for job output tables and how reruns affect them."""

import shutil
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from perdure.__main__ import main
from perdure.jobs.catalog import JOBS, get_job_sql, with_shared_ctes
from perdure.operators.journal import get_failed_operations, get_succeeded_operations
from perdure.sources.export import ExportReader
from perdure.sources.ingest import write_json_lines
from perdure.sources.ledger import Ledger
from tests.compare import assert_same_rows, run_sql
from tests.rows import create_arrow_table, timestamp_at, create_df, update, values

SIDE_TABLES = {
    "request_load": (
        "quarantine",
        "SELECT invocation_id, problem FROM result WHERE problem IS NOT NULL",
    ),
    "request_operations_decode": (
        "quarantine",
        "SELECT invocation_id, marker FROM state "
        "WHERE doc IS NULL OR json_type(page, '$.Operations') NOT IN ('ARRAY', 'NULL')",
    ),
    "provider_quorum_run": (
        "quarantine",
        "SELECT execution_id, input_payload FROM executions ANTI JOIN result USING (execution_id) "
        "WHERE workflow = 'quote-race'",
    ),
    "history_export": (
        "unsupported",
        "SELECT execution_id, seq FROM updates ANTI JOIN result USING (execution_id, seq) "
        "WHERE (op_type, op_action) != ('STEP', 'READY')",
    ),
    "callback_signal_audit": (
        "rejected",
        "SELECT signal_id, verdict FROM result WHERE verdict != 'ACCEPTED'",
    ),
    "log_replay_filter": (
        "lines",
        "SELECT DISTINCT l.* FROM log_lines l JOIN result USING (line_id) WHERE NOT suppressed",
    ),
}


@pytest.mark.parametrize("name", SIDE_TABLES)
def test_side_tables_contain_expected_rows(spark, odd_dir, tmp_path, name):
    table, query = SIDE_TABLES[name]
    JOBS[name](spark, odd_dir, out_dir=str(tmp_path))
    expected = run_sql(
        with_shared_ctes(f"WITH result AS ({get_job_sql(name)}) {query}"), odd_dir
    )
    assert expected.num_rows > 0
    assert_same_rows(
        Ledger(spark, str(tmp_path / table)).read().select(expected.column_names),
        expected,
    )


def test_due_work_sweep_is_idempotent(spark, odd_dir, tmp_path):
    first_count, second_count = (
        JOBS["due_work_sweep"](spark, odd_dir, out_dir=str(tmp_path)).count()
        for _ in range(2)
    )
    assert (
        first_count > 0
        and second_count == 0
        and len(Ledger(spark, str(tmp_path / "journal")).commits) == 1
    )


def test_history_files_are_sorted_by_execution_and_event(
    spark, odd_dir, tmp_path, split_groups
):
    files = JOBS["history_export"](spark, odd_dir, out_dir=str(tmp_path)).inputFiles()
    for file in files:
        events = pq.read_table(file, columns=["execution_id", "event_no"])
        assert events.equals(
            events.sort_by([("execution_id", "ascending"), ("event_no", "ascending")])
        )
    assert files


def test_pending_approvals_resolve_when_signals_arrive(spark, odd_dir, tmp_path):
    no_signals_dir = shutil.copytree(odd_dir, tmp_path / "export")
    pq.write_table(
        create_arrow_table("callback_signals", []),
        no_signals_dir / "callback_signals.parquet",
    )
    initial_outputs = JOBS["approval_handler_run"](
        spark, no_signals_dir, out_dir=str(tmp_path), as_of=timestamp_at(0)
    )
    assert set(values(initial_outputs, "status", "cause")) == {
        ("PENDING", None),
        ("FAILED", "BAD_INPUT"),
    }
    resumed_outputs = JOBS["approval_handler_run"](
        spark, odd_dir, out_dir=str(tmp_path)
    )
    assert_same_rows(
        resumed_outputs, run_sql(get_job_sql("approval_handler_run"), odd_dir)
    )


def test_exported_spans_form_trees_without_duplicates(spark, data_root, tmp_path):
    for _ in range(2):
        JOBS["trace_export"](spark, str(data_root / "sf0.001"), out_dir=str(tmp_path))
    rows = Ledger(spark, str(tmp_path / "spans")).read().collect()
    spans_by_id = {span.span_id: span for span in rows}
    assert len(spans_by_id) == len(rows) and any(span.link_span_id for span in rows)
    for span in rows:
        assert len(span.trace_id) == 32 and len(span.span_id) == 16
        parent = spans_by_id.get(span.parent_span_id)
        if span.kind == "ATTEMPT":
            assert (parent.kind, parent.op_id, parent.invocation_id) == (
                "OPERATION",
                span.op_id,
                span.invocation_id,
            )
        if parent and parent.invocation_id == span.invocation_id:
            assert parent.trace_id == span.trace_id
        if span.link_span_id:
            assert (
                spans_by_id[span.link_span_id].op_id,
                spans_by_id[span.link_span_id].link_span_id,
            ) == (span.op_id, None)
    parent_kinds = {
        spans_by_id[s.parent_span_id].kind
        for s in rows
        if s.kind == "OPERATION" and s.parent_span_id in spans_by_id
    }
    assert parent_kinds == {"INVOCATION", "OPERATION"}


def test_operation_filter_counts_match_execution_summary(spark, odd_dir):
    updates = ExportReader(spark, odd_dir)["operation_updates"]
    totals = JOBS["execution_summary"](spark, odd_dir).agg(
        F.sum("succeeded"), F.sum("failed")
    )
    assert values(totals) == [
        (
            get_succeeded_operations(updates).count(),
            get_failed_operations(updates).count(),
        )
    ]


def test_cli_passes_options_and_saves_result(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("perdure.__main__.build_session", lambda: spark)
    main(
        [
            "callback_outcomes",
            odd_dir,
            "--as-of",
            "2000-01-01",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert set(values(spark.read.parquet(str(tmp_path / "result")), "status")) == {
        "SUCCEEDED",
        "FAILED",
        "STARTED",
    }


def test_cli_loads_json_journal_from_inbox(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr("perdure.__main__.build_session", lambda: spark)
    write_json_lines(
        create_df("operation_updates", [update(1, "RETRY")]), str(tmp_path / "inbox")
    )
    main(["load_json_journal", str(tmp_path / "inbox"), "--out-dir", str(tmp_path)])
    assert "quarantine|[DURATION]" in capsys.readouterr().out


def test_cli_defaults_to_current_time(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("perdure.__main__.build_session", lambda: spark)
    wait_fields = {"op_type": "WAIT", "ts": datetime.now(UTC) - timedelta(minutes=1)}
    waits = [
        update(1, "START", "over", wait_seconds=30, **wait_fields),
        update(2, "START", "on", wait_seconds=999, **wait_fields),
    ]
    pq.write_table(
        create_arrow_table("operation_updates", waits),
        tmp_path / "operation_updates.parquet",
    )
    main(["due_work_sweep", str(tmp_path), "--save", str(tmp_path / "woken")])
    assert values(spark.read.parquet(str(tmp_path / "woken")), "op_id") == ["over"]
