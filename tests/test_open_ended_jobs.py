"""Tests for jobs with no exact SQL equivalent, validated by brute force, round trips, or held-out data."""

import json
import math
from collections import defaultdict
from datetime import datetime
from hashlib import sha256
from pathlib import Path
from statistics import mean

import pytest

from perdure.jobs.catalog import JOBS, with_shared_ctes
from perdure.jobs.defaults import AS_OF, TRAINING_END
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def export(spark, data_root):
    """Return a helper that runs jobs and SQL queries against the largest test export."""

    class Runner:
        folder = str(data_root / "sf0.1")

        def job(self, name):
            return JOBS[name](spark, self.folder).toArrow()

        def sql(self, query):
            return run_sql(with_shared_ctes(query), self.folder)

    return Runner()


ORDER_SPEC = {
    "orderId": str,
    "placedAt": datetime,
    "paymentMethod": str,
    "address": {"town": str, "zone": int},
    "lines": [{"sku": str, "qty": int, "unitCents": int}],
}


def parse_with_spec(value, spec):
    if value is None:
        return None
    if isinstance(spec, dict) and isinstance(value, dict):
        return {
            name: parse_with_spec(value.get(name), field_spec)
            for name, field_spec in spec.items()
        }
    if isinstance(spec, list) and isinstance(value, list):
        return [parse_with_spec(element, spec[0]) for element in value]
    if (
        spec is datetime
        and isinstance(value, str)
        and datetime.fromisoformat(value).tzinfo
    ):
        return datetime.fromisoformat(value)
    if type(value) is spec and (spec is str or -(2**31) <= value < 2**31):
        return value
    raise ValueError(f"{value!r} is no {spec}")


@pytest.mark.parametrize("on_odd_rows", [False, True])
def test_input_decode_matches_stdlib_json(export, odd_dir, on_odd_rows):
    if on_odd_rows:
        export.folder = odd_dir
    rows = {
        row.pop("execution_id"): row for row in export.job("input_decode").to_pylist()
    }
    inputs = export.sql(
        "SELECT execution_id, input_payload FROM executions WHERE workflow = 'order-fulfil'"
    ).to_pylist()
    assert len(rows) == len(inputs)
    for execution in inputs:
        row = rows[execution["execution_id"]]
        try:
            order = parse_with_spec(
                json.loads(
                    "null"
                    if execution["input_payload"] is None
                    else execution["input_payload"]
                ),
                ORDER_SPEC,
            )
            outcome = "DECODED" if order else "EMPTY"
        except ValueError:
            order, outcome = None, "FAILED"
        assert row.pop("outcome") == outcome
        if order is None:
            assert set(row.values()) == {None}
            continue
        assert parse_with_spec(json.loads(row.pop("encoded")), ORDER_SPEC) == order
        line_count = None if order["lines"] is None else len(order["lines"])
        assert list(row.values()) == [
            order["orderId"],
            order["placedAt"],
            (order["address"] or {}).get("town"),
            line_count,
        ]


def test_every_envelope_resolves_to_its_payload(export):
    rows = {
        (row["execution_id"], row["op_id"]): row
        for row in export.job("payload_file_envelopes").to_pylist()
    }
    results = export.sql("""
        SELECT execution_id, op_id, execution_ref, arg_max(payload, seq) AS payload
        FROM updates JOIN executions USING (execution_id)
        WHERE op_action = 'SUCCEED' AND payload IS NOT NULL GROUP BY ALL
    """).to_pylist()
    assert len(rows) == len(results) and {
        row["envelope_kind"] for row in rows.values()
    } == {"data", "file"}
    for result in results:
        row, payload_bytes = (
            rows[result["execution_id"], result["op_id"]],
            result["payload"].encode(),
        )
        envelope = json.loads(row["envelope"])
        assert row["resolved_bytes"] == len(payload_bytes) and list(envelope) == [
            row["envelope_kind"]
        ]
        if len(payload_bytes) < 262_144:
            assert envelope == {"data": result["payload"]} and row["file_path"] is None
        else:
            assert row["file_path"] == "/".join(
                sha256(result[column].encode()).hexdigest()
                for column in ("execution_ref", "op_id")
            )
            assert (
                envelope["file"].endswith(row["file_path"])
                and Path(envelope["file"]).read_bytes() == payload_bytes
            )


def test_throttled_map_runs_all_items_within_concurrency_limit(export):
    calls = export.job("map_run_throttled")
    runnable_items_sql = "FROM items JOIN fanouts USING (fanout_id) WHERE coalesce(max_concurrency, 1) >= 1"
    assert_same_rows(
        calls.select(["item_id", "fanout_id", "ok"]),
        export.sql(
            f"SELECT item_id, fanout_id, problem IS NULL AS ok {runnable_items_sql}"
        ),
    )
    concurrency_deltas = defaultdict(list)
    for call in calls.to_pylist():
        assert call["began_at"] <= call["finished_at"]
        concurrency_deltas[call["fanout_id"]] += [
            (call["began_at"], 1),
            (call["finished_at"], -1),
        ]
    for fanout in export.sql(
        "SELECT * FROM fanouts WHERE max_concurrency IS NOT NULL"
    ).to_pylist():
        in_flight = 0
        for _, delta in sorted(concurrency_deltas[fanout["fanout_id"]]):
            in_flight += delta
            assert in_flight <= fanout["max_concurrency"]


def test_jitter_is_uniform_and_deterministic(export):
    table = export.job("retry_jitter")
    assert_same_rows(table, export.job("retry_jitter"))
    assert_same_rows(
        table.select(["execution_id", "seq", "attempt"]),
        export.sql("""
            SELECT execution_id, seq, row_number() OVER (PARTITION BY execution_id, op_id ORDER BY seq) AS attempt
            FROM updates WHERE op_type = 'STEP' AND op_action = 'RETRY'
        """),
    )
    fractions_by_group = defaultdict(list)
    for row in table.to_pylist():
        base, fraction = min(5 * 2 ** (row["attempt"] - 1), 60), row["fraction"]
        delays = [
            max(1, math.floor(seconds + 0.5))
            for seconds in (base, fraction * base, (1 + fraction) * base / 2)
        ]
        assert (
            0 <= fraction < 1
            and [row["base_seconds"], row["full_seconds"], row["half_seconds"]]
            == delays
        )
        for group in (None, row["attempt"], row["op_id"]):
            fractions_by_group[group].append(fraction)
    for fractions in fractions_by_group.values():
        n = len(fractions)
        assert all(
            max(f - i / n, (i + 1) / n - f) <= 3 / math.sqrt(n)
            for i, f in enumerate(sorted(fractions))
        )


def test_duration_percentiles_are_within_rank_tolerance(export):
    rows = {
        (row["workflow"], row["op_type"]): row
        for row in export.job("operation_duration_percentiles").to_pylist()
    }
    groups = export.sql("""
        SELECT workflow, op_type, list_sort(list(epoch_us(ts) - epoch_us(first_ts))) AS durations
        FROM operations JOIN executions USING (execution_id) WHERE terminal GROUP BY ALL
    """).to_pylist()
    assert len(rows) == len(groups)
    for group in groups:
        row, n = rows[group["workflow"], group["op_type"]], len(group["durations"])
        assert (
            row["operation_count"] == n
            and row["p50_micros"] <= row["p95_micros"] <= row["p99_micros"]
        )
        for percentile in (50, 95, 99):
            within_tolerance = [
                d
                for rank, d in enumerate(group["durations"], 1)
                if abs(rank - percentile / 100 * n) <= 0.005 * n + 1
            ]
            assert row[f"p{percentile}_micros"] in within_tolerance


def test_error_reach_estimates_approximate_exact_distinct_counts(export):
    rows = {
        (row["error_type"], row["error_day"]): row
        for row in export.job("error_reach_daily").to_pylist()
    }
    exact_counts = export.sql("""
        SELECT error_type, ts::DATE AS day, count(*) AS errors, count(DISTINCT execution_id) AS execution,
               count(DISTINCT tenant) AS tenant
        FROM updates LEFT JOIN executions USING (execution_id) WHERE error_type IS NOT NULL
        GROUP BY GROUPING SETS ((error_type, day), (error_type))
    """).to_pylist()
    assert len(rows) == len(exact_counts)
    for expected in exact_counts:
        row = rows[expected["error_type"], expected["day"]]
        assert row["error_count"] == expected["errors"]
        for entity in ("execution", "tenant"):
            assert row[f"{entity}_estimate"] == pytest.approx(
                expected[entity], rel=0.05, abs=2
            )


def test_retry_model_is_no_worse_than_per_error_type_baseline(export):
    predictions = export.job("retry_success_model")
    examples = export.sql("""
        SELECT execution_id, seq, op_id, error_type, ts,
               lead(op_action) OVER (PARTITION BY execution_id, op_id ORDER BY seq) = 'SUCCEED' AS recovered
        FROM updates WHERE op_action IN ('SUCCEED', 'FAIL', 'RETRY')
        QUALIFY op_type = 'STEP' AND op_action = 'RETRY' AND error IS NOT NULL AND recovered IS NOT NULL
    """)
    is_holdout = [example["ts"] >= TRAINING_END for example in examples.to_pylist()]
    assert_same_rows(
        predictions.drop_columns("probability"),
        examples.filter(is_holdout).drop_columns("ts"),
    )

    training = [
        example for example in examples.to_pylist() if example["ts"] < TRAINING_END
    ]
    base_rate = mean(example["recovered"] for example in training)
    rates_by_type = {
        t: mean(e["recovered"] for e in training if e["error_type"] == t)
        for t in {e["error_type"] for e in training}
    }

    def mean_squared_error(predict):
        return mean(
            (predict(row) - row["recovered"]) ** 2 for row in predictions.to_pylist()
        )

    model_mse = mean_squared_error(lambda row: row["probability"])
    assert model_mse < mean_squared_error(lambda _row: base_rate)
    assert (
        model_mse
        <= mean_squared_error(
            lambda row: rates_by_type.get(row["error_type"], base_rate)
        )
        + 0.01
    )


def test_timeout_model_has_90_percent_coverage_and_beats_constant_baseline(export):
    predictions = export.job("callback_timeout_model")
    examples = export.sql("""
        SELECT execution_id, seq, op_name, u.ts, (epoch_us(min(s.ts)) - epoch_us(u.ts)) / 1e6 AS answer_seconds
        FROM updates u JOIN signals s ON s.callback_id = u.callback_id AND s.ts >= u.ts AND kind IN ('SUCCEED', 'FAIL')
        WHERE op_type = 'CALLBACK' AND op_action = 'START' GROUP BY execution_id, seq, op_name, u.ts
    """)
    is_holdout = [example["ts"] >= TRAINING_END for example in examples.to_pylist()]
    assert_same_rows(
        predictions.drop_columns("suggested_seconds"),
        examples.filter(is_holdout).drop_columns("ts"),
    )

    training = sorted(
        example["answer_seconds"]
        for example in examples.to_pylist()
        if example["ts"] < TRAINING_END
    )

    def pinball_loss(predict):
        residuals = (
            row["answer_seconds"] - predict(row) for row in predictions.to_pylist()
        )
        return mean(max(0.9 * residual, -0.1 * residual) for residual in residuals)

    assert (
        0.85
        <= mean(
            row["answer_seconds"] <= row["suggested_seconds"]
            for row in predictions.to_pylist()
        )
        <= 0.95
    )
    assert pinball_loss(lambda row: row["suggested_seconds"]) < pinball_loss(
        lambda _row: training[int(0.9 * len(training))]
    )


def test_release_handler_status_is_consistent_with_input_and_release_time(
    export, odd_dir
):
    export.folder = odd_dir
    rows = {
        row["execution_id"]: row for row in export.job("user_handler_run").to_pylist()
    }
    inputs = export.sql(
        "SELECT execution_id, input::VARCHAR AS input FROM inputs"
    ).to_pylist()
    assert len(rows) == len(inputs) and {row["status"] for row in rows.values()} == {
        "SUCCEEDED",
        "FAILED",
        "PENDING",
    }
    for execution in inputs:
        row = rows[execution["execution_id"]]
        if execution["input"] is None:
            assert (row["status"], row["failed_call"], row["error_type"]) == (
                "FAILED",
                "input",
                "BadInput",
            )
            continue
        assert row["labels"] == [
            tag.upper() for tag in json.loads(execution["input"]).get("tags", []) if tag
        ]
        assert row["wake_at"] is None or row["wake_at"] > AS_OF
        is_complete = row["is_ready"] is False or (
            row["release_at"] and row["release_at"] <= AS_OF
        )
        assert row["status"] == ("SUCCEEDED" if is_complete else "PENDING")
