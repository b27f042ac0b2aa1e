from dataclasses import replace
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, expr, lit, struct, when

from perdure.functions.backoff import (
    DEFAULT_CONDITION_WAIT,
    DEFAULT_POLLING,
    DEFAULT_RETRY,
    LINEAR_RETRY,
    NO_RETRY,
    FixedBackoff,
    Jitter,
    LinearBackoff,
    PollingBackoff,
)
from perdure.functions.completion import (
    PRESETS,
    CompletionRule,
    evaluate_completion_in_order,
)
from perdure.functions.ids import operation_id, operation_id_sql, operation_id_str
from perdure.functions.payloads import decode, encode, deserialize_payload
from perdure.functions.tasks import python_task
from tests.rows import create_df, values


def collect_delays_per_attempt(spark, delay_fn, num_attempts):
    return [
        value
        for _, value in values(
            spark.range(1, num_attempts + 1).withColumn("delay", delay_fn(col("id")))
        )
    ]


@pytest.mark.parametrize(
    ("strategy", "fraction", "delays"),
    [
        (replace(DEFAULT_RETRY, jitter=Jitter.NONE), None, [5, 10, 20, 40, 60, None]),
        (DEFAULT_RETRY, 0.5, [3, 5, 10, 20, 30, None]),
        (DEFAULT_RETRY, 0.0, [1, 1, 1, 1, 1, None]),
        (replace(DEFAULT_RETRY, jitter=Jitter.HALF), 0.5, [4, 8, 15, 30, 45, None]),
        (LINEAR_RETRY, None, [1, 2, 3, 4, 5, None]),
        (
            LinearBackoff(
                max_attempts=4, initial_seconds=9, increment_seconds=1, max_seconds=5
            ),
            None,
            [5, 5, 5, None],
        ),
        (FixedBackoff(max_attempts=3, delay_seconds=2), None, [2, 2, None]),
        (NO_RETRY, None, [None]),
        (replace(DEFAULT_CONDITION_WAIT, max_seconds=10), 0.5, [3, 4, 5, 5, 5]),
    ],
)
def test_retry_delays(spark, strategy, fraction, delays):
    assert (
        collect_delays_per_attempt(
            spark, lambda attempt: strategy.delay(attempt, lit(fraction)), len(delays)
        )
        == delays
    )


def test_polling_caps_after_jitter_and_never_overflows(spark):
    delays_ms = collect_delays_per_attempt(
        spark, lambda attempt: DEFAULT_POLLING.millis(attempt, lit(0.5)), 2_000
    )
    assert delays_ms[:5] == [500, 1_000, 2_000, 4_000, 8_000] and set(
        delays_ms[5:]
    ) == {10_000}
    assert (
        collect_delays_per_attempt(spark, PollingBackoff.fixed(250).millis, 3)
        == [250] * 3
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda: replace(DEFAULT_RETRY, max_attempts=0),
        lambda: replace(DEFAULT_RETRY, initial_seconds=0.5),
        lambda: replace(DEFAULT_RETRY, rate=0),
        lambda: replace(DEFAULT_CONDITION_WAIT, rate=0.9),
        lambda: replace(LINEAR_RETRY, increment_seconds=0),
        lambda: PollingBackoff.fixed(0),
        lambda: DEFAULT_RETRY.delay(lit(1)),
        lambda: CompletionRule(min_successful=0),
        lambda: CompletionRule(tolerated_failures=-1),
        lambda: CompletionRule(tolerated_fraction=1.1),
        lambda: CompletionRule(tolerated_failures=0, custom=lambda progress: lit(None)),
    ],
)
def test_rejects_invalid_settings(spark, make):
    with pytest.raises(ValueError):
        make()


@pytest.mark.parametrize(
    ("outcomes", "rule", "decision"),
    [
        (
            "+--++",
            CompletionRule(tolerated_failures=1),
            (1, 2, "FAILURE_TOLERANCE_EXCEEDED"),
        ),
        (
            "--++",
            CompletionRule(tolerated_fraction=0.25),
            (0, 2, "FAILURE_TOLERANCE_EXCEEDED"),
        ),
        ("-+++", CompletionRule(tolerated_fraction=0.25), (3, 1, "ALL_COMPLETED")),
        ("-++", PRESETS["first_successful"], (1, 1, "MIN_SUCCESSFUL_REACHED")),
        ("+--", CompletionRule(min_successful=2), (1, 2, "ALL_COMPLETED")),
        ("++", CompletionRule(min_successful=3), (0, 0, "INVALID")),
        ("", PRESETS["all_successful"], (0, 0, "ALL_COMPLETED")),
        (
            "+-+-",
            CompletionRule(custom=lambda p: when(p.completed * 2 >= p.total, "HALF")),
            (1, 1, "HALF"),
        ),
    ],
)
def test_completion_rules(spark, outcomes, rule, decision):
    df = create_df("oks array<boolean>", [([sign == "+" for sign in outcomes],)])
    assert values(
        df.select(
            evaluate_completion_in_order(col("oks"), lambda ok: ok, rule).alias("d")
        ),
        "d.*",
    ) == [decision]


def test_operation_ids_match_across_column_sql_and_python(spark):
    root_id = "6b86b273ff34fce19d6b804eff5a3f5747ada4eaa22f1d49c01e52ddb7875b4b"
    child_ids_df = spark.range(1).select(
        operation_id(operation_id(None, 1), 2),
        expr(operation_id_sql(f"'{root_id}'", "2")),
    )
    assert operation_id_str(None, 1) == root_id and values(child_ids_df) == [
        (operation_id_str(root_id, 2),) * 2
    ]


SCHEMA = """
    n int, x double, ok boolean, s string, at timestamp, day date, parts array<struct<n: int>>, sums map<string, int>
"""
# Synthetic payloads, most of them intentionally invalid.
VALID_JSON = [
    "{}",
    ' { "n" : null, "N": "other", "x": 1, "parts": [null, {}] } ',
    '{"at": "2026-03-01T10:00+05:30", "ok": false}',
]
INVALID_JSON = [
    *(
        "",
        " ",
        "7",
        '"{}"',
        "[{}]",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{'n': 1}",
        '{"x": NaN}',
    ),
    *(
        '{"s":"a"}],"x":[1',
        '{"s":"a"}],"closed":true} junk',
        '{"s":"a"},"value":{}',
        '{"s":"a"}}',
        '{"s":"a"}]',
    ),
    *(
        '{"n": "1"}',
        '{"n": 1.0}',
        '{"n": 2147483648}',
        '{"n": true}',
        '{"s": 1}',
        '{"s": {}}',
        '{"ok": 1}',
        '{"x": "1"}',
    ),
    *(
        '{"at": "2026-03-01T10:00:00"}',
        '{"at": "2026-02-30T10:00:00Z"}',
        '{"at": 5}',
        '{"day": "today"}',
    ),
    *(
        '{"parts": {}}',
        '{"parts": ""}',
        '{"parts": [1]}',
        '{"parts": [{}, {"n": "1"}]}',
        '{"sums": {"a": "1"}}',
    ),
]


def test_decode_does_not_coerce_types(spark):
    expected = dict.fromkeys(VALID_JSON, "DECODED") | dict.fromkeys(
        INVALID_JSON, "FAILED"
    )
    expected |= dict.fromkeys([None, " null\n"], "EMPTY")
    decoded_df = decode(
        create_df("text string", [(text,) for text in expected]), "text", SCHEMA
    )
    assert dict(values(decoded_df, "text", "decode_status")) == expected
    assert set(
        values(decoded_df, "decode_status", "decoded IS NULL", "decode_error IS NULL")
    ) == {
        ("DECODED", False, True),
        ("EMPTY", True, True),
        ("FAILED", True, False),
    }
    assert "$.parts[].n is no int" in values(decoded_df, "decode_error")


def test_encode_decode_round_trip(spark):
    timestamp = datetime(2026, 3, 1, 1, 2, 3, 456789, UTC)
    df = create_df(
        SCHEMA,
        [
            (
                -1,
                0.1 + 0.2,
                True,
                'a "\n😀]',
                timestamp,
                date(2026, 3, 1),
                [None, {"n": 2}],
                [("k", 1)],
            )
        ],
    )
    round_trip_df = df.select(
        *(
            deserialize_payload(encode(col(field.name)), field.dataType)
            for field in df.schema
        )
    )
    assert values(round_trip_df) == values(df)
    assert values(
        decode(df.select(encode(struct("*")).alias("text")), "text", SCHEMA),
        "decoded.*",
    ) == values(df)


def test_python_task_isolates_errors_per_row(spark):
    @python_task("int")
    def share(n):
        return "no number" if n < 0 else 12 // n

    outcomes_df = spark.range(-1, 3).withColumn("o", share(col("id")))
    assert values(outcomes_df, "id", "o.value", "o.error.error_type") == [
        (-1, None, "ArrowInvalid"),
        (0, None, "ZeroDivisionError"),
        (1, 12, None),
        (2, 6, None),
    ]
    assert values(
        outcomes_df.filter("id = 0"), "split_part(o.error.stack_trace[0], '|', 2)"
    ) == ["share"]
