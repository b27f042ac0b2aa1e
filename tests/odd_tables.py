"""Generate a small export with a high rate of edge cases and invalid data.

All rows are synthetic. Values are sampled from small pools so that ties, cycles, shared IDs and
boundary cases are common. Only the tables' key and non-null constraints are respected.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random
from typing import Any

import pyarrow.parquet as pq

from perdure.functions.ids import operation_id_str
from perdure.functions.lifecycle import (
    OP_TYPES,
    STATUS_BY_ACTION,
    OP_TYPE_BY_SUB_TYPE,
    get_event_types,
)
from perdure.jobs.defaults import AS_OF
from tests.rows import create_arrow_table

Rows = list[dict[str, Any]]

WORKFLOWS = (
    "order-fulfil",
    "spend-approval",
    "quote-race",
    "bulk-compute",
    "notify-member",
)
ROOT_IDS = [operation_id_str(None, n) for n in (1, 2, 3)]
OP_IDS = [*ROOT_IDS, *(operation_id_str(parent, 1) for parent in ROOT_IDS), "stray"]
NAMES = (
    None,
    "",
    "load",
    "Load",
    "load-12",
    "load-1\n",
    "manager-approval",
    "größe",
    "n" * 250,
    "n" * 257,
)
ERROR_TYPES = (None, "", "Timeout", "Denied", "StepInterrupted")
FRAMES = (
    None,
    "a|b|c|1",
    "a|b|null|-2",
    "||| 3",
    "a|b|c|1\n",
    "a|b|c|d|5",
    "|||1234567890",
)
QUANTITIES = (
    None,
    "",
    "7",
    "12",
    "3",
    "999999",
    "0",
    " 4",
    "-1",
    "1234567",
    "5\n",
    "٣",
)
NUMBERS = (None, 0, 1, 2, 2, 3, 3, 60, -1, 2**31, 2.0, "2", True)
SECONDS = (None, None, 0, -60, 60, 120, 900)
ROOT_HEADER = "Root=1-0123abcd-ABCDEF0123456789ABCDEF01"
HEADER_PIECES = (
    ROOT_HEADER,
    f" {ROOT_HEADER}\t",
    "Root=1-zz",
    "root=1",
    "Parent = 0123456789ABCDEF",
    "Parent=a=b",
    "x",
)
MISSING = object()


def drop_missing_fields(**fields: Any) -> dict[str, Any]:
    return {name: value for name, value in fields.items() if value is not MISSING}


class EdgeCaseDataGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def pick(self, *options: Any) -> Any:
        return self.random.choice(options)

    def some(self, *options: Any, most: int = 4) -> list:
        return self.random.choices(options, k=self.random.randint(0, most))

    def id(self, num_ids: int) -> int:
        """Return a random ID below `num_ids`, skewed so that about 20% of rows get ID 0."""
        return 0 if self.random.random() < 0.2 else self.random.randrange(num_ids)

    def time(self) -> datetime:
        return AS_OF + timedelta(minutes=self.random.randint(-25, 2))

    def error(self) -> dict[str, Any] | None:
        stack_trace = self.pick(None, self.some(*FRAMES))
        return self.pick(
            None,
            {
                "error_type": self.pick(*ERROR_TYPES),
                "error_message": "made up",
                "stack_trace": stack_trace,
            },
        )

    def payload(self) -> str | None:
        if self.random.random() < 0.01:
            return self.pick("é" * 131_072, "x" * 262_143, "😀" * 200_000)
        return self.pick(None, "", "1", '{"a": "😀"}')

    def json_text(self, **fields: Any) -> str | None:
        text = json.dumps(drop_missing_fields(**fields))
        return (
            text
            if self.random.random() < 0.9
            else self.pick(text[:-1], text + "x", "[]", "null", "", "7")
        )

    def input_payload(self, workflow: str) -> str | None:
        def pick_number() -> Any:
            return self.pick(
                self.pick(1, 2, 3), self.pick(1, 2, 3), self.pick(MISSING, *NUMBERS)
            )

        lines = [
            drop_missing_fields(qty=pick_number(), unitCents=pick_number())
            for _ in range(self.random.randint(0, 2))
        ]
        fields_by_workflow = {
            "order-fulfil": {
                "lines": self.pick(lines, lines, lines, lines, None, "x", [None], [1]),
                "paymentMethod": self.pick("card", "card", "card", "card", "", None, 5),
                "orderId": self.pick("o-1", 7),
            },
            "spend-approval": {
                "description": self.pick("desk", "desk", None, 5),
                "timeoutSeconds": self.pick(120, pick_number()),
            },
            "quote-race": {
                "providers": self.pick(
                    *[self.some("a", "Bad-b", "bad-c", most=6)] * 6, None, [None], [1]
                ),
                "requiredSuccesses": pick_number(),
                "failureLimit": pick_number(),
            },
            "bulk-compute": {
                "steps": pick_number(),
                "multiplier": self.pick(pick_number(), 2**31 - 1),
            },
            "notify-member": {"subject": "s", "tags": self.some("a", "b", "")},
        }
        return self.pick(
            *[self.json_text(**fields_by_workflow[workflow], unknown=[1])] * 20, None
        )

    def executions(self) -> Rows:
        return [
            {
                "execution_id": n,
                "execution_ref": f"wf/{n}/own",
                "workflow": WORKFLOWS[n % 5],
                "revision": self.pick(1, 2, 3),
                "tenant": self.pick(None, "", "t1", "t2"),
                "started_at": self.time() - timedelta(hours=self.pick(0, 2, 2)),
                "input_payload": self.input_payload(WORKFLOWS[n % 5]),
                "caller_execution_id": self.pick(
                    None, n - 1, n - 1, n + 1, self.id(320)
                ),
                "caller_op_id": self.pick(None, *OP_IDS),
            }
            for n in range(300)
            if n % 29 != 28
        ]

    def invocations(self) -> Rows:
        return [
            {
                "invocation_id": n,
                "execution_id": self.id(110),
                "request_id": self.pick(None, f"r{n}"),
                "started_at": self.time(),
                "ended_at": self.pick(None, self.time()),
                "status": self.pick(
                    None, "PENDING", "PENDING", "FAILED", "SUCCEEDED", "RETRYING"
                ),
                "trace_header": self.pick(None, ";".join(self.some(*HEADER_PIECES))),
                "error_type": self.pick(
                    None, "KMSDisabledException", "InvalidParameterValueException"
                ),
                "error_message": self.pick(
                    None,
                    "Invalid Checkpoint Token: made up",
                    " Invalid Checkpoint Token",
                ),
                "http_status": self.pick(
                    None, None, None, None, 399, 400, 429, 499, 500
                ),
            }
            for n in range(300)
        ]

    def update(
        self, seq: int, key: tuple[int, str], sub_type: str, parent_id: str | None
    ) -> dict[str, Any]:
        op_type = OP_TYPE_BY_SUB_TYPE[sub_type]
        return {
            "execution_id": key[0],
            "seq": seq * 3,
            "ts": self.time(),
            "received_at": AS_OF
            - timedelta(days=self.random.randint(0, 12), microseconds=self.pick(0, 1)),
            "invocation_id": self.pick(None, self.id(3), self.id(320)),
            "op_id": key[1],
            "parent_id": parent_id,
            "op_name": self.pick(
                *NAMES, *["manager-approval"] * (9 if op_type == "CALLBACK" else 0)
            ),
            "op_type": self.pick(*[op_type] * 24, "EXECUTION", "step"),
            "sub_type": self.pick(*[sub_type] * 20, None, "step"),
            "op_action": self.pick(
                *STATUS_BY_ACTION,
                "START",
                "START",
                "RETRY",
                "FAIL",
                "SUCCEED",
                "succeed",
            ),
            "payload": self.payload(),
            "error": self.error(),
            **{
                f"{name}_seconds": self.pick(*SECONDS)
                for name in ("wait", "delay", "timeout", "heartbeat")
            },
            "callback_id": self.pick(None, *[f"cb-{self.id(60)}"] * 6),
            "function_name": self.pick(None, "render"),
            "replay_children": self.pick(None, True, False),
        }

    def operation_updates(self) -> Rows:
        default_attrs: dict[tuple, tuple] = {}
        rows = []
        for seq in range(3_000):
            key = (self.id(100), self.pick(*OP_IDS))
            sub_type = self.pick(
                *OP_TYPE_BY_SUB_TYPE, "Step", "Step", "Callback", "Callback"
            )
            sampled_attrs = (
                sub_type,
                self.pick(None, None, "lost", *OP_IDS[:2] * 2, *OP_IDS),
            )
            rows.append(
                self.update(
                    seq,
                    key,
                    *self.pick(
                        *[default_attrs.setdefault(key, sampled_attrs)] * 9,
                        sampled_attrs,
                    ),
                )
            )
        return rows + [
            row
            for execution_id in range(100, 180)
            for row in self.nested_updates(execution_id)
        ]

    def nested_updates(self, execution_id: int) -> Rows:
        """Build hierarchies that sampling rarely produces: a call with matching child types and a deep failure chain."""
        sub_type = self.pick("Map", "WaitForCallback")
        child_types = (
            ("MapIteration", "Wait") if sub_type == "Map" else ("Callback", "Step")
        )
        op_specs = [("call", sub_type, None, self.pick("SUCCEED", "FAIL"))]
        for child in self.some(0, 1, 2, 3, most=9):
            op_specs.append(
                (
                    f"child-{child}",
                    child_types[child % 2],
                    "call",
                    self.pick("START", "SUCCEED", "FAIL"),
                )
            )
        for level in range(self.pick(0, 3, 11)):
            op_specs.append(
                (
                    f"level-{level}",
                    "WithRetry",
                    f"level-{level - 1}" if level else None,
                    "FAIL",
                )
            )
        op_specs.append(("leaf", "Step", op_specs[-1][0], "FAIL"))
        rows = [
            self.update(seq, (execution_id, op_id), op_sub_type, parent_id)
            | {"op_action": action}
            for seq, (op_id, op_sub_type, parent_id, action) in enumerate(op_specs)
        ]
        return [*rows, rows[-1] | {"seq": 999, "op_id": "own", "op_type": "EXECUTION"}]

    def plan_nodes(self) -> Rows:
        return [
            {
                "node_id": n,
                "workflow": WORKFLOWS[n // 20],
                "revision": 1 + n // 10 % 2,
                "parent_node_id": self.pick(
                    None, None, None, n - 1, n - 1, n - 2, n + 1, 999
                ),
                "call_no": self.pick(1, 1, 2, 3),
                "op_name": self.pick(*NAMES),
                "sub_type": self.pick(
                    *OP_TYPE_BY_SUB_TYPE, "Step", "WaitForCallback", "step"
                ),
                "is_virtual": self.pick(True, False, False, False),
                "at_most_once": self.pick(True, False),
                **{
                    name: self.pick(None, 0, 1, 1)
                    for name in ("max_attempts", "max_concurrency")
                },
                **{
                    f"{name}_seconds": self.pick(*SECONDS)
                    for name in ("wait", "timeout", "heartbeat")
                },
            }
            for n in range(80)
        ]

    def history_events(self) -> Rows:
        event_types = [
            event_type
            for op_type in OP_TYPES
            for event_type in get_event_types(op_type)
        ]
        event_keys = [
            (n, no)
            for n in range(1, 150)
            for no in range(self.pick(1, 1, 1, 0, 2), self.pick(3, 6, 12))
        ]
        return [
            {
                "execution_id": execution_id,
                "event_no": event_no,
                "ts": self.time(),
                "event_type": self.pick(
                    *(
                        event_types
                        if execution_id or event_no > 130
                        else event_types[5:]
                    ),
                    "INVOCATION_COMPLETED",
                    "WAIT_FAILED",
                ),
                "op_id": self.pick(None, *ROOT_IDS[:2]),
                "op_name": self.pick(*NAMES),
                "attempt": self.pick(None, 2),
                "payload": self.pick(None, "", "1"),
                "error": self.error(),
            }
            for execution_id, event_no in event_keys
            + [(0, no) for no in range(-70, 200)]
        ]

    def state_pages(self) -> Rows:
        def make_operation(op_id: str) -> dict[str, Any]:
            details = {
                "Result": "1",
                "Error": {"ErrorType": "Timeout"},
                "Attempt": 2,
                "InputPayload": self.pick(None, "{}"),
            }
            detail_keys = self.some(
                "ExecutionDetails", "ExecutionDetails", "StepDetails", "ContextDetails"
            )
            timestamps = (
                1772330515078,
                -5,
                1.5,
                "2026-03-02 22:25:58.841246-05:00",
                "2026-13-02 22:25:58.841246+00:00",
                "7",
                None,
            )
            return {
                "Id": op_id,
                "Type": self.pick(*OP_TYPES),
                "Status": self.pick("FAILED", "CANCELLED", None),
                "StartTimestamp": self.pick(*timestamps),
                "EndTimestamp": self.pick(*timestamps),
                **{
                    key: self.pick(details, details, details, None)
                    for key in detail_keys
                },
            }

        rows = []
        for invocation_id in range(80):
            num_pages = self.pick(1, 1, 2, 3, 6)
            for page_no in range(self.pick(0, 0, 0, 0, 0, 0, 1), num_pages):
                execution_ops = (
                    [make_operation("own")] if page_no == num_pages // 2 else []
                )
                operations = execution_ops + [
                    make_operation(f"op-{self.random.randrange(40)}")
                    for _ in self.some(1, most=2)
                ]
                next_marker = (
                    f"m{page_no + 1}"
                    if page_no + 1 < num_pages
                    else self.pick("", None)
                )
                page = {
                    "Operations": self.pick(*[operations] * 25, None, "x", [None]),
                    "NextMarker": self.pick(*[next_marker] * 9, "m1", ""),
                }
                fields = (
                    page
                    if page_no
                    else {"ExecutionRef": "wf/1/own", "InitialExecutionState": page}
                )
                rows.append(
                    {
                        "invocation_id": invocation_id,
                        "marker": f"m{page_no}" if page_no else "",
                        "body": self.json_text(**fields),
                    }
                )
        return rows

    def callback_signals(self) -> Rows:
        return [
            {
                "signal_id": n,
                "callback_id": f"cb-{self.id(70)}",
                "ts": self.time(),
                "kind": self.pick(*["HEARTBEAT"] * 9, "SUCCEED", "FAIL", "succeed"),
                "payload": self.pick(None, "yes"),
                "error_type": self.pick(None, "CallbackTimedOut"),
            }
            for n in range(900)
        ]

    def log_lines(self) -> Rows:
        return [
            {
                "line_id": n,
                "invocation_id": self.id(320),
                "ts": self.time(),
                "op_id": self.pick(None, *OP_IDS),
                "severity": "INFO",
            }
            for n in range(600)
        ]

    def fanouts(self) -> Rows:
        return [
            {
                "fanout_id": n,
                "kind": self.pick("MAP", "PARALLEL") if n else "MAP",
                "fanout_name": self.pick(None, "", "price"),
                "created_at": self.time(),
                "max_concurrency": self.pick(None, -1, 0, 1, 2, 5),
                "min_successful": (
                    self.pick(None, None, None, 0, 1, 2, 3, 9) if n else None
                ),
                "tolerated_failures": (
                    self.pick(None, None, None, -1, 0, 1, 3) if n else None
                ),
                "tolerated_fraction": (
                    self.pick(None, None, None, 0.0, 0.25, 0.5, 1.0, 1.5, float("nan"))
                    if n
                    else 0.4
                ),
            }
            for n in range(120)
        ]

    def fanout_items(self) -> Rows:
        return [
            {
                "item_id": n,
                "fanout_id": self.id(130),
                "sku": self.pick(None, "", "a", "A", "é", "～", "😀"),
                "quantity": self.pick(*QUANTITIES, *["2"] * 20),
                "unit_cents": self.pick(None, 0, -5, 2**31 - 1, *[100] * 8),
                "lots": self.pick(None, *[self.some(*QUANTITIES)] * 3),
                "faults": self.pick(
                    None,
                    [],
                    [],
                    [],
                    [],
                    self.some(*ERROR_TYPES, most=2),
                    self.some(None, "Timeout", most=8),
                ),
            }
            for n in range(500)
        ]

    def item_reports(self, items: Rows) -> Rows:
        return [
            {
                "item_id": item["item_id"],
                "fanout_id": self.pick(*[item["fanout_id"]] * 20, self.id(130)),
                "started_at": self.pick(
                    None, *[self.time() - timedelta(minutes=10)] * 5
                ),
                "completed_at": self.time(),
                "ok": self.pick(True, True, True, False),
                "payload": self.payload(),
                "error_type": self.pick(*ERROR_TYPES),
            }
            for item in items
            if self.random.random() < 0.9
        ]

    def poll_readings(self) -> Rows:
        def make_reading(n: int, watch_id: int) -> dict[str, Any]:
            gained = self.pick(None, -10, 20, 50) if watch_id else self.pick(None, 1)
            error_type = self.pick(*[None] * 15, "") if watch_id else None
            return {
                "reading_id": n,
                "watch_id": watch_id,
                "ts": self.time(),
                "gained": gained,
                "error_type": error_type,
            }

        return [make_reading(n, self.id(70)) for n in range(500)]

    def tables(self) -> dict[str, Rows]:
        unique_key_tables = (
            "executions",
            "invocations",
            "plan_nodes",
            "fanouts",
            "fanout_items",
        )
        tables_with_duplicates = (
            "operation_updates",
            "history_events",
            "state_pages",
            "callback_signals",
            "log_lines",
            "poll_readings",
        )
        tables = {
            name: getattr(self, name)()
            for name in (*unique_key_tables, *tables_with_duplicates)
        }
        tables["item_reports"] = self.item_reports(tables["fanout_items"])
        for name, rows in tables.items():
            if name not in unique_key_tables:
                rows += self.random.choices(rows, k=len(rows) // 5)
            self.random.shuffle(rows)
        return tables


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> Path:
    for name, rows in EdgeCaseDataGenerator(seed).tables().items():
        pq.write_table(create_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return output_dir
