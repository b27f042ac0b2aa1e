-- Terms that the other statements use. This text is put in front of each of them.
WITH RECURSIVE
clock AS (SELECT TIMESTAMPTZ '2026-03-15 00:00:00+00' AS now),
sub_types(sub_type, op_type) AS (
    VALUES ('Step', 'STEP'), ('WaitForCondition', 'STEP'), ('Wait', 'WAIT'), ('Callback', 'CALLBACK'),
           ('ChainedInvoke', 'CHAINED_INVOKE'), ('RunInChildContext', 'CONTEXT'), ('Map', 'CONTEXT'),
           ('MapIteration', 'CONTEXT'), ('Parallel', 'CONTEXT'), ('ParallelBranch', 'CONTEXT'),
           ('WaitForCallback', 'CONTEXT'), ('WithRetry', 'CONTEXT')
),
updates AS (
    SELECT DISTINCT *, error.error_type AS error_type,
           CASE op_action WHEN 'START' THEN 'STARTED' WHEN 'RETRY' THEN 'PENDING' WHEN 'READY' THEN 'READY'
                WHEN 'SUCCEED' THEN 'SUCCEEDED' WHEN 'FAIL' THEN 'FAILED' WHEN 'CANCEL' THEN 'CANCELLED'
                WHEN 'TIME_OUT' THEN 'TIMED_OUT' WHEN 'STOP' THEN 'STOPPED' ELSE 'UNKNOWN' END AS status,
           op_action IN ('SUCCEED', 'FAIL', 'CANCEL', 'TIME_OUT', 'STOP') AS terminal
    FROM operation_updates
),
operations AS (
    SELECT *, min(seq) OVER whole AS first_seq, arg_min(ts, seq) OVER whole AS first_ts,
           count(*) FILTER (op_action IN ('FAIL', 'RETRY')) OVER whole AS spent
    FROM updates
    WINDOW whole AS (PARTITION BY execution_id, op_id)
    QUALIFY seq = max(seq) OVER whole
),
open_executions AS (
    SELECT execution_id FROM updates GROUP BY ALL HAVING NOT bool_or(op_type = 'EXECUTION' AND terminal)
),
run_updates AS (
    SELECT u.* REPLACE (coalesce(u.invocation_id, i.invocation_id) AS invocation_id), i.started_at AS picked_up_at
    FROM updates u
    LEFT JOIN invocations i
        ON i.execution_id = if(u.invocation_id IS NULL, u.execution_id, NULL) AND i.started_at >= u.ts
    WHERE op_type != 'EXECUTION' AND coalesce(u.invocation_id, i.invocation_id) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY u.execution_id, u.seq ORDER BY i.started_at, i.invocation_id) = 1
),
history AS (SELECT DISTINCT * FROM history_events),
signals AS (SELECT DISTINCT * FROM callback_signals),
planned AS (
    SELECT *, sha256(call_no::VARCHAR) AS op_id, NULL::VARCHAR AS parent_id FROM plan_nodes WHERE parent_node_id IS NULL
    UNION ALL
    SELECT n.*, sha256(p.op_id || '-' || n.call_no), if(p.is_virtual, p.parent_id, p.op_id)
    FROM plan_nodes n JOIN planned p ON n.parent_node_id = p.node_id
),
items AS (
    SELECT *, row_number() OVER (PARTITION BY fanout_id ORDER BY item_id) - 1 AS idx,
           CASE WHEN regexp_full_match(quantity, '[0-9]{1,6}') THEN quantity::BIGINT END AS units,
           units * unit_cents AS amount,
           CASE WHEN units IS NULL THEN 'BadQuantity' WHEN unit_cents IS NULL THEN 'NoPrice' END AS problem
    FROM fanout_items
),
sized_fanouts AS (
    SELECT *, (SELECT count(*) FROM fanout_items i WHERE i.fanout_id = f.fanout_id) AS total
    FROM fanouts f
),
limits AS (
    SELECT *, coalesce(min_successful NOT BETWEEN 1 AND total OR tolerated_failures < 0
                       OR tolerated_fraction NOT BETWEEN 0 AND 1, false) AS invalid
    FROM sized_fanouts
),
reports AS (
    SELECT *, row_number() OVER so_far AS completion_no, count(*) FILTER (ok) OVER so_far AS successes,
           count(*) FILTER (NOT ok) OVER so_far AS failures
    FROM (SELECT DISTINCT * FROM item_reports)
    WINDOW so_far AS (PARTITION BY fanout_id ORDER BY completed_at, item_id)
),
-- For each reported fan-out with items and valid limits: the deciding report, or else the last.
decisions AS (
    SELECT fanout_id, completion_no, successes, failures,
           CASE WHEN successes >= min_successful THEN 'MIN_SUCCESSFUL_REACHED'
                WHEN failures > tolerated_failures OR failures > total * tolerated_fraction
                    THEN 'FAILURE_TOLERANCE_EXCEEDED'
                WHEN completion_no = total THEN 'ALL_COMPLETED' ELSE 'PENDING' END AS reason,
           if(reason = 'PENDING', NULL, completed_at) AS decided_at
    FROM reports JOIN limits USING (fanout_id)
    WHERE total > 0 AND NOT invalid
    QUALIFY row_number() OVER (
        PARTITION BY fanout_id ORDER BY reason = 'PENDING', if(reason = 'PENDING', -completion_no, completion_no)) = 1
),
checks AS (
    SELECT *, row_number() OVER so_far AS attempt,
           (sum(if(error_type IS NULL, coalesce(gained, 0), 0)) OVER so_far)::BIGINT AS progress
    FROM (SELECT DISTINCT * FROM poll_readings)
    WINDOW so_far AS (PARTITION BY watch_id ORDER BY ts, reading_id)
),
last_checks AS (
    SELECT *, CASE WHEN error_type IS NOT NULL THEN 'FAILED' WHEN progress >= 100 THEN 'SUCCEEDED'
                   WHEN attempt = 60 THEN 'EXCEEDED' ELSE 'PENDING' END AS status
    FROM checks
    QUALIFY row_number() OVER (
        PARTITION BY watch_id ORDER BY status = 'PENDING', if(status = 'PENDING', -attempt, attempt)) = 1
),
callbacks AS (
    SELECT execution_id, op_id, callback_id, ts AS created_at,
           if(timeout_seconds >= 1, ts + to_seconds(timeout_seconds), NULL) AS expires_at,
           if(heartbeat_seconds >= 1, to_seconds(heartbeat_seconds), NULL) AS patience
    FROM updates WHERE op_type = 'CALLBACK' AND op_action = 'START'
    QUALIFY row_number() OVER (PARTITION BY execution_id, op_id ORDER BY seq) = 1
),
callback_turns AS (
    SELECT execution_id, op_id, s.*, row_number() OVER (PARTITION BY execution_id, op_id ORDER BY ts, signal_id) AS turn
    FROM callbacks c JOIN signals s ON s.callback_id = c.callback_id AND s.ts >= c.created_at
    WHERE kind IN ('SUCCEED', 'FAIL', 'HEARTBEAT')
),
-- Each callback as created, and after every signal that it accepts.
accepted AS (
    SELECT execution_id, op_id, expires_at, patience, 0::BIGINT AS turn,
           least(expires_at, created_at + patience) AS deadline,
           'HEARTBEAT' AS kind, NULL::BIGINT AS signal_id, created_at AS ts, NULL::VARCHAR AS payload
    FROM callbacks
    UNION ALL
    SELECT a.execution_id, a.op_id, expires_at, patience, s.turn, least(expires_at, s.ts + patience),
           s.kind, s.signal_id, s.ts, s.payload
    FROM accepted a JOIN callback_turns s ON (s.execution_id, s.op_id, s.turn) = (a.execution_id, a.op_id, a.turn + 1)
    WHERE a.kind = 'HEARTBEAT' AND (a.deadline IS NULL OR s.ts <= a.deadline)
),
settled_callbacks AS (
    SELECT execution_id, op_id,
           CASE WHEN kind = 'SUCCEED' THEN 'SUCCEEDED' WHEN kind = 'FAIL' THEN 'FAILED'
                WHEN deadline < (FROM clock) THEN 'TIMED_OUT' ELSE 'STARTED' END AS status,
           if(kind = 'HEARTBEAT', NULL, signal_id) AS signal_id, if(kind = 'SUCCEED', payload, NULL) AS payload,
           CASE WHEN kind != 'HEARTBEAT' THEN ts WHEN deadline < (FROM clock) THEN deadline END AS ended_at,
           if(kind = 'HEARTBEAT', turn, turn - 1) AS heartbeats
    FROM accepted QUALIFY turn = max(turn) OVER (PARTITION BY execution_id, op_id)
),
-- `input` is null unless the payload is a JSON object.
inputs AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(input_payload AS JSON)) = 'OBJECT' THEN input_payload::JSON END AS input
    FROM executions
),
state AS (
    SELECT invocation_id, marker, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body::JSON END AS doc,
           if(marker = '', doc -> 'InitialExecutionState', doc) AS page
    FROM (SELECT DISTINCT * FROM state_pages)
)
