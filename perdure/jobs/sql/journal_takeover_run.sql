WITH nodes(call_no, node_type, node_sub_type, node_name) AS (
    VALUES (1, 'STEP', 'Step', 'hold-stock'), (2, 'STEP', 'Step', 'take-payment'), (3, 'WAIT', 'Wait', NULL),
           (4, 'STEP', 'Step', 'book-carrier')
), orders AS (
    SELECT execution_id FROM executions WHERE workflow = 'order-fulfil'
), last_starts AS (
    SELECT execution_id, op_id, ts + to_seconds(wait_seconds) AS ends_at FROM updates WHERE op_action = 'START'
    QUALIFY seq = max(seq) OVER (PARTITION BY execution_id, op_id)
), met AS (
    SELECT execution_id, call_no,
           CASE WHEN node_type = 'WAIT' THEN coalesce(ends_at, now + INTERVAL 2 HOUR)
                WHEN status = 'PENDING' THEN ts + to_seconds(delay_seconds)
                WHEN status IS NULL OR status IN ('READY', 'STARTED') THEN now END AS due_at,
           CASE WHEN status IS NOT NULL AND (op_type != node_type OR sub_type IS DISTINCT FROM node_sub_type
                                             OR op_name IS DISTINCT FROM node_name) THEN 'NON_DETERMINISTIC'
                WHEN status = 'SUCCEEDED' THEN 'reused'
                WHEN status = 'STARTED' AND call_no = 2 THEN 'INTERRUPTED'
                WHEN status = 'FAILED' AND node_type = 'STEP' THEN 'FAILED'
                WHEN due_at IS NULL THEN 'ILLEGAL'
                WHEN due_at > now THEN 'PENDING' ELSE 'ran' END AS verdict
    FROM (SELECT *, sha256(call_no::VARCHAR) AS op_id
          FROM orders SEMI JOIN open_executions USING (execution_id), nodes, clock)
    LEFT JOIN operations USING (execution_id, op_id) LEFT JOIN last_starts USING (execution_id, op_id)
), reached AS (
    SELECT *, min(call_no) FILTER (verdict NOT IN ('reused', 'ran')) OVER (PARTITION BY execution_id) AS stopped_call
    FROM met QUALIFY call_no <= coalesce(stopped_call, 4)
)
SELECT execution_id, coalesce(max(verdict) FILTER (call_no = stopped_call), 'SUCCEEDED') AS outcome, stopped_call,
       count(*) FILTER (verdict = 'reused') AS reused, count(*) FILTER (verdict = 'ran') AS ran,
       max(due_at) FILTER (verdict = 'PENDING') AS wake_at
FROM reached GROUP BY execution_id, stopped_call
UNION ALL
SELECT execution_id, 'NOT_OPEN', 1, 0, 0, NULL FROM orders ANTI JOIN open_executions USING (execution_id)
