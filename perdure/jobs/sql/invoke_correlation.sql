WITH requests AS (
    SELECT * FROM updates WHERE op_type = 'CHAINED_INVOKE' AND op_action = 'START'
    QUALIFY row_number() OVER (PARTITION BY execution_id, op_id ORDER BY seq) = 1
)
SELECT q.execution_id, q.op_id, q.function_name, e.execution_id AS callee_id, tenant,
       CASE WHEN callee_id IS NULL THEN 'UNMATCHED' ELSE coalesce(r.status, 'RUNNING') END AS outcome, r.payload,
       r.error_type, epoch_us(r.ts) - epoch_us(q.ts) AS latency_micros, o.status AS caller_status,
       o.status = r.status AS delivered
FROM requests q JOIN operations o ON o.execution_id = q.execution_id AND o.op_id = q.op_id
LEFT JOIN executions e ON e.caller_execution_id = q.execution_id AND e.caller_op_id = q.op_id
LEFT JOIN updates r ON r.execution_id = e.execution_id AND r.op_type = 'EXECUTION' AND r.terminal
QUALIFY row_number() OVER (PARTITION BY q.execution_id, q.op_id ORDER BY e.started_at, e.execution_id, r.seq) = 1
