SELECT q.execution_id, q.seq, q.op_id, q.function_name,
       coalesce(r.status, if(q.ts + INTERVAL 15 MINUTE < (FROM clock), 'OVERDUE', 'WAITING')) AS outcome, r.error_type,
       epoch_us(r.ts) - epoch_us(q.ts) AS latency_micros
FROM updates q LEFT JOIN updates r
    ON r.execution_id = q.execution_id AND r.op_id = q.op_id AND r.op_type = 'CHAINED_INVOKE' AND r.terminal
    AND r.seq > q.seq AND r.ts <= q.ts + INTERVAL 15 MINUTE
WHERE q.op_type = 'CHAINED_INVOKE' AND q.op_action = 'START'
QUALIFY row_number() OVER (PARTITION BY q.execution_id, q.seq ORDER BY r.seq) = 1
