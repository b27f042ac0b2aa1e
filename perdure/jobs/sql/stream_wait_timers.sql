WITH timers AS (
    SELECT execution_id, op_id, arg_min(ts + to_seconds(wait_seconds), seq) AS due_at
    FROM updates WHERE op_type = 'WAIT' AND op_action = 'START' AND wait_seconds IS NOT NULL GROUP BY ALL
)
SELECT execution_id, op_id, due_at,
       CASE WHEN bool_or(op_action = 'CANCEL' AND ts < due_at) THEN 'CANCELLED'
            WHEN due_at <= (FROM clock) THEN 'FIRED' ELSE 'WAITING' END AS status
FROM timers JOIN updates USING (execution_id, op_id) GROUP BY execution_id, op_id, due_at
