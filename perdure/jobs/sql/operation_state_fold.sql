WITH kept AS (
    SELECT execution_id, op_id, arg_max(payload, seq) AS last_payload, arg_min(callback_id, seq) AS first_callback,
           arg_max_null(error_type, seq) FILTER (op_action IN ('FAIL', 'RETRY')) AS last_error,
           arg_max_null(ts + to_seconds(delay_seconds), seq) FILTER (op_action = 'RETRY') AS retry_at,
           arg_max_null(ts + to_seconds(wait_seconds), seq) FILTER (op_action = 'START') AS wake_at
    FROM updates GROUP BY ALL
), latest AS (
    SELECT *, op_type IN ('CONTEXT', 'CALLBACK', 'CHAINED_INVOKE') AND op_action != 'START' AS answered FROM operations
)
SELECT execution_id, op_id, op_type, status, first_ts AS started_at, if(terminal, ts, NULL) AS ended_at,
       if(op_type = 'STEP', spent::INT, NULL) AS attempt,
       CASE WHEN op_type = 'STEP' THEN last_payload WHEN answered THEN payload END AS payload,
       CASE WHEN op_type = 'STEP' THEN last_error WHEN answered THEN error_type END AS error_type,
       if(op_type = 'STEP', retry_at, NULL) AS next_attempt_at, if(op_type = 'WAIT', wake_at, NULL) AS scheduled_end_at,
       if(op_type = 'CALLBACK', first_callback, NULL) AS callback_id
FROM latest JOIN kept USING (execution_id, op_id)
