WITH asked AS (
    SELECT execution_id, callback_id, started_at, started_at + INTERVAL 10 MINUTE AS remind_at,
           started_at + INTERVAL 24 HOUR AS deadline
    FROM executions JOIN updates USING (execution_id) WHERE op_type = 'CALLBACK' AND op_action = 'START'
    QUALIFY seq = min(seq) OVER (PARTITION BY execution_id)
), answers AS (
    SELECT * FROM signals, clock WHERE kind IN ('SUCCEED', 'FAIL') AND ts <= now
)
SELECT execution_id,
       CASE WHEN kind = 'SUCCEED' THEN 'SUCCEEDED' WHEN kind = 'FAIL' THEN 'FAILED'
            WHEN deadline < clock.now THEN 'TIMED_OUT' ELSE 'PENDING' END AS outcome,
       if(remind_at <= clock.now AND (ts IS NULL OR ts > remind_at), remind_at, NULL) AS reminded_at,
       if(kind = 'SUCCEED', payload, NULL) AS payload, if(kind = 'FAIL', error_type, NULL) AS error_type,
       if(outcome = 'TIMED_OUT', deadline, ts) AS ended_at
FROM clock, asked a LEFT JOIN answers s ON s.callback_id = a.callback_id AND ts BETWEEN started_at AND deadline
QUALIFY row_number() OVER (PARTITION BY execution_id ORDER BY ts, signal_id) = 1
