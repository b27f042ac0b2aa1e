WITH firstborn AS (
    SELECT * FROM operations
    QUALIFY row_number() OVER (PARTITION BY execution_id, parent_id, op_type ORDER BY first_seq) = 1
), starts AS (
    SELECT execution_id, op_id, callback_id, ts AS created_at,
           count(*) OVER (PARTITION BY execution_id, op_id) AS starts,
           if(timeout_seconds >= 1, ts + to_seconds(timeout_seconds), TIMESTAMPTZ 'infinity') AS deadline
    FROM updates WHERE op_action = 'START'
    QUALIFY row_number() OVER (PARTITION BY execution_id, op_id ORDER BY seq) = 1
), followed AS (
    SELECT w.execution_id, w.op_id, made.callback_id, coalesce(tries.starts, 0)::INT AS submit_attempts,
           CASE WHEN made.op_id IS NULL THEN 'NOT_CREATED'
                WHEN s.terminal AND s.status != 'SUCCEEDED' THEN 'SUBMIT_FAILED'
                WHEN s.terminal IS NOT TRUE THEN 'SUBMITTING'
                WHEN kind = 'SUCCEED' THEN 'SUCCEEDED' WHEN kind = 'FAIL' THEN 'FAILED'
                WHEN made.deadline < (FROM clock) THEN 'TIMED_OUT' ELSE 'WAITING' END AS outcome,
           a.payload
    FROM operations w
    LEFT JOIN firstborn c ON c.execution_id = w.execution_id AND c.parent_id = w.op_id AND c.op_type = 'CALLBACK'
    LEFT JOIN firstborn s ON s.execution_id = w.execution_id AND s.parent_id = w.op_id AND s.op_type = 'STEP'
    LEFT JOIN starts made ON made.execution_id = c.execution_id AND made.op_id = c.op_id
    LEFT JOIN starts tries ON tries.execution_id = s.execution_id AND tries.op_id = s.op_id
    LEFT JOIN signals a ON a.callback_id = made.callback_id AND kind IN ('SUCCEED', 'FAIL')
        AND a.ts BETWEEN made.created_at AND made.deadline
    WHERE w.sub_type = 'WaitForCallback'
    QUALIFY row_number() OVER (PARTITION BY w.execution_id, w.op_id ORDER BY a.ts, a.signal_id) = 1
)
SELECT * REPLACE (if(outcome = 'SUCCEEDED', payload, NULL) AS payload) FROM followed
