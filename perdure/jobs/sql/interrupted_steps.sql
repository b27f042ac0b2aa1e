SELECT s.execution_id, s.seq, s.op_id, s.invocation_id,
       (SELECT count(*)::INT + 1 FROM updates u WHERE u.execution_id = s.execution_id AND u.op_id = s.op_id
            AND u.seq < s.seq AND u.op_action IN ('FAIL', 'RETRY')) AS attempt,
       CASE WHEN c.seq IS NULL THEN 'OPEN' WHEN c.error_type = 'StepInterrupted' THEN 'ABANDONED'
            ELSE 'RERUN' END AS recovery,
       c.op_action AS closing_action
FROM updates s JOIN invocations i ON i.invocation_id = s.invocation_id
LEFT JOIN updates c ON c.execution_id = s.execution_id AND c.op_id = s.op_id AND c.seq > s.seq
    AND c.op_action IN ('SUCCEED', 'FAIL', 'RETRY')
WHERE s.op_type = 'STEP' AND s.op_action = 'START'
     AND (i.status IS NULL OR i.status = 'RETRYING' OR http_status IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY s.execution_id, s.seq ORDER BY c.seq) = 1
    AND c.invocation_id IS DISTINCT FROM s.invocation_id
