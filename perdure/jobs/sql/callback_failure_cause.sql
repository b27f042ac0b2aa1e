WITH firstborn AS (
    SELECT * FROM operations
    QUALIFY row_number() OVER (PARTITION BY execution_id, parent_id, op_type ORDER BY first_seq) = 1
)
SELECT w.execution_id, w.op_id,
       CASE WHEN c.op_id IS NULL THEN 'UNKNOWN' WHEN c.status IN ('FAILED', 'TIMED_OUT') THEN 'CALLBACK_' || c.status
            WHEN s.terminal AND s.status != 'SUCCEEDED'
                THEN if(s.error_type = 'StepInterrupted', 'SUBMITTER_INTERRUPTED', 'SUBMITTER_FAILED')
            ELSE 'UNKNOWN' END AS cause,
       CASE WHEN cause LIKE 'CALLBACK%' THEN c.op_id WHEN cause LIKE 'SUBMITTER%' THEN s.op_id END AS cause_op_id,
       CASE WHEN cause LIKE 'CALLBACK%' THEN c.error_type
            WHEN cause LIKE 'SUBMITTER%' THEN s.error_type END AS error_type
FROM operations w
LEFT JOIN firstborn c ON c.execution_id = w.execution_id AND c.parent_id = w.op_id AND c.op_type = 'CALLBACK'
LEFT JOIN firstborn s ON s.execution_id = w.execution_id AND s.parent_id = w.op_id AND s.op_type = 'STEP'
WHERE w.sub_type = 'WaitForCallback' AND w.status = 'FAILED'
