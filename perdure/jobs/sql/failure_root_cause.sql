WITH RECURSIVE blamed AS (
    SELECT * FROM operations WHERE op_type != 'EXECUTION' AND status IN ('FAILED', 'TIMED_OUT', 'STOPPED')
    QUALIFY seq = max(seq) OVER (PARTITION BY execution_id, parent_id)
), descent AS (
    SELECT execution_id, op_id AS cause_op_id, op_name, op_type, error_type, 0 AS depth
    FROM blamed WHERE parent_id IS NULL
    UNION ALL
    SELECT b.execution_id, b.op_id, b.op_name, b.op_type, b.error_type, depth + 1
    FROM blamed b JOIN descent d ON b.execution_id = d.execution_id AND b.parent_id = d.cause_op_id
)
SELECT * FROM (SELECT DISTINCT execution_id FROM updates WHERE op_type = 'EXECUTION' AND op_action = 'FAIL')
LEFT JOIN descent USING (execution_id)
QUALIFY row_number() OVER (PARTITION BY execution_id ORDER BY depth DESC) = 1
