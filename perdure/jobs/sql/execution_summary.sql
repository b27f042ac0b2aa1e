WITH counts AS (
    SELECT execution_id, count(*) FILTER (op_type != 'EXECUTION') AS operation_count,
           count(*) FILTER (op_type != 'EXECUTION' AND status = 'SUCCEEDED') AS succeeded,
           count(*) FILTER (op_type != 'EXECUTION' AND terminal AND status != 'SUCCEEDED') AS failed,
           count(*) FILTER (op_type != 'EXECUTION' AND NOT terminal) AS unfinished
    FROM operations GROUP BY ALL
)
SELECT counts.*, CASE WHEN seq IS NULL THEN 'PENDING' WHEN op_action = 'SUCCEED' THEN 'SUCCEEDED'
            ELSE 'FAILED' END AS status,
       if(op_action = 'SUCCEED', payload, NULL) AS payload, if(op_action = 'SUCCEED', NULL, error_type) AS error_type
FROM counts LEFT JOIN (SELECT * FROM updates WHERE op_type = 'EXECUTION' AND terminal) USING (execution_id)
QUALIFY row_number() OVER (PARTITION BY execution_id ORDER BY seq DESC) = 1
