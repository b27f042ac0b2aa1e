WITH numbered AS (
    SELECT *, 1 + count(*) FILTER (op_action IN ('RETRY', 'FAIL')) OVER (
        PARTITION BY execution_id, op_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS attempt,
        if(op_action = 'FAIL' OR (op_action = 'RETRY' AND error IS NOT NULL), 'FAILED', 'SUCCEEDED') AS verdict
    FROM updates WHERE op_type = 'STEP' AND op_action IN ('START', 'SUCCEED', 'FAIL', 'RETRY')
)
SELECT execution_id, op_id, attempt::INT AS attempt,
       arg_min(coalesce(op_name, lower(sub_type), 'step') || ' attempt ' || attempt, seq) AS span_name,
       arg_min(ts, seq) FILTER (op_action = 'START') AS started_at,
       arg_min(ts, seq) FILTER (op_action != 'START') AS ended_at,
       arg_min(verdict, seq) FILTER (op_action != 'START') AS outcome,
       arg_min_null(error_type, seq) FILTER (op_action != 'START') AS error_type
FROM numbered GROUP BY ALL
