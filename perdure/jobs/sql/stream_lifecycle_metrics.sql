SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, workflow, op_type,
       count(*) AS update_count, count(*) FILTER (op_action = 'START') AS starts,
       count(*) FILTER (op_action = 'RETRY') AS retries, count(*) FILTER (op_action = 'SUCCEED') AS successes,
       count(*) FILTER (op_action IN ('FAIL', 'CANCEL', 'TIME_OUT', 'STOP')) AS failures
FROM updates LEFT JOIN executions USING (execution_id) GROUP BY ALL
