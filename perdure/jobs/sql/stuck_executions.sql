WITH last_runs AS (
    SELECT execution_id, ended_at AS suspended_at FROM invocations
    QUALIFY row_number() OVER (PARTITION BY execution_id ORDER BY started_at DESC, invocation_id DESC) = 1
        AND status = 'PENDING'
)
SELECT execution_id, suspended_at,
       count(*) FILTER (status || ' ' || op_type IN (
           'PENDING STEP', 'STARTED WAIT', 'STARTED CALLBACK', 'PENDING CHAINED_INVOKE', 'STARTED CHAINED_INVOKE'
       )) AS waiting_ops,
       waiting_ops = 0 AS is_stuck
FROM operations JOIN open_executions USING (execution_id) JOIN last_runs USING (execution_id)
GROUP BY execution_id, suspended_at
