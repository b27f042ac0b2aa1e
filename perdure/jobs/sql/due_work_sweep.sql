WITH due AS (
    SELECT *, ts + to_seconds(CASE op_type || ' ' || op_action WHEN 'STEP RETRY' THEN delay_seconds
                                   WHEN 'WAIT START' THEN wait_seconds END) AS due_at,
           max(seq) OVER (PARTITION BY execution_id) AS end_seq
    FROM operations JOIN open_executions USING (execution_id)
)
SELECT execution_id, op_id, if(op_type = 'STEP', 'READY', 'SUCCEED') AS op_action, due_at,
       end_seq + row_number() OVER (PARTITION BY execution_id ORDER BY due_at, seq) AS new_seq
FROM due WHERE due_at <= (FROM clock)
