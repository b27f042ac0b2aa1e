SELECT execution_id, node_id, op_id,
       CASE WHEN status IS NULL THEN 'START'
            WHEN terminal THEN if(op_type = 'CONTEXT' AND status = 'SUCCEEDED' AND replay_children, 'REBUILD', 'CACHED')
            ELSE CASE op_type || ' ' || status
                WHEN 'STEP STARTED' THEN if(at_most_once, 'INTERRUPTED', 'RERUN') WHEN 'STEP READY' THEN 'RERUN'
                WHEN 'STEP PENDING' THEN if(delay_seconds IS NULL, 'ILLEGAL', 'WAIT_RETRY')
                WHEN 'CONTEXT STARTED' THEN 'RERUN' WHEN 'WAIT STARTED' THEN 'WAIT' WHEN 'CALLBACK STARTED' THEN 'WAIT'
                WHEN 'CHAINED_INVOKE STARTED' THEN 'WAIT' ELSE 'ILLEGAL' END
       END AS decision,
       if(op_type = 'STEP' AND decision IN ('RERUN', 'INTERRUPTED', 'WAIT_RETRY'), spent::INT + 1, NULL) AS next_attempt
FROM open_executions JOIN executions USING (execution_id) JOIN planned USING (workflow, revision)
LEFT JOIN operations USING (execution_id, op_id)
WHERE NOT is_virtual
