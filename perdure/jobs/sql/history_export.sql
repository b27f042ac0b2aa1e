SELECT execution_id, row_number() OVER (PARTITION BY execution_id ORDER BY seq) AS event_no,
       op_type || '_' || if(op_action = 'RETRY', 'STARTED', status) AS event_type, seq, ts, op_id, op_name
FROM updates
WHERE op_type IN ('EXECUTION', 'STEP', 'WAIT', 'CALLBACK', 'CHAINED_INVOKE', 'CONTEXT') AND CASE op_action
    WHEN 'START' THEN true WHEN 'SUCCEED' THEN true WHEN 'FAIL' THEN op_type != 'WAIT'
         WHEN 'CANCEL' THEN op_type = 'WAIT'
    WHEN 'TIME_OUT' THEN op_type IN ('EXECUTION', 'CHAINED_INVOKE', 'CALLBACK')
    WHEN 'STOP' THEN op_type IN ('EXECUTION', 'CHAINED_INVOKE') WHEN 'RETRY' THEN op_type = 'STEP' END
