SELECT line_id, i.execution_id, execution_ref, request_id, op_name,
       CASE WHEN op_type = 'STEP' THEN (
           SELECT count(*)::INT + 1 FROM updates u
           WHERE u.execution_id = i.execution_id AND u.op_id = l.op_id AND u.op_action = 'RETRY' AND u.ts < l.ts
       ) END AS attempt,
       sha256(execution_ref || ':' || l.op_id)[:16] AS span_id, severity, message
FROM (SELECT DISTINCT * FROM log_lines) l
LEFT JOIN invocations i ON i.invocation_id = l.invocation_id
LEFT JOIN executions e ON e.execution_id = i.execution_id
LEFT JOIN operations o ON o.execution_id = i.execution_id AND o.op_id = l.op_id
