SELECT line_id, i.execution_id,
       bool_or(l.op_id IS NULL OR writer.op_type IS NOT DISTINCT FROM 'CONTEXT')
       AND count(*) FILTER (child.first_ts < i.started_at) > 0
       AND count(*) FILTER (child.first_ts BETWEEN i.started_at AND l.ts) = 0 AS suppressed
FROM log_lines l
LEFT JOIN invocations i ON i.invocation_id = l.invocation_id
LEFT JOIN operations writer ON writer.execution_id = i.execution_id AND writer.op_id = l.op_id
LEFT JOIN operations child ON child.execution_id = i.execution_id AND child.parent_id IS NOT DISTINCT FROM l.op_id
    AND child.op_type != 'EXECUTION'
GROUP BY line_id, i.execution_id
