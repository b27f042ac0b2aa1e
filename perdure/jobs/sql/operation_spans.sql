WITH visits AS (
    SELECT *, min(seq) OVER visit = min(seq) OVER (PARTITION BY execution_id, op_id) AS is_first,
           sha256(execution_ref || ':' || op_id)[:16] AS stable_id,
           sha256(execution_ref || ':' || op_id || ':' || execution_id || '/' || invocation_id)[:16] AS later_id
    FROM run_updates JOIN executions USING (execution_id)
    WINDOW visit AS (PARTITION BY execution_id, op_id, invocation_id)
    QUALIFY seq = max(seq) OVER visit
)
SELECT v.execution_id, v.op_id, v.invocation_id, coalesce(v.op_name, lower(v.sub_type), lower(v.op_type)) AS span_name,
       if(v.terminal, v.status, 'PENDING') AS status, if(v.is_first, v.stable_id, v.later_id) AS span_id,
       if(v.is_first, NULL, v.stable_id) AS link_span_id,
       if(NOT p.is_first, p.later_id, sha256(v.execution_ref || ':' || v.parent_id)[:16]) AS parent_span_id
FROM visits v
LEFT JOIN visits p ON p.execution_id = v.execution_id AND p.op_id = v.parent_id AND p.invocation_id = v.invocation_id
