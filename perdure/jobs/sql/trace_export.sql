WITH runs AS (
    SELECT execution_id, count(*) AS invocation_spans, min(started_at) AS started_at, max(ended_at) AS ended_at
    FROM invocations SEMI JOIN executions USING (execution_id) GROUP BY ALL
), work AS (
    SELECT execution_id, count(DISTINCT (op_id, invocation_id)) AS visits, count(DISTINCT op_id) AS ops,
           count(*) FILTER (op_type = 'STEP' AND op_action = 'START') AS starts
    FROM run_updates GROUP BY ALL
)
SELECT runs.*, coalesce(visits, 0) AS operation_spans, coalesce(visits - ops, 0) AS linked_spans,
       coalesce(starts, 0) AS attempt_spans
FROM runs LEFT JOIN work USING (execution_id)
