WITH starts AS (
    SELECT execution_id, workflow, revision, count(*) > 1 AS starts_in_replay
    FROM operations JOIN open_executions USING (execution_id) JOIN executions USING (execution_id) GROUP BY ALL
), walked AS (
    SELECT execution_id, node_id, status, row_number() OVER so_far AS n,
           bool_and(starts_in_replay AND terminal IS TRUE) OVER so_far AS replayed
    FROM starts JOIN planned USING (workflow, revision) LEFT JOIN operations USING (execution_id, op_id)
    WHERE parent_node_id IS NULL AND NOT is_virtual
    WINDOW so_far AS (PARTITION BY execution_id ORDER BY call_no, node_id)
)
SELECT execution_id, starts_in_replay, arg_min(node_id, n) FILTER (NOT replayed) AS boundary_node_id,
       arg_min_null(status, n) FILTER (NOT replayed) AS boundary_status,
       (count(*) FILTER (replayed))::INT AS replayed_calls, (count(*) FILTER (NOT replayed))::INT AS live_calls
FROM starts LEFT JOIN walked USING (execution_id) GROUP BY ALL
