WITH RECURSIVE tree AS (
    SELECT execution_id, [execution_id] AS chain FROM executions e
    WHERE NOT EXISTS (SELECT 1 FROM executions caller WHERE caller.execution_id = e.caller_execution_id)
    UNION ALL
    SELECT e.execution_id, list_append(chain, e.execution_id)
    FROM executions e JOIN tree t ON e.caller_execution_id = t.execution_id
), members AS (
    SELECT unnest(chain) AS execution_id,
           (SELECT count(*) FROM invocations i WHERE i.execution_id = t.execution_id) AS runs
    FROM tree t
), sizes AS (
    SELECT execution_id, count(*) AS tree_executions, sum(runs)::BIGINT AS tree_invocations FROM members GROUP BY ALL
)
SELECT execution_id, chain[1] AS origin_id, len(chain)::INT - 1 AS depth, tree_executions, tree_invocations
FROM executions LEFT JOIN tree USING (execution_id) LEFT JOIN sizes USING (execution_id)
