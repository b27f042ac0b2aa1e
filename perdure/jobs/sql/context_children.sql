WITH holders AS (
    SELECT execution_id, op_id AS context_id FROM operations WHERE op_type = 'CONTEXT'
    UNION SELECT execution_id, NULL FROM operations
)
SELECT h.execution_id, context_id, count(op_id) AS child_count, count(*) FILTER (NOT terminal) AS unfinished_count,
       child_count > 0 AS has_children, arg_min(op_id, first_seq) AS first_child_id
FROM holders h LEFT JOIN operations c
    ON c.execution_id = h.execution_id AND c.parent_id IS NOT DISTINCT FROM context_id AND op_type != 'EXECUTION'
GROUP BY h.execution_id, context_id
