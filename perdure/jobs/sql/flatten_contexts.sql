WITH RECURSIVE links AS (
    SELECT execution_id, op_id, parent_id,
           sub_type IN ('MapIteration', 'ParallelBranch', 'WithRetry') IS TRUE AS is_virtual
    FROM operations
), walk AS (
    SELECT execution_id, op_id, parent_id, []::VARCHAR[] AS passed FROM links WHERE NOT is_virtual
    UNION ALL
    SELECT w.execution_id, w.op_id, v.parent_id, list_append(passed, v.op_id)
    FROM walk w JOIN links v ON v.execution_id = w.execution_id AND v.op_id = w.parent_id
    WHERE is_virtual AND NOT list_contains(passed, v.op_id)
)
SELECT execution_id, op_id, if(list_contains(passed, parent_id), NULL, parent_id) AS flat_parent_id,
       if(list_contains(passed, parent_id), NULL, len(passed)::INT) AS levels_removed
FROM walk QUALIFY len(passed) = max(len(passed)) OVER (PARTITION BY execution_id, op_id)
