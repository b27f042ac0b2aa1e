SELECT i.execution_id, c.op_id AS context_id, i.op_id,
       row_number() OVER (PARTITION BY c.execution_id, c.op_id ORDER BY i.first_seq) - 1 AS idx,
       CASE WHEN NOT i.terminal THEN 'SKIPPED' WHEN i.op_action = 'SUCCEED' THEN 'SUCCEEDED'
            ELSE 'FAILED' END AS status,
       i.op_action = 'SUCCEED' AND coalesce(i.replay_children, false) AS needs_rebuild,
       if(i.op_action = 'SUCCEED' AND NOT needs_rebuild, i.payload, NULL) AS payload,
       if(i.terminal AND i.op_action != 'SUCCEED', i.error_type, NULL) AS error_type
FROM operations c JOIN operations i ON i.execution_id = c.execution_id AND i.parent_id = c.op_id
WHERE c.sub_type IN ('Map', 'Parallel') AND c.op_action = 'SUCCEED' AND c.replay_children
  AND i.sub_type IN ('MapIteration', 'ParallelBranch')
