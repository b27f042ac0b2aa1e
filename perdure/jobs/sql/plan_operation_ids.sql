SELECT execution_id, node_id, op_id, p.parent_id, s.op_type, o.seq IS NOT NULL AS is_stored
FROM executions JOIN planned p USING (workflow, revision) LEFT JOIN sub_types s USING (sub_type)
LEFT JOIN operations o USING (execution_id, op_id)
WHERE NOT is_virtual
