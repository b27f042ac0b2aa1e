WITH compared AS (
    SELECT execution_id, node_id, op_id,
           CASE WHEN o.op_type IS DISTINCT FROM s.op_type THEN ['TYPE', o.op_type, s.op_type]
                WHEN o.op_name IS DISTINCT FROM p.op_name THEN ['NAME', o.op_name, p.op_name]
                WHEN o.sub_type IS DISTINCT FROM p.sub_type THEN ['SUBTYPE', o.sub_type, p.sub_type] END AS found
    FROM operations o JOIN open_executions USING (execution_id) JOIN executions USING (execution_id)
    JOIN planned p USING (workflow, op_id) LEFT JOIN sub_types s ON s.sub_type = p.sub_type
    WHERE NOT is_virtual AND p.revision = (SELECT max(revision) FROM plan_nodes n WHERE n.workflow = p.workflow)
)
SELECT execution_id, node_id, op_id, found[1] AS mismatch, found[2] AS stored_value, found[3] AS planned_value
FROM compared WHERE found IS NOT NULL
