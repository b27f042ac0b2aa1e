WITH RECURSIVE calls AS (
    SELECT execution_id, op_id, parent_id, op_name FROM operations WHERE op_type != 'EXECUTION'
), tree AS (
    SELECT execution_id, op_id, [op_id] AS ids, [op_name] AS name_path FROM calls WHERE parent_id IS NULL
    UNION ALL
    SELECT c.execution_id, c.op_id, list_append(ids, c.op_id), list_append(name_path, c.op_name)
    FROM calls c JOIN tree t ON c.execution_id = t.execution_id AND c.parent_id = t.op_id
), sizes AS (
    SELECT execution_id, op_id, count(*) - 1 AS descendant_count
    FROM (SELECT execution_id, unnest(ids) AS op_id FROM tree) GROUP BY ALL
)
SELECT execution_id, op_id, ids IS NOT NULL AS rooted, len(ids)::INT - 1 AS depth, ids[1] AS root_op_id, name_path,
       descendant_count
FROM calls LEFT JOIN tree USING (execution_id, op_id) LEFT JOIN sizes USING (execution_id, op_id)
