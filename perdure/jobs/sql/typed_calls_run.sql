WITH answers AS (
    SELECT execution_id, op_id, status, error, payload, TRY_CAST(payload AS JSON) AS doc FROM updates WHERE terminal
    QUALIFY seq = min(seq) OVER (PARTITION BY execution_id, op_id)
), judged AS (
    SELECT execution_id, op_id, if(status = 'SUCCEEDED', NULL, error) AS error,
           CASE WHEN status != 'SUCCEEDED' OR payload IS NULL OR json_type(doc) = 'NULL' THEN status
                WHEN json_type(doc) = 'OBJECT' AND coalesce(json_type(doc, '$.ref'), 'NULL') IN ('NULL', 'VARCHAR')
                     AND (coalesce(json_type(doc, '$.count'), 'NULL') = 'NULL'
                          OR json_type(doc, '$.count') LIKE '%BIGINT' AND TRY_CAST(doc ->> 'count' AS INT) IS NOT NULL)
                    THEN status
                ELSE 'UNREADABLE' END AS outcome,
           if(outcome = 'SUCCEEDED', doc, NULL) AS result
    FROM answers
)
SELECT execution_id, op_id, op_type, if(op_type = 'CALLBACK', NULL, tenant) AS tenant,
       coalesce(outcome, 'PENDING') AS outcome, result ->> 'ref' AS result_ref, (result ->> 'count')::INT AS result_count,
       j.error.error_type, j.error.error_message, j.error.error_data, j.error.stack_trace
FROM operations JOIN executions USING (execution_id) LEFT JOIN judged j USING (execution_id, op_id)
WHERE op_type IN ('CHAINED_INVOKE', 'CALLBACK')
