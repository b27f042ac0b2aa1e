WITH asked AS (
    SELECT execution_id, list_transform([input -> 'steps', input -> 'multiplier'], lambda v: CASE
               WHEN coalesce(json_type(v), 'NULL') = 'NULL' THEN 0
               WHEN json_type(v) LIKE '%BIGINT' THEN TRY_CAST(v ->> '$' AS INT) END) AS numbers,
           if(input IS NOT NULL AND numbers[1] >= 0 AND numbers[2] IS NOT NULL, numbers[1]::BIGINT, NULL) AS steps
    FROM inputs WHERE workflow = 'bulk-compute'
)
SELECT execution_id, if(steps IS NULL, 'FAILED', 'SUCCEEDED') AS status, steps AS step_count,
       steps * (steps - 1) // 2 * numbers[2] AS total, if(steps > 0, sha256(steps::VARCHAR), NULL) AS last_op_id
FROM asked
