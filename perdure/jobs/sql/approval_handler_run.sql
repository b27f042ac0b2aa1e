WITH asked AS (
    SELECT execution_id, callback_id, ts AS created_at, input ->> 'description' AS description,
           CASE WHEN input IS NULL OR json_type(input, '$.description') NOT IN ('VARCHAR', 'NULL') THEN NULL
                WHEN (input ->> 'timeoutSeconds') IS NULL THEN 300
                WHEN json_type(input, '$.timeoutSeconds') LIKE '%BIGINT'
                     THEN TRY_CAST(input ->> 'timeoutSeconds' AS INT)
           END AS allowed,
           if(allowed > 0, ts + to_seconds(allowed), NULL) AS deadline
    FROM inputs JOIN updates USING (execution_id)
    WHERE workflow = 'spend-approval' AND op_type = 'CALLBACK' AND op_action = 'START' AND op_name = 'manager-approval'
    QUALIFY row_number() OVER (PARTITION BY execution_id ORDER BY seq) = 1
), answered AS (
    SELECT *, CASE WHEN deadline IS NULL THEN 'BAD_INPUT' WHEN kind = 'FAIL' THEN 'REJECTED'
                   WHEN kind IS NULL AND deadline < (FROM clock) THEN 'TIMED_OUT' END AS cause
    FROM asked a LEFT JOIN signals s
        ON s.callback_id = a.callback_id AND kind IN ('SUCCEED', 'FAIL') AND ts BETWEEN created_at AND deadline
    QUALIFY row_number() OVER (PARTITION BY execution_id ORDER BY ts, signal_id) = 1
)
SELECT execution_id, CASE WHEN cause IS NOT NULL THEN 'FAILED' WHEN kind IS NULL THEN 'PENDING'
            ELSE 'SUCCEEDED' END AS status,
       cause, deadline, if(kind = 'SUCCEED', concat(description, ' - ', payload), NULL) AS decision
FROM answered
