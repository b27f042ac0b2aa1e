WITH decided AS (
    SELECT fanout_id, total, coalesce(successes, 0) AS succeeded, coalesce(failures, 0) AS failed, decided_at,
           CASE WHEN invalid THEN 'INVALID' WHEN total = 0 THEN 'ALL_COMPLETED'
                ELSE coalesce(reason, 'PENDING') END AS reason
    FROM limits LEFT JOIN decisions USING (fanout_id)
)
SELECT *, total - succeeded - failed AS remaining,
       if(reason = 'PENDING', NULL, reason IN ('ALL_COMPLETED', 'MIN_SUCCESSFUL_REACHED')) AS is_succeeded
FROM decided
