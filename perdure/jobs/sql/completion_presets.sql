WITH progress AS (
    SELECT fanout_id, total, completion_no, successes, failures, completed_at FROM reports JOIN limits USING (fanout_id)
    UNION ALL SELECT fanout_id, total, 0, 0, 0, NULL FROM limits
)
SELECT fanout_id, preset,
       CASE WHEN preset = 'first_successful' AND successes > 0 THEN 'MIN_SUCCESSFUL_REACHED'
            WHEN (preset = 'all_successful' AND failures > 0) OR (preset = 'quarter_tolerated' AND failures * 4 > total)
                THEN 'FAILURE_TOLERANCE_EXCEEDED'
            WHEN completion_no = total THEN 'ALL_COMPLETED' ELSE 'PENDING' END AS reason,
       successes AS succeeded, failures AS failed, if(reason = 'PENDING', NULL, completed_at) AS decided_at
FROM (SELECT *, unnest(['first_successful', 'all_successful', 'quarter_tolerated', 'all_completed']) AS preset
    FROM progress)
QUALIFY row_number() OVER (
    PARTITION BY fanout_id, preset ORDER BY reason = 'PENDING',
    if(reason = 'PENDING', -completion_no, completion_no)) = 1
