WITH assessed AS (
    SELECT *, CASE WHEN event_type = 'EXECUTION_SUCCEEDED' THEN 'SUCCEEDED'
                   WHEN event_type IN ('EXECUTION_FAILED', 'EXECUTION_TIMED_OUT', 'EXECUTION_STOPPED')
                        OR (event_type = 'INVOCATION_COMPLETED' AND error IS NOT NULL) THEN 'FAILED' END AS verdict
    FROM history
)
SELECT execution_id, coalesce(arg_max(verdict, event_no), 'PENDING') AS status,
       arg_max(payload, event_no) FILTER (verdict = 'SUCCEEDED') AS payload,
       arg_max_null(error.error_type, event_no) FILTER (verdict = 'FAILED' AND error IS NOT NULL) AS error_type,
       status = 'SUCCEEDED' AND count(*) FILTER (verdict = 'FAILED' AND error IS NOT NULL) > 0 AS inconsistent,
       count(*) AS event_count, count(*) FILTER (event_type = 'INVOCATION_COMPLETED') AS invocation_count
FROM assessed GROUP BY execution_id
