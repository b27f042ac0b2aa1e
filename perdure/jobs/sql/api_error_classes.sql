SELECT invocation_id,
       CASE WHEN regexp_full_match(error_type, 'KMS(AccessDenied|Disabled|InvalidState|NotFound)Exception')
            THEN 'KEY_ERROR'
            WHEN http_status = 429 OR http_status < 400 OR http_status > 499 THEN 'TRANSIENT'
            WHEN error_type = 'InvalidParameterValueException' AND error_message LIKE 'Invalid Checkpoint Token%'
                THEN 'STALE_TOKEN'
            ELSE 'CLIENT_ERROR' END AS error_class,
       error_class IN ('TRANSIENT', 'STALE_TOKEN') AS retryable,
       lead(invocation_id) OVER (PARTITION BY execution_id ORDER BY started_at, invocation_id) AS next_invocation_id
FROM invocations QUALIFY http_status IS NOT NULL
