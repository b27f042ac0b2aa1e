SELECT execution_id, op_id, regexp_extract(event_type, '^(STEP|WAIT|CALLBACK|CONTEXT|CHAINED_INVOKE)') AS op_type,
       event_type[len(op_type) + 2:] AS status, op_name, if(status = 'SUCCEEDED', payload, NULL) AS payload,
       error.error_type AS error_type,
       CASE WHEN op_type = 'STEP' THEN if(status = 'STARTED' OR attempt IS NULL, 1, attempt) END AS attempt,
       count(*) OVER (PARTITION BY execution_id, op_id) AS event_count
FROM history
WHERE op_id IS NOT NULL AND regexp_full_match(event_type,
    '(STEP|CONTEXT)_(STARTED|SUCCEEDED|FAILED)|WAIT_(STARTED|SUCCEEDED|CANCELLED)|CHAINED_INVOKE_STOPPED|'
    || '(CALLBACK|CHAINED_INVOKE)_(STARTED|SUCCEEDED|FAILED|TIMED_OUT)')
QUALIFY row_number() OVER (
    PARTITION BY execution_id, op_id ORDER BY status = 'STARTED', if(status = 'STARTED', event_no, -event_no)) = 1
