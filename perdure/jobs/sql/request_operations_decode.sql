WITH listed AS (
    SELECT invocation_id, marker, unnest(page -> '$.Operations[*]') AS op,
           (generate_subscripts(page -> '$.Operations[*]', 1) - 1)::INT AS pos
    FROM state
), opened AS (
    SELECT *, op ->> 'Type' AS op_type, op ->> 'Status' AS status,
           CASE op_type WHEN 'STEP' THEN op -> 'StepDetails' WHEN 'CALLBACK' THEN op -> 'CallbackDetails'
                WHEN 'CHAINED_INVOKE' THEN op -> 'ChainedInvokeDetails' WHEN 'CONTEXT' THEN op -> 'ContextDetails'
           END AS details,
           list_transform([op -> 'StartTimestamp', op -> 'EndTimestamp'], lambda t: CASE
               WHEN json_type(t) LIKE '%BIGINT' THEN make_timestamptz(t::BIGINT * 1000)
               WHEN regexp_full_match(t ->> '$', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6}(Z|[+-]\d\d:\d\d)')
                   THEN TRY_CAST(t ->> '$' AS TIMESTAMPTZ) END) AS times
    FROM listed
)
SELECT invocation_id, marker, pos, op ->> 'Id' AS op_id, op_type, status, times[1] AS started_at, times[2] AS ended_at,
       details ->> 'Result' AS payload,
       if(status IN ('FAILED', 'TIMED_OUT', 'STOPPED'), details ->> '$.Error.ErrorType', NULL) AS error_type,
       TRY_CAST(op ->> '$.StepDetails.Attempt' AS INT) AS attempt
FROM opened
