WITH pieces AS (
    SELECT invocation_id, unnest(string_split(trace_header, ';')) AS piece,
           generate_subscripts(string_split(trace_header, ';'), 1) AS n
    FROM invocations
), pairs AS (
    SELECT *, list_transform([piece[:strpos(piece, '=') - 1], piece[strpos(piece, '=') + 1:]],
                             lambda side: regexp_replace(side, '^[\x00- ]+|[\x00- ]+$', '', 'g')) AS pair
    FROM pieces WHERE contains(piece, '=')
), headers AS (
    SELECT invocation_id, arg_max(pair[2], n) FILTER (pair[1] = 'Root') AS root,
           lower(arg_max(pair[2], n) FILTER (pair[1] = 'Parent')) AS parent, lower(replace(root[3:], '-', '')) AS trace
    FROM pairs GROUP BY invocation_id HAVING starts_with(root, '1-') AND regexp_full_match(trace, '[0-9a-f]{32}')
)
SELECT invocation_id, execution_id, coalesce(trace, sha256(execution_ref)[:32]) AS trace_id,
       sha256('invocation:' || invocation_id)[:16] AS span_id,
       if(regexp_full_match(parent, '[0-9a-f]{16}'), parent, NULL) AS parent_span_id,
       row_number() OVER (PARTITION BY execution_id ORDER BY i.started_at, invocation_id) = 1 AS is_first,
       i.started_at, ended_at, status, if(status = 'FAILED', error_message, NULL) AS error_message
FROM invocations i JOIN executions USING (execution_id) LEFT JOIN headers USING (invocation_id)
