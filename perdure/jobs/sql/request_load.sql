WITH RECURSIVE linked AS (
    SELECT *, nullif(page ->> 'NextMarker', '') AS next, coalesce(page -> '$.Operations[*]', []) AS listed,
           doc IS NULL OR coalesce(json_type(page, '$.Operations'), 'NULL') NOT IN ('NULL', 'ARRAY')
               OR len(list_filter(listed, lambda op: json_type(op) IS DISTINCT FROM 'OBJECT')) > 0 AS bad
    FROM state
), reached AS (
    SELECT invocation_id, [marker] AS trail, next, bad, listed, string_split(doc ->> 'ExecutionRef', '/')[-1] AS own_id
    FROM linked WHERE marker = ''
    UNION ALL
    SELECT p.invocation_id, list_append(trail, p.marker), p.next, p.bad, p.listed, own_id
    FROM reached r JOIN linked p ON p.invocation_id = r.invocation_id AND p.marker = r.next
    WHERE NOT list_contains(trail, p.marker)
), chains AS (
    SELECT invocation_id, count(*) AS pages, bool_or(bad) AS bad, bool_or(list_contains(trail, next)) AS loops,
           bool_or(next IS NULL) AS ends
    FROM reached GROUP BY ALL
), contents AS (
    SELECT invocation_id, count(*) AS ops, count(op ->> 'Id') > count(DISTINCT op ->> 'Id') AS doubled,
           any_value(op) FILTER ((op ->> 'Id') = own_id) AS own
    FROM (SELECT invocation_id, own_id, unnest(listed) AS op FROM reached) GROUP BY ALL
)
SELECT invocation_id,
       CASE WHEN bad THEN 'BAD_PAGE' WHEN loops THEN 'LOOP' WHEN NOT ends THEN 'MISSING_PAGE'
            WHEN doubled THEN 'DUPLICATE_OPERATION' WHEN own IS NULL THEN 'NO_EXECUTION'
            WHEN json_type(own, '$.ExecutionDetails') IS DISTINCT FROM 'OBJECT' THEN 'NO_DETAILS' END AS problem,
       if(problem IS NULL, pages::INT, NULL) AS page_count, if(problem IS NULL, ops::INT, NULL) AS operation_count,
       if(problem IS NULL, ops > 1, NULL) AS is_replay,
       if(problem IS NULL, own ->> '$.ExecutionDetails.InputPayload', NULL) AS input_payload
FROM chains LEFT JOIN contents USING (invocation_id)
