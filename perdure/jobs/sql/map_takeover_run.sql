WITH races AS (
    SELECT execution_id, input ->> '$.providers[*]' AS providers, sha256('1') AS op_id FROM inputs
    WHERE workflow = 'quote-race' AND json_type(input, '$.providers') = 'ARRAY'
      AND len(list_filter(json_extract(input, '$.providers[*]'), lambda p: json_type(p) IS DISTINCT FROM 'VARCHAR')) = 0
), asked AS (
    SELECT execution_id, unnest(providers) AS provider, generate_subscripts(providers, 1) AS n,
           status IS NOT DISTINCT FROM 'SUCCEEDED' AS is_over,
           CASE WHEN status IS NULL THEN NULL
                WHEN op_type != 'CONTEXT' OR sub_type IS DISTINCT FROM 'Map' OR op_name IS DISTINCT FROM 'ask-providers'
                    THEN 'NON_DETERMINISTIC'
                WHEN status NOT IN ('STARTED', 'SUCCEEDED') THEN 'ILLEGAL' END AS refusal
    FROM races LEFT JOIN operations USING (execution_id, op_id)
), met AS (
    SELECT a.*,
           CASE WHEN i.status = 'FAILED' OR i.status = 'SUCCEEDED' AND i.replay_children IS NOT TRUE
                    THEN [i.status, i.payload, i.error_type]
                WHEN i.status != 'SUCCEEDED' AND is_over THEN ['SKIPPED']
                WHEN s.status IN ('SUCCEEDED', 'FAILED') THEN [s.status, s.payload, s.error_type]
                WHEN i.status = 'SUCCEEDED' THEN ['lost']
                WHEN is_over THEN ['SKIPPED']
                ELSE ['SUCCEEDED', n::VARCHAR, NULL, 'ran'] END AS result
    FROM asked a
    LEFT JOIN operations i ON i.execution_id = a.execution_id AND i.op_id = sha256(sha256('1') || '-' || n)
    LEFT JOIN operations s
        ON s.execution_id = a.execution_id AND s.op_id = sha256(sha256(sha256('1') || '-' || n) || '-1')
), gathered AS (
    SELECT execution_id,
           CASE WHEN max(refusal) IS NOT NULL THEN max(refusal)
                WHEN bool_or(result[1] = 'lost') OR bool_and(result[1] = 'SKIPPED') THEN 'ILLEGAL'
                ELSE 'SUCCEEDED' END AS outcome,
           list(result[1] ORDER BY n) AS statuses,
           list(if(result[1] = 'SUCCEEDED', result[2], NULL) ORDER BY n) AS payloads,
           list(if(result[1] = 'FAILED', result[3], NULL) ORDER BY n) AS error_types,
           count(result[4]) AS ran, arg_min(provider, n) FILTER (result[1] = 'SUCCEEDED') AS picked
    FROM met GROUP BY execution_id
)
SELECT * FROM gathered WHERE outcome = 'SUCCEEDED'
UNION ALL BY NAME
SELECT execution_id, outcome FROM gathered WHERE outcome != 'SUCCEEDED'
