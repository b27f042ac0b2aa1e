WITH orders AS (
    SELECT execution_id, started_at + INTERVAL 2 HOUR AS wake, input FROM inputs WHERE workflow = 'order-fulfil'
), order_lines AS (
    SELECT execution_id, TRY_CAST(line ->> 'qty' AS INT) AS qty, TRY_CAST(line ->> 'unitCents' AS INT) AS cents,
           coalesce(json_type(line), 'NULL') IN ('OBJECT', 'NULL')
           AND ((line ->> 'qty') IS NULL OR json_type(line, '$.qty') LIKE '%BIGINT' AND qty IS NOT NULL)
           AND ((line ->> 'unitCents') IS NULL OR json_type(line, '$.unitCents') LIKE '%BIGINT' AND cents IS NOT NULL)
           AS typed
    FROM (SELECT execution_id, unnest(input -> '$.lines[*]') AS line FROM orders)
), sums AS (
    SELECT execution_id, bool_and(typed) AS typed, bool_and(coalesce(qty >= 1, false)) AS counted,
           bool_and(coalesce(cents >= 0, false)) AS priced, sum(qty) AS quantity, sum(qty::BIGINT * cents) AS cents
    FROM order_lines GROUP BY ALL
), assessed AS (
    SELECT *, CASE
        WHEN input IS NULL OR NOT typed OR json_type(input, '$.lines') NOT IN ('ARRAY', 'NULL')
             OR json_type(input, '$.paymentMethod') NOT IN ('VARCHAR', 'NULL') THEN 'input'
        WHEN counted IS NOT TRUE THEN 'reserve'
        WHEN NOT priced OR coalesce(input ->> 'paymentMethod', '') = '' THEN 'payment' END AS failed_step
    FROM orders LEFT JOIN sums USING (execution_id)
)
SELECT execution_id,
       CASE WHEN failed_step IS NOT NULL THEN 'FAILED' WHEN wake <= (FROM clock) THEN 'SUCCEEDED'
            ELSE 'PENDING' END AS status,
       failed_step, if(failed_step IN ('input', 'reserve'), NULL, quantity::BIGINT) AS units,
       if(failed_step IS NULL, cents::BIGINT, NULL) AS total_cents, if(failed_step IS NULL, wake, NULL) AS wake_at
FROM assessed
