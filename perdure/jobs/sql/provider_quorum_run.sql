WITH asked AS (
    SELECT execution_id, input ->> '$.providers[*]' AS providers,
           list_transform([input -> 'requiredSuccesses', input -> 'failureLimit'], lambda v: CASE
               WHEN coalesce(json_type(v), 'NULL') = 'NULL' THEN 0
               WHEN json_type(v) LIKE '%BIGINT' THEN TRY_CAST(v ->> '$' AS INT) END) AS numbers
    FROM inputs
    WHERE workflow = 'quote-race' AND json_type(input, '$.providers') = 'ARRAY' AND list_count(numbers) = 2
      AND len(list_filter(json_extract(input, '$.providers[*]'), lambda p: json_type(p) IS DISTINCT FROM 'VARCHAR')) = 0
), prefixes AS (
    SELECT *, list_filter(providers[:n], lambda p: NOT starts_with(p, 'bad-')) AS good,
           CASE WHEN len(good) >= if(numbers[1] > 0, numbers[1], 2) THEN true
                WHEN n - len(good) >= if(numbers[2] > 0, numbers[2], 2) THEN false END AS is_succeeded
    FROM (SELECT *, unnest(range(len(providers) + 1)) AS n FROM asked)
)
SELECT execution_id,
       CASE is_succeeded WHEN true THEN 'CUSTOM_COMPLETION_SUCCEEDED'
            WHEN false THEN 'CUSTOM_COMPLETION_FAILED' END AS reason,
       is_succeeded, list_transform(good, lambda p: 'response:' || p) AS responses,
       (n - len(good))::INT AS failed, (len(providers) - n)::INT AS skipped
FROM prefixes WHERE is_succeeded IS NOT NULL OR n = len(providers)
QUALIFY n = min(n) OVER (PARTITION BY execution_id)
